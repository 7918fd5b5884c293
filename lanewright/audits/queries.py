"""Entry points for running the audits against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lanewright.audits import cleaning, prices, problems
from lanewright.schema import PRICE_METRICS
from lanewright.sources import dataset
from lanewright.sources.filesystem import scratch_path
from lanewright.warehouse.star import build_star, stage_with_keys


def raw_problem_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows with null, blank or zero values."""
    return problems.raw_problem_rows(dataset.raw_loads(spark, data_dir))


def fact_problem_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows with null, blank or zero values."""
    return problems.fact_problem_rows(
        build_star(dataset.raw_loads(spark, data_dir)).fact_load
    )


def exclusions_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loads excluded from the fact table, by reason."""
    return cleaning.exclusions_by_reason(
        stage_with_keys(dataset.raw_loads(spark, data_dir))
    )


def reconcile_raw_to_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and dollar totals between the raw and fact tables."""
    raw_df = dataset.raw_loads(spark, data_dir)
    return cleaning.reconcile_raw_to_fact(raw_df, stage_with_keys(raw_df))


def lane_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count zero values, imputed mileages and out-of-order dates per lane."""
    return cleaning.lane_quality_summary(
        build_star(dataset.raw_loads(spark, data_dir)).imputed_loads
    )


def lane_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price statistics per lane, with and without outliers."""
    return prices.lane_price_stats(build_star(dataset.raw_loads(spark, data_dir)))


def price_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each outlier price with the bound it violates."""
    return prices.price_outlier_report(build_star(dataset.raw_loads(spark, data_dir)))


def masked_price_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact row's price metrics, with outliers and prices excluded from analysis set to null."""
    masked_df = prices.mask_price_metrics(
        build_star(dataset.raw_loads(spark, data_dir)).fact_load, "exclude"
    )
    return masked_df.select("load_id", *PRICE_METRICS, "book_price_per_mile")
