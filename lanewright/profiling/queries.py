"""Profiling queries that run on the raw loads table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lanewright.functions.lanes import LOOSE_LANE_PATTERN
from lanewright.profiling import (
    columns,
    dates,
    distributions,
    duplicates,
    prices,
    punctuality,
)
from lanewright.sources import dataset

_PRICE_VARIABLES = ("book_price", "rate_per_mile")


def profile_raw_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each column's data type, missing values and whether it is constant."""
    return columns.profile_columns(dataset.raw_loads(spark, data_dir))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of each column."""
    return columns.approx_distinct_values(dataset.raw_loads(spark, data_dir))


def categorical_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for the categorical columns."""
    return columns.value_counts(dataset.raw_loads(spark, data_dir))


def lane_pattern_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lane values that do not match the loose origin-destination pattern."""
    return columns.find_pattern_violations(
        dataset.raw_loads(spark, data_dir), "lane", LOOSE_LANE_PATTERN
    )


def carrier_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find carriers with more than one rating or VIP status."""
    return columns.carrier_attribute_conflicts(dataset.raw_loads(spark, data_dir))


def duplicate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows and IDs."""
    return duplicates.duplicate_summary(dataset.raw_loads(spark, data_dir))


def duplicate_id_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows with a duplicate ID."""
    return duplicates.duplicate_id_rows(dataset.raw_loads(spark, data_dir))


def raw_negatives_and_zero_mileage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows with a negative value or zero mileage."""
    return prices.negatives_and_zero_mileage(dataset.raw_loads(spark, data_dir))


def pnl_tolerance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows whose P&L discrepancy exceeds the rounding tolerance."""
    return prices.pnl_tolerance_audit(dataset.raw_loads(spark, data_dir))


def price_status_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report prices that are inconsistent with the load status, per lane and overall."""
    return prices.price_status_audit(dataset.raw_loads(spark, data_dir))


def rate_per_mile_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight highest and lowest rates per mile."""
    return prices.rate_per_mile_extremes(dataset.raw_loads(spark, data_dir))


def pnl_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five largest losses and gains."""
    return prices.pnl_extremes(dataset.raw_loads(spark, data_dir))


def seeded_load_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible sample of 5,000 priced rows."""
    return prices.sample_priced_rows(dataset.raw_loads(spark, data_dir))


def date_rule_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ordering violations for each pair of milestone dates."""
    return dates.date_rule_failures(dataset.raw_loads(spark, data_dir))


def date_anomaly_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which date ordering violations occur together."""
    return dates.date_anomaly_combinations(dataset.raw_loads(spark, data_dir))


def period_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often trips cross a month or year boundary."""
    return dates.period_crossings(dataset.raw_loads(spark, data_dir))


def on_time_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often the stored on-time flags are inconsistent with the data."""
    return punctuality.on_time_audit(dataset.raw_loads(spark, data_dir))


def on_time_mismatch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows that are inconsistent with their stored on-time flags."""
    return punctuality.on_time_mismatch_rows(dataset.raw_loads(spark, data_dir))


def exact_appointment_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize pickups that exactly match the appointment time, grouped by the stored flag."""
    return punctuality.exact_appointment_matches(dataset.raw_loads(spark, data_dir))


def pickup_tolerance_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well each tolerance reproduces the stored on-time pickup flag."""
    return punctuality.evaluate_pickup_tolerances(dataset.raw_loads(spark, data_dir))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the moments, minimum, maximum and quartiles of the numeric columns."""
    return distributions.describe_numeric(
        dataset.raw_loads(spark, data_dir), prices.NUMERIC_COLUMNS
    )


def iqr_outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize IQR bounds and outliers for prices, P&L and rate per mile."""
    return distributions.price_iqr_outliers(dataset.raw_loads(spark, data_dir))


def distribution_normality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distribution shape and normality statistics for book price and rate per mile."""
    return distributions.normality_test(
        prices.priced_rows(dataset.raw_loads(spark, data_dir)), _PRICE_VARIABLES
    )


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of book price and rate per mile."""
    return distributions.histogram(
        prices.priced_rows(dataset.raw_loads(spark, data_dir)), _PRICE_VARIABLES
    )


def normal_quantile_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute normal Q-Q plot points for book price and rate per mile."""
    return distributions.qq_points(
        prices.priced_rows(dataset.raw_loads(spark, data_dir)), _PRICE_VARIABLES
    )
