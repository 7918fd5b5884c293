"""Queries that build the warehouse models from a data directory. Tables are written to scratch space."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewright.operators.reshape import union_all
from lanewright.schema import DATE_RULES, LANE_PARTS, RAW_COLUMNS, ZERO_CHECK_COLUMNS
from lanewright.session import run_concurrently
from lanewright.sources import dataset
from lanewright.sources.filesystem import scratch_path
from lanewright.sources.tables import write_table
from lanewright.warehouse.dimensions import dim_carrier, dim_equipment, dim_shipper
from lanewright.warehouse.enrichment import SURROGATE_KEY_SOURCES
from lanewright.warehouse.outliers import BOUND_COLUMNS
from lanewright.warehouse.staging import stage
from lanewright.warehouse.star import build_star, derive_star, stage_with_keys


def stage_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned row per load with its parsed lane. Also register the ``stg_loads`` view with all flags."""
    staged = stage(dataset.raw_loads(spark, data_dir))
    staged.createOrReplaceTempView("stg_loads")
    cleaned_cols = [name for name in RAW_COLUMNS if name in staged.columns]
    return staged.select(
        *cleaned_cols,
        *LANE_PARTS,
        "lane_format_invalid_flag",
        "dup_id_copies",
        "dup_id_flag",
    )


def flag_staged_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date-order, zero, price-status and margin flags for every staged load."""
    return stage(dataset.raw_loads(spark, data_dir)).select(
        "load_id",
        *(f"{rule}_flag" for rule in DATE_RULES),
        "date_order_flag_count",
        "any_date_order_flag",
        *(f"zero_{name}_flag" for name in ZERO_CHECK_COLUMNS),
        "zero_entry_count",
        "zero_mileage_active_flag",
        "cancelled_nonzero_price_flag",
        "zero_price_active_flag",
        "price_analysis_exclude_flag",
        "pnl_calculated",
        "pnl_mismatch_flag",
    )


def enrich_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each load's keys, imputed mileage and exclusion reasons. The ``int_loads_unique`` view has all columns."""
    enriched = build_star(dataset.raw_loads(spark, data_dir)).int_loads_unique
    enriched.createOrReplaceTempView("int_loads_unique")
    return enriched.select(
        "load_id",
        *SURROGATE_KEY_SOURCES,
        "mileage_raw",
        "lane_median_mileage",
        "mileage_final",
        "mileage_imputed_flag",
        "mileage_unresolved_flag",
        "fact_exclusion_reasons",
        "exclude_from_fact_flag",
    )


def price_outlier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the exact quantiles used as price outlier bounds."""
    bounds = derive_star(dataset.raw_loads(spark, data_dir)).int_price_outlier_bounds
    return bounds.withColumns(
        {name: F.col(name).cast("double") for name in BOUND_COLUMNS}
    )


def build_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the load fact table."""
    return write_table(
        build_star(dataset.raw_loads(spark, data_dir)).fact_load,
        f"{scratch_path(spark)}/fact_load",
    )


def build_dim_lane(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the lane dimension."""
    star = derive_star(
        dataset.raw_loads(spark, data_dir), dataset.state_names(spark, data_dir)
    )
    return write_table(star.dim_lane, f"{scratch_path(spark)}/dim_lane")


def build_name_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the shipper, carrier and equipment dimensions and return the union of their members."""
    staged = stage_with_keys(dataset.raw_loads(spark, data_dir), reusable=True)
    location = scratch_path(spark)
    builders = {
        "shipper": dim_shipper,
        "carrier": dim_carrier,
        "equipment": dim_equipment,
    }

    def build_dimension(name: str) -> DataFrame:
        dim_df = write_table(builders[name](staged), f"{location}/dim_{name}")
        return dim_df.toDF("member_id", "member_name").select(
            F.lit(name).alias("dimension"), "*"
        )

    return union_all(run_concurrently(spark, build_dimension, builders))


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the date dimension."""
    return write_table(
        derive_star(dataset.raw_loads(spark, data_dir)).dim_date,
        f"{scratch_path(spark)}/dim_date",
    )


def lane_median_mileage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median mileage of every lane that has one. Lanes absent from the fact table have a null label."""
    star = derive_star(dataset.raw_loads(spark, data_dir))
    return star.label(star.lane_medians, ["lane"]).select(
        "lane_id", "lane", *star.lane_medians.columns[1:]
    )
