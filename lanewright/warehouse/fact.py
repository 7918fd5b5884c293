"""The load fact table: one row per eligible load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewright.functions.loads import rate_per_mile
from lanewright.schema import MILESTONE_DATES, PRICE_METRICS, ZERO_CHECK_COLUMNS
from lanewright.warehouse.enrichment import filter_fact_eligible
from lanewright.warehouse.outliers import OUTLIER_FLAGS, flag_price_outliers

FACT_KEYS = ("load_id", "shipper_id", "carrier_id", "lane_id", "equipment_id")
FACT_COLUMNS = (
    *FACT_KEYS,
    *MILESTONE_DATES,
    *PRICE_METRICS,
    "pnl_calculated",
    "mileage",
    "book_price_per_mile",
    "sourcing_channel",
    "load_booked_autonomously",
    "load_sourced_autonomously",
    "load_was_cancelled",
    "is_delivered",
    *(f"zero_{name}_flag" for name in ZERO_CHECK_COLUMNS),
    "mileage_imputed_flag",
    "mileage_unresolved_flag",
    "pnl_mismatch_flag",
    "cancelled_nonzero_price_flag",
    "zero_price_active_flag",
    "price_analysis_exclude_flag",
    *OUTLIER_FLAGS,
    "zero_entry_count",
)


def derive_load_measures(enriched: DataFrame) -> DataFrame:
    """Replace ``mileage`` with its imputed value and add the book price per mile."""
    return enriched.withColumn("mileage", F.col("mileage_final")).withColumn(
        "book_price_per_mile", rate_per_mile()
    )


def fact_load(enriched: DataFrame, bounds: DataFrame) -> DataFrame:
    """Build the fact table from enriched loads that are not excluded. Cancelled and undated loads are retained."""
    return flag_price_outliers(
        derive_load_measures(filter_fact_eligible(enriched)), bounds
    ).selectExpr(*FACT_COLUMNS)


def sort_partitions_by_delivery(fact: DataFrame) -> DataFrame:
    """Sort each partition by delivery date, without a shuffle, so date-range queries skip most of each written file."""
    return fact.sortWithinPartitions("delivery_date")
