"""Load-level extracts from the star schema for downstream tools."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewright.functions.calendar import month_start
from lanewright.reports.periods import get_dated_deliveries
from lanewright.schema import LANE_PARTS, TIME
from lanewright.sources.csv_output import read_csv, write_csv
from lanewright.warehouse.dimensions import LANE_ATTRIBUTES, add_month_labels
from lanewright.warehouse.fact import FACT_KEYS
from lanewright.warehouse.star import Star

DELIVERY_COLUMNS = (
    "load_id",
    "shipper_name",
    "delivery_date",
    *LANE_PARTS,
    "book_price",
    "carrier_name",
)
_EXTRACT_ATTRIBUTES = (
    "shipper_name",
    "carrier_name",
    "equipment_type",
    *LANE_ATTRIBUTES,
)
_EXTRACT_FACTS = (
    "is_delivered",
    "load_was_cancelled",
    "book_price",
    "source_price",
    "pnl_calculated",
)


def latest_month_deliveries(star: Star) -> DataFrame:
    """Return the delivered loads for the latest month in the data, even if that month is incomplete."""
    deliveries_df = get_dated_deliveries(star).select(
        *FACT_KEYS, "delivery_date", "book_price"
    )
    # Compare the untransformed column with a scalar so the scan can skip row groups from earlier months.
    start = deliveries_df.agg(month_start(F.max("delivery_date")).cast(TIME)).scalar()
    return star.attach(
        deliveries_df.where(F.col("delivery_date") >= start), DELIVERY_COLUMNS
    ).select(*DELIVERY_COLUMNS)


def export_latest_month(star: Star, output_path: str) -> DataFrame:
    """Write the latest month's deliveries to CSV, sorted by delivery date, and read them back."""
    deliveries_df = latest_month_deliveries(star)
    write_csv(deliveries_df.orderBy("delivery_date", "load_id"), output_path)
    return read_csv(deliveries_df.sparkSession, output_path, deliveries_df.schema)


def build_report_extract(star: Star) -> DataFrame:
    """Denormalize the fact table with the attributes that report slicers and axes use from all five dimensions."""
    fact_df = star.loads.select(*FACT_KEYS, *_EXTRACT_FACTS, "delivery_date")
    enriched_df = add_month_labels(
        star.attach_calendar(star.attach(fact_df, _EXTRACT_ATTRIBUTES))
    )
    return enriched_df.select(
        "load_id", *_EXTRACT_ATTRIBUTES, "year", "month", "month_label", *_EXTRACT_FACTS
    )
