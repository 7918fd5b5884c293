"""Load export schemas and the column groups used by the business rules."""

from itertools import combinations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

TEXT = StringType()
TIME = TimestampNTZType()
FLAG = BooleanType()
NUMBER = DecimalType(18, 2)
TOTAL = DecimalType(38, 2)

# Export fields in positional order. The header lists has_mobile_app_tracking twice, so the duplicate gets a suffix.
RAW_SCHEMA = StructType(
    [
        StructField("load_id", TEXT),
        StructField("lane", TEXT),
        StructField("quote_date", TIME),
        StructField("book_date", TIME),
        StructField("source_date", TIME),
        StructField("pickup_date", TIME),
        StructField("delivery_date", TIME),
        StructField("book_price", NUMBER),
        StructField("source_price", NUMBER),
        StructField("pnl", NUMBER),
        StructField("mileage", NUMBER),
        StructField("equipment_type", TEXT),
        StructField("carrier_rating", NUMBER),
        StructField("sourcing_channel", TEXT),
        StructField("vip_carrier", FLAG),
        StructField("carrier_dropped_us_count", NUMBER),
        StructField("carrier_name", TEXT),
        StructField("shipper_name", TEXT),
        StructField("carrier_on_time_to_pickup", FLAG),
        StructField("carrier_on_time_to_delivery", FLAG),
        StructField("carrier_on_time_overall", FLAG),
        StructField("pickup_appointment_time", TIME),
        StructField("delivery_appointment_time", TIME),
        StructField("has_mobile_app_tracking", FLAG),
        StructField("has_mobile_app_tracking_1", FLAG),
        StructField("has_macropoint_tracking", FLAG),
        StructField("has_edi_tracking", FLAG),
        StructField("contracted_load", FLAG),
        StructField("load_booked_autonomously", FLAG),
        StructField("load_sourced_autonomously", FLAG),
        StructField("load_was_cancelled", FLAG),
    ]
)
RAW_COLUMNS = tuple(RAW_SCHEMA.fieldNames())

# Each update is a full snapshot of a load after a change, with the change and export timestamps.
UPDATE_SCHEMA = StructType(
    [
        StructField("update_id", LongType()),
        StructField("changed_at", TIME),
        StructField("exported_at", TIME),
        *RAW_SCHEMA.fields,
    ]
)

# Load lifecycle milestones in expected chronological order.
MILESTONES = ("quote", "book", "source", "pickup", "delivery")
MILESTONE_DATES = tuple(f"{milestone}_date" for milestone in MILESTONES)

# One ordering rule per milestone pair: rule name -> (expected earlier date column, expected later date column).
DATE_RULES = {
    f"{a}_after_{b}": (f"{a}_date", f"{b}_date") for a, b in combinations(MILESTONES, 2)
}

PRICE_METRICS = ("book_price", "source_price", "pnl")
ZERO_CHECK_COLUMNS = (*PRICE_METRICS, "mileage")
LANE_PARTS = ("pickup_city", "pickup_state", "delivery_city", "delivery_state")


def get_type_family(data_type: DataType) -> str:
    """Classify a Spark type as text, number, boolean, timestamp or other."""
    if isinstance(data_type, StringType):
        return "text"
    if isinstance(data_type, NumericType):
        return "number"
    if isinstance(data_type, BooleanType):
        return "boolean"
    if isinstance(data_type, (TimestampNTZType, TimestampType, DateType)):
        return "timestamp"
    return "other"
