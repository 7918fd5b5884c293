"""Dimension tables for the load star schema."""

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewright.functions.calendar import (
    MONTH_NAMES,
    month_label,
    month_name,
    year_month,
)
from lanewright.functions.keys import surrogate_key
from lanewright.functions.lanes import lane_type
from lanewright.functions.logic import first_matching_label
from lanewright.operators.dedup import dedupe_by_id
from lanewright.operators.reshape import aggregate_rows, alias_columns
from lanewright.schema import LANE_PARTS, MILESTONE_DATES
from lanewright.sources.filesystem import ScratchDir
from lanewright.sources.states import get_state_name_lookup
from lanewright.warehouse.enrichment import SURROGATE_KEY_SOURCES, filter_fact_eligible

LANE_ATTRIBUTES = (
    "lane",
    "pickup_city",
    "pickup_state",
    "pickup_state_name",
    "delivery_city",
    "delivery_state",
    "delivery_state_name",
    "lane_type",
)
MILESTONE_RANGE_COLUMNS = ("first_milestone", "last_milestone")

# Grouping set of staged columns for each dimension key. The first column of each set is unique to that set.
_GROUP_COLUMNS_BY_KEY = {
    "lane_id": ["lane_id"],
    "shipper_id": ["shipper_name"],
    "carrier_id": ["carrier_name"],
    "equipment_id": ["equipment_type", "exclude_from_fact_flag", "load_was_cancelled"],
}


def with_state_name(df: DataFrame, states: DataFrame, code_col: str) -> DataFrame:
    """Add ``<code_col>_name`` from the state lookup; unknown codes map to null.

    Only two-letter codes (at most 676) can match a valid lane, so those are broadcast.
    """
    return df.join(
        F.broadcast(get_state_name_lookup(states).toDF(code_col, f"{code_col}_name")),
        code_col,
        "left",
    )


def dim_lane(staged: DataFrame, states: DataFrame) -> DataFrame:
    """Build one row per lane in the fact table, labelled with the spelling variant that sorts first."""
    variants = (
        filter_fact_eligible(staged)
        .select("lane", *LANE_PARTS)
        .distinct()
        .withColumn("lane_id", surrogate_key(*LANE_PARTS))
    )
    lanes = dedupe_by_id(variants, "lane_id", order_by=["lane"]).withColumn(
        "lane_type", lane_type()
    )
    with_names = with_state_name(
        with_state_name(lanes, states, "pickup_state"), states, "delivery_state"
    )
    return with_names.select("lane_id", *LANE_ATTRIBUTES)


def _build_dimension_members(loads: DataFrame, key: str) -> DataFrame:
    columns = SURROGATE_KEY_SOURCES[key]
    return (
        loads.select(*columns)
        .distinct()
        .select(surrogate_key(*columns).alias(key), *columns)
    )


def dim_shipper(staged: DataFrame) -> DataFrame:
    """Build the shipper dimension, including excluded loads. Null and empty names are separate members."""
    return _build_dimension_members(staged, "shipper_id")


def dim_carrier(staged: DataFrame) -> DataFrame:
    """Build the carrier dimension, including excluded loads. Null and empty names are separate members."""
    return _build_dimension_members(staged, "carrier_id")


def dim_equipment(staged: DataFrame) -> DataFrame:
    """Build the equipment dimension from fact-eligible loads. A null equipment type has no member."""
    return _build_dimension_members(
        filter_fact_eligible(staged).where("equipment_type IS NOT NULL"), "equipment_id"
    )


def with_unknown_member(dim_df: DataFrame, key: str) -> DataFrame:
    """Add the unknown member (the surrogate key of null, with null attributes), which the equipment dimension lacks."""
    null_row = dim_df.sparkSession.range(1, numPartitions=1).selectExpr(
        "CAST(NULL AS STRING) AS value"
    )
    return dim_df.unionByName(
        null_row.select(surrogate_key("value").alias(key)), allowMissingColumns=True
    )


def group_loads_by_dimension(
    staged: DataFrame, scratch: ScratchDir
) -> dict[str, DataFrame]:
    """Aggregate staged loads by lane, by shipper, by carrier, and by equipment type and status in a single pass.

    Returns one DataFrame per dimension key. Each group has a ``loads`` count, a ``needs_median`` flag set if any load
    needs imputation, and its date range in ``MILESTONE_RANGE_COLUMNS``. Building the shipper, carrier, equipment and
    date dimensions from these small aggregates gives the same result as building them from the loads.
    """
    start_col, end_col = MILESTONE_RANGE_COLUMNS
    date_range = {
        start_col: F.to_date(F.least(*MILESTONE_DATES)),
        end_col: F.to_date(F.greatest(*MILESTONE_DATES)),
    }
    aggs = {
        "loads": F.count("*"),
        "needs_median": F.bool_or("zero_mileage_active_flag"),
        start_col: F.min(start_col),
        end_col: F.max(end_col),
        "grouped_for": first_matching_label(
            {
                key: F.grouping(columns[0]) == 0
                for key, columns in _GROUP_COLUMNS_BY_KEY.items()
            }
        ),
    }
    grouped = staged.withColumns(date_range).groupingSets(
        list(_GROUP_COLUMNS_BY_KEY.values()), *chain(*_GROUP_COLUMNS_BY_KEY.values())
    )
    agg_df = scratch.keep_partitioned(grouped.agg(*alias_columns(aggs)), "grouped_for")
    keyed = agg_df.withColumns(
        {
            key: surrogate_key(*SURROGATE_KEY_SOURCES[key])
            for key in ("shipper_id", "carrier_id")
        }
    )
    return {
        key: keyed.where(F.col("grouped_for") == key) for key in _GROUP_COLUMNS_BY_KEY
    }


def dim_date(loads: DataFrame, date_cols: Sequence[str] = MILESTONE_DATES) -> DataFrame:
    """Build one row per day from the earliest to the latest date in ``date_cols``. Sunday is day 0 of the week."""
    min_date = F.to_date(F.min(F.least(*date_cols)))
    max_date = F.to_date(F.max(F.greatest(*date_cols)))
    days = loads.agg(F.sequence(min_date, max_date).alias("days")).select(
        F.explode("days").alias("date_day")
    )
    return days.withColumns(
        {
            "year": F.year("date_day"),
            "month": F.month("date_day"),
            "year_month": year_month("date_day"),
            "day_of_week": F.dayofweek("date_day") - 1,
        }
    )


def add_month_labels(
    calendar: DataFrame, month_names: Sequence[str] = MONTH_NAMES
) -> DataFrame:
    """Add a three-letter ``month_label`` derived from the ``month`` number."""
    return calendar.withColumn("month_label", month_label(F.col("month"), month_names))


def calendar_hierarchies(
    loads: DataFrame, month_names: Sequence[str] = MONTH_NAMES
) -> DataFrame:
    """Build a year, quarter, month and day hierarchy per date role, padded to full years.

    ``delivery_date`` has no separate role because reports access it through the date dimension's ``date_day``.
    """
    date_ranges = {
        role: (F.col(role), F.col(role))
        for role in MILESTONE_DATES
        if role != "delivery_date"
    }
    date_ranges["date_day"] = (F.least(*MILESTONE_DATES), F.greatest(*MILESTONE_DATES))
    role_years = aggregate_rows(
        loads,
        (
            {
                "date_role": role,
                "years": F.sequence(F.year(F.min(earliest)), F.year(F.max(latest))),
            }
            for role, (earliest, latest) in date_ranges.items()
        ),
    )
    dates_in_year = F.expr("sequence(make_date(year, 1, 1), make_date(year, 12, 31))")
    days = role_years.withColumn("year", F.explode("years")).withColumn(
        "calendar_date", F.explode(dates_in_year)
    )
    levels = {
        "quarter_no": F.quarter("calendar_date"),
        "quarter_label": F.concat(F.lit("Qtr "), F.quarter("calendar_date")),
        "month_no": F.month("calendar_date"),
        "month_name": month_name(F.month("calendar_date"), month_names),
        "day": F.dayofmonth("calendar_date"),
    }
    return days.select("date_role", "calendar_date", "year", *alias_columns(levels))
