"""Staging: one cleaned row per load. Data quality issues are flagged but not corrected."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewright.functions.lanes import lane_is_invalid, lane_parts
from lanewright.functions.loads import date_order_failures, is_active, is_cancelled
from lanewright.functions.logic import sum_columns, any_of, is_true
from lanewright.functions.text import blank_to_null
from lanewright.operators.dedup import dedupe_with_counts, drop_blank_ids
from lanewright.schema import PRICE_METRICS, RAW_COLUMNS, ZERO_CHECK_COLUMNS


def stage(raw: DataFrame, reusable: bool = False) -> DataFrame:
    """Deduplicate, clean and flag loads with a non-blank id. ``reusable`` makes repeated scans of the result cheap."""
    return deduplicate_loads(raw, reusable).transform(standardize).transform(flag_loads)


def deduplicate_loads(raw: DataFrame, reusable: bool = False) -> DataFrame:
    """Return one raw row per trimmed, non-blank load id, with ``dup_id_copies`` and ``dup_id_flag``."""
    deduped = dedupe_with_counts(
        drop_blank_ids(raw.selectExpr(*RAW_COLUMNS)), reusable=reusable
    )
    return deduped.withColumn("dup_id_flag", F.col("copies") > 1).withColumnRenamed(
        "copies", "dup_id_copies"
    )


def standardize(raw: DataFrame) -> DataFrame:
    """Parse and validate the lane, then clean the text. Trimming first could corrupt the lane separator."""
    return raw.transform(parse_lane).transform(flag_invalid_lane).transform(clean_loads)


def flag_loads(df: DataFrame) -> DataFrame:
    """Add the date-order, zero, price-status and margin flags. The flags are never null."""
    return (
        df.transform(flag_date_order)
        .transform(flag_zeros)
        .transform(flag_price_status)
        .transform(reconcile_pnl)
    )


def parse_lane(df: DataFrame, lane: str = "lane") -> DataFrame:
    """Parse the lane into pickup and delivery city and state columns."""
    return df.withColumns(lane_parts(lane))


def flag_invalid_lane(df: DataFrame, lane: str = "lane") -> DataFrame:
    """Flag rows whose lane does not parse into two locations. Unknown state codes are allowed."""
    return df.withColumn("lane_format_invalid_flag", lane_is_invalid(lane))


def clean_loads(raw: DataFrame) -> DataFrame:
    """Trim text and drop the export's duplicate column. Empty ids and categories become null; empty names are kept."""
    return raw.withColumns(_cleaned_text()).drop("has_mobile_app_tracking_1")


def flag_date_order(df: DataFrame, strict: bool = True) -> DataFrame:
    """Flag each pair of milestones that is out of order, and count the violations."""
    return df.withColumns(_date_order_flags(strict))


def flag_zeros(df: DataFrame, columns: Sequence[str] = ZERO_CHECK_COLUMNS) -> DataFrame:
    """Flag and count zero entries, which usually indicate missing values."""
    return df.withColumns(_zero_flags(tuple(columns)))


def flag_price_status(df: DataFrame) -> DataFrame:
    """Flag prices that contradict the load's status and would distort price statistics."""
    return df.withColumns(_price_status_flags())


def reconcile_pnl(df: DataFrame) -> DataFrame:
    """Recompute the margin and flag any mismatch with the reported ``pnl``, which is left unchanged."""
    calculated = F.col("book_price") - F.col("source_price")
    return df.withColumns(
        {
            "pnl_calculated": calculated,
            "pnl_mismatch_flag": ~F.col("pnl").eqNullSafe(calculated),
        }
    )


@cache
def _cleaned_text() -> dict[str, Column]:
    return {
        **{
            name: blank_to_null(name)
            for name in ("load_id", "equipment_type", "sourcing_channel")
        },
        **{name: F.trim(name) for name in ("lane", "carrier_name", "shipper_name")},
    }


@cache
def _date_order_flags(strict: bool) -> dict[str, Column]:
    flags = {
        f"{rule}_flag": failed for rule, failed in date_order_failures(strict).items()
    }
    return {
        **flags,
        "date_order_flag_count": sum_columns(
            flag.cast("int") for flag in flags.values()
        ),
        "any_date_order_flag": any_of(flags.values()),
    }


@cache
def _zero_flags(columns: tuple[str, ...]) -> dict[str, Column]:
    flags = {f"zero_{name}_flag": is_true(F.col(name) == 0) for name in columns}
    return {
        **flags,
        "zero_entry_count": sum_columns(flag.cast("int") for flag in flags.values()),
        "zero_mileage_active_flag": is_active() & is_true(F.col("mileage") == 0),
    }


@cache
def _price_status_flags() -> dict[str, Column]:
    cancelled_with_price = is_cancelled() & is_true(
        any_of(F.col(name) != 0 for name in PRICE_METRICS)
    )
    active_without_price = is_active() & is_true(
        any_of(F.col(name) == 0 for name in PRICE_METRICS)
    )
    return {
        "cancelled_nonzero_price_flag": cancelled_with_price,
        "zero_price_active_flag": active_without_price,
        "price_analysis_exclude_flag": cancelled_with_price | active_without_price,
    }
