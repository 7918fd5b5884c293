"""Consistency checks of the stored on-time flags against the recorded timestamps and each other."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewright.functions.calendar import hours_interval, hours_between
from lanewright.functions.logic import is_true
from lanewright.functions.numbers import percent
from lanewright.operators.reshape import aggregate_rows, stack
from lanewright.schema import TIME

TOLERANCE_HOURS = (24, 8, 6, 4, 2)


class _Leg(NamedTuple):
    actual_time: Column
    appointment_time: Column
    stored_flag: Column


def _get_leg(name: str) -> _Leg:
    return _Leg(
        F.col(f"{name}_date"),
        F.col(f"{name}_appointment_time"),
        F.col(f"carrier_on_time_to_{name}"),
    )


def _build_on_time_audits() -> dict[str, tuple[_Leg, Column]]:
    """Map each audit name to its leg and flag mismatch condition, which is null if the row cannot be evaluated."""
    legs = {name: _get_leg(name) for name in ("pickup", "delivery")}
    audits = {}
    for name, leg in legs.items():
        actual, appointment, stored_flag = leg
        audits[f"{name}_time"] = (leg, stored_flag != (actual <= appointment))
        audits[f"{name}_day"] = (
            leg,
            stored_flag != (F.to_date(actual) <= F.to_date(appointment)),
        )
    null_timestamp = F.lit(None).cast(TIME)
    overall = _Leg(null_timestamp, null_timestamp, F.col("carrier_on_time_overall"))
    any_leg_late = ~legs["pickup"].stored_flag | ~legs["delivery"].stored_flag
    return {**audits, "overall": (overall, is_true(overall.stored_flag & any_leg_late))}


def _pickup_within(tolerance: int) -> Column:
    return is_true(
        F.abs(F.col("pickup_date") - F.col("pickup_appointment_time"))
        <= hours_interval(tolerance)
    )


def _contradicts_tolerance(tolerance: int) -> Column:
    return ~_pickup_within(tolerance).eqNullSafe(F.col("carrier_on_time_to_pickup"))


def on_time_audit(raw: DataFrame) -> DataFrame:
    """Count leg flags that contradict their timestamps or dates, and overall flags that are true despite a late leg."""
    metrics = (
        {
            "audit": audit,
            "evaluable": F.count(is_mismatch),
            "mismatches": F.count_if(is_mismatch),
        }
        for audit, (_, is_mismatch) in _build_on_time_audits().items()
    )
    return aggregate_rows(raw, metrics).withColumn(
        "mismatch_pct", percent(F.col("mismatches"), F.col("evaluable"), 1)
    )


def on_time_mismatch_rows(raw: DataFrame, tolerance_hours: int = 24) -> DataFrame:
    """Return one row per raw row and failed audit, including an extra pickup audit that uses ``tolerance_hours``."""
    audits = {
        **_build_on_time_audits(),
        f"pickup_{tolerance_hours}h": (
            _get_leg("pickup"),
            _contradicts_tolerance(tolerance_hours),
        ),
    }
    cases = (
        {"audit": audit, **leg._asdict(), "fails": is_mismatch}
        for audit, (leg, is_mismatch) in audits.items()
    )
    time_diff = F.abs(hours_between("appointment_time", "actual_time")).alias(
        "time_diff_hours"
    )
    failures = stack(raw, cases, keep=["load_id", "lane"]).where("fails")
    return failures.select(
        "audit",
        "load_id",
        "lane",
        "actual_time",
        "appointment_time",
        time_diff,
        "stored_flag",
    )


def exact_appointment_matches(raw: DataFrame) -> DataFrame:
    """Count pickups recorded exactly at their appointment time, by stored flag. These suggest a copied timestamp."""
    matches = raw.where("pickup_date = pickup_appointment_time")
    return matches.groupBy("carrier_on_time_to_pickup").agg(
        F.count("*").alias("row_count")
    )


def evaluate_pickup_tolerances(
    raw: DataFrame, tolerance_hours: Sequence[int] = TOLERANCE_HOURS
) -> DataFrame:
    """Measure how well each tolerance around the appointment, early or late, agrees with the stored pickup flag."""
    stored_flag = F.col("carrier_on_time_to_pickup")

    def build_metrics(tolerance: int) -> dict:
        within_tolerance = _pickup_within(tolerance)
        return {
            "tolerance_hours": tolerance,
            "rows_within": F.count_if(within_tolerance),
            "within_pct": percent(F.count_if(within_tolerance), F.count("*"), 2),
            "flag_true_within": F.count_if(within_tolerance & stored_flag),
            "flag_false_within": F.count_if(within_tolerance & ~stored_flag),
            "mismatches": F.count_if(_contradicts_tolerance(tolerance)),
        }

    return aggregate_rows(raw, map(build_metrics, tolerance_hours))
