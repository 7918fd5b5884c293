"""Predict, at pickup time, the probability that a load misses its delivery appointment."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewright.estimation.effects import (
    add_group_effect,
    add_linear_score,
    clamp,
    held_out,
)
from lanewright.functions.calendar import hours_between
from lanewright.functions.loads import delivered_on_time
from lanewright.functions.logic import is_true
from lanewright.operators.reshape import alias_columns
from lanewright.sources.filesystem import materialize
from lanewright.warehouse.enrichment import filter_fact_eligible

_CATEGORICAL_COLUMNS = ("carrier_id", "lane_id")
_PRIOR_WEIGHT = 3.0


def _build_features() -> dict[str, Column]:
    """Build remaining time, distance and pickup delay features, clamped so a mistyped year cannot dominate the fit."""
    hours_left = clamp(
        hours_between("pickup_date", "delivery_appointment_time"), 1, 240
    )
    delay = clamp(
        F.coalesce(hours_between("pickup_appointment_time", "pickup_date"), F.lit(0)),
        -24,
        24,
    )
    has_miles = is_true(F.col("mileage_final") > 0)
    miles = clamp(F.col("mileage_final"), 1, 5000)
    return {
        "hours_left": hours_left,
        "miles": miles,
        "pace_needed": F.when(has_miles, F.log(miles / hours_left)).otherwise(0.0),
        "log_hours_left": F.when(has_miles, F.log(hours_left)).otherwise(0.0),
        "has_miles": has_miles.cast("double"),
        "pickup_delay": delay,
        "pickup_lateness": F.greatest(delay, F.lit(0.0)),
    }


def predict_late_delivery_risk(
    enriched_df: DataFrame, holdout_start_date: str
) -> DataFrame:
    """Return the predicted ``late_risk`` (0 to 1) and actual outcome for each delivered load with a known outcome.

    Fits a logistic regression, then applies one Newton step per carrier and per lane. Training uses only loads picked
    up before ``holdout_start_date``, and neither the delivery time nor a stored on-time flag is used as a feature.
    """
    was_late = ~delivered_on_time()
    loads_df = filter_fact_eligible(enriched_df).where(
        F.col("is_delivered") & F.isnotnull("pickup_date") & was_late.isNotNull()
    )
    label_columns = {
        "held_out": held_out(holdout_start_date),
        "was_late": was_late,
        "label": was_late.cast("double"),
    }
    df = materialize(
        loads_df.select(
            "load_id",
            *_CATEGORICAL_COLUMNS,
            *alias_columns({**label_columns, **_build_features()})
        )
    )

    df = add_linear_score(
        df,
        list(_build_features()),
        LogisticRegression(maxIter=20, regParam=1e-4),
        default=0.0,
    )
    risk = 1 / (1 + F.exp(-clamp(F.col("score"), -30, 30)))
    for group_key in _CATEGORICAL_COLUMNS:
        df = add_group_effect(
            df, group_key, F.col("label") - risk, risk * (1 - risk), _PRIOR_WEIGHT
        )
    return df.select("load_id", "held_out", "was_late", risk.alias("late_risk"))
