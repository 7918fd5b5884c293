"""Predict expected load prices to detect data entry errors that global percentile bounds miss."""

import math

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewright.estimation.effects import (
    add_group_effect,
    add_linear_score,
    clamp,
    held_out,
)
from lanewright.operators.reshape import alias_columns
from lanewright.sources.filesystem import materialize
from lanewright.warehouse.enrichment import filter_fact_eligible
from lanewright.warehouse.fact import derive_load_measures

_TYPICAL_DOLLARS_PER_MILE = 2.5
_CATEGORICAL_COLUMNS = ("equipment", "pickup_state", "delivery_state", "lane_id")
# Residuals are on a log scale. Clamping them keeps a price that is off by 10x from skewing its lane's effect.
_MAX_RESIDUAL = 0.5
_PRIOR_WEIGHT = 3.0


def _build_features() -> dict[str, Column]:
    log_distance = F.log(clamp(F.col("mileage"), 1, 5000) / 500)
    season_angle = F.dayofyear("pickup_date") * (2 * math.pi / 365.25)
    return {
        "distance": log_distance,
        "distance_squared": log_distance * log_distance,
        "contracted": clamp(F.col("contracted_load"), 0, 1),
        "season_sine": F.sin(season_angle),
        "season_cosine": F.cos(season_angle),
    }


def predict_book_prices(
    enriched_df: DataFrame, holdout_start_date: str, suspect_factor: float = 3
) -> DataFrame:
    """Predict ``expected_price`` for each delivered, priced load and flag prices off by more than ``suspect_factor``.

    Models the log rate per mile from distance, season and pricing terms, then adds equipment, state and lane
    effects. Training uses only loads picked up before ``holdout_start_date``.
    """
    loads_df = derive_load_measures(filter_fact_eligible(enriched_df))
    df = materialize(
        loads_df.where(
            "is_delivered AND pickup_date IS NOT NULL AND book_price > 0 AND mileage > 0"
        )
        .withColumn("equipment", F.upper("equipment_type"))
        .select(
            *("load_id", "book_price", "mileage", *_CATEGORICAL_COLUMNS),
            *alias_columns(
                {
                    "held_out": held_out(holdout_start_date),
                    "label": F.log("book_price_per_mile"),
                    **_build_features(),
                }
            ),
        )
    )
    estimator = LinearRegression(solver="normal", regParam=1e-4)
    df = add_linear_score(
        df,
        list(_build_features()),
        estimator,
        default=math.log(_TYPICAL_DOLLARS_PER_MILE),
    )
    residual = clamp(F.col("label") - F.col("score"), -_MAX_RESIDUAL, _MAX_RESIDUAL)
    for group_key in _CATEGORICAL_COLUMNS:
        df = add_group_effect(df, group_key, residual, F.lit(1.0), _PRIOR_WEIGHT)

    price = F.col("book_price")
    expected = F.col("mileage") * F.exp(clamp(F.col("score"), -50, 50))
    is_suspect = (price > expected * suspect_factor) | (
        price < expected / suspect_factor
    )
    return df.select(
        "load_id",
        "held_out",
        "book_price",
        expected.alias("expected_price"),
        is_suspect.alias("suspect"),
    )
