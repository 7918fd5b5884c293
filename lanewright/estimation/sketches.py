"""Single-pass approximate quantiles using mergeable sketches with bounded rank error."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewright.operators.reshape import aggregate_rows
from lanewright.schema import LANE_PARTS, PRICE_METRICS
from lanewright.settings import DEFAULTS, Settings
from lanewright.warehouse.enrichment import filter_fact_eligible
from lanewright.warehouse.outliers import select_trusted_prices


def _approx_quantiles(
    value: Column, probabilities: float | list[float], rank_error: float
) -> Column:
    # Double the required accuracy to allow for rank rounding.
    return F.percentile_approx(
        value.cast("double"), probabilities, math.ceil(2 / rank_error)
    )


def approx_price_outlier_bounds(
    staged_df: DataFrame, settings: Settings = DEFAULTS, rank_error: float = 0.001
) -> DataFrame:
    """Return the trusted value count and approximate lower and upper outlier bounds for each price metric."""

    def build_bounds_row(metric: str) -> dict:
        bounds = _approx_quantiles(
            F.col(metric),
            [settings.outlier_lower_quantile, settings.outlier_upper_quantile],
            rank_error,
        )
        return {
            "metric": metric,
            "n": F.count(metric),
            "lower_bound": bounds[0],
            "upper_bound": bounds[1],
        }

    return aggregate_rows(
        select_trusted_prices(staged_df), map(build_bounds_row, PRICE_METRICS)
    )


def approx_lane_medians(staged_df: DataFrame, rank_error: float = 0.01) -> DataFrame:
    """Estimate each lane's median exported mileage and book price from delivered loads where both are positive."""
    is_priced = F.expr("is_delivered AND mileage > 0 AND book_price > 0")
    median_cols = (
        _approx_quantiles(F.when(is_priced, F.col(name)), 0.5, rank_error).alias(
            f"median_{name}"
        )
        for name in ("mileage", "book_price")
    )
    loads_by_lane = filter_fact_eligible(staged_df).groupBy(*LANE_PARTS)
    estimates_df = loads_by_lane.agg(
        F.min("lane").alias("lane"), F.count_if(is_priced).alias("n"), *median_cols
    )
    return estimates_df.where("n > 0").drop(*LANE_PARTS)
