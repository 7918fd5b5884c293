"""Per-lane price statistics and price outlier reporting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewright.functions.logic import any_of
from lanewright.functions.numbers import non_zero, round_to_cents
from lanewright.operators.quantiles import group_medians
from lanewright.operators.reshape import stack
from lanewright.schema import PRICE_METRICS
from lanewright.warehouse.outliers import OUTLIER_FLAGS, flag_price_outliers
from lanewright.warehouse.star import Star

OUTLIER_MODES = ("include", "exclude")
_STATISTICS = ("n", "min", "max", "avg", "median")

# Maps each reported metric to its fact column and outlier flag.
_METRIC_COLUMNS = {
    **{metric: (metric, f"{metric}_outlier_flag") for metric in PRICE_METRICS},
    "book_per_mile": ("book_price_per_mile", "book_price_outlier_flag"),
}


def _masked_metric_columns(outliers_mode: str) -> dict[str, Column]:
    if outliers_mode not in OUTLIER_MODES:
        raise ValueError(
            f"outliers_mode must be one of {OUTLIER_MODES}, not {outliers_mode!r}."
        )
    is_eligible = ~F.col("price_analysis_exclude_flag")
    return {
        metric: F.when(
            is_eligible if outliers_mode == "include" else is_eligible & ~F.col(flag),
            F.col(column),
        )
        for metric, (column, flag) in _METRIC_COLUMNS.items()
    }


def mask_price_metrics(fact_df: DataFrame, outliers_mode: str = "include") -> DataFrame:
    """Null out prices inconsistent with the load status, and optionally outliers, so statistics ignore them."""
    masked_columns = _masked_metric_columns(outliers_mode)
    return fact_df.withColumns(
        {
            column: masked_columns[metric]
            for metric, (column, _) in _METRIC_COLUMNS.items()
        }
    )


def compute_nonzero_stats(
    df: DataFrame,
    key: str,
    metrics: Sequence[str],
    hot_keys_df: DataFrame | None = None,
) -> DataFrame:
    """Compute ``row_count`` and the count, min, max, mean and exact median of each metric's non-zero values per key.

    Providing ``hot_keys_df`` (the most frequent keys) saves a pass over the data; see :func:`group_medians`.
    """
    nonzero_df = df.withColumns({metric: non_zero(F.col(metric)) for metric in metrics})
    aggregates = {"row_count": F.count("*")}
    for metric in metrics:
        aggregates |= {
            f"{metric}_n": F.count(metric),
            f"{metric}_min": F.min(metric),
            f"{metric}_max": F.max(metric),
            f"{metric}_avg": round_to_cents(
                F.try_divide(F.sum(metric), F.count(metric))
            ),
        }
    stats_df = group_medians(
        nonzero_df, key, metrics, aggregates=aggregates, busiest=hot_keys_df
    )
    return stats_df.withColumns(
        {
            f"{metric}_median": round_to_cents(F.col(f"{metric}_median"))
            for metric in metrics
        }
    )


def lane_price_stats(
    star: Star, outliers_modes: Sequence[str] = OUTLIER_MODES
) -> DataFrame:
    """Compute price, cost, margin and per-mile statistics per lane and outlier mode. All modes share the same scans."""
    masked_columns = {
        f"{mode}_{metric}": value
        for mode in outliers_modes
        for metric, value in _masked_metric_columns(mode).items()
    }
    input_columns = dict.fromkeys(
        name for column_and_flag in _METRIC_COLUMNS.values() for name in column_and_flag
    )
    fact_df = star.for_many_passes(
        star.fact_load.select(
            "load_id", "lane_id", "price_analysis_exclude_flag", *input_columns
        )
    )
    stats_df = compute_nonzero_stats(
        fact_df.withColumns(masked_columns),
        "lane_id",
        list(masked_columns),
        star.busiest_lanes(),
    )
    stat_columns = [
        f"{metric}_{statistic}"
        for metric in _METRIC_COLUMNS
        for statistic in _STATISTICS
    ]
    return stack(
        star.label(stats_df, ["lane"]),
        (
            {
                "outliers_mode": mode,
                "lane": F.col("lane"),
                "loads_total": F.col("row_count"),
                **{column: F.col(f"{mode}_{column}") for column in stat_columns},
            }
            for mode in outliers_modes
        ),
    )


def price_outlier_report(star: Star) -> DataFrame:
    """Return one row per outlier price with its bounds, for review before excluding outliers."""
    outliers_df = flag_price_outliers(star.loads, star.int_price_outlier_bounds).where(
        any_of(map(F.col, OUTLIER_FLAGS))
    )
    unpivoted_df = stack(
        star.attach(outliers_df, ["lane"]),
        (
            {
                "metric": metric,
                "value": F.col(metric),
                "lower_bound": F.col(f"{metric}_lower").cast("double"),
                "upper_bound": F.col(f"{metric}_upper").cast("double"),
                "side": F.when(
                    F.col(metric) < F.col(f"{metric}_lower"), "below"
                ).otherwise("above"),
                "n_non_zero_used_for_bounds": F.col(f"{metric}_n"),
                "lane": F.col("lane"),
                "load_was_cancelled": F.col("load_was_cancelled"),
                "is_outlier": F.col(f"{metric}_outlier_flag"),
            }
            for metric in PRICE_METRICS
        ),
        keep=["load_id"],
    )
    return unpivoted_df.where("is_outlier").drop("is_outlier")
