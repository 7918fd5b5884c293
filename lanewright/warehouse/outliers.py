"""Price outlier detection based on global quantiles of trusted prices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from lanewright.functions.numbers import non_zero
from lanewright.operators.quantiles import quantile_row
from lanewright.operators.reshape import alias_columns, with_summary_columns
from lanewright.schema import NUMBER, PRICE_METRICS
from lanewright.settings import DEFAULTS, Settings

OUTLIER_FLAGS = tuple(f"{metric}_outlier_flag" for metric in PRICE_METRICS)
BOUND_COLUMNS = tuple(
    f"{metric}_{side}" for metric in PRICE_METRICS for side in ("lower", "upper")
)


def select_trusted_prices(staged: DataFrame) -> DataFrame:
    """Select the price metrics of fact-eligible loads whose prices match their status, replacing zeros with null."""
    trusted = staged.where(
        "NOT exclude_from_fact_flag AND NOT price_analysis_exclude_flag"
    )
    return trusted.select(
        *alias_columns({metric: non_zero(F.col(metric)) for metric in PRICE_METRICS})
    )


def price_outlier_bounds(staged: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return exactly one row with both quantile levels and each metric's ``_n``, ``_lower`` and ``_upper``.

    The bounds are decimals, so floating-point error cannot turn a price exactly on a bound into an outlier.
    """
    levels = {
        "lower": settings.outlier_lower_quantile,
        "upper": settings.outlier_upper_quantile,
    }
    bounds = quantile_row(
        select_trusted_prices(staged),
        {metric: F.col(metric) for metric in PRICE_METRICS},
        levels,
    )
    return bounds.select(
        *alias_columns(
            {f"{side}_quantile": float(level) for side, level in levels.items()}
        ),
        "*",
    )


def violated_bound(metric: str) -> Column:
    """Return the bound that a non-zero value falls strictly outside, or null. Requires the bound columns on the row."""
    return _check_bounds(metric, F.col(f"{metric}_lower"), F.col(f"{metric}_upper"))


def _check_bounds(metric: str, lower: Column, upper: Column) -> Column:
    value = non_zero(F.col(metric))
    return F.when(value < lower, lower).when(value > upper, upper)


def flag_price_outliers(df: DataFrame, bounds: DataFrame) -> DataFrame:
    """Add the bounds and one outlier flag per metric to every row, including rows not used to compute the bounds.

    For amounts in whole cents, rounding each bound inward to the nearest cent gives the same result and avoids slow
    per-row arithmetic on decimals with more than 18 digits.
    """
    thresholds, flags = {}, {}
    for metric, flag in zip(PRICE_METRICS, OUTLIER_FLAGS):
        for name, round_inward in (
            (f"{metric}_lower", F.ceil),
            (f"{metric}_upper", F.floor),
        ):
            can_round = df.schema[metric].dataType == NUMBER and isinstance(
                bounds.schema[name].dataType, DecimalType
            )
            thresholds[f"_{name}"] = (
                round_inward(name, NUMBER.scale).try_cast(NUMBER)
                if can_round
                else F.col(name)
            )
        flags[flag] = _check_bounds(
            metric, F.col(f"_{metric}_lower"), F.col(f"_{metric}_upper")
        ).isNotNull()
    return (
        with_summary_columns(df, bounds.withColumns(thresholds))
        .withColumns(flags)
        .drop(*thresholds)
    )
