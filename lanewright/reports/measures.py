"""Definitions of the report's six measures.

Measures are computed in two steps: additive sums that can be rolled up to any coarser grain, then the final measures
derived from those sums. This keeps totals exact and avoids averaging averages.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewright.functions.loads import is_active, is_cancelled
from lanewright.functions.numbers import ratio
from lanewright.schema import TOTAL

_COUNT_MEASURES = ("delivered_loads", "cancelled_loads")
# Maps each monetary measure to its source column. P&L uses the recalculated value, not the reported one.
MONETARY_MEASURES = {
    "total_book_price": "book_price",
    "total_source_price": "source_price",
    "total_pnl": "pnl_calculated",
}

ADDITIVE_MEASURES = (*_COUNT_MEASURES, *MONETARY_MEASURES, "priced_loads")
MEASURES = (*_COUNT_MEASURES, *MONETARY_MEASURES, "avg_book_price")


def per_load_measures() -> dict[str, Column]:
    """Return the row-level expression for each additive measure. Amounts are included regardless of load status."""
    return {
        "delivered_loads": is_active().cast("int"),
        "cancelled_loads": is_cancelled().cast("int"),
        **{measure: F.col(column) for measure, column in MONETARY_MEASURES.items()},
        "priced_loads": F.isnotnull("book_price").cast("int"),
    }


def sums(condition: Column | None = None) -> dict[str, Column]:
    """Return sum expressions for the additive measures, optionally limited to loads that match ``condition``."""
    return {
        name: F.sum(expr if condition is None else F.when(condition, expr))
        for name, expr in per_load_measures().items()
    }


def rollup_sums(names: Sequence[str] = ADDITIVE_MEASURES) -> list[Column]:
    """Return expressions that roll up pre-aggregated sums to a coarser grain."""
    return [F.sum(name).alias(name) for name in names]


def finalize_measures(
    sums_df: DataFrame, keys: Sequence[Column | str], extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Select ``keys``, the six measures derived from the additive sums, and ``extra_cols``, in that order."""
    return sums_df.select(
        *keys,
        *(F.coalesce(name, F.lit(0)).alias(name) for name in _COUNT_MEASURES),
        *(F.col(name).cast(TOTAL).alias(name) for name in MONETARY_MEASURES),
        ratio(F.col("total_book_price"), F.col("priced_loads")).alias("avg_book_price"),
        *extra_cols,
    )
