"""Deterministic sampling based on row content, independent of row order and file layout."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewright.functions.text import quoted

_MANTISSA_BITS = 52


def seeded_sample(df: DataFrame, n: int = 5000, seed: int = 42) -> DataFrame:
    """Sample ``n`` rows (or all, if fewer) uniformly without replacement. Duplicates count as separate rows.

    Each row gets an exponentially distributed arrival time, and the earliest ``n`` are selected. Identical rows are
    indistinguishable, so they are grouped and counted: with ``c`` copies remaining, the time to the next arrival is
    ``Exp(1) / c`` (Renyi, 1953). Only the ``n`` earliest distinct rows can contribute, each at most ``n`` times, so a
    heavily duplicated row is never fully expanded.
    """
    columns = [F.col(quoted(name)) for name in df.columns]
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(
        F.lit(seed), *columns, *(column.isNull() for column in columns)
    )

    def draw_interval(copy_index: Column) -> Column:
        bits = F.shiftrightunsigned(
            F.xxhash64(row_hash, copy_index), 64 - _MANTISSA_BITS
        )
        return -F.log((bits + 0.5) / 2**_MANTISSA_BITS) / (
            F.col("_copies") - copy_index
        )

    row_counts = df.groupBy(*columns).agg(F.count("*").alias("_copies"))
    candidates = row_counts.orderBy(
        draw_interval(F.lit(0).cast("bigint")), *columns
    ).limit(n)
    copies = candidates.withColumn(
        "_rung", F.explode(F.sequence(F.lit(0), F.least("_copies", F.lit(n)) - 1))
    )
    arrivals = copies.withColumn(
        "_time",
        F.sum(draw_interval(F.col("_rung"))).over(
            Window.partitionBy(*columns).orderBy("_rung")
        ),
    )
    return arrivals.orderBy("_time", *columns).limit(n).select(*columns)
