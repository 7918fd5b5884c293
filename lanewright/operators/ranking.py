"""Assign ordered row numbers without a global window."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewright.operators.joins import Lookup
from lanewright.sources.filesystem import materialize


def top_rows(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """Return the top ``k`` rows with a 1-based ``position``. Each task emits at most ``k`` rows."""
    position = (F.monotonically_increasing_id() + 1).cast("int")
    # A sort followed by a limit yields a single partition, so the generated IDs are consecutive from 0.
    return df.orderBy(*order_by).limit(k).select(position.alias("position"), "*")


def assign_global_positions(
    df: DataFrame, by: Sequence[str], weight_column: str | None = None
) -> DataFrame:
    """Convert per-partition counters into a 1-based ``position`` within each group.

    ``_slice`` orders a group's partitions, and ``_counter`` is consecutive within each. The input must be
    materialized so that both columns are stable across reads. The window processes only one row per group and slice.
    A pre-aggregated row must hold the minimum counter of the rows it represents, and their count in ``weight_column``.
    """
    row_count = F.sum(weight_column) if weight_column else F.count("*")
    slices = df.groupBy(*by, "_slice").agg(
        row_count.alias("_rows"), F.min("_counter").alias("_first")
    )
    preceding_count = F.sum("_rows").over(
        Window.partitionBy(*by).orderBy("_slice")
    ) - F.col("_rows")
    offsets = slices.select(
        *by, "_slice", (preceding_count - F.col("_first") + 1).alias("_offset")
    )
    joined = Lookup(offsets, [*by, "_slice"]).join(df, "inner", spread_by="_counter")
    return joined.withColumn("position", F.col("_counter") + F.col("_offset")).drop(
        "_slice", "_counter", "_offset"
    )


def rank_rows(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Assign each row a 1-based ``position`` within its group, for groups of any size.

    A distributed sort range-partitions the rows, and each partition's numbering is offset by the preceding row counts.
    """
    helpers = {
        "_all": F.lit(0),
        "_slice": F.spark_partition_id(),
        "_counter": F.monotonically_increasing_id(),
    }
    indexed = materialize(df.orderBy(*by, *order_by).withColumns(helpers))
    return assign_global_positions(indexed, by or ["_all"]).drop("_all")
