"""Exact quantiles without collecting a large group in a single task.

Spark's ``percentile`` holds every distinct value of a group in one task's memory. This module first counts values in
narrow log-scale buckets. Cumulative counts identify the buckets that contain the target ranks, and only those are
examined further. For any monetary amounts, a group has fewer than 100,000 buckets regardless of its row count.

Quantile ``q`` is at zero-based position ``q * (n - 1)`` of the sorted values, with linear interpolation.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from lanewright.functions.logic import all_of
from lanewright.operators.joins import Lookup
from lanewright.operators.reshape import alias_columns, stack
from lanewright.sources.filesystem import materialize
from lanewright.tuning import SMALL_GROUP_ROWS

# Values are bucketed by the signed logarithm of their cents, in steps of 2^-26. Dropping 16 bits gives buckets about
# 0.1% wide, which hold few distinct monetary amounts. Other numbers get a second pass at single-step resolution.
_STEPS_PER_LOG_UNIT = 2**26
_DROPPED_BITS_FOR_MONEY = (16,)
_DROPPED_BITS_OTHERWISE = (16, 0)
_MAX_BUCKETED_VALUE = 1e300


def _log_bucket(dropped_bits: int) -> Column:
    value = F.col("value").cast("double")
    signed_log = F.signum(value) * F.log1p(
        F.least(F.abs(value), F.lit(_MAX_BUCKETED_VALUE)) * 100
    )
    # A nullable join key would add a null filter to only one pass, preventing shuffle reuse between passes.
    return F.coalesce(
        F.shiftright(F.floor(signed_log * _STEPS_PER_LOG_UNIT), dropped_bits), F.lit(0)
    )


def _is_near_quantile(probability: Column, slack: int = 0) -> Column:
    """Check whether a cell of ``weight`` values starting at rank ``below`` holds a rank adjacent to the quantile."""
    offset = probability * (F.col("n") - 1) - F.col("below")
    return (offset > -1 - slack) & (offset < F.col("weight") + slack)


def _aggregate_cells(values: DataFrame, cell: Column) -> DataFrame:
    """Sum weights per histogram cell within each group and bucket."""
    group_columns = [name for name in values.columns if name not in ("value", "weight")]
    return values.groupBy(*group_columns, cell.alias("cell")).agg(
        F.sum("weight").alias("weight")
    )


def _add_cumulative_counts(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the group size ``n`` and the count of the group's values ``below`` each cell."""
    is_bucketed = "band" in cells.columns
    window = Window.partitionBy(*by, "band") if is_bucketed else Window.partitionBy(*by)
    preceding_count = F.sum("weight").over(window.orderBy("cell")) - F.col("weight")
    if is_bucketed:
        return cells.withColumn("below", F.col("below") + preceding_count)
    return cells.withColumns(
        {"below": preceding_count, "n": F.sum("weight").over(window)}
    )


def exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    probabilities: Sequence[float],
    fixed_groups: bool = False,
) -> DataFrame:
    """Return one row per group and probability, with the probability's ``index``, group size ``n`` and ``quantile``.

    Null values and null group keys are skipped. Decimals are interpolated exactly.
    Set ``fixed_groups`` only if the number of groups does not grow with the data. It broadcasts the two buckets
    selected per group and probability.
    """
    levels = F.expr(
        f"CAST(array({', '.join(f'{level:.9f}' for level in probabilities)}) AS ARRAY<DECIMAL(12,9)>)"
    )
    values = df.select(*by, F.col(column).alias("value"), F.lit(1).alias("weight"))
    values = values.where(all_of(map(F.isnotnull, [*by, "value"])))
    data_type = df.schema[column].dataType
    is_money = isinstance(data_type, DecimalType) and data_type.scale <= 2
    if is_money:
        # Amounts repeat heavily, so pre-aggregate. Both passes reuse this small shuffle instead of rescanning.
        values = values.groupBy(*by, "value").agg(F.count("*").alias("weight"))

    # Check buckets in floating point for speed, with a tolerance of one rank for rounding error.
    is_target = F.exists(
        levels.cast("array<double>"),
        lambda probability: _is_near_quantile(probability, slack=1),
    )
    candidates = values
    for dropped_bits in (
        _DROPPED_BITS_FOR_MONEY if is_money else _DROPPED_BITS_OTHERWISE
    ):
        bucket = _log_bucket(dropped_bits)
        target_buckets = _add_cumulative_counts(
            _aggregate_cells(candidates, bucket), by
        ).where(is_target)
        target_buckets = target_buckets.select(
            *by, F.col("cell").alias("band"), "n", "below"
        )
        target_buckets = F.broadcast(target_buckets) if fixed_groups else target_buckets
        candidates = values.withColumn("band", bucket).join(
            target_buckets, [*by, "band"]
        )

    value_counts = (
        candidates.withColumnRenamed("value", "cell")
        if is_money
        else _aggregate_cells(candidates, F.col("value"))
    )
    neighbours = (
        _add_cumulative_counts(value_counts, by)
        .select("*", F.posexplode(levels).alias("index", "probability"))
        .where(_is_near_quantile(F.col("probability")))
    )
    fraction = (F.col("probability") * (F.col("n") - 1) % 1).cast("decimal(10,9)")
    quantile = F.min("cell") + (F.max("cell") - F.min("cell")) * fraction
    return (
        neighbours.groupBy(*by, "index", "probability", "n")
        .agg(quantile.alias("quantile"))
        .drop("probability")
    )


def column_quantiles(
    df: DataFrame, columns: Mapping[str, Column], probabilities: Sequence[float]
) -> DataFrame:
    """Return table-wide quantiles of several expressions as ``variable``, ``index``, ``n`` and ``quantile``."""
    values = stack(
        df, ({"variable": name, "value": column} for name, column in columns.items())
    )
    return exact_quantiles(
        values, ["variable"], "value", probabilities, fixed_groups=True
    )


def quantile_row(
    df: DataFrame, columns: Mapping[str, Column], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return table-wide quantiles as exactly one row, with ``<column>_n`` and ``<column>_<label>`` per probability."""
    aggregates = {}
    for name in columns:
        is_column = F.col("variable") == name
        aggregates[f"{name}_n"] = F.coalesce(
            F.max(F.when(is_column, F.col("n"))), F.lit(0)
        )
        for index, label in enumerate(probabilities):
            aggregates[f"{name}_{label}"] = F.max(
                F.when(is_column & (F.col("index") == index), F.col("quantile"))
            )
    return column_quantiles(df, columns, list(probabilities.values())).agg(
        *alias_columns(aggregates)
    )


def group_medians(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    spread_by: str = "load_id",
    aggregates: Mapping[str, Column] | None = None,
    busiest: DataFrame | None = None,
) -> DataFrame:
    """Return one row per non-null key with each column's exact ``<column>_median``, or null if it has no values.

    Group sizes are counted first. Small groups, usually the vast majority, are sorted in memory after a single
    shuffle that also computes any extra ``aggregates``. Only large groups use the bucketed algorithm. The input is
    scanned more than once, so it should be cheap to read.

    ``busiest`` lists the most frequent keys with their ``count``, in ``df`` or a superset of it. If it includes a
    small group, it must cover all the large ones, so the counting pass is skipped.
    """
    aggregates = aggregates or {}
    is_large = F.col("count") > SMALL_GROUP_ROWS.of(df)
    group_sizes = (
        df.groupBy(key).count()
        if busiest is None or busiest.where(~is_large).isEmpty()
        else busiest
    )
    large_keys = materialize(group_sizes.where(is_large).select(key))
    if large_keys.isEmpty():
        return _small_group_medians(df, key, columns, aggregates)
    large_groups = Lookup(large_keys, key)
    small_rows = large_groups.join(df, "left_anti", spread_by)
    large_rows = materialize(
        large_groups.join(df, "left_semi", spread_by).select(key, *columns)
    )

    medians = (
        large_rows.groupBy(key).agg(*alias_columns(aggregates))
        if aggregates
        else large_rows.select(key).distinct()
    )
    for data_type in dict.fromkeys(df.schema[name].dataType for name in columns):
        same_type_columns = [
            name for name in columns if df.schema[name].dataType == data_type
        ]
        medians = medians.join(
            _large_group_medians(large_rows, key, same_type_columns), key, "left"
        )
    return _small_group_medians(small_rows, key, columns, aggregates).unionByName(
        medians
    )


def _small_group_medians(
    df: DataFrame, key: str, columns: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    def array_median(name: str) -> Column:
        size = F.size(name)
        return (
            F.get(name, F.shiftright(size - 1, 1)) + F.get(name, F.shiftright(size, 1))
        ) / 2

    sorted_arrays = (F.sort_array(F.collect_list(name)).alias(name) for name in columns)
    grouped = df.groupBy(key).agg(*alias_columns(aggregates), *sorted_arrays)
    return grouped.select(
        key,
        *aggregates,
        *(array_median(name).alias(f"{name}_median") for name in columns),
    )


def _large_group_medians(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    values = stack(
        df,
        ({"variable": f"{name}_median", "value": F.col(name)} for name in columns),
        keep=[key],
    )
    medians = exact_quantiles(values, [key, "variable"], "value", [0.5])
    return (
        medians.groupBy(key)
        .pivot("variable", [f"{name}_median" for name in columns])
        .max("quantile")
    )
