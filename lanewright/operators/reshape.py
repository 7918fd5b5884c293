"""Reshape between wide and long formats and attach aggregates to rows, without extra scans or cross joins."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def alias_columns(columns: Mapping[str, Any]) -> list[Column]:
    """Alias each column or literal with its key in the mapping."""
    return [F.lit(column).alias(name) for name, column in columns.items()]


def stack(
    df: DataFrame, row_specs: Iterable[Mapping[str, Any]], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot each row into one row per mapping, retaining the columns in ``keep``.

    Applied to a wide aggregate, this yields a long-format report in one scan, with all its rows even for empty input.
    """
    return df.select(
        *keep,
        F.inline(F.array(*(F.struct(*alias_columns(spec)) for spec in row_specs)))
    )


def aggregate_rows(
    df: DataFrame, row_specs: Iterable[Mapping[str, Any]], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group and mapping of aggregates, all computed in a single pass."""
    structs = F.array(*(F.struct(*alias_columns(spec)) for spec in row_specs))
    return df.groupBy(*by).agg(structs.alias("_rows")).select(*by, F.inline("_rows"))


def with_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Block predicate pushdown so that filters do not re-evaluate expensive columns. Rows are unchanged."""
    return df.select(F.inline(F.array(F.struct("*"))))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame of strings and numbers as a plan literal, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(struct_type)))
    )


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), frames)


def with_summary_columns(df: DataFrame, summary: DataFrame) -> DataFrame:
    """Add the columns of a single-row DataFrame to every row, using a scalar subquery that runs once."""
    subquery = summary.select(F.struct("*")).scalar()
    return (
        df.withColumn("_summary", subquery).select("*", "_summary.*").drop("_summary")
    )


def with_global_aggregates(
    df: DataFrame, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add global aggregates to each row, scanning the input once.

    All rows are collected in a single task, so use this only for DataFrames of bounded size, such as one row per month.
    """
    collected = df.agg(
        F.collect_list(F.struct("*")).alias("_rows"), *alias_columns(aggregates)
    )
    return collected.select(F.inline("_rows"), *aggregates)
