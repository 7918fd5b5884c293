"""Profiling of duplicate rows and ids. Comparisons are exact and null-safe."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewright.operators.dedup import (
    count_identical_rows,
    find_duplicate_keys,
    row_locator,
)
from lanewright.operators.joins import Lookup
from lanewright.sources.filesystem import materialize


def duplicate_summary(df: DataFrame, key: str = "load_id") -> DataFrame:
    """Return one row with duplicate row and id counts, and whether every row sharing an id has an exact duplicate."""
    counts_by_key = (
        count_identical_rows(df, [key])
        .groupBy(key)
        .agg(
            F.sum("twins").alias("copies"),
            F.count("*").alias("versions"),
            F.min("twins").alias("rarest"),
        )
    )
    return counts_by_key.selectExpr(
        "coalesce(sum(copies), 0) AS total_rows",
        "coalesce(sum(copies - versions), 0) AS surplus_rows",
        "coalesce(sum(copies - 1), 0) AS surplus_ids",
        "coalesce(sum(copies) FILTER (WHERE copies > 1), 0) AS rows_with_repeated_id",
        "count_if(copies > 1 AND rarest = 1) = 0 AS all_copies_have_twin",
    )


def duplicate_id_rows(df: DataFrame, key: str = "load_id") -> DataFrame:
    """Return all rows with a duplicate id, including the first occurrence."""
    null_safe_key = F.coalesce(
        F.concat(F.lit("="), F.col(key).cast("string")), F.lit("")
    )
    duplicate_keys = materialize(
        find_duplicate_keys(df, key).select(null_safe_key.alias("_key"))
    )
    keyed_rows = df.select(
        "*", null_safe_key.alias("_key"), row_locator(df).alias("_row")
    )
    return (
        Lookup(duplicate_keys, "_key")
        .join(keyed_rows, "left_semi", spread_by="_row")
        .drop("_key", "_row")
    )
