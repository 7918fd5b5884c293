"""Join a large, possibly skewed table to a lookup table that grows with the data."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from lanewright.functions.logic import sum_columns
from lanewright.functions.text import quoted
from lanewright.schema import get_type_family
from lanewright.tuning import BROADCAST_BYTES, ROWS_PER_TASK

_MAX_HOT_KEYS = 100_000
_BYTES_PER_VALUE = 16


def _variable_bytes(field: StructField) -> Column:
    column = F.col(quoted(field.name))
    return F.coalesce(F.octet_length(column.cast("string")), F.lit(0)).cast("bigint")


def size_in_bytes(df: DataFrame) -> int:
    """Measure the uncompressed size of a DataFrame. File sizes greatly underestimate it for repetitive text."""
    field_sizes = [
        _variable_bytes(field)
        for field in df.schema
        if get_type_family(field.dataType) in ("text", "other")
    ]
    row_bytes = sum_columns([F.lit(_BYTES_PER_VALUE * len(df.columns)), *field_sizes])
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    spread_by: str,
    rows_per_task: int,
) -> DataFrame:
    """Run a shuffle join, salting each hot key of ``df`` into buckets of about ``rows_per_task`` rows.

    ``spread_by`` names a column of ``df`` that varies within a key. Hashing it makes the salt deterministic, so rows
    go to the same partition when a task is retried. Only a key hash and bucket count are broadcast, for at most
    ``_MAX_HOT_KEYS`` keys. Any key beyond that limit holds a negligible share of the rows and is joined unsalted.
    """
    counts = df.groupBy(F.xxhash64(*on).alias("_key_hash")).count()
    hot_keys = (
        counts.where(F.col("count") > rows_per_task)
        .orderBy(F.desc("count"))
        .limit(_MAX_HOT_KEYS)
    )
    arrow_counts = hot_keys.select(
        "_key_hash", F.ceil(F.col("count") / rows_per_task).alias("_shares")
    ).toArrow()
    if not arrow_counts.num_rows:
        return df.join(lookup, list(on), how)
    bucket_counts = F.broadcast(df.sparkSession.createDataFrame(arrow_counts))

    def add_bucket_count(frame: DataFrame) -> DataFrame:
        joined = frame.withColumn("_key_hash", F.xxhash64(*on)).join(
            bucket_counts, "_key_hash", "left"
        )
        return joined.withColumn("_shares", F.coalesce("_shares", F.lit(1))).drop(
            "_key_hash"
        )

    salted = add_bucket_count(df).withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), F.col("_shares"))
    )
    replicated = add_bucket_count(lookup).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_shares") - 1))
    )
    return (
        salted.drop("_shares")
        .join(replicated.drop("_shares"), [*on, "_salt"], how)
        .drop("_salt")
    )


class Lookup:
    """The smaller side of a join, whose size is measured once to choose the join strategy.

    Uses a broadcast join up to ``BROADCAST_BYTES`` and a shuffle join above that. The table is scanned more than
    once, so it should be cheap to read.
    """

    def __init__(self, table: DataFrame, on: str | Sequence[str]):
        self.table = table
        self.on = [on] if isinstance(on, str) else list(on)

    @cached_property
    def fits_broadcast(self) -> bool:
        """Whether the table's measured size is within the broadcast threshold."""
        return size_in_bytes(self.table) <= BROADCAST_BYTES.of(self.table)

    def join(
        self, df: DataFrame, how: str = "left", spread_by: str = "load_id"
    ) -> DataFrame:
        """Join ``df`` to the lookup table with an ``inner``, ``left``, ``left_semi`` or ``left_anti`` join.

        ``spread_by`` names the column that identifies rows of ``df``, and is used to salt hot keys in a shuffle join.
        If it is part of the join key there are no hot keys, so skew detection is skipped.
        """
        if self.fits_broadcast:
            return df.join(F.broadcast(self.table), self.on, how)
        if spread_by in self.on:
            return df.join(self.table, self.on, how)
        return salted_join(
            df, self.table, self.on, how, spread_by, ROWS_PER_TASK.of(df)
        )
