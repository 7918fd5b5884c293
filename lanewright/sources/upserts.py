"""Merge-on-read upserts on plain Parquet."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewright.functions.logic import any_of
from lanewright.operators.dedup import dedupe_by_id
from lanewright.operators.joins import Lookup
from lanewright.sources.tables import VersionedOutput

_KEY_RANGES = 64


class UpsertTable:
    """A merge-on-read table with one row per key, for workloads where each batch updates few keys.

    Upserts are append-only, so their cost scales with the batch size rather than the table size. Reads deduplicate by
    taking each key's first row in ``newest_first`` order, and periodic calls to :meth:`compact` persist that result.
    The ``sticky`` flag columns stay true once set on any row for the key. A key is deleted when its latest row matches
    the SQL predicate ``removed_when``. A ``clustered`` table is sorted by key, so that :meth:`rows_for` can skip files
    and row groups outside the requested key ranges.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        key: str,
        newest_first: Sequence[str],
        sticky: Sequence[str] = (),
        removed_when: str = "false",
        clustered: bool = False,
    ):
        self._output = VersionedOutput(spark, location)
        self._key = key
        self._newest_first = newest_first
        self._sticky = sticky
        self._removed_when = removed_when
        self._clustered = clustered

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self._output.live_folders())

    def start_from(self, df: DataFrame, number: int | None = None) -> DataFrame:
        """Overwrite the table with ``df`` and read it back. Keys must be unique and non-null."""
        return self._output.replace(
            self._arranged(df).withColumn("_pending", F.lit(False)), number
        ).drop("_pending")

    def upsert(self, df: DataFrame, number: int | None = None) -> DataFrame:
        """Upsert a batch with one row per key and read the batch back."""
        return self._output.append(df.withColumn("_pending", F.lit(True)), number).drop(
            "_pending"
        )

    def rows_for(self, keys_df: DataFrame, before: int) -> DataFrame:
        """Return the latest row for each given key, considering only commits numbered below ``before``."""
        stored_df = self._output.read(before=before).drop("_pending")
        if self._clustered:
            stored_df = stored_df.where(self._within_ranges_of(keys_df))
        return self._newest(
            Lookup(keys_df.select(self._key), self._key).join(
                stored_df, "left_semi", self._key
            )
        )

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._resolve(self._output.read()).drop("_pending")

    def compact(self) -> DataFrame:
        """Merge pending batches into a new table version and read it back."""
        return self._output.compact(
            lambda stored_df: self._arranged(self._resolve(stored_df))
        ).drop("_pending")

    def _arranged(self, df: DataFrame) -> DataFrame:
        return df.orderBy(self._key) if self._clustered else df

    def _within_ranges_of(self, keys_df: DataFrame) -> Column:
        """Build a filter that covers the keys with a bounded number of ranges, for Parquet predicate pushdown."""
        partitions = (
            keys_df.select(self._key)
            .repartitionByRange(_KEY_RANGES, self._key)
            .groupBy(F.spark_partition_id())
        )
        key_ranges = partitions.agg(F.min(self._key), F.max(self._key)).collect()
        return any_of(
            [
                F.lit(False),
                *(
                    F.col(self._key).between(min_key, max_key)
                    for _, min_key, max_key in key_ranges
                ),
            ]
        )

    def _resolve(self, stored_df: DataFrame) -> DataFrame:
        """Merge pending upserts into the base rows, deduplicating only the updated keys."""
        base_df = stored_df.where("NOT _pending")
        pending_df = stored_df.where("_pending")
        updated_keys = Lookup(pending_df.select(self._key), self._key)
        merged_df = self._newest(
            updated_keys.join(base_df, "left_semi", self._key).unionByName(pending_df)
        )
        return updated_keys.join(base_df, "left_anti", self._key).unionByName(
            merged_df.withColumn("_pending", F.lit(False))
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        for flag in self._sticky:
            df = df.withColumn(flag, F.max(flag).over(Window.partitionBy(self._key)))
        return dedupe_by_id(df, self._key, self._newest_first).where(
            ~F.expr(self._removed_when)
        )
