"""Shared utilities for streaming jobs: update sources, query startup and cross-batch deduplication."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from lanewright.schema import UPDATE_SCHEMA
from lanewright.sources.filesystem import ScratchDir
from lanewright.sources.tables import VersionedOutput

FILES_PER_BATCH = 1000
BATCHES_PER_COMPACTION = 100


def file_stream(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Return a stream reader that discovers files recursively, regardless of their modification time."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch,
        recursiveFileLookup=True,
        maxFileAge="36500d",
    )


def read_updates(
    spark: SparkSession, input_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream load updates from the Parquet files under ``input_dir``."""
    return file_stream(spark, files_per_batch).schema(UPDATE_SCHEMA).parquet(input_dir)


def start(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    location: str,
    every: str | None,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its number, resuming from the checkpoint under ``location``.

    Batch numbers start at 1; 0 is reserved for a table's initial data. ``every`` is the trigger interval, such as
    ``"5 minutes"``. If set, the query keeps running; otherwise it processes the available data and stops.
    """
    writer = stream.writeStream.foreachBatch(
        lambda batch_df, batch_id: process_batch(batch_df, batch_id + 1)
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", f"{location}/progress").start()


def is_compaction_due(number: int) -> bool:
    """Return whether tables that are read by every batch should be compacted at this batch number."""
    return number % BATCHES_PER_COMPACTION == 0


def append_new_updates(
    rows: DataFrame, table: VersionedOutput, number: int
) -> DataFrame:
    """Deduplicate ``rows``, then append and return those whose ``update_id`` is not in an earlier batch.

    Update ids increase over time, so filtering the table to the batch's id range skips most of its row groups.
    """
    with ScratchDir(rows.sparkSession) as scratch:
        deduped = scratch.keep(rows.distinct())
        min_id, max_id = deduped.agg(F.min("update_id"), F.max("update_id")).first()
        existing = table.read(rows.schema, before=number).where(
            F.col("update_id").between(min_id, max_id)
        )
        new_rows = table.append(
            deduped.join(existing.select("update_id"), "update_id", "left_anti"), number
        )
    if is_compaction_due(number):
        table.compact()
    return new_rows
