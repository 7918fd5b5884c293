"""Streaming ingestion of export files into the raw table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from lanewright.plans.ingest import RawZone
from lanewright.schema import RAW_SCHEMA, TOTAL
from lanewright.sources import exports
from lanewright.sources.filesystem import ScratchDir
from lanewright.streaming import runner

_FILE_ID = StructField("file_id", LongType())


def start_export_ingest(
    folder: str,
    zone: RawZone,
    trigger_interval: str | None = None,
    files_per_batch: int = runner.FILES_PER_BATCH,
) -> StreamingQuery:
    """Start a query that appends each new file's valid records to the raw table and quarantines the rest.

    This job must be the zone's only writer, since its batch IDs are the commit numbers of both tables.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchDir(batch_df.sparkSession) as scratch:
            valid_df, rejected_df = exports.split_records(batch_df, scratch)
            zone.rejects.append(rejected_df, batch_id)
            zone.loads.append(valid_df, batch_id)

    stream_df = exports.scan_files(
        runner.file_stream(zone.spark, files_per_batch), folder
    )
    return runner.start(stream_df, process_batch, zone.location, trigger_interval)


def summarize_ingest(zone: RawZone) -> DataFrame:
    """Return loaded and rejected counts, total book price and last delivery for each file with ingested records."""
    loaded_df = zone.loads.read(
        StructType([_FILE_ID, RAW_SCHEMA["book_price"], RAW_SCHEMA["delivery_date"]])
    )
    rejected_df = zone.rejects.read(StructType([_FILE_ID])).withColumn(
        "rejected", F.lit(True)
    )
    return (
        loaded_df.unionByName(rejected_df, allowMissingColumns=True)
        .groupBy("file_id")
        .agg(
            F.count_if(F.isnull("rejected")).alias("rows_loaded"),
            F.count("rejected").alias("rows_rejected"),
            F.sum("book_price").cast(TOTAL).alias("total_book_price"),
            F.max("delivery_date").alias("last_delivery"),
        )
    )
