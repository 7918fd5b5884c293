"""Queries that read the CSV exports in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lanewright.schema import MILESTONE_DATES, RAW_SCHEMA, ZERO_CHECK_COLUMNS
from lanewright.sources import dataset, exports
from lanewright.sources.inference import infer_columns, read_csv_inferred


def infer_export_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's name and type from the export files alone."""
    return infer_columns(
        exports.read_lines(spark, dataset.restore_export_files(spark, data_dir))
    )


def coerce_export_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the date, numeric and status columns of structurally valid records. Unparseable values become null."""
    types = {
        name: RAW_SCHEMA[name].dataType
        for name in (*MILESTONE_DATES, *ZERO_CHECK_COLUMNS, "load_was_cancelled")
    }
    records_df = exports.coerce_types(
        exports.parse_text_records(dataset.export_lines(spark, data_dir)), types
    )
    return records_df.select("file_id", "line_no", "load_id", *types, "n_unreadable")


def read_export_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the structurally valid records of the export files with an inferred schema."""
    return read_csv_inferred(
        exports.read_lines(spark, dataset.restore_export_files(spark, data_dir))
    )
