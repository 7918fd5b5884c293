"""Readers for the input tables in a data directory, which holds one ``<name>.parquet`` per table."""

from pyspark.sql import DataFrame, SparkSession

from lanewright.schema import RAW_SCHEMA, UPDATE_SCHEMA
from lanewright.sources.exports import restore_files
from lanewright.sources.filesystem import scratch_path
from lanewright.sources.tables import read_table


def raw_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed raw table: one row per export row, including duplicates."""
    return read_table(spark, f"{data_dir}/raw_loads.parquet", RAW_SCHEMA)


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived CSV export lines: ``file_id``, ``line_no`` and ``line``."""
    return read_table(spark, f"{data_dir}/export_lines.parquet")


def restore_export_files(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived exports as CSV files in a scratch directory and return its path."""
    output_dir = scratch_path(spark)
    restore_files(export_lines(spark, data_dir), output_dir)
    return output_dir


def load_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corrections and new loads exported after the raw table snapshot."""
    return read_table(spark, f"{data_dir}/load_updates.parquet", UPDATE_SCHEMA)


def state_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the state lookup table: ``state_code``, ``state_name`` and ``country``."""
    return read_table(spark, f"{data_dir}/state_names.parquet")


def analyst_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the small table of analyst questions: ``question_id`` and ``question``."""
    return read_table(spark, f"{data_dir}/analyst_questions.parquet").select(
        "question_id", "question"
    )
