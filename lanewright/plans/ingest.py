"""Ingest CSV exports into the typed raw table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewright.operators.joins import Lookup
from lanewright.sources import exports
from lanewright.sources.filesystem import ScratchDir
from lanewright.sources.tables import VersionedOutput


class RawZone:
    """Storage for the raw table, rejected records and per-file validation results."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self.loads = VersionedOutput(spark, f"{location}/raw_loads")
        self.rejects = VersionedOutput(spark, f"{location}/rejected_records")
        self.file_verdicts = VersionedOutput(spark, f"{location}/file_verdicts")


def ingest_exports(input_dir: str, zone: RawZone) -> DataFrame:
    """Overwrite the raw table with the well-formed records from a directory of CSV files, and return it.

    All other non-header lines are quarantined with their file, line number and text.
    """
    with ScratchDir(zone.spark) as scratch:
        loads, rejects = exports.split_records(
            exports.scan_files(zone.spark.read, input_dir), scratch
        )
        zone.rejects.replace(rejects)
        return zone.loads.replace(loads)


def ingest_exports_strict(lines: DataFrame, zone: RawZone) -> DataFrame:
    """Overwrite the raw table from files with no malformed records. Write and return per-file validation results."""
    is_record = F.col("line_no") != 1
    parse_error = F.when(is_record, F.col("fault"))
    with ScratchDir(zone.spark) as scratch:
        parsed = scratch.keep(exports.parse_records(lines).drop("line"))
        file_results = scratch.keep(
            parsed.groupBy("file_id").agg(
                *(
                    F.min(name).alias(name)
                    for name in lines.columns
                    if name == "source_file"
                ),
                F.count_if(is_record).alias("records"),
                F.count_if(parse_error == exports.BAD_STRUCTURE).alias("bad_structure"),
                F.count_if(parse_error == exports.BAD_VALUE).alias("bad_values"),
                F.min(F.when(parse_error.isNotNull(), F.col("line_no"))).alias(
                    "first_bad_line"
                ),
                (F.count(parse_error) == 0).alias("accepted"),
            )
        )
        accepted_files = Lookup(
            file_results.where("accepted").select("file_id"), "file_id"
        )
        records = accepted_files.join(
            parsed.where(is_record), "left_semi", spread_by="line_no"
        )
        raw = zone.loads.replace(exports.select_valid_records(records))
        row_counts = raw.groupBy("file_id").agg(F.count("*").alias("rows_loaded"))
        return zone.file_verdicts.replace(
            file_results.join(row_counts, "file_id", "left").fillna({"rows_loaded": 0})
        )
