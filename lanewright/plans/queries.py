"""Warehouse jobs that run against a data directory. They write to scratch space and use the ``trial`` schemas."""

from pyspark.sql import DataFrame, SparkSession

from lanewright.audits.report import audit_star
from lanewright.operators.batches import split_by_range
from lanewright.plans.exploration import profile_exports
from lanewright.plans.ingest import RawZone, ingest_exports, ingest_exports_strict
from lanewright.plans.merge import CurrentLoads
from lanewright.plans.monthly_close import close_month
from lanewright.plans.refresh import refresh_star
from lanewright.quality.inspection import run_quality_checks
from lanewright.sources import dataset
from lanewright.sources.filesystem import scratch_path

TRIAL_PREFIX = "trial"


def ingest_load_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV exports and return the typed raw table with each row's ``file_id``."""
    return ingest_exports(
        dataset.restore_export_files(spark, data_dir),
        RawZone(spark, scratch_path(spark)),
    )


def load_export_files_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each export all-or-nothing and report errors and their locations per file."""
    return ingest_exports_strict(
        dataset.export_lines(spark, data_dir), RawZone(spark, scratch_path(spark))
    )


def export_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the CSV exports and return the main data quality findings."""
    return profile_exports(
        spark, dataset.restore_export_files(spark, data_dir), scratch_path(spark)
    )["findings"]


def export_files_to_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a star schema from the CSV exports alone and return its monthly KPI report."""
    folder = dataset.restore_export_files(spark, data_dir)
    states = dataset.state_names(spark, data_dir)
    return close_month(spark, folder, scratch_path(spark), states, TRIAL_PREFIX).report


def merge_load_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the updates into the raw loads one export at a time and return the latest version of each load."""
    loads = CurrentLoads(spark, scratch_path(spark))
    loads.start_from(dataset.raw_loads(spark, data_dir))
    for batch in split_by_range(dataset.load_updates(spark, data_dir), "exported_at"):
        loads.merge(batch)
    return loads.compact()


def rejected_export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records rejected during CSV ingestion, with their file, line number, error and raw text."""
    zone = RawZone(spark, scratch_path(spark))
    ingest_exports(dataset.restore_export_files(spark, data_dir), zone)
    return zone.rejects.read().select("file_id", "line_no", "fault", "line")
