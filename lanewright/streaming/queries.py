"""Backfill the streaming jobs from a data directory into temporary storage and return each job's final table."""

from pyspark.sql import DataFrame, SparkSession

from lanewright.plans.ingest import RawZone
from lanewright.sources import dataset
from lanewright.sources.filesystem import scratch_path
from lanewright.streaming.ingest import summarize_ingest, start_export_ingest
from lanewright.streaming.kpis import MonthlyShipperKpis
from lanewright.streaming.monitor import QualityMonitor
from lanewright.streaming.replay import replay_exports, replay_updates
from lanewright.streaming.screening import AnomalyDetector
from lanewright.warehouse.star import build_star


def stream_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the exports as a stream and return loaded and rejected row counts per file."""
    zone = RawZone(spark, scratch_path(spark))
    replay_exports(
        dataset.export_lines(spark, data_dir),
        lambda landing_path: start_export_ingest(landing_path, zone),
    )
    return summarize_ingest(zone)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of updates and data quality violations per change date."""
    monitor = QualityMonitor(spark, scratch_path(spark))
    replay_updates(dataset.load_updates(spark, data_dir), monitor.start)
    return monitor.daily_counts()


def stream_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs per month and shipper after applying all updates."""
    kpis = MonthlyShipperKpis(spark, scratch_path(spark))
    kpis.start_from(dataset.raw_loads(spark, data_dir))
    replay_updates(dataset.load_updates(spark, data_dir), kpis.start)
    return kpis.read()


def stream_screen_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for updates that are outliers against the raw table's price bounds or lane medians."""
    detector = AnomalyDetector(
        build_star(dataset.raw_loads(spark, data_dir)), scratch_path(spark)
    )
    replay_updates(dataset.load_updates(spark, data_dir), detector.start)
    return detector.alerts()
