"""Monthly close: ingest CSV exports, publish the star schema, and write the latest month's deliveries and KPI report."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewright.plans.ingest import RawZone, ingest_exports
from lanewright.plans.publish import Release, Warehouse
from lanewright.reports.extracts import export_latest_month
from lanewright.reports.kpis import kpi_monthly_by_lane_type
from lanewright.settings import DEFAULTS, Settings
from lanewright.sources.tables import write_table


@dataclass(frozen=True)
class MonthlyClose:
    """Result of a monthly close: the quality-checked release and its monthly KPI report."""

    release: Release
    report: DataFrame


def close_month(
    spark: SparkSession,
    folder: str,
    location: str,
    states: DataFrame | None = None,
    prefix: str | None = None,
    settings: Settings = DEFAULTS,
) -> MonthlyClose:
    """Run the pipeline into ``location``. Each step replaces its output atomically, so interrupted runs can be retried.

    If the star schema fails validation, the previous export and report stay in place, and the returned report describes
    the rejected build, with ``published`` set to false. The release then lists the ``failed_checks``.
    """
    raw = ingest_exports(folder, RawZone(spark, f"{location}/raw"))
    release = Warehouse(spark, f"{location}/star", prefix, settings).publish(
        raw, states
    )
    report = kpi_monthly_by_lane_type(release.star).withColumn(
        "published", F.lit(release.published)
    )
    if release.published:
        export_latest_month(release.star, f"{location}/latest_month_deliveries")
        report = write_table(report, f"{location}/monthly_kpis")
    return MonthlyClose(release, report)
