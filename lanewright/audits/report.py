"""Run the audits on a persisted star schema and write them as a single report."""

from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewright.audits import cleaning, mileage, prices, problems
from lanewright.operators.reshape import alias_columns, union_all
from lanewright.session import run_concurrently
from lanewright.settings import DEFAULTS
from lanewright.sources.tables import VersionedOutput, TableSet
from lanewright.warehouse.star import Star


class _Audit(NamedTuple):
    """An audit query and the control total expression used to compare runs quickly."""

    rows: Callable[[], DataFrame]
    control_total: str


def _build_audits(
    star: Star, raw_df: DataFrame, outliers_mode: str, threshold: float
) -> dict[str, _Audit]:
    return {
        "raw_problem_rows": _Audit(
            lambda: problems.raw_problem_rows(raw_df), "sum(n_problems)"
        ),
        "fact_problem_rows": _Audit(
            lambda: problems.fact_problem_rows(star.fact_load), "sum(n_problems)"
        ),
        "exclusions_by_reason": _Audit(
            lambda: cleaning.exclusions_by_reason(star.stg_loads), "sum(loads_excluded)"
        ),
        "lane_quality_summary": _Audit(
            lambda: cleaning.lane_quality_summary(star.imputed_loads),
            "sum(mismatches_and_zeros_total)",
        ),
        "lane_mileage_variants": _Audit(
            lambda: mileage.lane_mileage_variants(star, threshold), "sum(n_values)"
        ),
        "lane_price_stats": _Audit(
            lambda: prices.lane_price_stats(star, [outliers_mode]),
            "sum(book_price_n + source_price_n + pnl_n + book_per_mile_n)",
        ),
        "price_outlier_report": _Audit(
            lambda: prices.price_outlier_report(star), "count(DISTINCT load_id)"
        ),
    }


def audit_star(
    star: Star,
    raw_df: DataFrame,
    location: str,
    only: Collection[str] = (),
    outliers_mode: str = "include",
    mileage_threshold: float = DEFAULTS.mileage_spread_threshold,
) -> TableSet:
    """Run all seven audits, or those named in ``only``, and overwrite the report at ``location``.

    The report has one full result table named after each audit, plus a ``summary`` of modes, row counts and control
    totals. ``outliers_mode`` only affects the lane price statistics. The star schema is not rebuilt or modified.
    """
    audits = _build_audits(star, raw_df, outliers_mode, mileage_threshold)
    if unknown_names := (set(only) - set(audits)) | (
        {outliers_mode} - set(prices.OUTLIER_MODES)
    ):
        raise ValueError(f"No audit or outlier mode is named {sorted(unknown_names)}.")
    output = VersionedOutput(raw_df.sparkSession, location)
    tables = TableSet(output.spark, output.begin())

    def run_audit(name: str) -> DataFrame:
        total = F.coalesce(F.expr(audits[name].control_total), F.lit(0))
        summary = {
            "audit": name,
            "outliers_mode": outliers_mode,
            "row_count": F.count("*"),
            "control_total": total,
        }
        return tables.keep(name, audits[name].rows()).agg(*alias_columns(summary))

    tables.keep(
        "summary",
        union_all(
            run_concurrently(output.spark, run_audit, dict.fromkeys(only or audits))
        ),
    )
    output.commit(tables.folder)
    return tables
