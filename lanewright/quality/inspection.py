"""Run data quality checks on a stored star schema and write out all violating rows."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewright.operators.reshape import create_literal_df, alias_columns, union_all
from lanewright.quality.suite import (
    ERROR,
    Check,
    all_checks,
    quality_report,
    share_passes,
)
from lanewright.session import run_concurrently
from lanewright.settings import DEFAULTS, Settings
from lanewright.sources.filesystem import ScratchDir
from lanewright.sources.tables import VersionedOutput, TableSet
from lanewright.warehouse.star import Star


@dataclass(frozen=True)
class QualityCheckResult:
    """Output of a quality run: a ``report`` table and a violations table named after each failed check."""

    tables: TableSet
    violated: Sequence[Check]

    @property
    def passed(self) -> bool:
        """True if no error-severity check failed. Warnings do not fail the run."""
        return all(check.severity != ERROR for check in self.violated)

    def subjects(self) -> DataFrame:
        """Return one row per stored violation, with its ``check_name``, ``severity`` and violating ``subject``."""

        def select_subjects(check: Check) -> DataFrame:
            violations_df = self.tables[check.name]
            subject = (
                F.col(check.subject)
                if check.subject in violations_df.columns
                else F.lit(None)
            )
            output_cols = {
                "check_name": check.name,
                "severity": check.severity,
                "subject": subject.cast("string"),
            }
            return violations_df.select(*alias_columns(output_cols))

        empty_df = create_literal_df(
            self.tables.spark, [], "check_name STRING, severity STRING, subject STRING"
        )
        return union_all([empty_df, *map(select_subjects, self.violated)])


def run_quality_checks(
    star: Star,
    raw_df: DataFrame,
    output_path: str,
    only: Collection[str] = (),
    settings: Settings = DEFAULTS,
) -> QualityCheckResult:
    """Run all checks, or ``only`` those with the given names or relations, and replace the results at ``output_path``.

    The star schema is not rebuilt or modified.
    """
    checks = all_checks(star, raw_df, settings)
    if unknown := set(only) - {
        name for check in checks for name in (check.name, check.relation)
    }:
        raise ValueError(f"No check or relation is named {sorted(unknown)}.")
    selected_checks = [
        check
        for check in checks
        if not only or check.name in only or check.relation in only
    ]

    output = VersionedOutput(raw_df.sparkSession, output_path)
    tables = TableSet(output.spark, output.begin())
    with ScratchDir(output.spark) as scratch:
        shared_checks = share_passes(selected_checks, scratch.keep)
        prepared = run_concurrently(
            output.spark,
            lambda check: _materialize_violations(check, scratch),
            shared_checks,
        )
        report_df = tables.keep("report", quality_report(output.spark, prepared))
        failed_names = {
            row.check_name for row in report_df.where("violations > 0").collect()
        }
        failed_checks = [check for check in prepared if check.name in failed_names]
        run_concurrently(
            output.spark,
            lambda check: tables.keep(check.name, check.violating_rows()),
            failed_checks,
        )
    output.commit(tables.folder)
    return QualityCheckResult(
        tables, [check for check in selected_checks if check.name in failed_names]
    )


def _materialize_violations(check: Check, scratch: ScratchDir) -> Check:
    """Materialize a check's violating rows if counting requires them, to avoid recomputing them on write."""
    if check.counted:
        return check
    violations_df = scratch.keep(check.violating_rows())
    return replace(check, violating_rows=lambda: violations_df)
