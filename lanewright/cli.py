"""Command-line interface for lanewright jobs. A source is a catalog table or a path; all other locations are paths."""

import argparse
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from lanewright.audits import mileage
from lanewright.audits.prices import OUTLIER_MODES
from lanewright.audits.report import audit_star
from lanewright.plans.exploration import explore
from lanewright.plans.ingest import RawZone, ingest_exports, ingest_exports_strict
from lanewright.plans.merge import CurrentLoads
from lanewright.plans.monthly_close import close_month
from lanewright.plans.on_database import run_on_database
from lanewright.plans.publish import Release, Warehouse
from lanewright.plans.refresh import refresh_star
from lanewright.quality.inspection import run_quality_checks
from lanewright.reports import adhoc, extracts
from lanewright.reports.plain_language import answer_questions
from lanewright.schema import RAW_COLUMNS
from lanewright.session import create_session
from lanewright.settings import DEFAULTS, Settings
from lanewright.sources.csv_output import write_csv
from lanewright.sources.database import (
    DEFAULT_CONNECTIONS,
    DEFAULT_SPLIT,
    IncompleteCopy,
    import_table,
    read_database,
)
from lanewright.sources.exports import read_lines, read_loads_csv
from lanewright.sources.tables import VersionedOutput, read_table, write_table
from lanewright.streaming.ingest import start_export_ingest
from lanewright.streaming.kpis import MonthlyShipperKpis
from lanewright.streaming.monitor import QualityMonitor
from lanewright.streaming.runner import read_updates
from lanewright.streaming.screening import AnomalyDetector

EXIT_REJECTED = 1

Arguments = argparse.Namespace


def _read_raw_table(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source).select(*RAW_COLUMNS)


def _states(spark: SparkSession, args: Arguments) -> DataFrame | None:
    return read_table(spark, args.states) if args.states else None


def _settings(args: Arguments, defaults: Settings = DEFAULTS) -> Settings:
    overrides = {
        field.name: getattr(args, field.name, None) for field in fields(Settings)
    }
    return replace(
        defaults,
        **{name: value for name, value in overrides.items() if value is not None},
    )


def _show(df: DataFrame, max_rows: int = adhoc.DEFAULT_ROW_LIMIT) -> None:
    df.show(max_rows, truncate=False)


def _get_exit_code(release: Release) -> int:
    _show(
        release.report.where("violations > 0")
        .select("check_name", "status", "violations")
        .orderBy("status")
    )
    print("Published" if release.published else "Refused", release.star.stored.folder)
    return 0 if release.published else EXIT_REJECTED


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Load a folder of CSV exports into the raw table."""
    zone = RawZone(spark, args.zone)
    if args.whole_files:
        rejected_files_df = ingest_exports_strict(
            read_lines(spark, args.folder), zone
        ).where("NOT accepted")
        _show(rejected_files_df)
        print(
            rejected_files_df.count(),
            "files refused; every verdict is in",
            zone.file_verdicts.latest(),
        )
    else:
        print(
            ingest_exports(args.folder, zone).count(),
            "rows loaded,",
            zone.rejects.read().count(),
            "set aside",
        )


def _import(spark: SparkSession, args: Arguments) -> None:
    """Import the raw table from a relational database."""
    imported_df = import_table(
        spark,
        args.url,
        args.table,
        args.output,
        split_on=args.split_on,
        connections=args.connections,
    )
    print(imported_df.count(), "rows copied")


def _publish_database(spark: SparkSession, args: Arguments) -> int:
    """Audit a database's raw table, build and validate the star schema, and write it back to the database."""
    warehouse = Warehouse(spark, f"{args.output}/star", args.prefix, _settings(args))
    location_args = args.url, args.table, args.schema, args.output
    result = run_on_database(
        warehouse, *location_args, _states(spark, args), args.split_on, args.connections
    )
    _show(result.totals())
    return _get_exit_code(result.release)


def _explore(spark: SparkSession, args: Arguments) -> None:
    """Write a data quality profile of the raw loads."""
    raw_df = (
        read_loads_csv(spark, args.source).drop("file_id")
        if args.csv
        else _read_raw_table(spark, args.source)
    )
    _show(explore(raw_df, args.output)["findings"])


def _audit_mileage(spark: SparkSession, args: Arguments) -> None:
    """Write a CSV report of lanes with inconsistent raw mileage."""
    if args.csv:
        report_df = mileage.export_lane_mileage_spread(
            read_lines(spark, args.source), args.threshold
        )
    elif args.url:
        raw_df = read_database(
            spark,
            args.url,
            args.source,
            split_on=args.split_on,
            connections=args.connections,
        )
        report_df = mileage.raw_lane_mileage_spread(raw_df, args.threshold)
    else:
        report_df = mileage.raw_lane_mileage_spread(
            _read_raw_table(spark, args.source), args.threshold
        )
    print(
        mileage.write_spread_report(report_df, args.output).count(),
        "lanes in",
        VersionedOutput(spark, args.output).latest(),
    )


def _publish(spark: SparkSession, args: Arguments) -> int:
    """Build, validate and publish the star schema from the raw table."""
    warehouse = Warehouse(spark, args.warehouse, args.prefix, _settings(args))
    return _get_exit_code(
        warehouse.publish(_read_raw_table(spark, args.source), _states(spark, args))
    )


def _refresh(spark: SparkSession, args: Arguments) -> int:
    """Apply a table of load updates to the published star schema, using its original build settings."""
    result = refresh_star(
        Warehouse(spark, args.warehouse, args.prefix), read_table(spark, args.source)
    )
    _show(result.changes.groupBy("change", "has_update").count())
    return _get_exit_code(result.release)


def _check(spark: SparkSession, args: Arguments) -> int:
    """Run data quality checks on the published star schema and its raw table, and write all violating rows."""
    star = Warehouse(spark, args.warehouse).current()
    result = run_quality_checks(
        star,
        _read_raw_table(spark, args.source),
        args.output,
        args.only,
        _settings(args, star.settings),
    )
    _show(
        result.tables["report"]
        .select("check_name", "status", "violations")
        .orderBy("status", "check_name")
    )
    print("Violating rows are in", result.tables.folder)
    return 0 if result.passed else EXIT_REJECTED


def _audit(spark: SparkSession, args: Arguments) -> None:
    """Write the audit report for the published star schema and its raw table."""
    star = Warehouse(spark, args.warehouse).current()
    threshold = _settings(args, star.settings).mileage_spread_threshold
    report = audit_star(
        star,
        _read_raw_table(spark, args.source),
        args.output,
        args.only,
        args.outliers_mode,
        threshold,
    )
    _show(report["summary"])
    print("The audits are in", report.folder)


def _close_month(spark: SparkSession, args: Arguments) -> int:
    """Ingest a folder of CSV exports, publish the star schema and write the monthly report."""
    result = close_month(
        spark,
        args.folder,
        args.output,
        _states(spark, args),
        args.prefix,
        _settings(args),
    )
    return _get_exit_code(result.release)


def _export_deliveries(spark: SparkSession, args: Arguments) -> None:
    """Write the latest month's deliveries as CSV."""
    extracts.export_latest_month(
        Warehouse(spark, args.warehouse).current(), args.output
    )
    print(VersionedOutput(spark, args.output).latest())


def _extract(spark: SparkSession, args: Arguments) -> None:
    """Write every fact row with its dimension attributes, for a reporting tool."""
    write_table(
        extracts.build_report_extract(Warehouse(spark, args.warehouse).current()),
        args.output,
    )
    print(VersionedOutput(spark, args.output).latest())


def _sql(spark: SparkSession, args: Arguments) -> None:
    """Run one read-only SQL statement against the published star schema."""
    _show(
        adhoc.query_star(
            Warehouse(spark, args.warehouse).current(), args.statement, args.limit
        ),
        args.limit,
    )


def _ask(spark: SparkSession, args: Arguments) -> None:
    """Answer natural-language questions about the published star schema, and write the answers as CSV."""
    answers_df = answer_questions(
        Warehouse(spark, args.warehouse).current(), dict(enumerate(args.questions, 1))
    )
    _show(answers_df.drop("statement"))
    print("The statements and whole answers are in", write_csv(answers_df, args.output))


def _merge(spark: SparkSession, args: Arguments) -> None:
    """Upsert a table of load updates into a table of current loads."""
    loads = CurrentLoads(spark, args.location)
    if args.start_from:
        loads.start_from(_read_raw_table(spark, args.start_from))
    loads.merge(read_table(spark, args.source))
    _show((loads.compact() if args.compact else loads.read()).groupBy("origin").count())


def _stream_exports(spark: SparkSession, args: Arguments) -> None:
    """Stream CSV exports from a folder and append them to the raw table."""
    start_export_ingest(
        args.folder, RawZone(spark, args.location), args.every
    ).awaitTermination()


def _stream_faults(spark: SparkSession, args: Arguments) -> None:
    """Maintain daily counts of data quality errors in load updates streamed from a folder."""
    monitor = QualityMonitor(spark, args.location)
    monitor.start(read_updates(spark, args.folder), args.every).awaitTermination()
    _show(monitor.daily_counts().orderBy("day", ascending=False))


def _stream_measures(spark: SparkSession, args: Arguments) -> None:
    """Initialize monthly shipper KPIs from the raw table and apply load updates streamed from a folder."""
    kpis = MonthlyShipperKpis(spark, args.location)
    kpis.start_from(_read_raw_table(spark, args.source))
    kpis.start(read_updates(spark, args.folder), args.every).awaitTermination()


def _stream_alerts(spark: SparkSession, args: Arguments) -> None:
    """Detect anomalies in load updates streamed from a folder, using the published star schema as the baseline."""
    detector = AnomalyDetector(
        Warehouse(spark, args.warehouse).current(), args.location
    )
    detector.start(read_updates(spark, args.folder), args.every).awaitTermination()
    _show(detector.alerts().groupBy("alert").count())


def _list_unused_folders(spark: SparkSession, args: Arguments) -> None:
    """List the superseded folders of a table, export or warehouse. Nothing is deleted."""
    for folder in VersionedOutput(spark, args.location).unused_folders():
        print(folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lanewright", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *positional_args: str
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(run=handler)
        for argument in positional_args:
            command_parser.add_argument(argument)
        return command_parser

    ingest_parser = add_command("ingest", _ingest, "folder", "zone")
    ingest_parser.add_argument(
        "--whole-files",
        action="store_true",
        help="refuse a file that has any malformed record",
    )
    import_parser = add_command("import", _import, "url", "table", "output")
    explore_parser = add_command("explore", _explore, "source", "output")
    mileage_parser = add_command("audit-mileage", _audit_mileage, "source", "output")
    mileage_parser.add_argument(
        "--threshold", type=float, default=DEFAULTS.mileage_spread_threshold
    )
    mileage_parser.add_argument(
        "--url", help="the source is a table of the database at this JDBC URL"
    )
    for source_parser in (explore_parser, mileage_parser):
        source_parser.add_argument(
            "--csv", action="store_true", help="the source is a folder of CSV exports"
        )

    publish_parser = add_command("publish", _publish, "source", "warehouse")
    publish_db_parser = add_command(
        "publish-database", _publish_database, "url", "table", "schema", "output"
    )
    refresh_parser = add_command("refresh", _refresh, "source", "warehouse")
    close_month_parser = add_command("close-month", _close_month, "folder", "output")
    for build_parser in (
        publish_parser,
        publish_db_parser,
        refresh_parser,
        close_month_parser,
    ):
        build_parser.add_argument(
            "--prefix", help="goes before the names of the schemas"
        )
    for build_parser in (publish_parser, publish_db_parser, close_month_parser):
        build_parser.add_argument(
            "--states",
            help="source of the state lookup; by default the United States and Canada",
        )
        for field in fields(Settings):
            build_parser.add_argument(
                f"--{field.name.replace('_', '-')}",
                type=float,
                help=f"by default {field.default}",
            )
    for source_parser in (import_parser, mileage_parser, publish_db_parser):
        source_parser.add_argument(
            "--split-on",
            default=DEFAULT_SPLIT,
            help="SQL for the time that splits the read",
        )
        source_parser.add_argument(
            "--connections", type=int, default=DEFAULT_CONNECTIONS
        )

    check_parser = add_command("check", _check, "source", "warehouse", "output")
    check_parser.add_argument(
        "--only",
        nargs="+",
        default=(),
        metavar="NAME",
        help="names of checks or of relations",
    )
    check_parser.add_argument(
        "--outlier-rate-warn-max", type=float, help="by default as the star was built"
    )
    audit_parser = add_command("audit", _audit, "source", "warehouse", "output")
    audit_parser.add_argument(
        "--only", nargs="+", default=(), metavar="NAME", help="names of audits"
    )
    audit_parser.add_argument(
        "--outliers-mode", choices=OUTLIER_MODES, default="include"
    )
    for quality_parser in (check_parser, audit_parser):
        quality_parser.add_argument(
            "--mileage-spread-threshold",
            type=float,
            help="by default as the star was built",
        )

    add_command("export-deliveries", _export_deliveries, "warehouse", "output")
    add_command("extract", _extract, "warehouse", "output")
    add_command("sql", _sql, "warehouse", "statement").add_argument(
        "--limit", type=int, default=adhoc.DEFAULT_ROW_LIMIT
    )
    add_command("ask", _ask, "warehouse", "output").add_argument("questions", nargs="+")

    merge_parser = add_command("merge", _merge, "source", "location")
    merge_parser.add_argument(
        "--start-from",
        metavar="SOURCE",
        help="first replace the current loads with this raw table",
    )
    merge_parser.add_argument(
        "--compact",
        action="store_true",
        help="afterwards fold all merged batches into the table",
    )
    for stream_parser in (
        add_command("stream-exports", _stream_exports, "folder", "location"),
        add_command("stream-faults", _stream_faults, "folder", "location"),
        add_command(
            "stream-measures", _stream_measures, "source", "folder", "location"
        ),
        add_command("stream-alerts", _stream_alerts, "warehouse", "folder", "location"),
    ):
        stream_parser.add_argument(
            "--every",
            help='keep running at an interval such as "1 hour"; else stop when caught up',
        )
    add_command("unused", _list_unused_folders, "location")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    try:
        return args.run(create_session(), args) or 0
    except (ValueError, AnalysisException, FileNotFoundError, IncompleteCopy) as error:
        print(f"lanewright: {error}", file=sys.stderr)
        return EXIT_REJECTED
