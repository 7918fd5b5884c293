"""End-to-end data quality profiling job that reads CSV files or a raw table and writes a folder of report tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewright.audits.mileage import lane_mileage_inventory
from lanewright.functions.lanes import LOOSE_LANE_PATTERN
from lanewright.operators.reshape import aggregate_rows, union_all
from lanewright.profiling import (
    columns,
    dates,
    distributions,
    duplicates,
    prices,
    punctuality,
)
from lanewright.session import run_concurrently
from lanewright.sources.exports import read_loads_csv
from lanewright.sources.tables import VersionedOutput, TableSet

# Maps each report table to the function that builds it from the raw data.
SECTIONS = {
    "profile_raw_loads": columns.profile_columns,
    "iqr_outlier_summary": distributions.price_iqr_outliers,
    "duplicate_summary": duplicates.duplicate_summary,
    "lane_pattern_violations": lambda raw: columns.find_pattern_violations(
        raw, "lane", LOOSE_LANE_PATTERN
    ),
    "carrier_attribute_conflicts": columns.carrier_attribute_conflicts,
    "pnl_tolerance_audit": prices.pnl_tolerance_audit,
    "lane_mileage_inventory": lane_mileage_inventory,
    "raw_negatives_and_zero_mileage": prices.negatives_and_zero_mileage,
    "price_status_audit": prices.price_status_audit,
    "date_rule_failures": dates.date_rule_failures,
    "on_time_flag_audit": punctuality.on_time_audit,
}

# SQL aggregate expressions for the summary metrics, keyed by source report table.
_SUMMARY_METRICS = {
    "duplicate_summary": {
        name: f"sum({name})" for name in ("total_rows", "surplus_rows", "surplus_ids")
    },
    "profile_raw_loads": {
        "constant_columns": "count_if(is_constant)",
        "columns_with_nulls": "count_if(missing_count > 0)",
    },
    "lane_pattern_violations": {"lane_pattern": "sum(row_count)"},
    "carrier_attribute_conflicts": {"carrier_conflicts": "count(*)"},
    "pnl_tolerance_audit": {"pnl_mismatch": "count(*)"},
    "lane_mileage_inventory": {"lanes_with_several_mileages": "count(*)"},
    "raw_negatives_and_zero_mileage": {
        name: f"count_if(finding = '{name}')"
        for name in ("negative_value", "zero_mileage")
    },
    "price_status_audit": {
        "active_zero_price": "sum(active_zero_price) FILTER (WHERE is_total)"
    },
    "date_rule_failures": {"date_anomaly": "sum(failures) FILTER (WHERE rule = 'any')"},
    "on_time_flag_audit": {
        "overall_on_time": "sum(mismatches) FILTER (WHERE audit = 'overall')"
    },
    "iqr_outlier_summary": {
        "book_price_outliers": "sum(n_outliers) FILTER (WHERE metric = 'book_price')"
    },
}


def explore(raw: DataFrame, location: str) -> TableSet:
    """Overwrite the report at ``location`` with one table per section and a ``findings`` table of summary metrics."""
    spark = raw.sparkSession
    output = VersionedOutput(spark, location)
    report = TableSet(spark, output.begin())
    run_concurrently(
        spark, lambda name: report.keep(name, SECTIONS[name](raw)), SECTIONS
    )

    def expr_or_zero(sql: str) -> Column:
        return F.coalesce(F.expr(sql), F.lit(0))

    summaries = (
        aggregate_rows(
            report[section],
            (
                {"finding": name, "n": expr_or_zero(sql)}
                for name, sql in metrics.items()
            ),
        )
        for section, metrics in _SUMMARY_METRICS.items()
    )
    report.keep("findings", union_all(summaries))
    output.commit(report.folder)
    return report


def profile_exports(spark: SparkSession, input_dir: str, location: str) -> TableSet:
    """Profile the well-formed records in a directory of CSV files."""
    return explore(read_loads_csv(spark, input_dir).drop("file_id"), location)
