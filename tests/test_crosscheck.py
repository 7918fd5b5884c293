"""Tests that every query with a SQL definition matches DuckDB and has a scalable physical plan."""

import re

import pyarrow.parquet as pq
import pytest

from lanewright import crosscheck
from tests.support import (
    LARGE_INPUT_CONF,
    INPUT_TABLES,
    assert_matches_sql,
    library_queries,
    get_physical_plan,
    settings,
)

QUERIES = library_queries()
QUERIES_WITH_SQL_DEFINITION = sorted(set(QUERIES) & set(crosscheck.definitions()))

SIZE_DEPENDENT_QUERIES = [
    "build_fact_load",
    "duplicate_id_rows",
    "enrich_loads",
    "ingest_load_export",
    "lane_price_stats",
    "merge_load_updates",
    "refresh_report_extract",
    "stream_monthly_kpis",
    "stream_screen_updates",
]

# Expected row counts for reports that return rows even when the input is empty.
FIXED_ROW_COUNTS = {
    "cancellation_rate": 1,
    "date_rule_failures": 11,
    "delivered_last_full_month": 1,
    "distribution_normality": 2,
    "duplicate_summary": 1,
    "exclusions_by_reason": 1,
    "iqr_outlier_summary": 4,
    "kpi_cards_sliced": 5,
    "numeric_summary": 5,
    "on_time_flag_audit": 5,
    "period_crossings": 1,
    "pickup_tolerance_sweep": 5,
    "price_outlier_bounds": 1,
    "price_status_audit": 1,
    "profile_raw_loads": 31,
    "reconcile_raw_to_fact": 6,
}


@pytest.fixture(scope="module")
def empty_dir(small_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table in INPUT_TABLES:
        pq.write_table(
            pq.read_schema(f"{small_dir}/{table}.parquet").empty_table(),
            data_dir / f"{table}.parquet",
        )
    return str(data_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL_DEFINITION)
def test_query_matches_reference_sql(spark, awkward_dir, name):
    result = QUERIES[name](spark, awkward_dir)
    assert assert_matches_sql(result, awkward_dir, crosscheck.statement(name)) > 0
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas", get_physical_plan(result)
    )


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_large_input_code_paths_match_reference_sql(spark, awkward_dir, name):
    with settings(spark, LARGE_INPUT_CONF):
        assert_matches_sql(
            QUERIES[name](spark, awkward_dir), awkward_dir, crosscheck.statement(name)
        )


@pytest.mark.parametrize("name", FIXED_ROW_COUNTS)
def test_report_has_fixed_row_count_on_empty_input(spark, empty_dir, name):
    result = QUERIES[name](spark, empty_dir)
    assert (
        assert_matches_sql(result, empty_dir, crosscheck.statement(name))
        == FIXED_ROW_COUNTS[name]
    )


def test_raw_problem_rows_match_reference_sql_and_have_unique_locators(
    spark, awkward_dir
):
    result = QUERIES["raw_problem_rows"](spark, awkward_dir)
    row_count = assert_matches_sql(
        result.drop("raw_row_ref"),
        awkward_dir,
        crosscheck.statement("raw_problem_lists"),
    )
    assert result.select("raw_row_ref").dropna().distinct().count() == row_count
