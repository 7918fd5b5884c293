"""Tests for reports on a persisted star schema, report parameters, ad hoc SQL and natural-language queries."""

import csv
import json
from pathlib import Path

import pytest

from lanewright import crosscheck
from lanewright.reports import adhoc, extracts, kpis, plain_language, queries, questions
from lanewright.sources import dataset
from lanewright.sources.tables import VersionedOutput, TableSet
from lanewright.warehouse.star import StoredStar, build_star
from tests.support import (
    assert_matches_sql,
    run_duckdb_query,
    loads,
    collect_sorted_rows,
    settings,
)


@pytest.fixture(scope="module")
def star(spark, awkward_dir, tmp_path_factory):
    tables = TableSet(spark, str(tmp_path_factory.mktemp("star")))
    tables.keep_all(
        build_star(
            dataset.raw_loads(spark, awkward_dir),
            dataset.state_names(spark, awkward_dir),
        ).tables()
    )
    return StoredStar(tables)


def test_filters_combine_across_dimensions_and_can_match_null(star, awkward_dir):
    filters = {
        "year": [2024, None],
        "delivery_state": ["TX", "ME"],
        "equipment_type": ["VAN", None],
    }
    sql = """SELECT load_id FROM usable_loads WHERE coalesce(year(delivery_date), 2024) = 2024
        AND delivery_state IN ('TX', 'ME') AND coalesce(equipment_type, 'VAN') = 'VAN'"""
    filtered_df = kpis.filter_loads(star, filters).select("load_id")
    assert (
        assert_matches_sql(
            filtered_df, awkward_dir, crosscheck.inline_dependencies(sql)
        )
        > 0
    )


def test_leaderboard_respects_measure_sort_order_top_k_and_min_loads(star, awkward_dir):
    leaderboard_df = kpis.kpi_leaderboards(
        star, "avg_book_price", ["carrier"], ascending=True, k=3, min_loads=5
    )
    sql = """SELECT * REPLACE (row_number() OVER (ORDER BY avg_book_price, name) AS position) FROM kpi_leaderboards
        WHERE entity = 'carrier' AND delivered_loads >= 5 ORDER BY avg_book_price, name LIMIT 3"""
    assert (
        assert_matches_sql(
            leaderboard_df, awkward_dir, crosscheck.inline_dependencies(sql)
        )
        == 3
    )
    with pytest.raises(ValueError, match="Unknown choice"):
        kpis.kpi_leaderboards(star, "luck")


def test_matrix_grand_total_counts_all_delivered_loads_with_custom_axes(star):
    matrix_df = kpis.kpi_matrix(star, ["carrier_name"], "delivery_city")
    total_df = matrix_df.where("row_level = 'grand_total' AND all_delivery_cities")
    assert collect_sorted_rows(total_df, "delivered_loads") == [
        (star.delivered.count(),)
    ]
    assert collect_sorted_rows(matrix_df.select("row_level").distinct()) == [
        ("detail",),
        ("grand_total",),
    ]


def test_wide_matrix_matches_long_format(spark, awkward_dir):
    wide_rows = {
        tuple(row[:3]): row
        for row in queries.kpi_matrix_wide(spark, awkward_dir).collect()
    }
    cells = run_duckdb_query(awkward_dir, crosscheck.statement("kpi_matrix"))
    assert len(wide_rows) == sum(cell["all_years"] for cell in cells)
    for cell in cells:
        column_name = (
            "total"
            if cell["all_years"]
            else f"year_{cell['year']}" if cell["year"] else "no_year"
        )
        row = wide_rows[cell["row_level"], cell["pickup_state"], cell["equipment_type"]]
        assert row[column_name] == cell["total_book_price"]


def test_deliveries_csv_has_header_and_is_sorted_by_delivery_date(
    spark, star, tmp_path
):
    exported_df = extracts.export_latest_month(star, str(tmp_path))
    written_ids = []
    for path in sorted(
        Path(VersionedOutput(spark, str(tmp_path)).latest()).glob("*.csv")
    ):
        with path.open(newline="", encoding="utf-8") as file:
            header, *records = csv.reader(file)
        assert tuple(header) == extracts.DELIVERY_COLUMNS
        written_ids += [fields[0] for fields in records]
    assert written_ids == [
        load_id
        for _, load_id in collect_sorted_rows(exported_df, "delivery_date", "load_id")
    ]


def test_query_star_preserves_order_with_row_limit(star):
    statement = "WITH days AS (SELECT date_day FROM dim_date) SELECT * FROM days ORDER BY 1 DESC;"
    dates_desc = collect_sorted_rows(star.dim_date, "date_day")[::-1]
    assert [
        tuple(row) for row in adhoc.query_star(star, statement, limit=3).collect()
    ] == dates_desc[:3]
    assert adhoc.query_star(star, "SELECT * FROM fact_load -- all of it").count() == 200


@pytest.mark.parametrize(
    "statement",
    [
        "DROP VIEW fact_load",
        "INSERT INTO dim_date SELECT * FROM dim_date",
        "WITH d AS (SELECT * FROM dim_date) INSERT INTO dim_date SELECT * FROM d",
        "FROM dim_date INSERT INTO dim_date SELECT *",
        "SELECT 1); DROP VIEW fact_load; (SELECT 1",
        "SET spark.sql.ansi.enabled = false",
        "SELECT 1) UNION ALL (SELECT 2",
        "SELECT reflect('java.lang.System', 'setProperty', 'a', 'b')",
        "WITH t AS (SELECT (SELECT `Java_Method`('java.lang.System', 'gc'))) SELECT * FROM t",
        "VALUES (try_reflect /* hidden */ ('java.lang.System', 'gc'))",
        "SELECT IDENTIFIER('ref' || 'lect')('java.lang.System', 'gc')",
        "SELECT IDENTIFIER('reflect')('java.lang.System', 'gc')",
        "SELECT TRANSFORM (year) USING 'cat' FROM dim_date",
    ],
)
def test_query_star_rejects_unsafe_statements(star, statement):
    with pytest.raises(adhoc.StatementError, match="read-only"):
        adhoc.query_star(star, statement)


def test_query_star_reports_analysis_and_runtime_errors(star):
    with pytest.raises(adhoc.StatementError, match="no_such_column"):
        adhoc.query_star(star, "SELECT no_such_column FROM fact_load")
    with pytest.raises(adhoc.StatementError, match="DIVIDE_BY_ZERO"):
        adhoc.query_star(star, "SELECT 1 / day_of_week FROM dim_date")


def test_query_star_allows_blocked_tokens_in_literals_and_aliases(star):
    assert collect_sorted_rows(
        adhoc.query_star(star, "SELECT 'reflect(; --' AS reflect; -- it's done")
    ) == [("reflect(; --",)]


def test_standard_question_answers_match_dedicated_reports(star, awkward_dir):
    def normalize_rows(rows):
        return {
            tuple(x if isinstance(x, str | None) else f"{float(x):.12g}" for x in row)
            for row in rows
        }

    avg_price_expr = (
        "avg(nullif(book_price, 0)) FILTER (NOT price_analysis_exclude_flag)"
    )
    grouped_join_sql = (
        "FROM build_fact_load JOIN build_dim_lane USING (lane_id) GROUP BY 1"
    )
    sql_by_question = {
        "How many loads were delivered in the last full month?": "SELECT loads FROM delivered_last_full_month",
        "Which shipper has the highest total revenue?": (
            "SELECT shipper_name, total_book_price FROM top_shipper_by_revenue"
        ),
        "What is the average book price by pickup state?": f"SELECT pickup_state, {avg_price_expr} {grouped_join_sql}",
        "What are the top 5 lanes by delivered loads?": "SELECT lane, delivered_loads FROM top_lanes_by_volume",
        "Which carrier hauled the most loads into TX?": "SELECT carrier_name, total_loads FROM top_carrier_into_state",
        "What is the average price by lane type?": f"SELECT lane_type, {avg_price_expr} {grouped_join_sql}",
        "How did the monthly delivered volume change for the shipper with the most delivered loads?": (
            "SELECT shipper_name, month, volume, change FROM top_shipper_monthly_volume"
        ),
        "Which lane with at least 10 delivered loads has the highest average price?": (
            f"SELECT lane, {avg_price_expr} {grouped_join_sql} HAVING count_if(is_delivered) >= 10 ORDER BY 2 DESC LIMIT 1"
        ),
        "What share of loads was cancelled?": "SELECT cancelled_pct FROM cancellation_rate",
        "Which 5 shippers have the lowest margin over delivered loads?": (
            "SELECT shipper_name, total_pnl FROM least_profitable_shippers"
        ),
    }
    answers = plain_language.answer_questions(
        star, dict(enumerate(sql_by_question))
    ).collect()
    for question, sql in sql_by_question.items():
        actual = (
            json.loads(row.answer).values()
            for row in answers
            if row.question == question
        )
        expected = (
            row.values()
            for row in run_duckdb_query(
                awkward_dir, crosscheck.inline_dependencies(sql)
            )
        )
        assert normalize_rows(actual) == normalize_rows(expected), question
