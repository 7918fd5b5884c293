"""Tests for natural-language queries against hand-computed results for eight loads with fictional companies and cities."""

import json

import pytest

from lanewright.reports import queries
from lanewright.reports.plain_language import answer_questions
from lanewright.reports.wording import translate
from lanewright.sources.tables import TableSet
from lanewright.warehouse.star import StoredStar, build_star
from tests.support import loads

LOCAL = "Aby,TX -> Bel,TX"
NORTH = "Aby,TX -> Cor,ME"
BACK = "Cor,ME -> Dun,IN"
SPECIAL_CHARS_NAME = 'Quick, "Q" é'
FIELDS = "lane shipper_name carrier_name delivery_date book_price source_price pnl mileage load_was_cancelled".split()
LOADS = [
    (LOCAL, "Acme", "Haul", "2024-01-31 23:59:59", 100, 80, 20, 100, False),
    (LOCAL, "Acme", "Haul", "2024-03-01 00:00:00", 200, 150, 50, 100, False),
    (LOCAL, "Acme", SPECIAL_CHARS_NAME, "2024-03-31 23:00:00", 600, 500, 100, 0, False),
    (LOCAL, "Bolt", None, None, 900, 0, 900, 100, True),
    (NORTH, "Bolt", "Haul", "2025-02-10 08:00:00", 1000, 700, 300, 400, False),
    (
        NORTH,
        "Bolt",
        SPECIAL_CHARS_NAME,
        "2025-03-05 08:00:00",
        3000,
        2000,
        1000,
        400,
        False,
    ),
    (NORTH, "Acme", None, None, 0, 0, 0, 400, True),
    (
        BACK,
        "Core",
        SPECIAL_CHARS_NAME,
        "2024-04-01 00:00:00",
        1100,
        1200,
        -100,
        500,
        None,
    ),
]
EXPECTED_ANSWERS = {
    "How many loads are there in total?": [(8,)],
    "What is the average book price?": [(1000,)],
    "What is the median book price?": [(800,)],
    "What is the average book price, excluding outliers?": [(725,)],
    "What is the maximum price of loads from the city 'Aby', excluding outliers?": [
        (1000,)
    ],
    "What is the average price of the lane with the most loads?": [(LOCAL, 300, 4)],
    "Which lane with at least 2 delivered loads has the highest average price?": [
        (NORTH, 2000)
    ],
    "What is the total revenue of the shipper with the most delivered loads?": [
        ("Acme", 900, 3)
    ],
    "What is the price per mile by lane type?": [
        ("intrastate", 4.5),
        ("interstate", 3),
    ],
    f"What was the cost per mile of loads moved by carrier '{SPECIAL_CHARS_NAME}'?": [
        (5,)
    ],
    "What is the revenue per load by pickup state?": [("ME", 1100), ("TX", 980)],
    "Compare delivered and cancelled loads": [("delivered", 5), ("cancelled", 2)],
    "Compare the total margin of intrastate and interstate loads.": [
        ("interstate", 1200),
        ("intrastate", 1070),
    ],
    "Number of loads for pickup state TX versus OH": [("TX", 7), ("OH", 0)],
    "How did delivered volume change over the period?": [
        ("2024-01", 1, None),
        ("2024-03", 2, 1),
        ("2025-02", 1, -1),
        ("2025-03", 1, 0),
    ],
    "Show the trend in revenue for the shipper with the most delivered loads.": [
        ("Acme", "2024-01", 100, None),
        ("Acme", "2024-03", 800, 700),
    ],
    "What is the total revenue by year?": [(2024, 2000), (2025, 4000), (None, 900)],
    "How many loads were delivered in March 2024?": [(2,)],
    "How many loads were moved in August 2023?": [(0,)],
    "  how many LOADS were  delivered during the last full month ": [(1,)],
    "How many loads do we have in ME?": [(4,)],
    "How many loads from Maine to IN in 2024?": [(1,)],
    "How many interstate loads were cancelled?": [(1,)],
    "How many loads have imputed mileage?": [(1,)],
    "How many carriers moved loads out of Texas?": [(2,)],
    "What percentage of the loads into TX were cancelled?": [(25,)],
    "Which customer had the most revenue in 2024?": [("Core", 1100)],
    "Show the 2 shippers with the least total profit on delivered loads.": [
        ("Acme", 170),
        ("Bolt", 1300),
    ],
    "Which 3 origin cities had the fewest cancelled loads?": [("Cor", 0), ("Aby", 2)],
    "What is the total revenue of the top 2 shippers?": [
        ("Bolt", 4900),
        ("Core", 1100),
    ],
    "List the top routes by delivered loads": [(LOCAL, 3), (NORTH, 2), (BACK, 0)],
    "Total margin for shipper 'Nobody' by lane type": [],
}


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    tables = TableSet(spark, str(tmp_path_factory.mktemp("star")))
    tables.keep_all(
        build_star(loads(spark, *(dict(zip(FIELDS, load)) for load in LOADS))).tables()
    )
    return StoredStar(tables)


@pytest.fixture(scope="module")
def answered(star):
    return answer_questions(star, dict(enumerate(EXPECTED_ANSWERS))).collect()


@pytest.mark.parametrize("question", EXPECTED_ANSWERS)
def test_answer_matches_expected_rows(answered, question):
    rows = [row for row in answered if row.question == question]
    assert {row.error for row in rows} == {None}
    assert [
        tuple(json.loads(row.answer).values()) for row in rows if row.answer
    ] == EXPECTED_ANSWERS[question]


@pytest.mark.parametrize(
    "question",
    [
        "",
        "How many loads were not delivered?",
        "How many loads from January to March?",
        "How many loads in 2023 and in 2024?",
        "How many delivered loads were cancelled?",
        "How many delivered loads arrived on time?",
        "How many loads have a price over 1000?",
        "How many loads have a price?",
        "What is the highest price?",
        "What is the total revenue and cost?",
        "What is the average carrier rating by lane type?",
        "Compare the loads",
        "List all cancelled loads",
        "How many loads do we have in me?",
        "Which shipper had the most loads by year?",
        "Delete all cancelled loads.",
    ],
)
def test_translate_rejects_unsupported_questions(question):
    with pytest.raises(ValueError):
        translate(question, {})


def test_fact_table_is_aggregated_before_join():
    assert "FROM fact_load GROUP BY ALL) LEFT JOIN dim_shipper" in translate(
        "Revenue by shipper", {}
    )


def test_custom_translator_returns_full_results_for_read_only_sql_and_reports_errors(
    star,
):
    statements = [
        "SELECT id FROM range(0, 999, 1, 5) ORDER BY id DESC",
        "DROP VIEW dim_date",
        "SELECT 1 / 0",
    ]
    *rows, drop_row, division_row = answer_questions(
        star, dict(enumerate(statements)), str
    ).collect()
    assert [(row.row_no, json.loads(row.answer)["id"]) for row in rows] == [
        (n, 999 - n) for n in range(1, 1000)
    ]
    assert "read-only" in drop_row.error
    assert "DIVIDE_BY_ZERO" in division_row.error
