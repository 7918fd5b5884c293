"""Tests that validate estimates against exact values, brute-force references and held-out loads."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lanewright import crosscheck
from lanewright.estimation import queries
from lanewright.estimation.lateness_model import predict_late_delivery_risk
from lanewright.estimation.price_model import predict_book_prices
from lanewright.sources import dataset
from lanewright.sources.filesystem import materialize
from lanewright.warehouse.star import build_star
from tests.support import by_key, dijkstra, run_duckdb_query, loads

CUTOFF = queries.HOLDOUT_START_DATE


@pytest.fixture(scope="module")
def enriched(spark, medium_dir):
    return materialize(
        build_star(dataset.raw_loads(spark, medium_dir)).int_loads_unique
    )


def assert_within_rank(estimate, values, probability, rank_error):
    sorted_values = sorted(map(float, values))
    n = len(values)
    min_rank = max(math.floor((probability - rank_error) * n), 1)
    max_rank = min(math.ceil((probability + rank_error) * n), n)
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_approx_outlier_bounds_are_within_rank_error(spark, medium_dir):
    sql = "SELECT book_price, source_price, pnl FROM usable_loads WHERE NOT price_analysis_exclude_flag"
    eligible_loads = run_duckdb_query(medium_dir, crosscheck.inline_dependencies(sql))
    bounds = queries.approx_price_outlier_bounds(spark, medium_dir).collect()
    assert len(bounds) == 3
    for row in bounds:
        values = [load[row.metric] for load in eligible_loads if load[row.metric]]
        assert row.n == len(values)
        assert_within_rank(row.lower_bound, values, 0.01, 0.001)
        assert_within_rank(row.upper_bound, values, 0.99, 0.001)


def test_approx_lane_medians_are_within_rank_error(spark, medium_dir):
    sql = """SELECT lane, list(mileage_raw) AS miles, list(book_price) AS prices FROM usable_loads
        WHERE is_delivered AND mileage_raw > 0 AND book_price > 0 GROUP BY lane"""
    medians = by_key(
        queries.approx_lane_medians(spark, medium_dir),
        "lane",
        "n",
        "median_mileage",
        "median_book_price",
    )
    for lane in run_duckdb_query(medium_dir, crosscheck.inline_dependencies(sql)):
        n, miles, price = medians.pop(lane["lane"])
        assert n == len(lane["miles"])
        assert_within_rank(miles, lane["miles"], 0.5, 0.01)
        assert_within_rank(price, lane["prices"], 0.5, 0.01)
    assert not medians


def test_routed_mileage_matches_dijkstra(spark, awkward_dir):
    endpoints_sql = "pickup_city || ',' || pickup_state AS a, delivery_city || ',' || delivery_state AS b"
    edges_sql = f"""SELECT DISTINCT {endpoints_sql}, lane_median_mileage FROM stage_loads JOIN enrich_loads USING (load_id)
        WHERE NOT lane_format_invalid_flag AND lane_median_mileage IS NOT NULL"""
    unresolved_sql = f"SELECT lane, {endpoints_sql}, count(*) AS n FROM usable_loads WHERE mileage_unresolved_flag GROUP BY ALL"
    edges = [
        tuple(row.values())
        for row in run_duckdb_query(
            awkward_dir, crosscheck.inline_dependencies(edges_sql)
        )
    ]
    expected = {
        row["lane"]: (row["n"], *dijkstra(edges, row["a"]).get(row["b"], (None, None)))
        for row in run_duckdb_query(
            awkward_dir, crosscheck.inline_dependencies(unresolved_sql)
        )
    }
    routes = queries.route_unresolved_mileage(spark, awkward_dir)
    assert by_key(routes, "lane", "unresolved_loads", "route_miles", "legs") == expected
    assert any(legs and legs > 1 for *_, legs in expected.values())


def test_price_model_outperforms_flat_rate_baseline_on_holdout(enriched):
    mileages = enriched.select("load_id", "mileage_final")
    predictions = (
        predict_book_prices(enriched, CUTOFF).join(mileages, "load_id").toPandas()
    )
    price = predictions.book_price.astype(float)
    miles = predictions.mileage_final.astype(float)
    is_holdout = predictions.held_out
    baseline = miles * (price / miles)[~is_holdout].median()
    assert is_holdout.sum() >= 1000
    assert (predictions.expected_price / price - 1).abs()[is_holdout].median() < 0.5 * (
        baseline / price - 1
    ).abs()[is_holdout].median()
    assert 0 < predictions.suspect.mean() < 0.02


def test_holdout_prices_do_not_leak_into_predictions(enriched):
    # Simulate data entry errors by multiplying every held-out price by 100.
    corrupted_price = F.when(
        F.col("pickup_date") >= CUTOFF, F.col("book_price") * 100
    ).otherwise(F.col("book_price"))
    before = by_key(predict_book_prices(enriched, CUTOFF), "load_id", "expected_price")
    after = predict_book_prices(
        enriched.withColumn("book_price", corrupted_price), CUTOFF
    )
    assert by_key(after, "load_id", "expected_price") == pytest.approx(before)
    assert (
        after.where("held_out").agg(F.avg(F.col("suspect").cast("int"))).first()[0]
        > 0.99
    )


def test_late_risk_ranks_holdout_loads_without_label_leakage(enriched):
    holdout = predict_late_delivery_risk(enriched, CUTOFF).where("held_out").toPandas()
    late_scores = holdout.late_risk[holdout.was_late].to_numpy()
    on_time_scores = holdout.late_risk[~holdout.was_late].to_numpy()
    assert len(holdout) >= 1000
    assert np.mean(late_scores[:, None] > on_time_scores[None, :]) > 0.78

    delayed_delivery = F.expr(
        f"delivery_date + IF(pickup_date >= '{CUTOFF}', INTERVAL 90 DAYS, INTERVAL 0 DAYS)"
    )
    all_late = predict_late_delivery_risk(
        enriched.withColumn("delivery_date", delayed_delivery), CUTOFF
    ).where("held_out")
    assert by_key(all_late, "load_id", "late_risk") == pytest.approx(
        dict(zip(holdout.load_id, holdout.late_risk)), abs=1e-6
    )
