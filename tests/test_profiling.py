"""Tests for profiling and audits, using inputs with known results and schemas other than the raw table's."""

import re
from bisect import bisect
from collections import Counter
from decimal import Decimal
from statistics import NormalDist

import numpy as np
import pytest

from lanewright import crosscheck
from lanewright.audits.prices import mask_price_metrics, compute_nonzero_stats
from lanewright.audits.problems import find_problem_rows
from lanewright.profiling import columns, distributions, queries
from lanewright.schema import RAW_COLUMNS
from tests.support import (
    by_key,
    run_duckdb_query,
    make_df,
    loads,
    get_physical_plan,
    collect_sorted_rows,
)


def make_numeric_df(spark, values, data_type="double"):
    return make_df(spark, f"x {data_type}", [(value,) for value in values])


def test_profile_columns_supports_arbitrary_schemas(spark):
    rows = [(float("nan"), " \t", 1, 1, [1]), (0.0, "a", None, None, None)]
    profile_df = columns.profile_columns(
        make_df(
            spark, "rate double, `a b` string, n int, n_1 int, list array<int>", rows
        )
    )
    assert by_key(
        profile_df,
        "column_name",
        "empty_like_total",
        "constant_value",
        "equals_base_column",
    ) == {
        "rate": (2, "0.0", None),
        "a b": (1, None, None),
        "n": (1, "1", None),
        "n_1": (1, "1", True),
        "list": (1, "[1]", None),
    }


def test_profiles_scan_each_column_once_and_prune_unused_columns(spark, small_dir):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]",
        get_physical_plan(queries.profile_raw_loads(spark, small_dir)),
    )
    assert len(scans) == 4
    assert sorted(re.findall(r"(\w+)#", ",".join(scans))) == sorted(RAW_COLUMNS)
    crossings_plan = get_physical_plan(queries.period_crossings(spark, small_dir))
    assert (
        "ReadSchema: struct<pickup_date:timestamp_ntz,delivery_date:timestamp_ntz>"
        in crossings_plan
    )
    assert (
        "PushedFilters: [IsNotNull(pickup_date), IsNotNull(delivery_date)]"
        in crossings_plan
    )


def test_approx_distinct_is_within_five_percent_and_exact_at_low_cardinality(
    spark, medium_dir
):
    sql = "SELECT column_name, count(value) AS n, count(DISTINCT value) AS different FROM raw_cells GROUP BY ALL"
    profile_df = queries.approx_distinct_profile(spark, medium_dir)
    estimates = by_key(profile_df, "column_name", "non_null_count", "approx_distinct")
    for exact in run_duckdb_query(medium_dir, crosscheck.inline_dependencies(sql)):
        assert estimates.pop(exact["column_name"]) == (
            exact["n"],
            pytest.approx(exact["different"], rel=0.05),
        )
    assert not estimates
    assert collect_sorted_rows(
        columns.approx_distinct_values(
            make_numeric_df(spark, ["", " ", "", None], "string")
        )
    ) == [("x", 3, 2)]


def test_approx_distinct_ignores_duplicates_and_row_order(spark):
    df = spark.range(60_000, numPartitions=1).selectExpr(
        "id", "id % 1500 AS some", "id % 9000 AS many"
    )
    duplicated_df = df.union(df).repartition(5)
    baseline = collect_sorted_rows(columns.approx_distinct_values(df))
    assert collect_sorted_rows(columns.approx_distinct_values(duplicated_df)) == [
        (name, 2 * n, distinct) for name, n, distinct in baseline
    ]


def test_iqr_fences_ignore_zeros_and_nulls(spark):
    df = make_numeric_df(spark, [1, 2, 3, 4, 100, 0, None], "decimal(18,2)")
    assert collect_sorted_rows(distributions.iqr_outliers(df, ["x"])) == [
        ("x", 5, 2, -1, 7, 1, 20)
    ]


def test_price_on_iqr_fence_is_not_an_outlier(spark):
    df = make_numeric_df(spark, [0.1, 0.2, 0.3, 0.6, 1.2], "decimal(18,2)")
    assert collect_sorted_rows(
        distributions.iqr_outliers(df, ["x"]), "upper_fence", "n_outliers"
    ) == [(1.2, 0)]


def test_normality_test_uses_population_moments_and_requires_eight_values(spark):
    stats = distributions.normality_test(
        make_numeric_df(spark, [1, 2, 3, 10]), ["x"]
    ).first()
    assert (stats.skewness, stats.excess_kurtosis) == pytest.approx(
        (1.018234, -0.7696), abs=1e-6
    )
    assert (stats.skew_label, stats.tail_label, stats.k2) == (
        "right-skewed",
        "lighter tails than normal",
        None,
    )
    assert collect_sorted_rows(
        distributions.normality_test(make_numeric_df(spark, [0.1] * 9), ["x"])
    ) == [("x", 9, *[None] * 7)]


def test_omnibus_statistic_matches_reference_value(spark):
    # The weights of eleven men, from Shapiro and Wilk (1965).
    weights_df = make_numeric_df(
        spark, [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236]
    )
    assert distributions.normality_test(weights_df, ["x"]).first().k2 == pytest.approx(
        13.034263, abs=1e-6
    )


def test_normality_is_rejected_for_uniform_but_not_normal_sample(spark):
    grid = [(n + 0.5) / 500 for n in range(500)]
    df = make_df(
        spark, "bell double, flat double", [(NormalDist().inv_cdf(p), p) for p in grid]
    )
    rejections = by_key(
        distributions.normality_test(df, df.columns), "variable", "reject_normality"
    )
    assert rejections == {"bell": False, "flat": True}


def test_histogram_bins_include_lower_edge_and_last_bin_includes_max(spark):
    df = make_numeric_df(spark, [0.1, 0.3, 0.3, 0.5], "decimal(18,2)")
    assert by_key(distributions.histogram(df, ["x"], bins=4), "bin", "row_count") == {
        1: 1,
        2: 0,
        3: 2,
        4: 1,
    }
    assert distributions.histogram(make_numeric_df(spark, [7, 7]), ["x"]).isEmpty()


def test_qq_points_match_numpy(spark, awkward_dir):
    population = run_duckdb_query(awkward_dir, crosscheck.statement("priced_values"))
    points = (
        queries.normal_quantile_points(spark, awkward_dir).orderBy("grid_pct").collect()
    )
    grid = np.arange(1, 100) / 100
    normal_quantiles = [NormalDist().inv_cdf(p) for p in grid]
    for variable in ("book_price", "rate_per_mile"):
        sample_quantiles = np.quantile(
            [row["value"] for row in population if row["variable"] == variable], grid
        )
        fit = (
            *np.polyfit(normal_quantiles, sample_quantiles, 1),
            np.corrcoef(normal_quantiles, sample_quantiles)[0, 1],
        )
        expected = [
            (percent, x, y, *fit)
            for percent, x, y in zip(range(1, 100), normal_quantiles, sample_quantiles)
        ]
        np.testing.assert_allclose(
            [row[1:] for row in points if row.variable == variable], expected, rtol=1e-9
        )


def test_constant_column_has_flat_qq_plot_and_null_correlation(spark):
    points_df = distributions.qq_points(make_numeric_df(spark, [2.3] * 5), ["x"])
    assert set(
        collect_sorted_rows(
            points_df, "sample_quantile", "slope", "intercept", "correlation"
        )
    ) == {(2.3, 0, 2.3, None)}


def test_sample_of_priced_rows_matches_population_distribution(spark, medium_dir):
    sample_df = queries.seeded_load_sample(spark, medium_dir)
    sample = collect_sorted_rows(sample_df)
    priced_rows = run_duckdb_query(medium_dir, crosscheck.statement("priced_rows"))
    population = [tuple(row[name] for name in sample_df.columns) for row in priced_rows]
    assert len(sample) == 5000
    assert Counter(sample) <= Counter(population)
    for index in map(sample_df.columns.index, ["book_price", "pickup_date"]):
        sample_values, all_values = (
            sorted(row[index] for row in rows if row[index] is not None)
            for rows in (sample, population)
        )
        cdf_diffs = (
            abs(
                bisect(sample_values, x) / len(sample)
                - bisect(all_values, x) / len(population)
            )
            for x in all_values
        )
        assert max(cdf_diffs) < 0.03


def test_find_problem_rows_checks_by_column_type_and_skips_excluded_columns(spark):
    rows = [(1, " ", 0, False), (2, "\t", 5, False), (3, "a", 0, None)]
    df = make_df(spark, "key int, text string, n int, flag boolean", rows)
    assert collect_sorted_rows(find_problem_rows(df, ["key"])) == [
        (1, ["text:blank", "n:zero"], 2),
        (3, ["n:zero", "flag:null"], 2),
    ]
    assert collect_sorted_rows(
        find_problem_rows(df, ["key"], exclude=["n", "flag"])
    ) == [(1, ["text:blank"], 1)]


def test_nonzero_stats_round_half_away_from_zero(spark):
    rows = [(1, "a", -0.01, 2.67), (2, "a", -0.02, 2.68), (3, "a", 0, 0.0)]
    df = make_df(
        spark, "load_id int, key string, money decimal(18,2), rate double", rows
    )
    stats = compute_nonzero_stats(df, "key", ["money", "rate"]).first()
    assert (stats.row_count, stats.money_n) == (3, 2)
    assert stats.money_avg == stats.money_median == Decimal("-0.02")
    assert stats.rate_avg == stats.rate_median == Decimal("2.68")


def test_exclude_mode_masks_outliers_per_metric(spark):
    fact_df = spark.sql(
        "SELECT 9 book_price, 7 source_price, 2 pnl, 3 book_price_per_mile, false price_analysis_exclude_flag, "
        "true book_price_outlier_flag, false source_price_outlier_flag, false pnl_outlier_flag"
    )
    assert mask_price_metrics(fact_df).first()[:4] == (9, 7, 2, 3)
    assert mask_price_metrics(fact_df, "exclude").first()[:4] == (None, 7, 2, None)
    with pytest.raises(ValueError, match="outliers_mode"):
        mask_price_metrics(fact_df, "ignore")
