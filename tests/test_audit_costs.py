"""Tests that audits and checks avoid running expensive operations on most load rows."""

from lanewright import tuning
from lanewright.audits.prices import lane_price_stats
from lanewright.operators.quantiles import group_medians
from lanewright.schema import PRICE_METRICS
from lanewright.warehouse.outliers import (
    BOUND_COLUMNS,
    OUTLIER_FLAGS,
    flag_price_outliers,
)
from tests.support import (
    make_df,
    loads,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)


def test_flags_outliers_against_fractional_cent_bounds_without_upcasting(spark):
    amounts = ["-5.01", "-5.00", "0", "7.00", "7.01", None]
    prices = make_df(
        spark,
        ", ".join(f"{name} decimal(18,2)" for name in PRICE_METRICS),
        [(x, x, x) for x in amounts],
    )
    bound_values = ("-5.009", "7.009", "-5", "7", "-4.999", "6.999")
    bounds = make_df(
        spark,
        ", ".join(f"{name} decimal(31,11)" for name in BOUND_COLUMNS),
        [bound_values],
    )
    flagged = flag_price_outliers(prices, bounds)
    assert flagged.columns == [*PRICE_METRICS, *BOUND_COLUMNS, *OUTLIER_FLAGS]
    assert "as decimal(31,11)" not in get_physical_plan(flagged)
    all_flagged = (True, True, True)
    pnl_flagged = (False, False, True)
    none_flagged = (False, False, False)
    flags = [row[1:] for row in collect_sorted_rows(flagged, "pnl", *OUTLIER_FLAGS)]
    assert flags == [
        all_flagged,
        pnl_flagged,
        none_flagged,
        pnl_flagged,
        all_flagged,
        none_flagged,
    ]


def test_counts_group_sizes_when_hot_key_list_may_omit_a_large_group(spark, written):
    df = make_df(
        spark,
        "key string, value decimal(18,2)",
        [(key, n) for n, key in enumerate("aaaabbbc")],
    )
    hot_keys = make_df(spark, "key string, count int", [("a", 4)])
    with settings(spark, {tuning.SMALL_GROUP_ROWS.key: "2"}):
        medians = group_medians(df, "key", ["value"], "value", busiest=hot_keys)
    assert collect_sorted_rows(written[0]) == [("a",), ("b",)]
    assert collect_sorted_rows(medians) == [("a", 1.5), ("b", 5), ("c", 7)]
