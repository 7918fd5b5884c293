"""Profiling of implausible prices, margins and mileages in the raw table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewright.functions.loads import is_active, is_cancelled, is_priced, rate_per_mile
from lanewright.functions.logic import any_of
from lanewright.functions.numbers import exact, percent
from lanewright.operators.ranking import top_rows
from lanewright.operators.reshape import (
    alias_columns,
    stack,
    union_all,
    with_summary_columns,
)
from lanewright.operators.sampling import seeded_sample
from lanewright.schema import PRICE_METRICS

NUMERIC_COLUMNS = (*PRICE_METRICS, "mileage", "carrier_rating")


def priced_rows(raw: DataFrame) -> DataFrame:
    """Filter to active rows with a positive book price and mileage, and add ``rate_per_mile``."""
    return raw.where(is_priced()).withColumn("rate_per_mile", rate_per_mile())


def sample_priced_rows(raw: DataFrame, n: int = 5000, seed: int = 42) -> DataFrame:
    """Return a reproducible uniform sample of priced rows, for tests and plots that cannot handle the full table."""
    population = raw.where(is_priced()).select(
        "load_id", "lane", "pickup_date", "book_price", "mileage"
    )
    return seeded_sample(population, n, seed).withColumn(
        "rate_per_mile", rate_per_mile()
    )


def negatives_and_zero_mileage(
    raw: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Return one row per raw row and ``finding``: a negative value in any of ``columns``, or zero mileage."""
    findings = {
        "negative_value": any_of(F.col(name) < 0 for name in columns),
        "zero_mileage": F.col("mileage") == 0,
    }
    output_columns = ["load_id", "lane", *columns]
    cases = (
        {"finding": finding, "applies": condition}
        for finding, condition in findings.items()
    )
    return (
        stack(raw.where(any_of(findings.values())), cases, keep=output_columns)
        .where("applies")
        .select("finding", *output_columns)
    )


def pnl_tolerance_audit(
    raw: DataFrame, abs_tol: float = 0.01, rel_tol: float = 0.00001
) -> DataFrame:
    """Return rows whose reported margin is out of tolerance, each with the overall mismatch count and percentage.

    A row with a reported margin but no source price cannot be reconciled and counts as a mismatch.
    """
    error = F.abs(F.col("book_price") - F.col("source_price") - F.col("pnl"))
    exceeds_tolerance = error > exact(abs_tol) + exact(rel_tol) * F.abs("pnl")
    is_mismatch = (
        F.isnotnull("book_price")
        & F.isnotnull("pnl")
        & (F.isnull("source_price") | exceeds_tolerance)
    )
    mismatch_count = F.count_if(is_mismatch)
    totals = raw.agg(
        mismatch_count.alias("mismatch_rows"),
        percent(mismatch_count, F.count("*"), 1).alias("mismatch_pct"),
    )
    return with_summary_columns(
        raw.where(is_mismatch).select("load_id", *PRICE_METRICS), totals
    )


def price_status_audit(raw: DataFrame) -> DataFrame:
    """Count cancelled rows with a price and active rows with a zero price, per raw ``lane`` value and in total."""
    conditions = {
        "cancelled_with_price": is_cancelled() & (F.col("book_price") > 0),
        "active_zero_price": is_active()
        & ((F.col("book_price") == 0) | (F.col("source_price") == 0)),
    }
    counts = alias_columns(
        {name: F.count_if(condition) for name, condition in conditions.items()}
    )
    counts_by_lane = raw.where(any_of(conditions.values())).groupBy("lane").agg(*counts)
    total = counts_by_lane.agg(
        *alias_columns({name: F.coalesce(F.sum(name), F.lit(0)) for name in conditions})
    )
    return counts_by_lane.select(F.lit(False).alias("is_total"), "*").unionByName(
        total.withColumn("is_total", F.lit(True)), allowMissingColumns=True
    )


def _select_extreme_rows(
    df: DataFrame,
    sort_orders: Mapping[str, Column],
    tie_breakers: Sequence[str],
    k: int,
) -> DataFrame:
    tie_break_order = [F.asc_nulls_last(name) for name in tie_breakers]
    return union_all(
        top_rows(df, [order, *tie_break_order], k).select(
            F.lit(side).alias("side"), "*"
        )
        for side, order in sort_orders.items()
    )


def rate_per_mile_extremes(raw: DataFrame, k: int = 8) -> DataFrame:
    """Return the ``k`` highest and lowest rates per mile, which indicate very short hauls or likely price typos."""
    rows = priced_rows(raw).select(
        "load_id", "lane", "book_price", "mileage", "rate_per_mile"
    )
    sort_orders = {"highest": F.desc("rate_per_mile"), "lowest": F.asc("rate_per_mile")}
    return _select_extreme_rows(rows, sort_orders, ["load_id", "lane", "book_price"], k)


def pnl_extremes(raw: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` largest reported losses and gains."""
    rows = raw.where("pnl IS NOT NULL").select(
        "load_id", "lane", *PRICE_METRICS, "mileage"
    )
    sort_orders = {"loss": F.asc("pnl"), "gain": F.desc("pnl")}
    return _select_extreme_rows(
        rows,
        sort_orders,
        ["load_id", "lane", "book_price", "source_price", "mileage"],
        k,
    )
