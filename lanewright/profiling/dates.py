"""Profiling of milestone order in the raw table. Unlike staging, these profiles count equal timestamps as failures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewright.functions.loads import date_order_failures
from lanewright.functions.logic import any_of
from lanewright.functions.numbers import percent
from lanewright.operators.reshape import (
    aggregate_rows,
    alias_columns,
    with_global_aggregates,
)
from lanewright.schema import DATE_RULES


def date_rule_failures(raw: DataFrame) -> DataFrame:
    """Count the rows that fail each date ordering rule. The ``any`` row counts those that fail at least one."""
    rules = date_order_failures(strict=False)
    conditions = {**rules, "any": any_of(rules.values())}
    metrics = (
        {"rule": rule, "failures": F.count_if(fails), "rows": F.count("*")}
        for rule, fails in conditions.items()
    )
    failure_pct = percent(F.col("failures"), F.col("rows"), 2)
    return aggregate_rows(raw, metrics).select(
        "rule", "failures", failure_pct.alias("failure_pct")
    )


def date_anomaly_combinations(raw: DataFrame) -> DataFrame:
    """Count rows per combination of failed rules. Ten rules give at most 1,024 combinations."""
    combinations = raw.groupBy(*alias_columns(date_order_failures(strict=False))).agg(
        F.count("*").alias("row_count")
    )
    anomalies = with_global_aggregates(
        combinations, {"rows": F.sum("row_count")}
    ).where(any_of(map(F.col, DATE_RULES)))
    return anomalies.withColumn(
        "row_pct", percent(F.col("row_count"), F.col("rows"), 2)
    ).drop("rows")


def period_crossings(raw: DataFrame) -> DataFrame:
    """Return a one-row summary of how often pickup and delivery differ in month number, year, and both."""
    month_differs = F.month("pickup_date") != F.month("delivery_date")
    year_differs = F.year("pickup_date") != F.year("delivery_date")
    counts = {
        "different_month": F.count_if(month_differs),
        "different_year": F.count_if(year_differs),
        "different_both": F.count_if(month_differs & year_differs),
    }
    percentages = {
        f"{name}_pct": percent(count, F.count("*"), 2) for name, count in counts.items()
    }
    rows_with_dates = raw.where("pickup_date IS NOT NULL AND delivery_date IS NOT NULL")
    return rows_with_dates.agg(
        *alias_columns({"rows_with_dates": F.count("*"), **counts, **percentages})
    )
