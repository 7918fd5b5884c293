"""Data cleaning audits: errors per lane, exclusion counts and raw-to-fact reconciliation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewright.functions.numbers import percent, total_or_zero
from lanewright.functions.text import is_missing
from lanewright.operators.reshape import aggregate_rows, alias_columns, stack
from lanewright.schema import DATE_RULES, PRICE_METRICS, ZERO_CHECK_COLUMNS
from lanewright.warehouse.enrichment import EXCLUSION_RULES, filter_fact_eligible

ANY_REASON = "any reason (distinct loads)"
OUTCOMES = ("blank_id", "surplus_copy", *EXCLUSION_RULES, "both_reasons", "in_fact")


def lane_quality_summary(enriched_df: DataFrame) -> DataFrame:
    """Count fact-eligible loads with zero values, imputed mileage or out-of-order dates per lane."""

    def count_flags(names: list[str]) -> dict:
        return {name: F.count_if(f"{name}_flag") for name in names}

    error_count = F.col("zero_entry_count") + F.col("date_order_flag_count")
    aggregates = {
        "lane": F.min("lane"),
        "loads_total": F.count("*"),
        **count_flags(
            [
                *(f"zero_{name}" for name in ZERO_CHECK_COLUMNS),
                "mileage_imputed",
                "mileage_unresolved",
            ]
        ),
        "zero_entries_total": F.sum("zero_entry_count"),
        **count_flags(list(DATE_RULES)),
        "date_order_mismatches_total": F.sum("date_order_flag_count"),
        "mismatches_and_zeros_total": F.sum(error_count),
        "loads_with_any_error": F.count_if(error_count > 0),
        "pct_loads_with_error": percent(F.count_if(error_count > 0), F.count("*"), 2),
    }
    return (
        filter_fact_eligible(enriched_df)
        .groupBy("lane_id")
        .agg(*alias_columns(aggregates))
        .drop("lane_id")
    )


def exclusions_by_reason(staged_df: DataFrame) -> DataFrame:
    """Count loads excluded from the fact table per observed reason, plus a total row of distinct excluded loads."""
    flags = {**EXCLUSION_RULES, ANY_REASON: "exclude_from_fact_flag"}
    rows = (
        {"reason": reason, "loads_excluded": F.count_if(flag)}
        for reason, flag in flags.items()
    )
    return aggregate_rows(staged_df, rows).where(
        (F.col("loads_excluded") > 0) | (F.col("reason") == ANY_REASON)
    )


def reconcile_raw_to_fact(raw_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Return row counts and dollar totals per outcome, which sum to the raw table's totals.

    Dropped duplicates are never enumerated. Their totals are those of raw rows with an ID minus those of staged rows.
    """
    aggregates = {
        "row_count": F.count("*"),
        **{f"total_{metric}": F.sum(metric) for metric in PRICE_METRICS},
    }
    raw_outcome = F.when(is_missing("load_id"), "blank_id").otherwise("surplus_copy")
    reasons = F.col("fact_exclusion_reasons")
    staged_outcome = F.when(F.size(reasons) > 1, "both_reasons").otherwise(
        F.coalesce(F.get(reasons, 0), F.lit("in_fact"))
    )

    raw_totals_df = raw_df.groupBy(raw_outcome.alias("outcome")).agg(
        *alias_columns(aggregates)
    )
    staged_totals_df = stack(
        staged_df.groupBy(staged_outcome.alias("outcome")).agg(
            *alias_columns(aggregates)
        ),
        [
            {"outcome": F.col("outcome"), **{name: F.col(name) for name in aggregates}},
            {"outcome": "surplus_copy", **{name: -F.col(name) for name in aggregates}},
        ],
    )

    def build_outcome_totals(outcome: str) -> dict:
        totals = {
            name: total_or_zero(F.sum(F.when(F.col("outcome") == outcome, F.col(name))))
            for name in aggregates
        }
        return {
            "outcome": outcome,
            **totals,
            "row_count": totals["row_count"].cast("bigint"),
        }

    return aggregate_rows(
        raw_totals_df.unionByName(staged_totals_df), map(build_outcome_totals, OUTCOMES)
    )
