"""Enrichment of staged loads: surrogate keys, fact table exclusion reasons and mileage imputation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewright.functions.keys import surrogate_key
from lanewright.functions.loads import is_active
from lanewright.functions.logic import all_matching_labels, any_of
from lanewright.operators.joins import Lookup
from lanewright.operators.quantiles import exact_quantiles
from lanewright.schema import LANE_PARTS, NUMBER

# Maps each surrogate key to the staged columns it is derived from.
SURROGATE_KEY_SOURCES = {
    "shipper_id": ("shipper_name",),
    "carrier_id": ("carrier_name",),
    "equipment_id": ("equipment_type",),
    "lane_id": LANE_PARTS,
}

# Maps each fact table exclusion reason to the staged flag that triggers it.
EXCLUSION_RULES = {
    "pickup_after_delivery": "pickup_after_delivery_flag",
    "lane_format_invalid": "lane_format_invalid_flag",
}

# Written as SQL because the published view of the enriched loads is defined by the same expressions.
IMPUTED_MILEAGE = {
    "mileage_raw": "mileage",
    "mileage_final": "IF(zero_mileage_active_flag, coalesce(lane_median_mileage, mileage), mileage)",
    "mileage_imputed_flag": "zero_mileage_active_flag AND lane_median_mileage IS NOT NULL",
    "mileage_unresolved_flag": "zero_mileage_active_flag AND lane_median_mileage IS NULL",
}


def add_surrogate_keys(df: DataFrame) -> DataFrame:
    """Add the shipper, carrier, equipment and lane surrogate keys."""
    return df.withColumns(
        {key: surrogate_key(*columns) for key, columns in SURROGATE_KEY_SOURCES.items()}
    )


def tag_exclusions(
    df: DataFrame, rules: Mapping[str, str] = EXCLUSION_RULES
) -> DataFrame:
    """Add the fact table exclusion flag and reasons. No rows are dropped, so exclusions can be audited."""
    conditions = {reason: F.col(flag) for reason, flag in rules.items()}
    return df.withColumns(
        {
            "fact_exclusion_reasons": all_matching_labels(conditions),
            "exclude_from_fact_flag": any_of(conditions.values()),
        }
    )


def filter_fact_eligible(df: DataFrame) -> DataFrame:
    """Filter to loads eligible for the fact table and add ``is_delivered``."""
    return df.where("NOT exclude_from_fact_flag").withColumn(
        "is_delivered", is_active()
    )


def lane_median_mileage(df: DataFrame) -> DataFrame:
    """Compute each lane's median positive mileage and sample size over active loads, including excluded ones."""
    with_mileage = df.where("NOT load_was_cancelled AND mileage > 0")
    medians = exact_quantiles(with_mileage, ["lane_id"], "mileage", [0.5])
    median = F.col("quantile").cast(NUMBER).alias("lane_median_mileage")
    return medians.select(
        "lane_id", median, F.col("n").alias("lane_nonzero_mileage_count")
    )


def impute_mileage(
    df: DataFrame, medians: DataFrame, show_median: bool = False
) -> DataFrame:
    """Impute zero mileage on active loads with the lane median, or flag it as unresolved. Nulls are not imputed.

    ``show_median`` keeps ``lane_median_mileage`` on every row. Otherwise, if the medians table is too large to
    broadcast, it is joined only to the few loads that need imputation, which avoids shuffling the rest.
    """
    lookup = Lookup(medians.select("lane_id", "lane_median_mileage"), "lane_id")
    if show_median or lookup.fits_broadcast:
        joined = lookup.join(df)
    else:
        needs_median = F.col("zero_mileage_active_flag")
        joined = lookup.join(df.where(needs_median)).unionByName(
            df.where(~needs_median), allowMissingColumns=True
        )
    imputed = joined.withColumns(
        {name: F.expr(sql) for name, sql in IMPUTED_MILEAGE.items()}
    )
    return imputed if show_median else imputed.drop("lane_median_mileage")
