"""Column profiling for any table. Each profile scans every column once."""

import re
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField, StructType

from lanewright.functions.logic import any_of
from lanewright.functions.numbers import percent
from lanewright.functions.text import is_white_space, quoted
from lanewright.operators.reshape import aggregate_rows, alias_columns, stack, union_all
from lanewright.schema import get_type_family

CATEGORICAL_COLUMNS = (
    "carrier_name",
    "shipper_name",
    "lane",
    "equipment_type",
    "sourcing_channel",
    "vip_carrier",
    "carrier_on_time_to_pickup",
    "carrier_on_time_to_delivery",
    "carrier_on_time_overall",
    "load_booked_autonomously",
    "load_sourced_autonomously",
    "load_was_cancelled",
    "contracted_load",
    "carrier_dropped_us_count",
    "carrier_rating",
)

# 2^14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def _value(field: StructField) -> Column:
    """Return the field's column with NaN replaced by null."""
    value = F.col(quoted(field.name))
    return (
        F.when(~F.isnan(value), value)
        if isinstance(field.dataType, (DoubleType, FloatType))
        else value
    )


def _equals_base_column(field: StructField, schema: StructType) -> Column:
    base_name = re.sub(r"_[12]\Z", "", field.name)
    if base_name == field.name or base_name not in schema.names:
        return F.lit(None).cast("boolean")
    duplicate = _value(field)
    original = _value(schema[base_name])
    if field.dataType != schema[base_name].dataType:
        duplicate = duplicate.cast("string")
        original = original.cast("string")
    return F.count_if(~duplicate.eqNullSafe(original)) == 0


def _build_profile_metrics(field: StructField, schema: StructType) -> dict[str, Any]:
    type_family = get_type_family(field.dataType)
    value = _value(field).cast("string") if type_family == "other" else _value(field)
    return {
        "column_name": field.name,
        "data_type": type_family,
        "row_count": F.count("*"),
        "non_missing_count": F.count(value),
        "blank_string_count": (
            F.count_if(is_white_space(value)) if type_family == "text" else 0
        ),
        "zero_count": F.count_if(value == 0) if type_family == "number" else 0,
        "is_constant": F.min(value).eqNullSafe(F.max(value)),
        "least_value": F.min(value).cast("string"),
        "equals_base_column": _equals_base_column(field, schema),
    }


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with missing, blank and zero counts, and whether it is constant or duplicates another.

    A column named after another plus ``_1`` or ``_2`` is treated as a duplicate header and compared with it row by row.
    """
    # A single aggregate over all columns is too wide for Spark codegen and is much slower than one per type family.
    metrics = union_all(
        aggregate_rows(
            df,
            (
                _build_profile_metrics(field, df.schema)
                for field in df.schema
                if get_type_family(field.dataType) == type_family
            ),
        )
        for type_family in dict.fromkeys(
            get_type_family(field.dataType) for field in df.schema
        )
    )
    row_count, blank_count, zero_count = (
        F.col(name).cast("bigint")
        for name in ("row_count", "blank_string_count", "zero_count")
    )
    missing_count = row_count - F.col("non_missing_count")
    empty_like_count = missing_count + blank_count + zero_count
    truncated_timestamp = F.substring_index("least_value", ".", 1)
    display_value = F.when(
        F.col("data_type") == "timestamp", truncated_timestamp
    ).otherwise(F.col("least_value"))
    return metrics.select(
        "column_name",
        "data_type",
        "row_count",
        missing_count.alias("missing_count"),
        "non_missing_count",
        percent(missing_count, row_count, 1).alias("missing_pct"),
        blank_count.alias("blank_string_count"),
        zero_count.alias("zero_count"),
        empty_like_count.alias("empty_like_total"),
        percent(empty_like_count, row_count, 1).alias("empty_like_pct"),
        "is_constant",
        F.when(F.col("is_constant"), display_value).alias("constant_value"),
        "equals_base_column",
    )


def approx_distinct_values(df: DataFrame) -> DataFrame:
    """Return each column's exact non-null count and approximate distinct count (exact at very low cardinality)."""

    def build_metrics(field: StructField) -> dict[str, Any]:
        value = _value(field)
        if get_type_family(field.dataType) == "boolean":
            distinct_count = F.bit_count(
                F.coalesce(F.bit_or(value.cast("int") + 1), F.lit(0))
            ).cast("bigint")
        else:
            # Hash first so the sketch accepts any type and counts empty strings, which it would otherwise skip.
            hashed = F.when(value.isNotNull(), F.xxhash64(value))
            sketch = F.hll_sketch_agg(hashed, _SKETCH_BITS)
            # Union the sketch with itself so the estimate depends only on the set of values, not on insertion order.
            distinct_count = F.hll_sketch_estimate(F.hll_union(sketch, sketch))
        return {
            "column_name": field.name,
            "non_null_count": F.count(value),
            "approx_distinct": distinct_count,
        }

    return aggregate_rows(df, map(build_metrics, df.schema))


def value_counts(
    df: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS
) -> DataFrame:
    """Count rows per column and value, including nulls. Values are cast to strings."""
    values = stack(
        df,
        (
            {"column_name": name, "value": F.col(quoted(name)).cast("string")}
            for name in columns
        ),
    )
    return values.groupBy("column_name", "value").agg(F.count("*").alias("row_count"))


def find_pattern_violations(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Return the non-null values that do not match the regex ``pattern``, with their row counts."""
    value = F.col(quoted(column))
    return (
        df.where(~value.rlike(pattern))
        .groupBy(value)
        .agg(F.count("*").alias("row_count"))
    )


def find_attribute_conflicts(
    df: DataFrame, key: str, attributes: Mapping[str, str]
) -> DataFrame:
    """Return non-null keys with conflicting attribute values. ``attributes`` maps output names to source columns."""
    aggregations = {}
    for name, column in attributes.items():
        values = F.collect_set(column)
        aggregations |= {name: F.sort_array(values), f"n_{name}": F.size(values)}
    combinations = (
        df.where(F.col(key).isNotNull()).select(key, *attributes.values()).distinct()
    )
    return (
        combinations.groupBy(key)
        .agg(*alias_columns(aggregations))
        .where(any_of(F.col(f"n_{name}") > 1 for name in attributes))
    )


def carrier_attribute_conflicts(raw: DataFrame) -> DataFrame:
    """Return the carriers whose rating or VIP status differs between rows."""
    return find_attribute_conflicts(
        raw,
        "carrier_name",
        {"ratings": "carrier_rating", "vip_statuses": "vip_carrier"},
    )
