"""Schema inference for CSV exports."""

import csv
from collections import Counter

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from lanewright.functions.fields import has_fields, read_as, split_fields
from lanewright.functions.logic import first_matching_label
from lanewright.functions.text import blank_to_null
from lanewright.schema import FLAG, TEXT, TIME

# Bit flag for each inferable type, narrowest first.
_TYPE_BITS = {"boolean": 1, "integer": 2, "decimal": 4, "timestamp": 8}
_MAX_DIGITS = 38


def deduplicate_names(names: list[str]) -> list[str]:
    """Append ``_1``, ``_2`` and so on to duplicate names, leaving the first occurrence unchanged."""
    occurrences: Counter[str] = Counter()
    unique_names = []
    for name in names:
        unique_names.append(
            f"{name}_{occurrences[name]}" if occurrences[name] else name
        )
        occurrences[name] += 1
    return unique_names


def _read_header(lines: DataFrame) -> str | None:
    return lines.where("line_no = 1").agg(F.min_by("line", "file_id")).first()[0]


def _compatible_type_mask(value: Column) -> Column:
    """Return a bitmask of the types compatible with a value. Cheap checks come first, so at most one regex runs."""
    numeric_mask = F.when(value.contains("."), _TYPE_BITS["decimal"]).otherwise(
        _TYPE_BITS["integer"] | _TYPE_BITS["decimal"]
    )
    type_mask = (
        F.when(
            F.ascii(value) > ord("9"),
            F.when(F.lower(value).isin("true", "false"), _TYPE_BITS["boolean"]),
        )
        .when(
            value.contains(":"),
            F.when(read_as(value, TIME).isNotNull(), _TYPE_BITS["timestamp"]),
        )
        .when(value.rlike(r"\A[+-]?\d++(?:\.\d++)?\z"), numeric_mask)
    )
    return F.coalesce(type_mask, F.lit(0))


def _parse_header_and_records(lines: DataFrame) -> tuple[list[str], DataFrame]:
    """Return the header names and the structurally valid records of matching width, as columns ``_0``, ``_1``, etc."""
    header = _read_header(lines)
    names = (
        [] if header is None else deduplicate_names(next(csv.reader([header])) or [""])
    )
    line = F.col("line")
    num_fields = max(len(names), 1)
    records_df = lines.where(
        (F.col("line_no") != 1) & (line != F.lit(header)) & has_fields(line, num_fields)
    )
    return names, records_df.select(
        split_fields(line, num_fields).alias("fields")
    ).select("fields.*")


def _infer_column_types(names: list[str], records_df: DataFrame) -> DataFrame:
    exploded_df = records_df.select(F.posexplode(F.array("*")))
    values_df = exploded_df.select(
        F.col("pos").alias("index"), F.trim("col").alias("value")
    ).where("value <> ''")
    integer_part = F.substring_index("value", ".", 1)
    stats_df = values_df.groupBy("index").agg(
        F.bit_and(_compatible_type_mask(F.col("value"))).alias("fits"),
        F.count("*").alias("n"),
        F.max(F.octet_length(F.ltrim(integer_part, F.lit("+-")))).alias("whole_digits"),
        F.greatest(
            F.max(F.octet_length("value") - F.octet_length(integer_part)) - 1, F.lit(0)
        ).alias("decimals"),
    )
    fields_df = records_df.sparkSession.tvf.posexplode(
        F.lit(names).cast("array<string>")
    ).toDF("index", "column_name")
    narrowest_type = first_matching_label(
        {name: F.col("fits").bitwiseAND(bit) != 0 for name, bit in _TYPE_BITS.items()}
    )
    return fields_df.join(stats_df, "index", "left").select(
        (F.col("index") + 1).alias("position"),
        "column_name",
        F.coalesce(narrowest_type, F.lit("text")).alias("inferred_type"),
        F.coalesce("n", F.lit(0)).alias("non_missing_count"),
        "whole_digits",
        "decimals",
    )


def _lossless_type(stats: Row) -> DataType:
    if (
        stats.inferred_type in ("integer", "decimal")
        and stats.whole_digits + stats.decimals <= _MAX_DIGITS
    ):
        return DecimalType(stats.whole_digits + stats.decimals, stats.decimals)
    return {"boolean": FLAG, "timestamp": TIME}.get(stats.inferred_type, TEXT)


def _resolve_case_collisions(names: list[str]) -> list[str]:
    """Append underscores until the names are unique ignoring case, as Spark requires."""
    resolved_names: dict[str, str] = {}
    for name in names:
        while name.lower() in resolved_names:
            name += "_"
        resolved_names[name.lower()] = name
    return list(resolved_names.values())


def infer_columns(lines: DataFrame) -> DataFrame:
    """Return the position, name, inferred type and non-missing count of each field in the first file's header.

    There is no sampling: a type must be compatible with the field's value in every structurally valid record.
    """
    return _infer_column_types(*_parse_header_and_records(lines)).drop(
        "whole_digits", "decimals"
    )


def read_csv_inferred(lines: DataFrame) -> DataFrame:
    """Parse structurally valid records with an inferred schema. Blank values become null; other casts are lossless.

    Numeric columns become decimals with the required precision and scale, or stay strings if precision exceeds 38.
    """
    names, records_df = _parse_header_and_records(lines)
    column_stats = zip(
        records_df.columns, sorted(_infer_column_types(names, records_df).collect())
    )
    typed_df = records_df.select(
        *(
            blank_to_null(field).cast(_lossless_type(stats))
            for field, stats in column_stats
        )
    )
    return typed_df.toDF(*_resolve_case_collisions(names))
