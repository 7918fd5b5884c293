"""Read CSV load exports as lines and parse them into typed records.

A *lines* DataFrame has the columns ``file_id``, ``line_no`` and ``line``, with the header at line 1. It is read from a
directory of files or from an archive table with the same schema. Multiline records are not supported.

When reading a directory, ``file_id`` is a hash of the file path unless the file is under ``file_id=<n>``. A very large
export may be split into chunks under ``file_id=<n>/first_line=<k>``; only the chunk starting at line 1 has a header.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import DataType, StructType

from lanewright.functions.fields import (
    has_fields,
    has_typed_fields,
    read_as,
    says_true,
    split_fields,
)
from lanewright.functions.logic import sum_columns
from lanewright.functions.text import quoted
from lanewright.operators.joins import Lookup
from lanewright.operators.ranking import assign_global_positions
from lanewright.schema import FLAG, RAW_SCHEMA
from lanewright.sources.filesystem import ScratchDir
from lanewright.tuning import LINES_PER_CHUNK

BAD_STRUCTURE = "structure"
BAD_VALUE = "value"
_MIN_LINES_PER_CHUNK = 1000


def restore_files(lines: DataFrame, folder: str) -> None:
    """Restore archived lines to files in a new directory, splitting large files into chunks for parallelism."""
    target_chunk_size = lines.count() // (
        2 * lines.sparkSession.sparkContext.defaultParallelism
    )
    chunk_size = min(
        max(target_chunk_size, _MIN_LINES_PER_CHUNK), LINES_PER_CHUNK.of(lines)
    )
    chunk_window = Window.partitionBy(
        "file_id", F.floor((F.col("line_no") - 1) / chunk_size)
    )
    chunked_df = lines.withColumn(
        "first_line", F.first("line_no").over(chunk_window.orderBy("line_no"))
    )
    sorted_df = chunked_df.sortWithinPartitions(
        "file_id", "first_line", "line_no"
    ).select("file_id", "first_line", "line")
    sorted_df.write.partitionBy("file_id", "first_line").text(folder, lineSep="\n")


def _extract_number_from_path(name: str) -> Column:
    marker = f"/{name}="
    number = F.substring_index(F.substring_index("source_file", marker, -1), "/", 1)
    return F.when(F.col("source_file").contains(marker), number.try_cast("bigint"))


def scan_files(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Recursively read all lines, including empty ones, as a batch or stream. Large files are split across tasks."""
    text_df = reader.text(folder, lineSep="\n", recursiveFileLookup=True)
    return text_df.selectExpr(
        "_metadata.file_path AS source_file",
        "_metadata.file_block_start AS _slice",
        r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS line",
    )


def _file_id() -> Column:
    return F.coalesce(_extract_number_from_path("file_id"), F.xxhash64("source_file"))


def _counted(scanned_df: DataFrame) -> DataFrame:
    return scanned_df.withColumn("_counter", F.monotonically_increasing_id())


def _assign_line_numbers(
    df: DataFrame, scratch: ScratchDir, weight_col: str | None = None
) -> DataFrame:
    # Key the offsets table by path hash instead of path, so it stays broadcastable even with a million splits.
    materialized_df = scratch.keep(df.withColumn("_file", F.xxhash64("source_file")))
    line_no = (
        F.coalesce(_extract_number_from_path("first_line"), F.lit(1))
        + F.col("position")
        - 1
    )
    numbered_df = assign_global_positions(materialized_df, ["_file"], weight_col)
    return numbered_df.withColumns({"file_id": _file_id(), "line_no": line_no}).drop(
        "_file", "position"
    )


def with_line_numbers(scanned_df: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Add ``file_id`` and ``line_no`` to the output of :func:`scan_files` without shuffling its rows."""
    return _assign_line_numbers(_counted(scanned_df), scratch)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files under a directory as numbered lines."""
    return with_line_numbers(scan_files(spark.read, folder), ScratchDir(spark))


def _field(position: int) -> Column:
    return F.expr(f"_fields._{position}")


def _is_well_formed(schema: StructType) -> Column:
    return has_typed_fields(F.col("line"), [field.dataType for field in schema])


def _classify_parse_error(schema: StructType) -> Column:
    return F.when(has_fields(F.col("line"), len(schema)), BAD_VALUE).otherwise(
        BAD_STRUCTURE
    )


def _with_typed_columns(
    lines: DataFrame, fields: Column, schema: StructType
) -> DataFrame:
    typed_cols = {
        field.name: _field(position).try_cast(field.dataType)
        for position, field in enumerate(schema)
    }
    return lines.withColumn("_fields", fields).withColumns(typed_cols)


def parse_records(lines: DataFrame, schema: StructType = RAW_SCHEMA) -> DataFrame:
    """Parse lines into the schema's columns by position and add ``fault``, which is null for well-formed records.

    ``fault`` is ``structure`` for invalid quoting or a wrong field count, and ``value`` for an unparseable timestamp,
    number or boolean. ``line`` is retained only for malformed records.
    """
    line = F.col("line")
    is_malformed = F.isnull("_fields")
    records_df = _with_typed_columns(
        lines, F.when(_is_well_formed(schema), split_fields(line, len(schema))), schema
    )
    error_cols = {
        "fault": F.when(is_malformed, _classify_parse_error(schema)),
        "line": F.when(is_malformed, line),
    }
    return records_df.withColumns(error_cols).drop("_fields")


def select_valid_records(
    records_df: DataFrame, schema: StructType = RAW_SCHEMA
) -> DataFrame:
    """Return ``file_id`` and the typed columns for records without parse errors."""
    return records_df.where("fault IS NULL").selectExpr(
        "file_id", *map(quoted, schema.names)
    )


def split_records(
    scanned_df: DataFrame, scratch: ScratchDir, schema: StructType = RAW_SCHEMA
) -> tuple[DataFrame, DataFrame]:
    """Split non-header lines into valid typed records and rejects with their location, error type and raw text.

    The first pass does no parsing. It materializes only the malformed lines and a count of valid lines per file split,
    which is enough to assign line numbers. Valid records are read directly from the files, with no intermediate copy.
    """
    reject = F.when(~_is_well_formed(schema), F.struct("_counter", "line")).alias(
        "reject"
    )
    grouped = _counted(scanned_df).groupBy("source_file", "_slice", reject)
    validated_df = _assign_line_numbers(
        grouped.agg(F.count("*").alias("lines"), F.min("_counter").alias("_counter")),
        scratch,
        "lines",
    )
    # Headers are expected to fail validation, so the anomalies are valid first lines and malformed later lines.
    anomalies_df = validated_df.where(F.isnull("reject") == (F.col("line_no") == 1))
    anomalies_df = scratch.keep(
        anomalies_df.select("file_id", "source_file", "line_no", "reject.line")
    )

    headerless_files_df = anomalies_df.where("line_no = 1").select("source_file")
    lines = (
        scanned_df
        if headerless_files_df.isEmpty()
        else _drop_header_lines(scanned_df, headerless_files_df, scratch)
    )
    valid_df = _with_typed_columns(
        lines.where(_is_well_formed(schema)),
        split_fields(F.col("line"), len(schema)),
        schema,
    )
    rejected_df = anomalies_df.where("line_no <> 1").withColumn(
        "fault", _classify_parse_error(schema)
    )
    return (
        valid_df.select(_file_id().alias("file_id"), *map(quoted, schema.names)),
        rejected_df.select("file_id", "source_file", "line_no", "fault", "line"),
    )


def _drop_header_lines(
    scanned_df: DataFrame, files_df: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Drop the first line of each file in ``files_df``, computing line numbers only for those files."""
    file_lookup = Lookup(files_df, "source_file")
    numbered_df = _assign_line_numbers(
        file_lookup.join(_counted(scanned_df), "left_semi", spread_by="_counter"),
        scratch,
    )
    unmatched_df = file_lookup.join(scanned_df, "left_anti", spread_by="_slice").select(
        "source_file", "line"
    )
    return unmatched_df.union(
        numbered_df.where("line_no <> 1").select(unmatched_df.columns)
    )


def read_loads_csv(
    spark: SparkSession, folder: str, schema: StructType = RAW_SCHEMA
) -> DataFrame:
    """Read valid records under a directory, applying the schema by position. They are materialized for cheap reuse."""
    records_df = with_line_numbers(
        parse_records(scan_files(spark.read, folder), schema), ScratchDir(spark)
    )
    return select_valid_records(records_df.where("line_no <> 1"), schema)


def parse_text_records(lines: DataFrame, schema: StructType = RAW_SCHEMA) -> DataFrame:
    """Parse structurally valid records into untrimmed string columns named after the schema's fields."""
    valid_df = lines.where(
        (F.col("line_no") != 1) & has_fields(F.col("line"), len(schema))
    )
    string_cols = {name: _field(position) for position, name in enumerate(schema.names)}
    return (
        valid_df.withColumn("_fields", split_fields(F.col("line"), len(schema)))
        .withColumns(string_cols)
        .drop("_fields")
    )


def coerce_types(df: DataFrame, types: Mapping[str, DataType]) -> DataFrame:
    """Cast string columns permissively, so that an invalid value never drops its record.

    Unparseable timestamps and numbers become null and are counted in ``n_unreadable``. Booleans are false unless
    explicitly true.
    """
    string_cols = {name: F.col(quoted(name)) for name in types}
    boolean_cols = {
        name: says_true(string_cols[name]) for name in types if types[name] == FLAG
    }
    cast_cols = {
        name: read_as(string_cols[name], types[name])
        for name in types
        if name not in boolean_cols
    }
    non_null_count = sum_columns(
        [F.lit(0), *(string_cols[name].isNotNull().cast("int") for name in cast_cols)]
    )
    coerced_df = df.withColumns(
        {**boolean_cols, **cast_cols, "n_unreadable": non_null_count}
    )
    return coerced_df.withColumn("n_unreadable", F.col("n_unreadable") - non_null_count)
