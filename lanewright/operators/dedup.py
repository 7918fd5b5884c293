"""Deduplicate rows by key."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewright.functions.keys import fingerprint
from lanewright.functions.text import quoted
from lanewright.operators.joins import Lookup
from lanewright.sources.filesystem import estimated_bytes, materialize
from lanewright.tuning import SMALL_INPUT_BYTES


def drop_blank_ids(df: DataFrame, key: str = "load_id") -> DataFrame:
    """Trim the key and drop rows where it is null or empty."""
    return df.withColumn(key, F.trim(key)).where(F.col(key) != "")


def dedupe_by_id(
    df: DataFrame, key: str = "load_id", order_by: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate by key, keeping the first row in sort order.

    ``order_by`` holds SQL sort expressions. It defaults to all other columns in schema order with nulls last, so
    the result is deterministic regardless of input order or partitioning.

    Filtering on rank 1 lets Spark keep one row per key in each task before the shuffle. A heavily duplicated key
    therefore shuffles only one row per map task.
    """
    sort_exprs = (
        order_by
        or [f"{quoted(name)} NULLS LAST" for name in df.columns if name != key]
        or [quoted(key)]
    )
    rank = F.expr(
        f"row_number() OVER (PARTITION BY {quoted(key)} ORDER BY {', '.join(sort_exprs)})"
    )
    return df.withColumn("_rank", rank).where("_rank = 1").drop("_rank")


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return keys that occur more than once, including null, with their row count in ``copies``."""
    return df.groupBy(key).agg(F.count("*").alias("copies")).where("copies > 1")


def count_identical_rows(
    df: DataFrame, output_columns: Sequence[Column | str]
) -> DataFrame:
    """Return one row per distinct input row, with ``output_columns`` and its total occurrence count in ``twins``.

    The other columns are shuffled only as a fingerprint, which greatly reduces shuffle size for wide tables.
    """
    return df.groupBy(*output_columns, *fingerprint(*df.columns)).agg(
        F.count("*").alias("twins")
    )


def dedupe_with_counts(
    df: DataFrame, key: str = "load_id", reusable: bool = False
) -> DataFrame:
    """Deduplicate non-null keys as in :func:`dedupe_by_id`, adding each key's row count as ``copies``.

    Duplicate keys are usually rare, and counting them scans only the key column. If they fit in a broadcast, only
    their rows are shuffled, and the rest stream from the scan with column pruning. Otherwise all rows are shuffled
    once. Small inputs are always shuffled, since their few file splits would leave cores idle.

    ``reusable`` materializes the shuffled result to shared storage, for callers that read it more than once.
    """
    maybe_materialize = materialize if reusable else lambda frame: frame
    counts = find_duplicate_keys(df, key)
    if estimated_bytes(df) > SMALL_INPUT_BYTES.of(df):
        duplicate_keys = Lookup(materialize(counts), key)
        if duplicate_keys.fits_broadcast:
            unique_rows = duplicate_keys.join(df, "left_anti").withColumn(
                "copies", F.lit(1).cast("bigint")
            )
            return unique_rows.unionByName(
                maybe_materialize(dedupe_by_id(duplicate_keys.join(df, "inner"), key))
            )
        # Regrouping the materialized counts reuses the join's shuffle and tells Spark that the keys are unique.
        counts = duplicate_keys.table.groupBy(key).agg(F.max("copies").alias("copies"))
    # A window count would send all of a key's rows to one task. Spark eliminates this join if the count is unused.
    return (
        maybe_materialize(dedupe_by_id(df, key))
        .join(counts, key, "left")
        .fillna({"copies": 1})
    )


def row_locator(df: DataFrame) -> Column:
    """Return a string ID that is unique per row, even for exact duplicates.

    For Parquet tables it is the file path and row index, which is stable across runs. For other inputs it is a
    generated ID that is valid only for the current evaluation.
    """
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        metadata = None
    if (
        metadata is not None
        and "row_index" in df.select(metadata).schema[0].dataType.names
    ):
        return F.concat_ws("#", metadata["file_path"], metadata["row_index"])
    return F.monotonically_increasing_id().cast("string")
