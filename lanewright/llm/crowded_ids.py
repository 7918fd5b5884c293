"""Skew handling for ids shared by many rows, such as null or a default value.

Operators partition rows by id, which sends all rows of a skewed id to one task. These helpers give those rows an
alternative partition key. The key depends only on row content, so partitioning is deterministic across task retries.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewright.llm.batches import repartition_without_coalescing
from lanewright.operators.dedup import find_duplicate_keys
from lanewright.operators.joins import Lookup
from lanewright.sources.filesystem import materialize
from lanewright.tuning import IntSetting

# An id with more rows than this is treated as skewed.
ROWS_PER_ID = IntSetting("spark.lanewright.rowsPerId", 256)


def collapse_skewed_ids(texts: DataFrame) -> DataFrame | None:
    """Deduplicate the rows of each skewed id in a table of ``id`` and ``text``. Return None if no id is skewed.

    Each row gets a ``copies`` count and, if its id is skewed, a ``version`` hash that distinguishes it from other texts
    with that id. The text column is not read unless an id is skewed.
    """
    hashed = texts.withColumn("hash", F.xxhash64("id"))
    skewed_keys = (
        find_duplicate_keys(hashed, "hash")
        .where(F.col("copies") > ROWS_PER_ID.of(texts))
        .select("hash")
    )
    if skewed_keys.isEmpty():
        return None
    lookup = Lookup(materialize(skewed_keys), "hash")
    non_skewed = lookup.join(hashed, "left_anti", spread_by="text").select(
        "id", "text", F.lit(1).alias("copies")
    )
    deduped = (
        lookup.join(hashed, "left_semi", spread_by="text")
        .groupBy("id", "text")
        .agg(F.count("*").alias("copies"))
    )
    versions = materialize(deduped.withColumn("version", F.xxhash64("id", "text")))
    return non_skewed.unionByName(versions, allowMissingColumns=True)


def explode_copies(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times with a zero-based ``copy`` index. Large counts are split across tasks."""
    copies = F.col("copies")
    chunk_start = F.col("first")
    chunk_size = F.ceil(F.sqrt(copies))
    chunks = df.where(copies > 1).withColumn(
        "first", F.explode(F.sequence(F.lit(0), copies - 1, chunk_size))
    )
    copy_index = F.explode(
        F.sequence(chunk_start, F.least(chunk_start + chunk_size, copies) - 1)
    )
    exploded = (
        repartition_without_coalescing(chunks, chunks.columns)
        .withColumn("copy", copy_index)
        .drop("first")
    )
    return (
        df.where(copies == 1)
        .withColumn("copy", F.lit(0))
        .unionByName(exploded)
        .drop("copies")
    )
