"""Stable shard assignment using jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the shard count, so no hash ring or lookup table is needed. When shards are
added, a row either keeps its shard or moves to a new one, and only the rows needed to fill the new shards move.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewright.llm.batches import column, prepare_workers
from lanewright.operators.ranking import rank_rows
from lanewright.sources.tables import VersionedOutput

# The multiplier of the published algorithm's linear congruential generator.
_LCG_MULTIPLIER = 2862933555777941757


def jump_hash(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Map each 64-bit key to a shard: the last value below ``n_shards`` in the jump sequence seeded by that key."""
    shards = np.zeros(len(keys), np.int32)
    active = np.arange(len(keys))
    states = keys.astype(np.uint64)
    while len(active):
        states = states * _LCG_MULTIPLIER + 1
        targets = (shards[active] + 1) * (2.0**31 / ((states >> 33) + 1))
        in_range = targets < n_shards
        active = active[in_range]
        states = states[in_range]
        shards[active] = targets[in_range]
    return shards


def assign_shards(
    df: DataFrame,
    n_shards: int,
    key_column: str = "doc_id",
    shard_column: str = "shard",
) -> DataFrame:
    """Add a shard id in ``[0, n_shards)`` to each row, without a shuffle.

    The key is hashed as a string, so widening its type does not change the assignment. Only the key is hashed: equal
    keys share a shard, as do all null keys. All rows and columns are preserved, except that an existing
    ``shard_column`` is overwritten.
    """
    if not 0 < n_shards < 2**31:
        raise ValueError("The number of shards must be a positive 32-bit integer.")
    prepare_workers(df.sparkSession)

    @F.arrow_udf("int")
    def compute_shard(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy(), n_shards))

    return df.withColumn(
        shard_column, compute_shard(F.xxhash64(column(key_column).cast("string")))
    )


def find_rows_to_move(
    df: DataFrame, n_shards: int, added: int, key_column: str = "doc_id"
) -> DataFrame:
    """Return the rows that are reassigned when ``n_shards`` increases by ``added``, with their new ``shard``."""
    return assign_shards(df, n_shards + added, key_column).where(
        F.col("shard") >= n_shards
    )


def assign_slots(sharded: DataFrame, key_column: str = "doc_id") -> DataFrame:
    """Add or overwrite ``slot``, the zero-based row number within each ``shard``, ordered by key.

    Uses a distributed sort, so a shard does not have to fit in one task. The input is read twice. Null keys sort
    first, and rows with equal keys get consecutive slots in unspecified order.
    """
    rows = sharded.drop("slot").select(
        "shard",
        column(key_column).alias("key"),
        F.monotonically_increasing_id().alias("copy"),
        F.struct("*").alias("row"),
    )
    ranked = rank_rows(rows, ["shard"], [F.col("key"), F.col("copy")])
    return ranked.select("row.*", (F.col("position") - 1).alias("slot"))


def write_shards(
    df: DataFrame, location: str, n_shards: int, key_column: str = "doc_id"
) -> str:
    """Write a new version at ``location`` as Parquet partitioned by shard, and return the version's directory.

    Rebalancing coalesces small shards into one task and splits large ones into files of the advisory partition size.
    """
    output = VersionedOutput(df.sparkSession, location)
    version_dir = output.begin()
    assign_shards(df, n_shards, key_column).hint(
        "rebalance", "shard"
    ).write.partitionBy("shard").parquet(version_dir)
    output.commit(version_dir)
    return version_dir
