"""Tests for jump consistent hashing against a scalar reference, and for the resulting shard layout."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lanewright.llm import queries
from lanewright.llm.sharding import (
    assign_shards,
    jump_hash,
    assign_slots,
    find_rows_to_move,
    write_shards,
)
from tests.llm.support import documents, with_conflicting_columns
from tests.support import by_key, get_physical_plan, collect_sorted_rows


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**64 - 1)), st.integers(1, 2**31 - 1))
def test_vectorized_jump_hash_matches_scalar_reference(keys, n_shards):
    def scalar_jump_hash(key):
        shard, next_shard = -1, 0
        while next_shard < n_shards:
            shard = next_shard
            key = (key * 2862933555777941757 + 1) % 2**64
            next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
        return shard

    assert jump_hash(np.array(keys, np.uint64), n_shards).tolist() == [
        scalar_jump_hash(key) for key in keys
    ]


def test_adding_shards_rebalances_evenly_and_only_moves_keys_to_new_shards(spark):
    keys = spark.range(20_000).toDF("doc_id")
    before, after = (by_key(assign_shards(keys, n), "doc_id", "shard") for n in (8, 10))
    moved = {key: shard for key, shard in after.items() if shard != before[key]}
    assert moved == by_key(find_rows_to_move(keys, 8, added=2), "doc_id", "shard")
    assert set(moved.values()) == {8, 9}
    assert list(Counter(after.values()).values()) == pytest.approx(
        [2000] * 10, rel=0.08
    )
    assert (
        by_key(
            assign_shards(keys.selectExpr("int(doc_id) AS doc_id"), 8),
            "doc_id",
            "shard",
        )
        == before
    )
    assert "Exchange" not in get_physical_plan(assign_shards(keys, 8))


def test_handles_edge_case_inputs(spark):
    docs = with_conflicting_columns(
        documents(
            spark, [None, "", "x" * 10**6, *["same"] * 50], [None, None, -1, *[7] * 50]
        )
    )
    sharded_df = assign_slots(assign_shards(docs, 3))
    assert sorted(sharded_df.columns) == sorted(docs.columns)
    assert (
        len(
            collect_sorted_rows(
                sharded_df.select("doc_id", "shard", "position").distinct()
            )
        )
        == 3
    )
    sizes = Counter(shard for (shard,) in collect_sorted_rows(sharded_df, "shard"))
    assert collect_sorted_rows(sharded_df, "shard", "slot") == [
        (shard, n) for shard in sorted(sizes) for n in range(sizes[shard])
    ]
    assert sizes.total() == 53
    assert assign_slots(assign_shards(docs.limit(0), 3)).isEmpty()
    with pytest.raises(ValueError, match="positive"):
        assign_shards(docs, 0)


def test_writes_rows_to_assigned_shards(spark, tmp_path):
    docs = documents(spark, map(str, range(100)))
    output_dir = write_shards(docs, str(tmp_path), 4)
    assert collect_sorted_rows(spark.read.parquet(output_dir)) == collect_sorted_rows(
        assign_shards(docs, 4)
    )


def test_manifest_describes_every_document(spark, medium_dir):
    manifest = queries.shard_manifest(spark, medium_dir).orderBy("doc_id").collect()
    docs = (
        pq.read_table(f"{medium_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )
    shard_counts = Counter()
    for row, doc in zip(manifest, docs, strict=True):
        assert (row.size, row.text_crc32) == (
            len(doc["text"].encode()) + 16,
            zlib.crc32(doc["text"].encode()),
        )
        assert row.slot == shard_counts[row.shard] and row.grown_shard in (
            row.shard,
            40,
        )
        shard_counts[row.shard] += 1
    assert set(shard_counts) == set(range(40))
