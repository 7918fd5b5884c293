"""Test sequence packing against naive first-fit, and check that every token round-trips."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lanewright.llm import queries
from lanewright.llm.packing import (
    TournamentTree,
    assemble_sequences,
    pack_documents,
    pack_pieces,
    plan_packing,
)
from tests.llm.support import documents, with_conflicting_columns, words
from tests.support import make_df, collect_sorted_rows


def decode_token_ids(buffer):
    return np.frombuffer(buffer, "<u4").tolist()


def sequence_lengths(pieces, capacity):
    """Return the token count of each sequence, asserting that its pieces are contiguous and fit within capacity."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert max(lengths.values()) <= capacity
    return lengths


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 10), max_size=40))
def test_tournament_tree_matches_linear_first_fit(sizes):
    tree = TournamentTree(10)
    bin_usage = [0] * len(sizes)
    for size in sizes:
        expected_bin = next(n for n, used in enumerate(bin_usage) if used + size <= 10)
        assert tree.place(size) == (expected_bin, bin_usage[expected_bin])
        bin_usage[expected_bin] += size


def test_rejects_item_exceeding_bin_capacity():
    with pytest.raises(ValueError, match="No bin"):
        TournamentTree(10).place(11)


def test_packs_longest_piece_first(spark):
    pieces_df = make_df(
        spark,
        "doc_id int, start int, length int",
        [(n, 0, size) for n, size in enumerate([2, 5, 4, 7, 1])],
    )
    packed_df = pack_pieces(pieces_df, max_pieces=5, capacity=10)
    assert collect_sorted_rows(packed_df, "sequence_id", "offset", "length") == [
        (0, 0, 7),
        (0, 7, 2),
        (0, 9, 1),
        (1, 0, 5),
        (1, 5, 4),
    ]


def test_packing_depends_on_seed_not_partitioning(spark):
    pieces_df = spark.range(500).selectExpr(
        "id AS doc_id", "0 AS start", "1 + id % 7 AS length"
    )

    def pack_and_collect(df, seed):
        return collect_sorted_rows(
            pack_pieces(df, 500, capacity=16, group_pieces=60, seed=seed)
        )

    assert (
        pack_and_collect(pieces_df, 0)
        == pack_and_collect(pieces_df.repartition(5), 0)
        != pack_and_collect(pieces_df, 1)
    )


def test_edge_case_rows_round_trip_through_packed_sequences(
    spark, vocabulary, tokenizer
):
    rng = random.Random(1)
    texts = [
        None,
        "",
        " a" * 63,
        " a" * 64,
        " a" * 127,
        "twice",
        "twice",
        " ".join(words(rng, 40_000)),
    ]
    texts += [" ".join(words(rng, rng.randrange(30))) for _ in range(100)]
    ids = [None, 1, 2, 3, 4, 5, 5, *range(6, len(texts) - 1)]
    docs_df = with_conflicting_columns(documents(spark, texts, ids))
    packed_df = pack_documents(
        docs_df, vocabulary, end_id=1, capacity=64, group_pieces=400
    )
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, pad_id=7, capacity=64).collect()
    }
    assert {n: row.n_tokens for n, row in sequences.items()} == sequence_lengths(
        pieces, 64
    )

    expected = []
    for doc_id, text in zip(ids, texts):
        tokens = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected += [
            (doc_id, start, len(tokens), tokens[start : start + 64])
            for start in range(0, len(tokens), 64)
        ]
    actual = [
        (
            p.doc_id,
            p.start,
            p.doc_tokens,
            decode_token_ids(sequences[p.sequence_id].token_ids)[
                p.offset : p.offset + p.length
            ],
        )
        for p in pieces
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    for row in sequences.values():
        padding = 0 if row.n_tokens.bit_count() == 1 else 64 - row.n_tokens
        assert decode_token_ids(row.token_ids)[row.n_tokens :] == [7] * padding
    assert pack_documents(docs_df.limit(0), vocabulary, end_id=1).isEmpty()


@pytest.mark.parametrize(
    ("pack", "crowded_id"), [(pack_documents, None), (plan_packing, 7)]
)
def test_rows_with_skewed_id_are_all_packed_and_spread_across_partitions(
    spark, vocabulary, pack, crowded_id
):
    texts = [" a" * 3] * 900 + [" a" * 4, " a" * 5, " a"]
    packed_df = pack(
        documents(spark, texts, [crowded_id] * 902 + [8]),
        vocabulary,
        1,
        capacity=64,
        group_pieces=20,
    )
    pieces = packed_df.withColumn("task", F.spark_partition_id()).collect()
    expected = {(crowded_id, 4): 900, (crowded_id, 5): 1, (crowded_id, 6): 1, (8, 2): 1}
    assert Counter((piece.doc_id, piece.length) for piece in pieces) == expected
    assert sum(sequence_lengths(pieces, 64).values()) == 3613
    assert max(Counter(piece.task for piece in pieces).values()) < 450


def test_job_packs_all_documents_with_low_padding(spark, medium_dir, tokenizer):
    docs = pq.read_table(f"{medium_dir}/documents.parquet").to_pydict()
    encodings = tokenizer.encode_batch(docs["text"], add_special_tokens=False)
    tokens = {
        doc_id: np.array([*encoding.ids, 1], "<u4")
        for doc_id, encoding in zip(docs["doc_id"], encodings)
    }
    pieces = queries.packing_plan(spark, medium_dir).collect()
    assert all(
        p.ids_crc32 == zlib.crc32(tokens[p.doc_id][p.start : p.start + p.length])
        for p in pieces
    )
    lengths = sequence_lengths(pieces, 2048)
    assert (
        sum(lengths.values())
        == sum(map(len, tokens.values()))
        > 0.99 * 2048 * len(lengths)
    )
