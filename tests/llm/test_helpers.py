"""Test text batching, bounded per-class sampling and connected components."""

import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from lanewright.llm.arrays import NOT_SPACE, TextBatch, hash_ranges
from lanewright.llm.batches import iter_text_chunks
from lanewright.llm.components import EDGES_PER_TASK, connected_components
from lanewright.llm.training import sample_per_class
from lanewright.sources.filesystem import ScratchDir
from tests.llm.support import components
from tests.support import by_key, make_df, collect_sorted_rows, settings


@examples(deadline=None, database=None)
@given(st.lists(st.text("ab\0é \n", max_size=30), min_size=1))
def test_tokens_respect_text_boundaries_and_hashes_match_iff_equal(texts):
    batch = TextBatch.of(pa.array(["skipped", *texts])[1:])
    spans = batch.runs(NOT_SPACE)
    tokens = [batch.data[start:end] for start, end in zip(spans.starts, spans.ends)]
    assert [tokens[a:b] for a, b in zip(spans.offsets, spans.offsets[1:])] == [
        text.encode().split() for text in texts
    ]
    hashes = hash_ranges(batch.data, spans.starts, spans.ends)
    assert len(set(zip(tokens, hashes))) == len(set(tokens)) == len(set(hashes))


def test_chunks_by_size_limit_without_splitting_texts():
    texts = pa.array(["ab", "", "cd", "a long one", "e"])
    assert [list(chunk) for chunk in iter_text_chunks(texts, 4)] == [
        [b"ab", b"", b"cd"],
        [b"a long one"],
        [b"e"],
    ]


def test_sample_is_bounded_per_class_and_deterministic(spark):
    docs_df = spark.range(3000).selectExpr(
        "id", "format_string('%010d', id) AS text", "IF(id < 5, 'rare', 'hot') AS kind"
    )

    def collect_sample(df, **limits):
        sample_df = sample_per_class(df, df, "id", "text", "kind", **limits)
        return by_key(
            sample_df.groupBy("label").count(), "label", "count"
        ), collect_sorted_rows(sample_df)

    counts, sampled_rows = collect_sample(docs_df, max_rows=100, max_bytes=10**6)
    assert counts["rare"] == 5 and 70 <= counts["hot"] <= 100
    assert (
        collect_sample(docs_df.repartition(3), max_rows=100, max_bytes=10**6)[1]
        == sampled_rows
    )
    assert collect_sample(docs_df, max_rows=100, max_bytes=35)[0] == {
        "rare": 4,
        "hot": 4,
    }


@pytest.mark.parametrize(
    ("kind", "edges_per_task"), [("bigint", 10_000), ("bigint", 150), ("string", 400)]
)
def test_connected_components_on_chain_star_and_random_graphs(
    spark, kind, edges_per_task
):
    rng = random.Random(1)
    edges = [(n + 1, n) for n in range(300)] + [(999, n) for n in range(400, 700)]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(200)
    ] + [(5, 4), (5, 4)]
    edges = [(str(a), str(b)) if kind == "string" else (a, b) for a, b in edges]
    edges_df = make_df(spark, f"a {kind}, b {kind}", [*edges, (None, edges[0][0])])
    with settings(spark, {EDGES_PER_TASK.key: str(edges_per_task)}), ScratchDir(
        spark
    ) as scratch:
        actual = by_key(connected_components(edges_df, scratch), "node", "component")
    non_loop_edges = [(a, b) for a, b in edges if a != b]
    assert actual == components(
        {node for edge in non_loop_edges for node in edge}, non_loop_edges
    )
