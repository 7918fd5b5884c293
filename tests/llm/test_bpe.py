"""Test BPE encoding and decoding against the tokenizers library."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lanewright.llm import bpe, queries
from lanewright.llm.arrays import TextBatch
from tests.llm.support import documents, with_conflicting_columns
from tests.support import by_key, make_df, collect_sorted_rows

TEXT_FRAGMENTS = [
    *"astdm''  \n\t1!é漢😀٣\u00a0\u2003\x1c\x85\0",
    "re",
    "ll",
    "ve",
    "the",
    "<|endoftext|>",
    "<|",
]


def packed(ids):
    return np.array(ids, "<u4").tobytes()


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join) | st.text(),
        min_size=1,
        max_size=20,
    )
)
def test_encode_matches_reference_and_round_trips(vocabulary, tokenizer, texts):
    ids = vocabulary.encode(TextBatch.of(pa.array(texts)))
    assert ids.to_arrow().to_pylist() == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert vocabulary.decode(ids) == texts


def test_handles_edge_case_rows(spark, vocabulary, tokenizer):
    letters = "".join(random.Random(1).choices("thean", k=30_000))
    texts = [
        None,
        "",
        "aaaaa",
        "aaaaa",
        "a" * 96,
        "a" * 97,
        "=" * 50_001,
        " " * 999,
        letters,
        "so long. " * 300_000,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [None, 1, 2, 2, *range(3, 9)])
    )
    result_df = bpe.decode(
        bpe.encode(docs_df, vocabulary), vocabulary, text_column="decoded"
    )
    assert result_df.columns == [*docs_df.columns, "decoded"]
    for row, text in zip(result_df.collect(), texts, strict=True):
        assert row.token_ids == packed(
            tokenizer.encode(text or "", add_special_tokens=False).ids
        )
        assert row.decoded == (text or "")
    assert bpe.decode(bpe.encode(docs_df.limit(0), vocabulary), vocabulary).isEmpty()


def test_replaces_invalid_utf8(spark, vocabulary):
    # The invalid byte is synthetic test data.
    docs_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert (
        bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary).first().text
        == "a\ufffdb"
    )


def test_decode_matches_reference_for_arbitrary_ids(spark, vocabulary, tokenizer):
    rng = random.Random(2)
    id_lists = [
        [rng.choice([rng.randrange(256), rng.randrange(50_257)]) for _ in range(8)]
        for _ in range(500)
    ]
    id_lists += [[50_256, 64], [64, 60_000, 65], []]
    rows = [*enumerate(map(packed, id_lists)), (-1, None), (-2, packed([64]) + b"\1")]
    decoded = by_key(
        bpe.decode(make_df(spark, "n int, token_ids binary", rows), vocabulary),
        "n",
        "text",
    )
    assert decoded == {
        -1: "",
        -2: "a",
        **dict(enumerate(tokenizer.decode_batch(id_lists, skip_special_tokens=False))),
    }


def test_special_token_can_be_encoded_as_plain_text(tokenizer_path):
    ids = bpe.Vocabulary.load(tokenizer_path, match_special=False).encode(
        TextBatch.of(pa.array(["<|endoftext|>"]))
    )
    assert len(ids.values) > 1 and 50_256 not in ids.values


def test_rejects_non_byte_level_tokenizer(tokenizer_path):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.load(
            os.path.join(os.path.dirname(tokenizer_path), "word_bpe_49k.json")
        )


def test_job_hashes_token_ids_and_decoded_text(spark, small_dir, tokenizer):
    expected = []
    for doc in pq.read_table(f"{small_dir}/documents.parquet").to_pylist():
        ids = tokenizer.encode(doc["text"], add_special_tokens=False).ids
        digests = (
            hashlib.sha256(content).hexdigest()
            for content in (packed(ids), doc["text"].encode())
        )
        expected.append((doc["doc_id"], len(ids), *digests))
    assert collect_sorted_rows(queries.token_round_trip(spark, small_dir)) == sorted(
        expected
    )
