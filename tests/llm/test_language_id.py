"""Test code lengths against a byte-by-byte PPM reference, and language predictions on held-out documents."""

import math
import random
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from lanewright.llm import queries
from lanewright.llm.arrays import TextBatch
from lanewright.llm.language_id import LanguageModel, identify_languages, keep_languages
from tests.llm.support import documents, with_conflicting_columns, words
from tests.support import by_key, make_df, collect_sorted_rows

SYLLABLES = {"aa": "ka lo mi nu pe", "bb": "sch ü ein ung ber"}
LABELLED_DOCS_SCHEMA = "doc_id bigint, text string, lang string"


def code_length(training_texts, text, order):
    next_byte_counts = defaultdict(Counter)
    for padded in (b"\xff" * order + example.encode() for example in training_texts):
        for pos in range(order, len(padded)):
            for length in range(order + 1):
                next_byte_counts[padded[pos - length : pos]][padded[pos]] += 1
    bits, data = 0, b"\xff" * order + text.encode()
    for pos in range(order, len(data)):
        excluded = set()
        for length in range(order, -1, -1):
            counts = {
                byte: n
                for byte, n in next_byte_counts[data[pos - length : pos]].items()
                if byte not in excluded
            }
            if counts:
                bits -= math.log2(
                    counts.get(data[pos], len(counts))
                    / (sum(counts.values()) + len(counts))
                )
            if data[pos] in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(1)
    return {
        lang: [" ".join(words(rng, 30, syllables)) for _ in range(10)]
        for lang, syllables in SYLLABLES.items()
    }


@pytest.fixture(scope="module")
def model(spark, examples):
    rows = [(text, lang) for lang, texts in examples.items() for text in texts] + [
        (None, "cc"),
        ("unlabelled", None),
    ]
    labelled_df = make_df(
        spark, LABELLED_DOCS_SCHEMA, ((n, *row) for n, row in enumerate(rows * 2))
    )
    return LanguageModel.fit(with_conflicting_columns(labelled_df))


def test_code_lengths_match_reference(model, examples):
    texts = ["", "k", examples["aa"][0], "kalo einung, 漢\0 pe", "üü"]
    expected = [
        code_length(examples[lang], text, model.order)
        for text in texts
        for lang in ("aa", "bb")
    ]
    assert model.code_lengths(TextBatch.of(pa.array(texts))).ravel() == pytest.approx(
        expected, rel=1e-12
    )


def test_handles_edge_case_rows(spark, model):
    texts = [
        None,
        "",
        "12 + 3 = ?",
        "kalomi",
        "kalomi",
        "kalo mipe " * 50_000 + "einung überü " * 200_000,
    ]
    docs_df = with_conflicting_columns(documents(spark, texts, [0, 1, 2, 3, 3, None]))
    result_df = identify_languages(docs_df, model)
    assert [
        lang for _, lang in collect_sorted_rows(result_df, "doc_id", "lang_pred")
    ] == ["und", "und", "und", "aa", "aa", "bb"]
    assert [
        score for _, score in collect_sorted_rows(result_df, "doc_id", "score")
    ] == pytest.approx([0, 0, 0, 1, 1, 1])
    assert identify_languages(docs_df.limit(0), model).isEmpty()


def test_ties_break_alphabetically_and_untrained_model_predicts_undetermined(spark):
    same_text_df = make_df(
        spark, LABELLED_DOCS_SCHEMA, [(0, "same", "zz"), (1, "same", "aa")]
    )
    assert (
        collect_sorted_rows(
            identify_languages(same_text_df, LanguageModel.fit(same_text_df)),
            "lang_pred",
            "score",
        )
        == [("aa", 0.5)] * 2
    )
    untrained_model = LanguageModel.fit(same_text_df.limit(0))
    assert (
        collect_sorted_rows(
            identify_languages(same_text_df, untrained_model), "lang_pred", "score"
        )
        == [("und", 0)] * 2
    )


def test_filter_drops_unrequested_and_unknown_languages(spark, model):
    docs_df = with_conflicting_columns(
        documents(spark, ["kalomi nupe", "einung ber", "¿123?", None, "ясно и просто"])
    )
    assert keep_languages(docs_df, model).columns == docs_df.columns
    assert collect_sorted_rows(keep_languages(docs_df, model), "doc_id") == [
        (0,),
        (1,),
        (4,),
    ]
    assert collect_sorted_rows(
        keep_languages(docs_df, model, ["bb"], max_bits_per_byte=8), "doc_id"
    ) == [(1,)]


def test_job_is_accurate_on_held_out_documents(spark, medium_dir):
    labels = by_key(queries.read_corpus_table(spark, medium_dir), "doc_id", "lang")
    predictions = by_key(
        queries.language_predictions(spark, medium_dir).where("held_out"),
        "doc_id",
        "lang_pred",
    )
    assert set(predictions) == {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    assert sum(
        labels[doc_id] == lang for doc_id, lang in predictions.items()
    ) >= 0.97 * len(predictions)
