"""Tests for language model probabilities and toxicity scores on held-out documents. The insults are made-up words."""

import random
import zlib

import numpy as np
import pytest

from lanewright.llm import queries
from lanewright.llm.kneser_ney import BigramCounts, KneserNey
from lanewright.llm.toxicity import ToxicityModel, drop_toxic, score_toxicity
from tests.llm.support import documents, with_conflicting_columns, words
from tests.support import by_key, make_df, collect_sorted_rows

INSULTS = ["zorg", "blorfmaker", "gnäx"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


def generate_text(rng, n_insults=0, length=80):
    tokens = words(rng, length, "ka lo mi nu") + rng.choices(INSULTS, k=n_insults)
    return " ".join(rng.sample(tokens, len(tokens)))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    docs = documents(
        spark, [*(generate_text(rng, 3 * (n % 5 == 0)) for n in range(300)), None]
    )
    labels = [(n, int(n % 5 == 0)) for n in range(301)] + [
        (0, 1),
        (1, None),
        (2, 7),
        (None, 1),
        (999, 0),
    ]
    return ToxicityModel.fit(
        with_conflicting_columns(docs),
        with_conflicting_columns(make_df(spark, LABELS_SCHEMA, labels)),
    )


def test_kneser_ney_probabilities_match_formula_and_sum_to_one():
    # Class 0 has bigram (1, 2) nine times and (1, 3) once. Class 1 has bigrams (1, 3) and (2, 3) once each.
    counts = [
        [1, 2, 3],
        [[0, 0], [1, 0], [1, 2]],
        [[10, 1], [0, 1], [0, 0]],
        [1],
        [2],
        [[9, 0]],
    ]
    models = KneserNey(BigramCounts(*map(np.array, counts)))
    tokens = np.array([1, 2, 3, 99])
    for context in tokens:
        assert models.probabilities(np.full(4, context), tokens).sum(
            axis=0
        ) == pytest.approx([1, 1])
    shared_prob = 1 / 3.5
    lower_order_probs = (0.25 + 2.5 * shared_prob) / 3, 1.75 * shared_prob / 3
    expected = [
        (8.25 + 301.75 * lower_order_probs[0]) / 310,
        (0.25 + 301.75 * lower_order_probs[1]) / 302,
    ]
    assert models.probabilities(np.array([1]), np.array([2]))[0] == pytest.approx(
        expected
    )


def test_classifies_unseen_documents(spark, model):
    rng = random.Random(2)
    texts = [generate_text(rng, 3 * (n % 2)) for n in range(100)]
    texts += [
        generate_text(rng),
        generate_text(rng) + " “ZORG!” GNÄX… Blorfmakers, blorfmakers",
    ]
    scored = score_toxicity(documents(spark, texts), model)
    assert collect_sorted_rows(scored, "doc_id", "predicted") == [
        (n, n % 2) for n in range(102)
    ]


def test_handles_edge_case_inputs(spark, model):
    rng = random.Random(3)
    text_with_toxic_suffix = (
        generate_text(rng, length=100_000) + " " + generate_text(rng, 12_000, 100_000)
    )
    texts = [
        None,
        "",
        "?!",
        "quux " * 9,
        "zorg zorg",
        "zorg zorg",
        generate_text(rng, 1, 200_000),
        text_with_toxic_suffix,
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, [0, 1, 2, 3, 4, 4, 5, None])
    )
    scored = collect_sorted_rows(
        score_toxicity(docs, model), "doc_id", "score", "predicted"
    )
    assert [predicted for _, _, predicted in scored] == [0, 0, 0, 0, 1, 1, 0, 1]
    assert (
        0
        < scored[0][1]
        == scored[1][1]
        == scored[2][1]
        < scored[4][1]
        == scored[5][1]
        <= 1
    )
    filtered_df = drop_toxic(docs, model)
    assert (
        filtered_df.columns,
        collect_sorted_rows(filtered_df, "doc_id", "score"),
    ) == (docs.columns, [(n, "mine") for n in (0, 1, 2, 3, 5)])
    assert score_toxicity(docs, model, threshold=scored[0][1]).first().predicted == 1
    assert score_toxicity(docs.limit(0), model).isEmpty()


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(0, 0), (1, 0)], 0.25)])
def test_falls_back_to_base_rate_when_a_class_is_missing(spark, labels, score):
    docs = documents(spark, ["kalo mi", "zorg"])
    scored = score_toxicity(
        docs, ToxicityModel.fit(docs, make_df(spark, LABELS_SCHEMA, labels))
    )
    assert [row.score for row in scored.collect()] == pytest.approx([score] * 2)


def test_toxicity_scores_meet_holdout_precision_and_recall_targets(spark, medium_dir):
    labels = by_key(
        queries.read_corpus_table(spark, medium_dir, "labels"), "doc_id", "toxic"
    )
    scored = by_key(
        queries.toxicity_scores(spark, medium_dir), "doc_id", "held_out", "predicted"
    )
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, (held_out, _) in scored.items()
    )
    toxic_ids = {doc_id for doc_id in labels if scored[doc_id][0] and labels[doc_id]}
    flagged_ids = {doc_id for doc_id in labels if scored[doc_id] == (True, 1)}
    assert len(toxic_ids & flagged_ids) >= max(
        0.7 * len(toxic_ids), 0.9 * len(flagged_ids)
    )
