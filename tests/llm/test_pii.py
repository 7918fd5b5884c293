"""Test PII patterns against reference regexes and the CRF against brute-force enumeration. All PII is synthetic."""

import hashlib
import re
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lanewright.llm import queries
from lanewright.llm.crf import WINDOW, SequenceBatch, Crf
from lanewright.llm.pii import Tagger, find_personal_data, redact_personal_data
from lanewright.llm.pii_examples import generate_synthetic_examples
from lanewright.llm.pii_patterns import find_pattern_spans
from tests.llm.support import documents, with_conflicting_columns
from tests.support import by_key, make_df

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    *"@.. -+()_a09",
    "b.c",
    "x@y.z",
    "255.",
    "256",
    "0.0.",
    "4111",
    "1111 1111",
    "4111111111111111",
    "+1 555",
]


def plain_spans(text):
    def is_valid(kind, match):
        digits = [int(char) for char in reversed(match) if char.isdigit()]
        luhn_sum = sum(
            sum(divmod(digit * (1 + pos % 2), 10)) for pos, digit in enumerate(digits)
        )
        if kind == "ip":
            return max(map(int, match.split("."))) <= 255
        if kind == "card":
            return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    matches = [
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    spans = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def findings(spark, tagger, texts):
    rows = (
        find_personal_data(with_conflicting_columns(documents(spark, texts)), tagger)
        .orderBy("doc_id")
        .collect()
    )
    return [
        [(span.kind, row.text[span.start : span.end]) for span in row.spans]
        for row in rows
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return Tagger.fit(generate_synthetic_examples(spark))


@settings(deadline=None, database=None, max_examples=1500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=16).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert [span[:3] for span in find_pattern_spans(text.encode())] == plain_spans(text)


def test_crf_decoding_and_gradients_match_brute_force():
    rng = np.random.default_rng(1)
    features = rng.integers(2, 6, (4, 2))
    token_types = rng.integers(4, size=12)
    offsets = np.array([0, 3, 3, 8, 9, 12])
    crf = Crf(rng.standard_normal((2 * WINDOW + 1, 6, 3)), rng.standard_normal((3, 3)))
    batch = SequenceBatch(features, token_types, offsets)
    labels = rng.integers(3, size=12)
    sequences = np.split(token_types, offsets[1:-1])

    def score_path(sequence, path):
        padded_features = (
            [[1, 1]] * WINDOW + features[sequence].tolist() + [[1, 1]] * WINDOW
        )
        emission_scores = (
            crf.emissions[s, padded_features[n + s], y].sum()
            for n, y in enumerate(path)
            for s in range(2 * WINDOW + 1)
        )
        return sum(emission_scores) + sum(
            crf.transitions[step] for step in zip(path, path[1:])
        )

    def score_all_paths(sequence):
        return {
            path: score_path(sequence, path)
            for path in product(range(3), repeat=len(sequence))
        }

    def log_likelihood():
        gold_score = sum(map(score_path, sequences, np.split(labels, offsets[1:-1])))
        return gold_score - sum(
            np.logaddexp.reduce(np.float64(list(score_all_paths(s).values())))
            for s in sequences
        )

    assert crf.decode(batch).tolist() == [
        y
        for paths in map(score_all_paths, sequences)
        for y in max(paths, key=paths.get)
    ]
    for weights, gradient in zip(
        (crf.emissions, crf.transitions), crf.gradients(batch, labels)
    ):
        step, baseline = 1e-7 * rng.standard_normal(weights.shape), log_likelihood()
        weights += step
        assert log_likelihood() - baseline == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_tagger_detects_pii_missed_by_patterns(spark, tagger):
    expected = {
        "Yesterday we met Dr. Quorra Velhaven, who agreed.": [
            ("name", "Quorra Velhaven")
        ],
        "Café ☕ then call (202) 555-0143 or 202-555-0199.": [
            ("phone", "(202) 555-0143"),
            ("phone", "202-555-0199"),
        ],
        "She moved to 1742 Thistledown Avenue last spring": [
            ("address", "1742 Thistledown Avenue")
        ],
        "first line\nhis number was 000-12-3456": [("national_id", "000-12-3456")],
        "He was born on 1984-03-12 in a small town": [("birth_date", "1984-03-12")],
        "Reach me: quorra [at] example [dot] org today": [
            ("email", "quorra [at] example [dot] org")
        ],
        "ring +1 (202) 555-0143 now": [("phone", "+1 (202) 555-0143")],
    }
    assert findings(spark, tagger, expected) == list(expected.values())


def test_tagger_ignores_text_without_pii(spark, tagger):
    texts = [
        "Licensed under the Apache License, Version 2.0.",
        "The Northern Railway opened in 1887 and carried 12,400 people on 2021-03-15.",
        "Order 4111111111111112 costs $1,250.00 at 999.1.1.1 (see pages 120-135).",
        "THE ROAD WAS LONG!! My name is not important, dear reader.",
    ]
    assert findings(spark, tagger, texts) == [[]] * len(texts)


def test_tagger_learns_entity_types_from_training_data(spark):
    schema = "text string, spans array<struct<kind string, start int, end int>>"
    rows = [
        (f"é badge QX-{n} seen", [{"kind": "badge", "start": 8, "end": 14}])
        for n in range(100, 130)
    ]
    rows += [(f"room {n} is free", None) for n in range(30)] + [
        (None, []),
        ("x", [None, {"kind": None}]),
    ]
    labelled_df = make_df(spark, schema, rows)
    assert findings(
        spark, Tagger.fit(labelled_df), ["her badge ZZ-999 seen", "room 7"]
    ) == [[("badge", "ZZ-999")], []]
    assert findings(
        spark, Tagger.fit(labelled_df.limit(0)), ["ZZ-999 a@b.example"]
    ) == [[("email", "a@b.example")]]


def test_handles_edge_case_rows(spark, tagger):
    long_text = (
        "a" * 500_000
        + " "
        + "7" * 500_000
        + " "
        + "@" * 100_000
        + " "
        + "0" * 9_000
        + ".1.1.1"
        + " so" * 30_000
    )
    actual = findings(
        spark,
        tagger,
        [None, "", " \n", *["10.0.0.1@a.example"] * 2, long_text + " z@a.example"],
    )
    assert actual[:5] == [
        [],
        [],
        [],
        *[[("email", "10.0.0.1@a.example"), ("ip", "10.0.0.1")]] * 2,
    ]
    assert [kind for kind, _ in actual[5]] == ["ip", "email"]
    assert findings(spark, tagger, [None]) == [[]]
    assert findings(spark, tagger, []) == []


def test_redaction_replaces_overlapping_spans_once(spark, tagger):
    texts = [
        None,
        "nothing",
        "é 10.0.0.1@a.example, Mr. Orrin Dalewick and 4111 1111 1111 1111.",
    ]
    docs_df = with_conflicting_columns(documents(spark, texts))
    redacted_df = redact_personal_data(docs_df, tagger)
    assert redacted_df.columns == docs_df.columns
    assert by_key(redacted_df, "doc_id", "text") == {
        0: None,
        1: "nothing",
        2: "é <EMAIL>, Mr. <NAME> and <CARD>.",
    }


def test_job_reports_all_pattern_matches_with_few_extra_spans(spark, medium_dir):
    report = queries.personal_data_report(spark, medium_dir).orderBy("doc_id").collect()
    texts = (
        pq.read_table(f"{medium_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    docs_with_extra_spans = 0
    for row, spans in zip(report, map(plain_spans, texts), strict=True):
        expected_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in PATTERNS] == [
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        ]
        assert set(expected_spans) <= set(row.spans.split(","))
        docs_with_extra_spans += row.spans != ",".join(expected_spans)
    assert docs_with_extra_spans <= 0.005 * len(report)
