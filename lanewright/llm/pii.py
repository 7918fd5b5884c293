"""Detect and redact PII using validated regex patterns and a conditional random field (CRF) over word shapes.

The patterns match PII with a fixed format. The CRF adds entities that can only be recognized from word shape and
context, such as a name after a title, a street address or a phone number without a country code. CRF decoding is
vectorized across all lines in a batch.
"""

import string
from bisect import bisect_left
from collections import defaultdict
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewright.llm.arrays import TextBatch
from lanewright.llm.batches import column, make_text_udf, clean_text_column
from lanewright.llm.crf import (
    FIRST_FEATURE,
    UNKNOWN_FEATURE,
    WINDOW,
    SequenceBatch,
    Crf,
)
from lanewright.llm.pii_patterns import Span, find_pattern_spans
from lanewright.llm.training import lot
from lanewright.llm.word_shapes import Feature, Words

SPAN_FIELDS = "kind string, start long, end long, by_pattern boolean"

_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "by_pattern": pa.bool_(),
        }
    )
)
_MIN_CUE_COUNT = 2
_TRAILING_PUNCTUATION = string.punctuation.encode()
_LEADING_PUNCTUATION = _TRAILING_PUNCTUATION.translate(None, b"+(")


def _build_bio_labels(
    examples: pa.Table, texts: TextBatch, words: Words, kinds: list[str]
) -> np.ndarray:
    """Assign BIO labels to words: 0 outside a span, ``2k + 1`` beginning a span of kind ``k``, ``2k + 2`` inside it."""
    labels = np.zeros(len(words.starts), np.int64)
    for example, offset in zip(examples.to_pylist(), texts.offsets):
        for span in example["spans"]:
            start, end = (
                offset + len(example["text"][: span[boundary]].encode())
                for boundary in ("start", "end")
            )
            span_labels = labels[
                np.searchsorted(words.ends, start, "right") : np.searchsorted(
                    words.starts, end
                )
            ]
            span_labels[:] = 2 * kinds.index(span["kind"]) + 2
            span_labels[:1] -= 1
    return labels


def _build_sequence_batch(
    words: Words, cues: pd.Index, features: dict[Feature, int]
) -> SequenceBatch:
    word_types, type_features = words.describe(cues)
    feature_ids = np.array(
        [
            features.get(feature, UNKNOWN_FEATURE)
            for word in type_features
            for feature in word
        ],
        np.int64,
    )
    return SequenceBatch(
        feature_ids.reshape(-1, Words.FEATURES_PER_WORD), word_types, words.line_offsets
    )


@dataclass(frozen=True)
class Tagger:
    """A trained CRF with its PII kinds, cue word vocabulary and feature ids.

    A linear-chain CRF does not model span length, so it can mislabel a heading as one long address. ``max_words``, set
    slightly above the longest training span, filters out these false positives.
    """

    kinds: list[str]
    cues: pd.Index
    features: dict[Feature, int]
    crf: Crf
    max_words: int

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        max_rows: int = 2_000,
        max_text_bytes: int = 8 << 10,
        non_pii_bias: float = 0.75,
    ) -> Self:
        """Train on ``text`` and ``spans`` columns. Each span has a ``kind``, and ``start`` and ``end`` in code points.

        Samples up to ``max_rows`` distinct examples of at most ``max_text_bytes`` each. Null ``spans`` means the text
        has no PII, and spans with a null field are ignored. Words that recur in or near spans become cues. A tagger
        trained without any spans detects nothing. ``non_pii_bias`` is added to each word's log-odds of not being PII,
        since PII is far rarer in a real corpus than in the training data.
        """
        spans = F.expr(
            "transform(spans, span -> struct(span.kind AS kind, span.start AS start, span.end AS end))"
        )
        valid_spans = F.filter(
            spans,
            lambda span: span["kind"].isNotNull()
            & span["start"].between(0, span["end"] - 1),
        )
        examples = labelled.select(
            clean_text_column("text").alias("text"),
            F.coalesce(valid_spans, F.array()).alias("spans"),
        )
        eligible = examples.where(F.octet_length("text") <= max_text_bytes).distinct()
        return cls._train(
            eligible.orderBy(lot("text"), "spans").limit(max_rows).toArrow(),
            non_pii_bias,
        )

    @classmethod
    def _train(cls, examples: pa.Table, non_pii_bias: float) -> Self:
        texts = TextBatch.of(examples["text"])
        words = Words(texts)
        kinds = sorted(
            {span["kind"] for spans in examples["spans"].to_pylist() for span in spans}
        )
        labels = _build_bio_labels(examples, texts, words, kinds)
        context_indices = np.unique(
            np.add.outer(np.flatnonzero(labels), np.arange(-WINDOW, WINDOW + 1)).clip(
                0, len(labels) - 1
            )
        )
        spellings, counts = np.unique(
            words.spellings[context_indices], return_counts=True
        )
        cues = pd.Index(spellings[counts >= _MIN_CUE_COUNT])
        unique_features = dict.fromkeys(
            feature for word in words.describe(cues)[1] for feature in word if feature
        )
        features = {
            feature: feature_id
            for feature_id, feature in enumerate(unique_features, FIRST_FEATURE)
        }
        crf = Crf.fit(
            _build_sequence_batch(words, cues, features), labels, 2 * len(kinds) + 1
        )
        max_span_words = np.bincount(np.cumsum(labels % 2)[labels > 0]).max(initial=0)
        return cls(
            kinds,
            cues,
            features,
            crf.favouring(0, non_pii_bias),
            int(max_span_words) + WINDOW,
        )

    def tag(self, texts: TextBatch) -> dict[int, list[Span]]:
        """Map the index of each text with PII to its tagged byte ranges, with surrounding punctuation stripped."""
        words = Words(texts)
        labels = self.crf.decode(_build_sequence_batch(words, self.cues, self.features))
        continues_span = np.zeros(len(labels) + 1, bool)
        tagged = np.flatnonzero(labels)
        continues_span[tagged] = (
            labels[tagged] == labels[tagged - 1] + labels[tagged - 1] % 2
        )
        continues_span[words.line_offsets] = False
        first_words = tagged[~continues_span[tagged]]
        last_words = tagged[~continues_span[tagged + 1]]

        spans_by_text = defaultdict(list)
        for first, last, text_index in zip(
            first_words,
            last_words,
            np.searchsorted(words.text_offsets, first_words, "right") - 1,
        ):
            span_bytes = texts.data[words.starts[first] : words.ends[last]].lstrip(
                _LEADING_PUNCTUATION
            )
            start = int(words.ends[last] - texts.offsets[text_index]) - len(span_bytes)
            if (
                length := len(span_bytes.rstrip(_TRAILING_PUNCTUATION))
            ) and last - first < self.max_words:
                spans_by_text[text_index].append(
                    Span(
                        self.kinds[(labels[first] - 1) // 2],
                        start,
                        start + length,
                        by_pattern=False,
                    )
                )
        return spans_by_text


def _detect_spans(tagger: Tagger | None, texts: TextBatch) -> list[list[Span]]:
    """Return each text's pattern spans plus any tagger spans that do not overlap them, as sorted byte ranges."""
    spans_by_text = [find_pattern_spans(text) for text in texts]
    for text_index, tagged_spans in (tagger.tag(texts) if tagger else {}).items():
        starts = [span.start for span in spans_by_text[text_index]]
        max_ends = list(
            accumulate((span.end for span in spans_by_text[text_index]), max, initial=0)
        )
        non_overlapping = [
            span
            for span in tagged_spans
            if max_ends[bisect_left(starts, span.end)] <= span.start
        ]
        spans_by_text[text_index] = sorted(
            spans_by_text[text_index] + non_overlapping, key=lambda span: span.start
        )
    return spans_by_text


def _to_code_point_spans(text: bytes, spans: list[Span]) -> list[Span]:
    byte_to_code_point = {0: 0}
    for previous, offset in pairwise(
        sorted({0, *(span.start for span in spans), *(span.end for span in spans)})
    ):
        byte_to_code_point[offset] = byte_to_code_point[previous] + len(
            text[previous:offset].decode()
        )
    return [
        span._replace(
            start=byte_to_code_point[span.start], end=byte_to_code_point[span.end]
        )
        for span in spans
    ]


def _redact_text(text: bytes, spans: list[Span]) -> str | None:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>".encode()]
        cursor = max(cursor, span.end)
    return b"".join([*parts, text[cursor:]]).decode() if spans else None


def find_personal_data(
    docs: DataFrame, tagger: Tagger | None, text_column: str = "text"
) -> DataFrame:
    """Add a ``spans`` column of PII: ``kind``, ``start`` and exclusive ``end`` in code points, and ``by_pattern``.

    Spans are sorted by start, with ties broken by pattern kind order. Pattern spans are always kept, and the optional
    tagger only adds spans that do not overlap them. No shuffle is required.

    Null or empty texts have no spans, and texts are never truncated. All rows are preserved, including duplicates.
    An existing ``spans`` column is replaced; other columns are unchanged.
    """
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(tagger)

    def find_spans(texts: TextBatch) -> pa.Array:
        return pa.array(
            map(
                _to_code_point_spans,
                texts,
                _detect_spans(broadcast_tagger.value, texts),
            ),
            _SPANS_ARROW_TYPE,
        )

    spans_udf = make_text_udf(
        docs.sparkSession, find_spans, f"array<struct<{SPAN_FIELDS}>>"
    )
    return docs.withColumn("spans", spans_udf(clean_text_column(text_column)))


def redact_personal_data(
    docs: DataFrame,
    tagger: Tagger | None,
    text_column: str = "text",
    length_column: str | None = None,
) -> DataFrame:
    """Replace the spans ``find_personal_data`` detects with placeholders such as ``<EMAIL>``, merging any overlaps.

    If ``length_column`` is given, it is updated to the new length in code points for redacted texts. Rows without PII,
    including those with null text, and all other columns are unchanged.
    """
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(tagger)

    def redact(texts: TextBatch) -> pa.Array:
        return pa.array(
            map(_redact_text, texts, _detect_spans(broadcast_tagger.value, texts)),
            pa.string(),
        )

    redacted = make_text_udf(docs.sparkSession, redact, "string")(
        clean_text_column(text_column)
    )
    updates = {text_column: redacted, length_column: F.length(redacted)}
    return docs.withColumns(
        {
            name: F.coalesce(value, column(name))
            for name, value in updates.items()
            if name
        }
    )
