"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts with next-byte counts. A byte is encoded in the longest context in which it
was observed, after escaping from each longer context (method C, with exclusion). Counts are frozen after fitting, so
a text has one exact code length per language. The language with the shortest code length is predicted.
"""

from collections.abc import Iterator
from functools import partial
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewright.llm.arrays import VectorizedHashTable, Ragged, TextBatch, sum_by_key
from lanewright.llm.batches import (
    iter_text_chunks,
    map_partitions,
    make_text_udf,
    to_struct_array,
    clean_text_column,
    expand_struct_fields,
)
from lanewright.llm.training import sample_per_class

UNDETERMINED = "und"

_MAX_ORDER = 6
_MAX_CACHED_CODE_LENGTHS = 1 << 22


def _low_byte_mask(n_bytes: int) -> int:
    return (1 << 8 * n_bytes) - 1


def extract_byte_ngrams(texts: TextBatch, order: int) -> np.ndarray:
    """Pack each byte and the ``order`` preceding bytes into a big-endian integer. Texts are left-padded with 0xFF."""
    windows = np.ndarray(
        len(texts.data), ">i8", bytes(7) + texts.data + bytes(1), strides=1
    )
    ngrams = windows & _low_byte_mask(order + 1)
    lengths = np.diff(texts.offsets)
    for pos in range(order):
        ngrams[texts.offsets[:-1][lengths > pos] + pos] |= _low_byte_mask(
            order + 1
        ) - _low_byte_mask(pos + 1)
    return ngrams


class ContextTree:
    """One language's counts for all contexts of up to ``order`` bytes, stored by level, longest context first."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self._levels: list[tuple[int, VectorizedHashTable, VectorizedHashTable]] = []
        event_table = VectorizedHashTable(ngrams[:0], counts[:0])
        for length in range(order + 1):
            events, event_counts = sum_by_key(
                ngrams & _low_byte_mask(length + 1), counts
            )
            parent_counts = event_table[events & _low_byte_mask(length)]
            nodes = VectorizedHashTable(
                *sum_by_key(
                    events >> 8,
                    np.column_stack(
                        [event_counts, np.ones_like(event_counts), parent_counts]
                    ),
                )
            )
            event_table = VectorizedHashTable(events, event_counts)
            self._levels.insert(0, (_low_byte_mask(length + 1), nodes, event_table))

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding bytes."""
        bits = np.zeros(len(ngrams))
        pending = np.ones(len(ngrams), bool)
        excluded_count = n_excluded_symbols = np.zeros(len(ngrams), np.int64)
        for mask, nodes, event_table in self._levels:
            total, n_symbols, parent_total = nodes[(ngrams & mask) >> 8].T
            count = event_table[ngrams & mask]
            escapes = n_symbols - n_excluded_symbols
            # Escaping from a context costs zero bits when all of its symbols are excluded.
            active = pending & (escapes > 0)
            bits[active] += np.log2(
                (total - excluded_count + escapes)[active]
                / np.where(count, count, escapes)[active]
            )
            pending &= count == 0
            excluded_count = parent_total
            n_excluded_symbols = n_symbols
        bits[pending] += np.log2(256 - n_excluded_symbols[pending])
        return bits


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in pc.unique(batch["label"]):
            for chunk in iter_text_chunks(
                batch["text"].filter(pc.equal(batch["label"], language))
            ):
                ngrams, counts = np.unique(
                    extract_byte_ngrams(chunk, order), return_counts=True
                )
                yield pa.record_batch(
                    {
                        "language": pa.repeat(language, len(ngrams)),
                        "gram": ngrams,
                        "n": counts,
                    }
                )


class LanguageModel:
    """Context trees for all trained languages, with precomputed code lengths for the most frequent n-grams."""

    def __init__(self, counts: pa.Table, order: int):
        self.order = order
        self.languages: list[str] = sorted(pc.unique(counts["language"]).to_pylist())
        tables = (
            counts.filter(pc.field("language") == language)
            for language in self.languages
        )
        self._trees = [
            ContextTree(table["gram"].to_numpy(), table["n"].to_numpy(), order)
            for table in tables
        ]
        ngrams, totals = sum_by_key(counts["gram"].to_numpy(), counts["n"].to_numpy())
        frequent = ngrams[
            np.argsort(-totals, kind="stable")[
                : _MAX_CACHED_CODE_LENGTHS // max(len(self._trees), 1)
            ]
        ]
        self._frequent = pd.Index(frequent)
        self._frequent_bits = [tree.code_lengths(frequent) for tree in self._trees]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = 4,
        max_documents: int = 2_000,
        max_bytes: int = 2 << 20,
        id_column: str = "doc_id",
        text_column: str = "text",
        language_column: str = "lang",
    ) -> Self:
        """Fit contexts of up to ``order`` bytes on a sample capped at ``max_documents`` and ``max_bytes`` per language.

        Rows missing an id, text or language are ignored, and texts are deduplicated.
        """
        if not 0 <= order <= _MAX_ORDER:
            raise ValueError(f"The order must be from 0 to {_MAX_ORDER}.")
        sample = sample_per_class(
            docs,
            docs,
            id_column,
            text_column,
            language_column,
            max_documents,
            max_bytes,
        )
        labelled = sample.select(F.col("label").cast("string"), "text")
        counts = map_partitions(
            labelled,
            partial(_count_ngrams, order),
            "language string, gram long, n long",
        )
        return cls(
            counts.groupBy("language", "gram").agg(F.sum("n").alias("n")).toArrow(),
            order,
        )

    def code_lengths(self, texts: TextBatch) -> np.ndarray:
        """Return the code length in bits of each text for each language."""
        ngrams = extract_byte_ngrams(texts, self.order)
        indices = self._frequent.get_indexer(ngrams)
        cache_misses = np.flatnonzero(indices < 0)
        rare_indices, rare_ngrams = pd.factorize(ngrams[cache_misses])
        indices[cache_misses] = len(self._frequent) + rare_indices
        bits = np.zeros((len(texts), len(self._trees)))
        for language_index, (tree, frequent_bits) in enumerate(
            zip(self._trees, self._frequent_bits)
        ):
            ngram_bits = np.concatenate([frequent_bits, tree.code_lengths(rare_ngrams)])
            bits[:, language_index] = Ragged(
                ngram_bits.take(indices), texts.offsets
            ).sums()
        return bits

    def predict(self, texts: TextBatch) -> pa.StructArray:
        """Return each text's predicted language, with its normalized likelihood and bits per byte."""
        bits = self.code_lengths(texts) if self.languages else np.zeros((len(texts), 1))
        has_letter = pc.match_substring_regex(
            texts.to_arrow().view(pa.large_string()), r"\p{L}"
        )
        identifiable = has_letter.to_numpy(zero_copy_only=False) & bool(self.languages)
        min_bits = bits.min(axis=1)
        return to_struct_array(
            lang_pred=pa.array([UNDETERMINED, *self.languages]).take(
                np.where(identifiable, bits.argmin(axis=1) + 1, 0)
            ),
            score=identifiable / np.exp2(min_bits[:, None] - bits).sum(axis=1),
            bits_per_byte=pa.array(
                min_bits / np.maximum(np.diff(texts.offsets), 1), mask=~identifiable
            ),
        )


def _prediction_column(
    docs: DataFrame, model: LanguageModel, text_column: str
) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = "lang_pred string, score double, bits_per_byte double"
    return make_text_udf(
        docs.sparkSession, lambda texts: broadcast_model.value.predict(texts), schema
    )(clean_text_column(text_column))


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (its probability among trained languages) and ``bits_per_byte`` without a shuffle.

    Texts that are null or contain no letters get ``und``, 0 and null, as do all texts if the model has no languages.
    Texts are never truncated, and ties go to the language that sorts first. All rows are preserved, including
    duplicates. Existing columns with these three names are replaced; other columns are unchanged.
    """
    return expand_struct_fields(
        docs,
        _prediction_column(docs, model, text_column),
        "lang_pred",
        "score",
        "bits_per_byte",
    )


def keep_languages(
    docs: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_score: float = 0.5,
    max_bits_per_byte: float = float("inf"),
    text_column: str = "text",
) -> DataFrame:
    """Filter to documents in ``languages`` (default: all trained languages), leaving columns unchanged.

    Text in an unseen language is classified as the closest trained language but compresses poorly; use
    ``max_bits_per_byte`` to reject it. Texts classified as ``und`` are always dropped.
    """
    prediction = _prediction_column(docs, model, text_column)
    is_allowed = prediction["lang_pred"].isin(
        model.languages if languages is None else languages
    )
    return docs.where(
        is_allowed
        & (prediction["score"] >= min_score)
        & (prediction["bits_per_byte"] <= max_bits_per_byte)
    )
