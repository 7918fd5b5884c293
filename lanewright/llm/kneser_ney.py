"""Per-class interpolated Kneser-Ney bigram models that back off to counts shared across classes."""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lanewright.llm.arrays import (
    VectorizedHashTable,
    Ragged,
    TextBatch,
    make_byte_lookup,
    hash_ranges,
    splitmix64,
    lengths_to_offsets,
    sum_by_key,
)

DISCOUNT = 0.75

# Number of occurrences at which a context has the same weight as its backoff. Limits noise from rare contexts.
_CONTEXT_PRIOR_WEIGHT = 300
_STEM_BYTES = 6
_WORD_BYTES = make_byte_lookup(
    [*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(128, 256)]
)
# UTF-8 encodings of the punctuation and whitespace in U+0080 to U+00BF and U+2000 to U+207F.
_MULTIBYTE_PUNCTUATION = re.compile(rb"\xc2.|\xe2[\x80\x81].")


def extract_bigrams(texts: TextBatch) -> tuple[np.ndarray, Ragged]:
    """Return each token's context and each text's hashed tokens. The first token of a text has context 0.

    Tokens are lowercased words. A stem token is inserted before each long word so that unseen inflections still match.
    """
    texts = TextBatch.of(pc.utf8_lower(texts.to_arrow().view(pa.large_string())))
    if b"\xc2" in texts.data or b"\xe2" in texts.data:
        texts = TextBatch(
            _MULTIBYTE_PUNCTUATION.sub(lambda match: bytes(len(match[0])), texts.data),
            texts.offsets,
        )
    words = texts.runs(_WORD_BYTES)
    has_stem = words.ends - words.starts > _STEM_BYTES
    token_offsets = lengths_to_offsets(1 + has_stem)
    stem_starts = words.starts[has_stem]
    tokens = np.empty(token_offsets[-1], np.uint64)
    tokens[token_offsets[1:] - 1] = hash_ranges(texts.data, words.starts, words.ends)
    tokens[token_offsets[:-1][has_stem]] = ~hash_ranges(
        texts.data, stem_starts, stem_starts + _STEM_BYTES
    )
    contexts = np.append(0, tokens.view(np.int64))
    contexts[token_offsets[words.offsets]] = 0
    return contexts[:-1], Ragged(tokens.view(np.int64), token_offsets[words.offsets])


def hash_bigrams(contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Hash each (context, token) pair."""
    return splitmix64(contexts).view(np.int64) + tokens


class BigramCounts(NamedTuple):
    """Counts used to estimate the models. Each count matrix has one column per class.

    Attributes:
        tokens: All observed tokens.
        continuations: Number of distinct contexts preceding each token.
        totals: Number of times each token occurred as a context.
        pair_contexts: Contexts of the bigrams retained after frequency pruning.
        pair_tokens: Tokens of the retained bigrams.
        pair_counts: Occurrence counts of the retained bigrams.
    """

    tokens: np.ndarray
    continuations: np.ndarray
    totals: np.ndarray
    pair_contexts: np.ndarray
    pair_tokens: np.ndarray
    pair_counts: np.ndarray


class KneserNey:
    """Bigram models that redistribute discounted mass to per-class continuation counts, then to shared counts.

    A token's shared count is the number of classes it occurs in, or 0.5 if it is out of vocabulary. Similarly, a
    retained bigram gets a count of 1 in classes where it was not observed. As a result, no class assigns zero
    probability to a rare n-gram, and only n-grams that are frequent in a single class are discriminative.
    """

    def __init__(self, counts: BigramCounts):
        seen = counts.continuations > 0
        shared_counts = np.append(seen.sum(axis=1), 0.5)
        class_counts = np.vstack(
            [np.maximum(counts.continuations - DISCOUNT, 0), np.zeros(seen.shape[1])]
        )
        backoff_mass = DISCOUNT * seen.sum(axis=0) + 1
        unigram_probs = (
            class_counts + np.outer(shared_counts / shared_counts.sum(), backoff_mass)
        ) / (counts.continuations.sum(axis=0) + 1)

        discounted_counts = np.maximum(counts.pair_counts, 1) - DISCOUNT
        pseudocounts, discounted_totals = (
            VectorizedHashTable(*sum_by_key(counts.pair_contexts, values))[
                counts.tokens
            ]
            for values in (
                discounted_counts + DISCOUNT - counts.pair_counts,
                discounted_counts,
            )
        )
        totals = counts.totals + pseudocounts + _CONTEXT_PRIOR_WEIGHT
        bigram_probs = (
            discounted_counts
            / VectorizedHashTable(counts.tokens, totals)[counts.pair_contexts]
        )
        self._unigrams = VectorizedHashTable(
            counts.tokens,
            unigram_probs[:-1].astype(np.float32),
            default=unigram_probs[-1],
        )
        self._backoffs = VectorizedHashTable(
            counts.tokens,
            (1 - discounted_totals / totals).astype(np.float32),
            default=1,
        )
        self._pairs = VectorizedHashTable(
            hash_bigrams(counts.pair_contexts, counts.pair_tokens),
            bigram_probs.astype(np.float32),
        )

    def probabilities(self, contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the per-class probability of each token given its context."""
        return (
            self._pairs[hash_bigrams(contexts, tokens)]
            + self._backoffs[contexts] * self._unigrams[tokens]
        )
