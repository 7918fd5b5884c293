"""Byte-level BPE encoding and decoding, using linear scans over contiguous rank arrays to find merges.

Each word is represented by an array of tokens and an array of merge ranks for adjacent pairs. Each step merges the
lowest-ranked pair and recomputes the two neighbouring ranks. Words are deduplicated within each batch, and the merge
step is vectorized across all words with the same token count.

Token IDs are packed into ``binary`` values as little-endian uint32, which a training data loader can map directly.
"""

import heapq
import json
import os
import re
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewright.llm.arrays import Ragged, TextBatch
from lanewright.llm.batches import column, make_text_udf, clean_text_column
from lanewright.llm.word_split import find_word_starts

ID_BYTES = 4
ID_TYPE = np.dtype("<u4")

_DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
_SHORT_WORD_BYTES = 96
_NO_MERGE = np.iinfo(np.uint32).max


def _build_byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable non-space bytes keep their code point; the rest start at U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + index): byte for index, byte in enumerate(non_printable)
    }


def _validate_byte_level_bpe(spec: dict, path: str) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_options = [
        spec.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(key)
            for key in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token.get(key)
            for token in spec["added_tokens"]
            for key in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")


@dataclass(frozen=True)
class Vocabulary:
    """The tokens and merge rules of a byte-level BPE tokenizer.

    Attributes:
        tokens: Token bytes, indexed by token ID.
        byte_ids: Token ID for each byte value.
        pairs: Token ID pairs packed as ``left << 32 | right``, indexed by merge rank.
        merged: Token ID produced by each merge, indexed by merge rank.
        special: Mapping from special tokens to IDs. Each is encoded as a single token wherever it occurs.
    """

    tokens: pa.LargeBinaryArray
    byte_ids: np.ndarray
    pairs: pd.Index
    merged: np.ndarray
    special: dict[bytes, int]

    @classmethod
    def load(cls, path: str | None = None, match_special: bool = True) -> Self:
        """Read a file of the ``tokenizers`` library, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.

        Its truncation and padding are ignored. Without ``match_special``, a special token's string is ordinary text.
        """
        path = path or os.path.join(
            os.environ["TOKENIZER_DIR"], _DEFAULT_TOKENIZER_FILE
        )
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        _validate_byte_level_bpe(spec, path)
        vocab = spec["model"]["vocab"]
        alphabet = _build_byte_alphabet()
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        special = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        tokens = {token_id: content for content, token_id in special.items()}
        tokens |= {
            token_id: bytes(map(alphabet.get, token))
            for token, token_id in vocab.items()
            if token_id not in tokens
        }
        return cls(
            tokens=pa.array(
                [tokens.get(token_id, b"") for token_id in range(max(tokens) + 2)],
                pa.large_binary(),
            ),
            byte_ids=np.array(
                [vocab[char] for char in sorted(alphabet, key=alphabet.get)], ID_TYPE
            ),
            pairs=pd.Index(
                [vocab[left] << 32 | vocab[right] for left, right in merges],
                dtype=np.int64,
            ),
            merged=np.array([vocab[left + right] for left, right in merges], ID_TYPE),
            special=special if match_special else {},
        )

    def encode(self, texts: TextBatch) -> Ragged:
        """Encode each text as a row of token IDs."""
        starts = find_word_starts(texts, *self._special_ranges(texts))
        words = pc.dictionary_encode(TextBatch(texts.data, starts).to_arrow())
        ids = self._merge_words(TextBatch.of(words.dictionary)).take(
            words.indices.to_numpy()
        )
        return Ragged(ids.values, ids.offsets[np.searchsorted(starts, texts.offsets)])

    def decode(self, ids: Ragged) -> list[str]:
        """Decode each row of token IDs, skipping unknown IDs and replacing invalid UTF-8 with U+FFFD."""
        tokens = TextBatch.of(
            self.tokens.take(np.minimum(ids.values, len(self.tokens) - 1))
        )
        return [
            text.decode(errors="replace")
            for text in TextBatch(tokens.data, tokens.offsets[ids.offsets])
        ]

    def _special_ranges(self, texts: TextBatch) -> np.ndarray:
        spans = []
        if any(content in texts.data for content in self.special):
            pattern = re.compile(
                b"|".join(map(re.escape, sorted(self.special, key=len, reverse=True)))
            )
            for start, end in zip(texts.offsets, texts.offsets[1:]):
                spans += [
                    match.span() for match in pattern.finditer(texts.data, start, end)
                ]
        return np.array(spans, np.int64).reshape(-1, 2).T

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merge rank of each ID pair. Missing pairs return -1, which wraps to ``_NO_MERGE`` as uint32."""
        pairs = left.astype(np.int64) << 32 | right
        return (
            self.pairs.get_indexer(pairs.ravel()).astype(np.uint32).reshape(pairs.shape)
        )

    def _merge_words(self, words: TextBatch) -> Ragged:
        """Return each word's token IDs. Merges overwrite the byte IDs in place, since tokens never outnumber bytes."""
        result = Ragged(
            self.byte_ids[np.frombuffer(words.data, np.uint8)], words.offsets
        )
        ids = result.values
        starts = result.offsets
        lengths = result.lengths
        for content, token_id in self.special.items():
            if (word_index := words.to_arrow().index(content).as_py()) >= 0:
                ids[starts[word_index]], lengths[word_index] = token_id, 1
        token_counts = lengths.copy()

        for word_index in np.flatnonzero(lengths > _SHORT_WORD_BYTES):
            merged_ids = self._merge_long_word(
                ids[starts[word_index] : starts[word_index + 1]]
            )
            token_counts[word_index] = len(merged_ids)
            ids[starts[word_index] : starts[word_index] + len(merged_ids)] = merged_ids

        initial_ranks = self._ranks(ids[:-1], ids[1:])
        pending_by_length = defaultdict(list)
        for n_tokens in range(min(_SHORT_WORD_BYTES, lengths.max(initial=0)), 0, -1):
            if len(new_indices := np.flatnonzero(lengths == n_tokens)):
                positions = starts[new_indices, None] + np.arange(n_tokens)
                pending_by_length[n_tokens].append(
                    (new_indices, ids[positions], initial_ranks[positions[:, :-1]])
                )
            if n_tokens not in pending_by_length:
                continue
            word_indices, tokens, ranks = map(
                np.concatenate, zip(*pending_by_length.pop(n_tokens))
            )
            is_done = ranks.min(axis=1, initial=_NO_MERGE) == _NO_MERGE
            token_counts[word_indices[is_done]] = n_tokens
            ids[starts[word_indices[is_done], None] + np.arange(n_tokens)] = tokens[
                is_done
            ]
            if len(active_rows := np.flatnonzero(~is_done)):
                pending_by_length[n_tokens - 1].append(
                    (
                        word_indices[active_rows],
                        *self._merge_once(tokens[active_rows], ranks[active_rows]),
                    )
                )
        return result.heads(token_counts)

    def _merge_once(
        self, tokens: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the leftmost lowest-ranked pair in each row and recompute the adjacent ranks."""
        n_words, n_pairs = ranks.shape
        rows = np.arange(n_words)
        merge_pos = ranks.argmin(axis=1)
        merged_ids = self.merged[ranks[rows, merge_pos]]
        is_before_merge = np.arange(n_pairs) < merge_pos[:, None]
        tokens = np.where(is_before_merge, tokens[:, :-1], tokens[:, 1:])
        ranks = np.where(is_before_merge[:, :-1], ranks[:, :-1], ranks[:, 1:])
        tokens[rows, merge_pos] = merged_ids
        for pair_pos in (merge_pos - 1, merge_pos):
            valid_rows = np.flatnonzero((pair_pos >= 0) & (pair_pos < n_pairs - 1))
            pos = pair_pos[valid_rows]
            ranks[valid_rows, pos] = self._ranks(
                tokens[valid_rows, pos], tokens[valid_rows, pos + 1]
            )
        return tokens, ranks

    def _merge_long_word(self, word: np.ndarray) -> list[int]:
        """Apply BPE merges to a long word, using a min-heap of ranks to avoid quadratic rescanning."""
        tokens, end = word.tolist(), len(word)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        ranks = [*self._ranks(word[:-1], word[1:]).tolist(), _NO_MERGE]
        heap = sorted(
            (rank, pos) for pos, rank in enumerate(ranks) if rank != _NO_MERGE
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            right = next_pos[pos]
            tokens[pos], tokens[right], ranks[pos], ranks[right] = (
                int(self.merged[rank]),
                None,
                _NO_MERGE,
                _NO_MERGE,
            )
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < end:
                    ranks[left] = _NO_MERGE
                    if (
                        pair := tokens[left] << 32 | tokens[next_pos[left]]
                    ) in self.pairs:
                        ranks[left] = self.pairs.get_loc(pair)
                        heapq.heappush(heap, (ranks[left], left))
        return [token for token in tokens if token is not None]


def _make_vocabulary_udf(
    df: DataFrame,
    vocabulary: Vocabulary,
    func: Callable[[Vocabulary, TextBatch], pa.Array],
    return_type: str,
) -> Callable[[Column], Column]:
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)
    return make_text_udf(
        df.sparkSession, lambda texts: func(broadcast_vocab.value, texts), return_type
    )


def _encode_batch(vocabulary: Vocabulary, texts: TextBatch) -> pa.Array:
    ids = vocabulary.encode(texts)
    return (
        TextBatch(ids.values.tobytes(), ids.offsets * ID_BYTES)
        .to_arrow()
        .cast(pa.binary())
    )


def _decode_batch(vocabulary: Vocabulary, packed_ids: TextBatch) -> pa.Array:
    ids = Ragged(
        np.frombuffer(packed_ids.data, ID_TYPE), packed_ids.offsets // ID_BYTES
    )
    return pa.array(vocabulary.decode(ids), pa.string())


def count_token_ids(packed_ids: Column) -> Column:
    """Count the complete token IDs in a packed binary value."""
    return F.floor(F.octet_length(packed_ids) / ID_BYTES)


def encode(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    ids_column: str = "token_ids",
) -> DataFrame:
    """Add a token ID column matching ``tokenizers`` output with ``add_special_tokens=False``. Requires no shuffle.

    Null or empty text produces no IDs, and texts and words are never truncated. Rank ties merge leftmost first.
    All rows, including duplicates, and all columns are preserved, except that an existing ``ids_column`` is replaced.
    """
    encode_udf = _make_vocabulary_udf(docs_df, vocabulary, _encode_batch, "binary")
    return docs_df.withColumn(ids_column, encode_udf(clean_text_column(text_column)))


def decode(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    ids_column: str = "token_ids",
    text_column: str = "text",
) -> DataFrame:
    """Add a text column decoded from each row's token IDs, including special tokens.

    Null decodes to an empty string. Unknown IDs and a trailing partial ID are skipped, and truncated characters become
    U+FFFD. All rows and columns are preserved, except that an existing ``text_column`` is replaced.
    """
    packed_ids = F.coalesce(column(ids_column), F.lit(b""))
    complete_ids = F.substring(
        packed_ids, F.lit(1), (count_token_ids(packed_ids) * ID_BYTES).cast("int")
    )
    return docs_df.withColumn(
        text_column,
        _make_vocabulary_udf(docs_df, vocabulary, _decode_batch, "string")(
            complete_ids
        ),
    )
