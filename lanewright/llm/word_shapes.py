"""Word-level features for sequence tagging: word shapes, leading and trailing punctuation, and cue words."""

import re
import string
from functools import lru_cache

import numpy as np
import pandas as pd

from lanewright.llm.arrays import NOT_SPACE, TextBatch, hash_ranges, leading_bytes

# None marks an absent feature. Like a feature not seen in training, it has no weight.
Feature = tuple | None

_LOWER = string.ascii_lowercase.encode()
_UPPER = string.ascii_uppercase.encode()
_MARKS = string.punctuation.encode()
# Non-ASCII bytes are treated as lowercase letters.
_LOWER_AND_NON_ASCII = _LOWER + bytes(range(128, 256))
_SHAPE_TABLE = bytes.maketrans(
    _UPPER + _LOWER_AND_NON_ASCII + string.digits.encode(),
    b"A" * 26 + b"a" * len(_LOWER_AND_NON_ASCII) + b"9" * 10,
)
_SPELLING_TABLE = bytes.maketrans(_UPPER + _MARKS, _LOWER + bytes(len(_MARKS)))
_MAX_SHAPE_LENGTH = 64


@lru_cache(maxsize=1 << 16)
def _shape_features(shape: bytes) -> tuple[Feature, ...]:
    """Extract shape features: ``(999)`` gives exact ``999``, rough ``9`` and both brackets; ``Aaaa`` gives ``Aa``."""
    stripped = shape.strip(_MARKS) or shape
    return (
        ("bias", b""),
        ("exact", re.sub(rb"(?<=a)a+|(?<=AA)A+", b"", stripped)),
        ("rough", re.sub(rb"(.)\1+", rb"\1", stripped)),
        ("opens", shape[:1]) if shape[:1].strip(b"Aa9") else None,
        ("closes", shape[-1:]) if shape[-1:].strip(b"Aa9") else None,
    )


class Words:
    """The whitespace-delimited words of a text batch. Each line is a separate sequence.

    Attributes:
        starts: Start byte offset of each word.
        ends: End byte offset of each word (exclusive).
        text_offsets: Index of each text's first word, followed by the total word count.
        line_offsets: Index of each non-blank line's first word, followed by the total word count.
        spellings: Each word's first eight bytes, lowercased and without trailing punctuation, packed into an integer.
    """

    FEATURES_PER_WORD = 7

    def __init__(self, texts: TextBatch):
        self.starts, self.ends, self.text_offsets = texts.runs(NOT_SPACE)
        newlines = np.flatnonzero(np.frombuffer(texts.data, np.uint8) == ord("\n"))
        self.line_offsets = np.union1d(
            self.text_offsets, np.searchsorted(self.starts, newlines)
        )
        self.spellings = leading_bytes(
            texts.data.translate(_SPELLING_TABLE), self.starts, self.ends
        )
        self._shapes = texts.data.translate(_SHAPE_TABLE)

    def describe(self, cues: pd.Index) -> tuple[np.ndarray, list[tuple[Feature, ...]]]:
        """Factorize words by shape and cue, returning each word's code and the features for each code."""
        cue_ids = cues.get_indexer(self.spellings)
        codes, uniques = pd.factorize(
            hash_ranges(self._shapes, self.starts, self.ends).view(np.int64) + cue_ids
        )
        example_idx = np.zeros(len(uniques), np.int64)
        example_idx[codes] = np.arange(len(codes))
        features = []
        for start, end, cue_id in zip(
            *(
                values[example_idx].tolist()
                for values in (self.starts, self.ends, cue_ids)
            )
        ):
            shape = self._shapes[start:end] if end - start <= _MAX_SHAPE_LENGTH else b""
            cue_features = (
                (("cue", cue_id), ("cue", cue_id, shape))
                if cue_id >= 0
                else (None, None)
            )
            features.append((*_shape_features(shape), *cue_features))
        return codes, features
