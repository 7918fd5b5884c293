r"""Pre-tokenization for byte-level BPE: split texts into the words within which merges apply.

Word boundaries match the standard regex, but are found by comparing adjacent bytes instead of running it::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

from functools import cache

import numpy as np
import pandas as pd
from tokenizers.pre_tokenizers import ByteLevel

from lanewright.llm.arrays import TextBatch, leading_bytes, concat_ranges

_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
_LETTER, _NUMBER, _OTHER, _SPACE = range(4)


@cache
def _classify_char(char: str) -> int:
    """Classify a character using the ``tokenizers`` library's Unicode tables, which may differ from Python's."""
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    examples = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}
    return next(
        (
            char_class
            for char_class, example in examples.items()
            if len(split(example + char)) == 1
        ),
        _SPACE,
    )


def _classify_bytes(data: bytes) -> np.ndarray:
    """Return, for each byte, the class of the UTF-8 character it belongs to."""
    ascii_classes = bytes(_classify_char(chr(byte)) for byte in range(128)) + bytes(128)
    classes = np.frombuffer(bytearray(data).translate(ascii_classes), np.uint8)
    values = np.frombuffer(data, np.uint8)
    lead_offsets = np.flatnonzero(values >= 0xC0)
    widths = 2 + (values[lead_offsets] >= 0xE0) + (values[lead_offsets] >= 0xF0)
    codes, uniques = pd.factorize(
        leading_bytes(data, lead_offsets, lead_offsets + widths)
    )
    char_classes = [
        _classify_char(packed.to_bytes(4, "little").rstrip(b"\0").decode())
        for packed in uniques.tolist()
    ]
    classes[concat_ranges(lead_offsets, widths)] = np.repeat(
        np.array(char_classes, np.uint8)[codes], widths
    )
    return classes


def find_word_starts(
    texts: TextBatch, fixed_starts: np.ndarray, fixed_ends: np.ndarray
) -> np.ndarray:
    """Return the start offset of each word in a batch, followed by the end offset of the last word.

    Each fixed range is kept as a single word, and its start and end are treated as text boundaries.
    """
    values = np.frombuffer(texts.data, np.uint8)
    classes = _classify_bytes(texts.data)
    segment_offsets = np.sort(np.concatenate([texts.offsets, fixed_starts, fixed_ends]))
    is_space = classes == _SPACE
    is_boundary = np.zeros(len(values) + 1, bool)
    is_boundary[1:-1] = (classes[1:] != classes[:-1]) & (values[:-1] != ord(" "))

    # Split before the last character of a whitespace run, unless the run ends the text.
    word_follows = np.zeros(len(values) + 1, bool)
    word_follows[2:-1] = is_space[:-2] & is_space[1:-1] & ~is_space[2:]
    word_follows[segment_offsets] = False
    last_spaces = np.flatnonzero(word_follows) - 1
    for _ in range(2):
        last_spaces -= values[last_spaces] & 0xC0 == 0x80
    is_boundary[last_spaces] = True
    is_boundary[segment_offsets] = True

    apostrophes = np.flatnonzero(is_boundary[:-1] & (values == ord("'")))
    segment_ends = segment_offsets[
        np.searchsorted(segment_offsets, apostrophes, "right")
    ]
    lookahead = leading_bytes(texts.data, apostrophes, segment_ends)
    for contraction in _CONTRACTIONS:
        matches = apostrophes[
            lookahead % 256 ** len(contraction) == int.from_bytes(contraction, "little")
        ]
        is_boundary[matches + 1], is_boundary[matches + len(contraction)] = False, True

    is_boundary[concat_ranges(fixed_starts + 1, fixed_ends - fixed_starts - 1)] = False
    return np.flatnonzero(is_boundary)
