"""Pre-tokenization: split texts into the pieces that byte-level BPE encodes independently.

Regex engines disagree on which characters are letters because they support different Unicode
versions. The standard pattern is therefore implemented with a Unicode 16 character class lookup
table, vectorized over all texts in a batch.
"""

import sys
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import regex

# Matches contractions, words, numbers, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_MARK, _LETTER, _NUMBER, _SPACE = range(4)
# Code point ranges added in Unicode 16, which Python only supports from 3.14.
_UNICODE_16_RANGES = {
    _LETTER: "1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D4A-10D65 10D6F-10D85 10EC2-10EC4 "
    "11380-11389 1138B 1138E 11390-113B5 113B7 113D1 113D3 11BC0-11BE0 13460-143FA 16100-1611D "
    "16D40-16D6C 18CFF 1E5D0-1E5ED 1E5F0",
    _NUMBER: "10D40-10D49 116D0-116E3 11BF0-11BF9 16130-16139 16D70-16D79 1CCF0-1CCF9 1E5F1-1E5FA",
}


def make_pretokenizer(
    pattern: str = SPLIT_PATTERN,
) -> Callable[[list[str]], pa.ListArray]:
    """Return a function that splits each text in a batch into UTF-8 encoded pattern matches."""
    if pattern == SPLIT_PATTERN:
        return partial(_pretokenize_standard, _build_character_classes())
    find_matches = regex.compile(pattern).finditer
    return lambda texts: pa.array(
        [[match[0] for match in find_matches(text)] for text in texts],
        pa.list_(pa.binary()),
    )


def _build_character_classes() -> np.ndarray:
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    classes = np.full(len(characters), _MARK, np.uint8)
    classes[np.strings.isnumeric(characters)] = _NUMBER
    classes[np.strings.isalpha(characters)] = _LETTER
    classes[np.strings.isspace(characters)] = _SPACE
    # Python treats the four information separators as whitespace, but Unicode does not.
    classes[0x1C:0x20] = _MARK
    for char_class, ranges in _UNICODE_16_RANGES.items():
        for bounds in (hex_range.split("-") for hex_range in ranges.split()):
            classes[int(bounds[0], 16) : int(bounds[-1], 16) + 1] = char_class
    return classes


def _pretokenize_standard(classes: np.ndarray, texts: list[str]) -> pa.ListArray:
    joined = "".join(texts)
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    text_offsets = np.cumsum([0, *map(len, texts)])
    boundaries = _find_piece_boundaries(
        code_points, classes.take(code_points), text_offsets
    )

    # The pieces cover the entire input, so they can be stored as offsets into its UTF-8 buffer.
    data = joined.encode()
    byte_offsets = np.flatnonzero(
        np.append(np.frombuffer(data, np.uint8) >> 6 != 2, True)
    )
    buffers = [
        None,
        pa.py_buffer(byte_offsets[boundaries].astype(np.int32)),
        pa.py_buffer(data),
    ]
    pieces = pa.Array.from_buffers(pa.binary(), len(boundaries) - 1, buffers)
    return pa.ListArray.from_arrays(
        pa.array(np.searchsorted(boundaries, text_offsets), pa.int32()), pieces
    )


def _find_piece_boundaries(
    code_points: np.ndarray, char_classes: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    """Return the piece boundary offsets in concatenated texts delimited by ``text_offsets``."""
    is_text_boundary = np.zeros(len(code_points) + 1, bool)
    is_text_boundary[text_offsets] = True
    split_mask = is_text_boundary.copy()
    split_mask[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last character of a whitespace run if more text follows. If that character is
    # a space, attach it to the next piece.
    is_last_space = (
        (char_classes[:-1] == _SPACE)
        & (char_classes[1:] != _SPACE)
        & ~is_text_boundary[1:-1]
    )
    split_mask[:-2] |= is_last_space
    split_mask[1:-1] &= ~(is_last_space & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(split_mask[:-1] & (code_points == ord("'")))
    for contraction in _CONTRACTIONS:
        starts = apostrophes
        for offset, letter in enumerate(contraction[1:], start=1):
            starts = starts[~is_text_boundary[starts + offset]]
            starts = starts[code_points[starts + offset] == ord(letter)]
        split_mask[starts + 1], split_mask[starts + len(contraction)] = False, True
    return np.flatnonzero(split_mask)
