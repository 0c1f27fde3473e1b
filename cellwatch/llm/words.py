"""Vectorised tokenisation, word hashing and hash lookup for batches of texts."""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

# Tokenise in batches of about this many characters so that the arrays fit in the CPU cache.
_BATCH_CHARACTERS = 1 << 17
_HASH_BASE = 0x9E3779B97F4A7C15
# Kana and Han are written without spaces, so each of their characters counts as a word.
_CJK_RANGES = ((0x3040, 0x3100), (0x3400, 0xA000), (0xF900, 0xFB00), (0x20000, 0x40000))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer so that every output bit depends on all input bits."""
    values = (values ^ (values >> 32)) * np.uint64(_HASH_BASE)
    return values ^ (values >> 29)


@dataclass(frozen=True)
class Words:
    """A tokenised batch of texts, concatenated with a newline after each.

    ``codes`` holds the code points. Word ``i`` is ``codes[starts[i]:ends[i]]``. Text ``t`` starts
    at code point ``offsets[t]`` and contains the words from ``bounds[t]`` up to ``bounds[t + 1]``.
    """

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray
    _sums: np.ndarray
    _scales: np.ndarray

    @property
    def texts(self) -> int:
        return len(self.bounds) - 1

    def owners(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each lowercased word or its first ``prefix_length`` characters."""
        ends = (
            self.ends
            if prefix_length is None
            else np.minimum(self.ends, self.starts + prefix_length)
        )
        return mix64((self._sums[ends] - self._sums[self.starts]) * self._scales)


class WordSplitter:
    """Tokenises text into alphanumeric words. Lookup tables are built lazily in each process."""

    def __init__(self) -> None:
        self._powers = self._inverses = np.empty(0, np.uint64)

    def __reduce__(self) -> tuple:
        return type(self), ()

    def runs(self, texts: Sequence[str]) -> Iterator[Words]:
        """Yield tokenised batches in input order, never splitting a text across batches."""
        start = size = 0
        for end, text in enumerate(texts, start=1):
            size += len(text) + 1
            if size >= _BATCH_CHARACTERS or end == len(texts):
                yield self._split(texts[start:end])
                start, size = end, 0

    def _split(self, texts: Sequence[str]) -> Words:
        codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), np.uint32)
        lowercased = self._folding.take(codes)
        is_alnum = lowercased != 0
        continues_word = is_alnum[1:] & is_alnum[:-1]
        if lowercased.max() >= _CJK_RANGES[0][0]:
            is_cjk = np.any(
                [
                    (lowercased >= low) & (lowercased < high)
                    for low, high in _CJK_RANGES
                ],
                axis=0,
            )
            continues_word &= ~(is_cjk[1:] | is_cjk[:-1])
        starts = np.flatnonzero(is_alnum & ~np.append(False, continues_word))
        ends = np.flatnonzero(is_alnum[:-1] & ~continues_word) + 1

        # Each word's polynomial hash is a difference of prefix sums, rescaled to position 0.
        if len(self._powers) < len(codes):
            size = len(codes) + _BATCH_CHARACTERS
            self._powers = np.cumprod(np.full(size, _HASH_BASE, np.uint64))
            self._inverses = np.cumprod(
                np.full(size, pow(_HASH_BASE, -1, 1 << 64), np.uint64)
            )
        prefix_sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(lowercased * self._powers[: len(codes)], out=prefix_sums[1:])

        offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
        bounds = np.searchsorted(starts, offsets)
        return Words(
            codes, starts, ends, offsets, bounds, prefix_sums, self._inverses[starts]
        )

    @cached_property
    def _folding(self) -> np.ndarray:
        """Lookup table mapping alphanumeric code points to lowercase and all others to 0."""
        codes = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        is_alnum = np.strings.isalnum(codes.view("U1"))
        uppercase_codes = np.flatnonzero(np.strings.isupper(codes.view("U1")))
        codes[uppercase_codes] = [ord(chr(code).lower()[0]) for code in uppercase_codes]
        return codes * is_alnum


class KeyIndex:
    """An index of sorted unsigned hashes, with a bitmap prefilter that rejects most misses."""

    def __init__(self, keys: np.ndarray) -> None:
        self.keys = keys
        bits = min(max(len(keys).bit_length() + 5, 12), 22)
        self._shift = 8 * keys.itemsize - bits
        self._present = np.zeros(1 << bits, bool)
        self._present[keys >> self._shift] = True

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices into ``values`` and ``keys`` of all matches, in ``values`` order."""
        candidates = np.flatnonzero(
            self._present.take((values >> self._shift).astype(np.intp))
        )
        match_starts = np.searchsorted(self.keys, values[candidates], side="left")
        counts = (
            np.searchsorted(self.keys, values[candidates], side="right") - match_starts
        )
        output_offsets = np.cumsum(counts) - counts
        return candidates.repeat(counts), np.arange(counts.sum()) + (
            match_starts - output_offsets
        ).repeat(counts)
