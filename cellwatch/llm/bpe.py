"""Linear-time byte-level BPE that produces the same token ids as the standard merge loop.

A token sequence is a valid encoding if and only if each adjacent pair re-encodes to the same two
tokens. The encoder therefore greedily picks the longest token compatible with the previous one,
and backtracks if there is none. Each position is abandoned at most once. Bytes are represented as
Latin-1 characters, since the Aho-Corasick automaton used for token matching operates on strings.
"""

import base64
from array import array
from collections.abc import Callable
from functools import cached_property
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.llm.columns import make_arrow_udf, broadcast_model, sanitize_text
from cellwatch.llm.pieces import SPLIT_PATTERN, make_pretokenizer

_CACHE_MAX_ENTRIES = 1 << 19
_CACHE_MAX_PIECE_BYTES = 48
_NO_MERGE = 1 << 62
# Base for packing two token ids into one integer key, which is smaller than a tuple. It is a
# prime greater than any id, so both ids affect the key's hash bucket.
_PAIR_BASE = 2_654_435_761


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a local ``.tiktoken`` file with one base64-encoded token and its rank per line."""
    with open(path, "rb") as file:
        entries = [line.split() for line in file if line.strip()]
    return {base64.b64decode(token): int(rank) for token, rank in entries}


class _BoundedCache(dict):
    """Memoization cache with an optional predicate for which keys to store. Cleared when full."""

    def __init__(
        self, function: Callable, should_cache: Callable | None = None
    ) -> None:
        self._function = function
        self._worth_keeping = should_cache

    def __missing__(self, key):
        value = self._function(key)
        if len(self) >= _CACHE_MAX_ENTRIES:
            self.clear()
        if not self._worth_keeping or self._worth_keeping(key):
            self[key] = value
        return value


class _BacktrackingEncoder:
    """Encodes one pre-tokenized piece at a time. Tokens are represented by their ids."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        # Sentinel id for the empty token. It starts each piece and terminates every prefix chain.
        self._nothing = max(ranks.values()) + 1
        self._spellings = [""] * (self._nothing + 1)
        self._longest_prefix = [self._nothing] * (self._nothing + 1)
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, rank in self._ranks.items():
            prefixes = (token[:end] for end in range(len(token) - 1, 0, -1))
            prefix_ids = (
                self._ranks[prefix] for prefix in prefixes if prefix in self._ranks
            )
            self._spellings[rank], self._longest_prefix[rank] = token, next(
                prefix_ids, self._nothing
            )
            self._automaton.add_word(token, rank)
        self._automaton.make_automaton()
        self._lengths = list(map(len, self._spellings))
        self._compatible = _BoundedCache(self._stay_apart)

    def packed_ids(self, piece: bytes) -> bytes:
        """Encode a piece as packed 32-bit ids. A piece that is itself a token is never split."""
        data = piece.decode("latin-1")
        ids = [self._ranks[data]] if data in self._ranks else self._backtrack(data)
        return array("i", ids).tobytes()

    def _backtrack(self, data: str) -> list[int]:
        lengths = self._lengths
        compatible = self._compatible
        size = len(data)
        # Matches are ordered by end index, so the last match for each start index is the longest.
        longest_match = [self._nothing] * (size + 1)
        for end_index, token in self._automaton.iter(data):
            longest_match[end_index + 1 - lengths[token]] = token

        tokens = [self._nothing]
        dead_end = bytearray(size + 1)
        start, token = 0, longest_match[0]
        while start < size:
            end = start + lengths[token]
            if not dead_end[end] and compatible[tokens[-1] * _PAIR_BASE + token]:
                tokens.append(token)
                start, token = end, longest_match[end]
                continue
            while (token := self._longest_prefix[token]) == self._nothing:
                dead_end[start] = True
                token = tokens.pop()
                start -= lengths[token]
        return tokens[1:]

    def _stay_apart(self, pair_key: int) -> bool:
        """Check that a token pair re-encodes to itself, merging lowest rank and leftmost first."""
        left = self._spellings[pair_key // _PAIR_BASE]
        right = self._spellings[pair_key % _PAIR_BASE]
        get_rank = self._ranks.get
        parts = list(left + right)
        boundary = len(left) - 1
        ranks = [
            get_rank(first + second, _NO_MERGE) for first, second in pairwise(parts)
        ]
        while ranks and (min_rank := min(ranks)) != _NO_MERGE:
            index = ranks.index(min_rank)
            if index == boundary:
                return False
            boundary -= index < boundary
            parts[index] += parts.pop(index + 1)
            del ranks[index]
            if index:
                ranks[index - 1] = get_rank(parts[index - 1] + parts[index], _NO_MERGE)
            if index < len(ranks):
                ranks[index] = get_rank(parts[index] + parts[index + 1], _NO_MERGE)
        return parts == ([left, right] if left else [right])


class Vocabulary:
    """BPE vocabulary in which each token's rank is both its id and its merge priority."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks, self._pattern = ranks, pattern

    def __reduce__(self) -> tuple:
        return type(self), (self._ranks, self._pattern)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Each distinct piece is looked up once per batch."""
        pieces = self._split(texts.to_pylist())
        dict_encoded = pieces.values.dictionary_encode()
        unique_pieces = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        packed_ids = list(map(self._packed_ids.__getitem__, unique_pieces))
        ids = np.frombuffer(b"".join(packed_ids), np.int32)
        offsets = pa.array(
            np.cumsum([0, *map(len, packed_ids)]) // ids.itemsize, pa.int32()
        )
        ids_by_piece = pa.ListArray.from_arrays(offsets, ids).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            ids_by_piece.offsets.take(pieces.offsets), ids_by_piece.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, or null if the list is null or has an unknown id."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(in_range, flat_ids, None))
        offsets = np.cumsum(
            np.append(0, ids.value_lengths().fill_null(0)), dtype=np.int32
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null()), b""
        )

    @cached_property
    def _split(self) -> Callable[[list[str]], pa.ListArray]:
        return make_pretokenizer(self._pattern)

    @cached_property
    def _tokens(self) -> pa.Array:
        tokens_by_rank = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.binary(),
        )

    @cached_property
    def _packed_ids(self) -> _BoundedCache:
        return _BoundedCache(
            _BacktrackingEncoder(self._ranks).packed_ids,
            lambda p: len(p) <= _CACHE_MAX_PIECE_BYTES,
        )


def encode(documents_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize documents, adding or replacing ``token_ids``. Null or empty text yields no tokens.

    Special tokens are not recognized and are encoded as ordinary text.
    """
    spark = documents_df.sparkSession
    broadcast_vocab = broadcast_model(spark, vocabulary)
    encode_udf = make_arrow_udf(
        spark, lambda texts: broadcast_vocab.value.encode(texts), "array<int>"
    )
    return documents_df.withColumn("token_ids", encode_udf(sanitize_text()))


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` to bytes, adding or replacing the ``decoded`` column.

    The result is null if the list is null or contains a null or an out-of-vocabulary id.
    """
    spark = encoded_df.sparkSession
    broadcast_vocab = broadcast_model(spark, vocabulary)
    decode_udf = make_arrow_udf(
        spark, lambda ids: broadcast_vocab.value.decode(ids), "binary"
    )
    return encoded_df.withColumn("decoded", decode_udf(F.col("token_ids")))
