"""Detect benchmark contamination in documents using approximate word-level matching.

The CGK embedding (Chakraborty, Goldenberg and Koucky, 2016) is a random walk over a sequence. Each
step emits the current word, and a random bit derived from the step and that word decides whether
to advance. Walks over similar sequences resynchronize after an edit, so a small edit distance maps
to a small Hamming distance. A signature samples positions from a window's embedding. Windows that
share a signature with a benchmark item are candidates, which are verified by exact edit distance.

Texts are compared as word sequences, ignoring case, punctuation and whitespace. An item's longer
lines are also indexed separately, because a question can leak without its answer, and line
deduplication may already have fragmented a frequently quoted item.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwatch.llm.columns import make_batch_udf, broadcast_model, sanitize_text
from cellwatch.llm.words import KeyIndex, Words, WordSplitter
from cellwatch.runtime.scratch import materialize

_SAMPLES = 5
_TRIALS = 1000
_MAX_REPETITIONS = 500
_MATCHES_SCHEMA = (
    "array<struct<item_id: long, words: int, edits: int, start: int, end: int>>"
)


@dataclass(frozen=True)
class SearchConfig:
    """Match thresholds and index settings for the contamination search.

    A passage matches an item if their word-level edit distance is at most ``max_edit_share`` of
    the item's word count. Signature tables are added until ``recall`` is reached on passages with
    that many random edits. Recall is higher for closer passages, and exact matches are always
    found. Each pass over the corpus covers ``block_characters`` of items, which bounds the
    broadcast size. Lines with at least ``min_line_words`` words are also indexed as items.
    """

    max_edit_share: float = 0.15
    recall: float = 0.95
    min_line_words: int = 10
    block_characters: int = 4_000_000
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 <= self.max_edit_share < 0.5 and 0 < self.recall < 1):
            raise ValueError(
                "the edit share must be below 0.5, and the recall between 0 and 1"
            )

    def allowed_edits(self, words: int) -> int:
        return int(words * self.max_edit_share + 1e-9)

    def window(self, words: int) -> int:
        """Return the word count of the shortest possible match, rounded down to a power of two.

        Items of similar length thus share a window size. Each item is indexed by all its windows.
        """
        return 1 << ((words - self.allowed_edits(words)).bit_length() - 1)


class Match(NamedTuple):
    """A code point span at edit distance ``edits`` from an item or line of ``words`` words."""

    item_id: int | None
    words: int
    edits: int
    start: int
    end: int


class CgkEmbedding:
    """A CGK embedding for a fixed window size, with the positions sampled for its signatures."""

    def __init__(self, window_size: int, rng: np.random.Generator) -> None:
        # A walk averages two steps per word. Sample one step from each segment of the walk.
        segments = np.array_split(np.arange(1, 2 * window_size - 1), _SAMPLES - 1)
        steps = [0, *(int(rng.choice(segment)) for segment in segments if len(segment))]
        self._coins = rng.integers(1 << 32, size=steps[-1], dtype=np.uint32) | 1
        weights = rng.integers(1 << 32, size=len(steps), dtype=np.uint32) | 1
        self._weights = dict(zip(steps, weights))

    def signatures(self, symbols: np.ndarray) -> np.ndarray:
        """Return the signature (a weighted sum of samples) of the window starting at each word.

        A walk's remaining samples depend only on its current step and position, so iterating over
        the steps in reverse embeds all windows at once with a few array operations per step.
        """
        signatures = symbols * self._weights[len(self._coins)]
        for step in reversed(range(len(self._coins))):
            delta = signatures[1:] - signatures[:-1]
            delta *= self._moves(symbols[:-1], step)
            signatures[:-1] += delta
            if step in self._weights:
                signatures += symbols * self._weights[step]
        return signatures

    def last_words(self, symbols: np.ndarray) -> np.ndarray:
        """Return the last sampled position of the walk starting at each word."""
        positions = np.arange(len(symbols))
        for step in range(len(self._coins)):
            positions += self._moves(symbols.take(positions, mode="clip"), step)
        return positions

    def _moves(self, symbols: np.ndarray, step: int) -> np.ndarray:
        advance_bits = symbols * self._coins[step]
        advance_bits >>= 31
        return advance_bits


class _SignatureTable:
    """Signature index, for one embedding, of all windows contained in a benchmark item."""

    def __init__(
        self, embedding: CgkEmbedding, symbols: np.ndarray, symbol_items: np.ndarray
    ) -> None:
        within_item = (
            np.append(symbol_items, -1).take(embedding.last_words(symbols), mode="clip")
            == symbol_items
        )
        entries = np.unique(
            _pack_signature_item_pairs(embedding.signatures(symbols), symbol_items)[
                within_item
            ]
        )
        signatures, item_indices = np.divmod(entries, 2**31)
        self._walk = embedding
        self._index = KeyIndex(signatures.astype(np.uint32))
        self.items = item_indices.astype(np.int32)

    def collisions(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the window start and item index of each signature collision."""
        window_starts, entries = self._index.find(self._walk.signatures(symbols))
        return window_starts, self.items[entries]

    def collides_with(
        self, symbols: np.ndarray, item_indices: np.ndarray
    ) -> np.ndarray:
        """Return whether each window shares a signature with its item in ``item_indices``."""
        entries = _pack_signature_item_pairs(self._index.keys, self.items)
        return np.isin(
            _pack_signature_item_pairs(self._walk.signatures(symbols), item_indices),
            entries,
        )


def _pack_signature_item_pairs(
    signatures: np.ndarray, item_indices: np.ndarray
) -> np.ndarray:
    return signatures.astype(np.int64) * 2**31 + item_indices


class ItemIndex:
    """Index of a block of benchmark items, with enough signature tables for the target recall."""

    def __init__(
        self,
        items: Sequence[tuple[int | None, str]],
        config: SearchConfig = SearchConfig(),
    ) -> None:
        self._search = config
        self._splitter = WordSplitter()
        parts = [
            (item_id, part, config.min_line_words if part != text else 1)
            for item_id, text in items
            for part in dict.fromkeys([text, *text.split("\n")])
        ]
        batches = self._splitter.runs([part for _, part, _ in parts])
        part_hashes = (
            words
            for batch in batches
            for words in np.split(batch.hashes(), batch.bounds[1:-1])
        )
        self._ids, self._words = [], []
        items_by_window = defaultdict(list)
        for (item_id, _, min_words), words in zip(parts, part_hashes):
            if len(words) >= min_words:
                items_by_window[config.window(len(words))].append(len(self._ids))
                self._ids.append(item_id)
                self._words.append(words)
        # The maximum match length in words, which bounds the search radius around a window.
        self._reach = np.array(
            [n + config.allowed_edits(n) for n in map(len, self._words)]
        )
        self.tables = [
            table
            for size, indices in items_by_window.items()
            for table in self._repeat(size, indices)
        ]

    def _repeat(
        self, window_size: int, item_indices: list[int]
    ) -> Iterator[_SignatureTable]:
        """Yield tables until all items are indexed and recall is met on maximally edited copies."""
        rng = np.random.default_rng([self._search.seed, window_size])
        symbols, sequence_indices = _concatenate_sequences(
            [self._words[i] for i in item_indices]
        )
        trial_items = rng.choice(item_indices, _TRIALS)
        edited_symbols, trial_indices = _concatenate_sequences(
            [self._edited(i, rng) for i in trial_items]
        )
        detected = np.zeros(_TRIALS, bool)
        unindexed_items = np.array(item_indices)
        # Add a margin of two standard errors so that the true recall meets the target.
        recall = self._search.recall
        recall_threshold = min(
            1.0, recall + 2 * (recall * (1 - recall) / _TRIALS) ** 0.5
        )
        for _ in range(_MAX_REPETITIONS):
            yield (
                table := _SignatureTable(
                    CgkEmbedding(window_size, rng),
                    symbols,
                    np.take(item_indices, sequence_indices),
                )
            )
            detected[
                trial_indices[
                    table.collides_with(edited_symbols, trial_items[trial_indices])
                ]
            ] = True
            unindexed_items = np.setdiff1d(unindexed_items, table.items)
            if detected.mean() >= recall_threshold and not len(unindexed_items):
                return
        raise ValueError(
            f"a recall of {recall} is out of reach for windows of {window_size} words"
        )

    def _edited(self, item_index: int, rng: np.random.Generator) -> np.ndarray:
        words = self._words[item_index]
        edit_positions = rng.choice(
            len(words), self._search.allowed_edits(len(words)), replace=False
        )
        # Each edit is a deletion, a substitution, or an insertion before the word.
        repeats = np.ones(len(words), int)
        repeats[edit_positions] = rng.integers(3, size=len(edit_positions))
        edited = words.repeat(repeats)
        new_positions = (np.cumsum(repeats) - repeats)[
            edit_positions[repeats[edit_positions] > 0]
        ]
        edited[new_positions] = rng.integers(
            1 << 64, size=len(new_positions), dtype=np.uint64
        )
        return edited

    def matches(self, texts: Sequence[str]) -> list[list[Match]]:
        """Return the match with the most unedited words for each text and item id found in it."""
        verified = (
            matches
            for batch in self._splitter.runs(texts)
            for matches in self._verified(batch)
        )
        ranked = (
            sorted(matches, key=lambda m: (m.words - m.edits, -m.start))
            for matches in verified
        )
        return [
            list({match.item_id: match for match in matches}.values())
            for matches in ranked
        ]

    def _verified(self, batch: Words) -> list[list[Match]]:
        hashes = batch.hashes()
        matches = [[] for _ in range(batch.texts)]
        for text, item_index, low, high in self._candidates(
            batch, hashes.astype(np.uint32)
        ):
            words = self._words[item_index]
            max_edits = self._search.allowed_edits(len(words))
            if passage := closest_passage(words, hashes[low:high], max_edits):
                edits, start, end = passage
                span = [
                    batch.starts[low + start],
                    batch.ends[low + end - 1],
                ] - batch.offsets[text]
                matches[text].append(
                    Match(self._ids[item_index], len(words), edits, *span.tolist())
                )
        return matches

    def _candidates(
        self, batch: Words, symbols: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text index, item index, start, end) for the word ranges around collisions.

        Only overlapping ranges are merged, so the words between two distant collisions in a long
        text are never verified.
        """
        if not self.tables:
            return
        collisions = np.hstack([table.collisions(symbols) for table in self.tables])
        window_starts, item_indices = collisions[:, np.lexsort(collisions)]
        text_indices = batch.owners(window_starts)
        starts = np.maximum(
            window_starts - self._reach[item_indices], batch.bounds[text_indices]
        )
        ends = np.minimum(
            window_starts + self._reach[item_indices], batch.bounds[text_indices + 1]
        )
        is_boundary = np.ones(len(window_starts) + 1, bool)
        is_boundary[1:-1] = (item_indices[1:] != item_indices[:-1]) | (
            starts[1:] >= ends[:-1]
        )
        is_first = is_boundary[:-1]
        is_last = is_boundary[1:]
        yield from zip(
            text_indices[is_first],
            item_indices[is_first],
            starts[is_first],
            ends[is_last],
        )


def _concatenate_sequences(
    sequences: list[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated symbols and the index of each symbol's source sequence."""
    sequence_indices = np.arange(len(sequences)).repeat(
        [len(sequence) for sequence in sequences]
    )
    return np.concatenate(sequences).astype(np.uint32), sequence_indices


def closest_passage(
    item: np.ndarray, text: np.ndarray, max_edits: int
) -> tuple[int, int, int] | None:
    """Return (edits, start, end) of the span closest to ``item``, or None above ``max_edits``."""
    # Each cell encodes ``edits * edit_cost + start``, so the minimum also tracks the span's start.
    edit_cost = len(text) + 1
    costs = np.arange(edit_cost)
    insertion_costs = costs * edit_cost
    for i, word in enumerate(item):
        prev_costs = costs
        costs = prev_costs + edit_cost
        np.minimum(
            costs[1:], prev_costs[:-1] + (text != word) * edit_cost, out=costs[1:]
        )
        costs = np.minimum.accumulate(costs - insertion_costs) + insertion_costs
        if i >= max_edits and costs.min() // edit_cost > max_edits:
            return None
    end = int(costs.argmin())
    return *divmod(int(costs[end]), edit_cost), end


def _iter_benchmark_blocks(
    benchmark: DataFrame, max_chars: int
) -> Iterator[list[tuple[int | None, str]]]:
    """Yield sorted, deduplicated items in size-bounded blocks. Always yields at least one block."""
    items_df = benchmark.select(
        F.col("item_id").cast("long"), sanitize_text().alias("text")
    ).distinct()
    block, block_chars = [], 0
    for item_id, text in items_df.orderBy("item_id", "text").toLocalIterator():
        if block and block_chars + len(text) > max_chars:
            yield block
            block, block_chars = [], 0
        block.append((item_id, text))
        block_chars += len(text) + 1
    yield block


def _iter_match_expressions(
    benchmark: DataFrame, config: SearchConfig
) -> Iterator[Column]:
    """Yield one column expression per benchmark block that computes a document's matches."""
    spark = benchmark.sparkSession
    for block in _iter_benchmark_blocks(benchmark, config.block_characters):
        broadcast_index = broadcast_model(spark, ItemIndex(block, config))
        yield make_batch_udf(
            spark,
            lambda texts, index=broadcast_index: index.value.matches(texts),
            _MATCHES_SCHEMA,
        )(sanitize_text())


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return one row per document row and benchmark item (``item_id``, ``text``) found in it.

    Each row has ``doc_id`` and the ``Match`` fields of the earliest passage with the fewest edits.
    Texts and items without words never match. Within a benchmark block, items that share an id are
    reported once. Documents are not shuffled.
    """
    match_dfs = [
        documents.select("doc_id", matches.alias("matches")).select(
            "doc_id", F.inline("matches")
        )
        for matches in _iter_match_expressions(benchmark, config)
    ]
    return reduce(DataFrame.union, match_dfs)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return the rows of ``documents`` for which ``find_contamination`` reports no match."""
    for block_index, matches in enumerate(_iter_match_expressions(benchmark, config)):
        # Materialize the remaining rows between passes so a task holds only one index at a time.
        documents = (materialize(documents) if block_index else documents).filter(
            F.size(matches) == 0
        )
    return documents
