"""Single-pass search for many literal keywords across many documents.

A join on ``contains`` would compare every keyword with every document. Instead, each task scans its
documents with an Aho-Corasick automaton of keyword prefixes and extracts a candidate phrase at each
match. The candidates are then equi-joined to the keywords. If the keywords are small enough to
broadcast, each prefix is the whole keyword. Otherwise the prefixes are truncated until they fit, so
a million cell ids may share a few prefixes. The result is exact either way.
"""

from bisect import insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellwatch.operators.running import add_running_aggregates, total
from cellwatch.runtime.scratch import materialize

# Size limit for the broadcast prefix index.
MAX_PREFIX_INDEX_BYTES = 8 * 2**20
# If no search requests more matches than this, each task emits few enough rows per keyword to rank
# them in a single window partition.
MAX_WINDOW_RANK_MATCHES = 100

_PREFIX_LENGTHS = (2**31 - 1, 32, 16, 12, 10, 8, 6, 4, 2, 1, 0)
# A task flushes its matches once it has buffered this many distinct phrases.
_MAX_BUFFERED_PHRASES = 200_000

# Prefix -> keyword length -> largest match limit among keywords with that prefix and length.
PrefixIndex = Mapping[str, Mapping[int, int]]


def find_first_matches(
    documents_df: DataFrame,
    searches_df: DataFrame,
    excerpt_length: int,
    max_index_bytes: int = MAX_PREFIX_INDEX_BYTES,
) -> DataFrame:
    """Return the first ``wanted`` documents containing each ``keyword`` in ``searches_df``.

    Documents are ordered by their unique ``path``, and their full ``text`` is searched. Matching is
    case-insensitive, and the empty keyword matches every document. The result has ``keyword``,
    ``position`` (1-based), ``path``, ``excerpt`` (the start of the text) and ``matches`` (the total
    number of documents containing the keyword).
    """
    keywords_df = materialize(
        searches_df.filter(F.col("keyword").isNotNull() & (F.col("wanted") > 0))
        .groupBy("keyword")
        .agg(F.max("wanted").alias("wanted"))
        .withColumn("phrase", F.lower("keyword"))
    )
    broadcast_index = documents_df.sparkSession.sparkContext.broadcast(
        _build_prefix_index(keywords_df, max_index_bytes)
    )
    candidates_df = documents_df.select(
        "path", F.lower("text").alias("text")
    ).mapInArrow(
        lambda batches: _scan(batches, broadcast_index.value),
        "phrase string, path string, matches long",
    )

    matches_df = candidates_df.join(keywords_df, "phrase")
    max_limit = max(
        (n for limits in broadcast_index.value.values() for n in limits.values()),
        default=0,
    )
    ranked_df = (
        _rank_in_window(matches_df)
        if max_limit <= MAX_WINDOW_RANK_MATCHES
        else _rank_in_buckets(matches_df)
    )
    top_matches_df = ranked_df.filter(F.col("position") <= F.col("wanted"))
    excerpts_df = documents_df.select(
        "path", F.substring("text", 1, excerpt_length).alias("excerpt")
    )
    return top_matches_df.join(excerpts_df, "path").select(
        "keyword", "position", "path", "excerpt", "matches"
    )


def _rank_in_window(matches_df: DataFrame) -> DataFrame:
    keyword_window = Window.partitionBy("phrase", "keyword")
    position = F.row_number().over(keyword_window.orderBy("path"))
    return matches_df.withColumns(
        {"position": position, "matches": F.sum("matches").over(keyword_window)}
    )


def _rank_in_buckets(matches_df: DataFrame) -> DataFrame:
    matches_df = materialize(matches_df)
    counts_df = materialize(
        matches_df.groupBy("keyword").agg(F.sum("matches").alias("matches"))
    )
    aggregates = {"ahead": total(F.lit(1))}
    ranked_df = add_running_aggregates(
        matches_df.drop("matches"), ["keyword"], ["path"], aggregates
    )
    return ranked_df.withColumn("position", F.col("ahead").cast("int") + 1).join(
        counts_df, "keyword"
    )


def _build_prefix_index(keywords_df: DataFrame, max_index_bytes: int) -> PrefixIndex:
    for prefix_length in _PREFIX_LENGTHS:
        prefixes_df = keywords_df.groupBy(
            F.substring("phrase", 1, prefix_length).alias("stem"), F.length("phrase")
        ).max("wanted")
        if (
            prefixes_df.agg(F.sum(F.octet_length("stem") + 8)).first()[0] or 0
        ) <= max_index_bytes:
            break
    prefix_index = defaultdict(dict)
    for prefix, keyword_length, limit in prefixes_df.collect():
        prefix_index[prefix][keyword_length] = limit
    return dict(prefix_index)


def _scan(
    batches: Iterator[pa.RecordBatch], prefix_index: PrefixIndex
) -> Iterator[pa.RecordBatch]:
    """Yield this task's first N paths per candidate phrase, so common phrases emit few rows."""
    automaton = ahocorasick.Automaton()
    for prefix in filter(None, prefix_index):
        automaton.add_word(prefix, prefix)
    automaton.make_automaton()

    def extract_phrases(text: str) -> dict[str, int]:
        limits_by_phrase = {}
        for end_index, prefix in automaton.iter(text) if len(automaton) else ():
            start = end_index + 1 - len(prefix)
            for length, limit in prefix_index[prefix].items():
                if start + length <= len(text):
                    limits_by_phrase[text[start : start + length]] = limit
        # The empty prefix matches at every offset.
        for length, limit in prefix_index.get("", {}).items():
            for start in range(len(text) - length + 1 if length else 1):
                limits_by_phrase[text[start : start + length]] = limit
        return limits_by_phrase

    match_counts = Counter()
    paths_by_phrase = defaultdict(list)
    for batch in batches:
        for path, text in zip(batch["path"].to_pylist(), batch["text"].to_pylist()):
            for phrase, limit in extract_phrases(text).items():
                match_counts[phrase] += 1
                insort(paths_by_phrase[phrase], path)
                del paths_by_phrase[phrase][limit:]
            if len(paths_by_phrase) >= _MAX_BUFFERED_PHRASES:
                yield _flush_matches(paths_by_phrase, match_counts)
    yield _flush_matches(paths_by_phrase, match_counts)


def _flush_matches(
    paths_by_phrase: dict[str, list[str]], match_counts: Counter
) -> pa.RecordBatch:
    """Drain both buffers into a record batch. Only a phrase's first row holds its match count."""
    rows = [
        {"phrase": phrase, "path": path, "matches": match_counts.pop(phrase, 0)}
        for phrase, paths in paths_by_phrase.items()
        for path in paths
    ]
    paths_by_phrase.clear()
    schema = pa.schema(
        {"phrase": pa.string(), "path": pa.string(), "matches": pa.int64()}
    )
    return pa.RecordBatch.from_pylist(rows, schema)
