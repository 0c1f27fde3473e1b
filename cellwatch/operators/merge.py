"""Upsert operators. Source and target each have one row per key; null keys never match.

The target is scanned but never fully shuffled: a Bloom filter on the source keys first drops
nearly all non-matching target rows.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwatch.operators.ranking import Order, first_per_key
from cellwatch.runtime.scratch import materialize

# Maximum filter size in 64-bit words (32 MB). The false positive rate is 4% at 30 million keys
# and increases beyond that.
BLOOM_FILTER_WORDS = 1 << 22
_BITS_PER_KEY = 4
_KEYS_PER_WORD = 8


def compute_bloom_filter_size(keys: int) -> int:
    """Return the filter size in words for a key count. The minimum is high as empty words are free."""
    return min(BLOOM_FILTER_WORDS, max(BLOOM_FILTER_WORDS // 4, keys // _KEYS_PER_WORD))


def _shift_left(value: int, num_bits: Column) -> Column:
    shift = num_bits.bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(value).cast("long"), shift)


def _build_bloom_filter(
    probe_df: DataFrame, build_df: DataFrame, keys: Sequence[str], words: int
) -> tuple[DataFrame, Column]:
    """Return a Bloom filter on the keys of ``build_df`` and the join condition for ``probe_df``.

    A broadcast row uses several times the memory of a word, so each row packs a block of 64 words,
    stored as the non-empty words and a bitmask of their positions.
    """
    key_hash = F.xxhash64(
        *[F.col(name).try_cast(probe_df.schema[name].dataType) for name in keys]
    )
    bit_masks = [
        _shift_left(1, F.shiftrightunsigned(key_hash, 58 - 6 * i))
        for i in range(_BITS_PER_KEY)
    ]
    word_idx = F.pmod(key_hash, F.lit(words))
    bits = reduce(lambda a, b: a.bitwiseOR(b), bit_masks)
    words_df = build_df.groupBy(word_idx.alias("_word")).agg(
        F.bit_or(bits).alias("_bits")
    )
    blocks = words_df.groupBy(F.shiftright("_word", 6).alias("_block")).agg(
        F.bit_or(_shift_left(1, F.col("_word"))).alias("_mask"),
        F.sort_array(F.collect_list(F.struct("_word", "_bits")))["_bits"].alias(
            "_words"
        ),
    )
    mask = F.col("_mask")
    stored_bits = F.get(
        "_words", F.bit_count(mask.bitwiseAND(F.bitwise_not(_shift_left(-1, word_idx))))
    )
    all_bits_set = (mask.bitwiseAND(_shift_left(1, word_idx)) != 0) & (
        stored_bits.bitwiseAND(bits) == bits
    )
    return (
        F.broadcast(blocks),
        (F.col("_block") == F.shiftright(word_idx, 6)) & all_bits_set,
    )


def bloom_semi_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Semi-join ``left`` to ``right`` without shuffling ``left``. May return false positives."""
    return left.join(*_build_bloom_filter(left, right, keys, words), "left_semi")


def split_by_bloom_filter(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``left`` into possible matches (see ``bloom_semi_join``) and definite non-matches."""
    bloom_filter, might_match = _build_bloom_filter(
        left, right, keys, BLOOM_FILTER_WORDS
    )
    return left.join(bloom_filter, might_match, "left_semi"), left.join(
        bloom_filter, might_match, "left_anti"
    )


def deduplicate(
    df: DataFrame, keys: Sequence[str], order: Order, rebalance_by: Column | None = None
) -> DataFrame:
    """Deduplicate like ``first_per_key``, optimized for stored data with mostly unique keys.

    Shuffles only the key hashes and the potential duplicates, at the cost of three scans.
    All other rows keep their partitioning, and ``rebalance_by`` repartitions the shuffled rows.
    """
    hashed_df = df.withColumn("_key", F.xxhash64(*keys))
    duplicate_keys = (
        hashed_df.groupBy("_key").count().filter("count > 1").select("_key")
    )
    candidates, unique_df = split_by_bloom_filter(
        hashed_df, materialize(duplicate_keys), ["_key"]
    )
    deduped_df = first_per_key(candidates.drop("_key"), keys, order)
    if rebalance_by is not None:
        deduped_df = (
            deduped_df.withColumn("_key", rebalance_by)
            .hint("rebalance", "_key")
            .drop("_key")
        )
    return unique_df.drop("_key").union(deduped_df)


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``df`` to ``keys`` on all columns of ``keys``."""
    return bloom_semi_join(df, keys, keys.columns).join(keys, keys.columns, "left_semi")


def match_keys(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    previous_value: Column,
    version_cols: Sequence[str] = (),
    words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Return matched keys with the target's ``_file``, and ``previous_value`` as ``previous``.

    A key is flagged ``replaced`` unless ``version_cols`` show that the source row is not newer.
    """
    target_keys = bloom_semi_join(target, source, keys, words).select(
        *keys,
        "_file",
        previous_value.alias("previous"),
        F.struct(*version_cols or keys).alias("old")
    )
    # Most source keys are new, so prefilter the source as well.
    target_keys = materialize(target_keys)
    source_keys = bloom_semi_join(source, target_keys, keys).select(
        *keys, F.struct(*version_cols).alias("new")
    )
    is_replaced = F.col("new") > F.col("old") if version_cols else F.lit(True)
    return target_keys.join(source_keys, list(keys)).select(
        *keys, "_file", "previous", is_replaced.alias("replaced")
    )


def _exclude_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    candidates, unmatched_df = split_by_bloom_filter(left, right, keys)
    return unmatched_df.unionByName(candidates.join(right, list(keys), "left_anti"))


def get_effective_changes(
    source: DataFrame, matches: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the source rows that insert a new key or update an existing row."""
    return _exclude_keys(source, matches.filter("NOT replaced"), keys)


def get_unchanged_rows(
    target: DataFrame, matches: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the target rows that are not replaced by a source row."""
    return _exclude_keys(target, matches.filter("replaced"), keys)


def get_merge_actions(
    changes: DataFrame, matches: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each changed key's ``action`` (``updated`` or ``inserted``) and ``previous`` value."""
    action = F.when(F.col("replaced"), "updated").otherwise("inserted").alias("action")
    return _bloom_left_join(changes.select(*keys), matches, keys).select(
        *keys, action, "previous"
    )


def with_actions(
    merged_df: DataFrame, actions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Label merged rows with their action from ``get_merge_actions``, defaulting to ``kept``."""
    return _bloom_left_join(merged_df, actions, keys).fillna({"action": "kept"})


def _bloom_left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join, shuffling only the left rows that pass the Bloom filter."""
    candidates, unmatched_df = split_by_bloom_filter(left, right, keys)
    return candidates.join(right, list(keys), "left").unionByName(
        unmatched_df, allowMissingColumns=True
    )
