"""Rule-based quality filtering, with failures recorded as a bitmask.

The texts are scanned once. The results hold text metrics and one bit per failed rule, taking a few
dozen bytes per document. A policy is a mask over those bits, so evaluating another policy version
or measuring each rule's impact never rescans the texts.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase, digits, punctuation
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwatch.llm.columns import make_batch_udf, sanitize_text

SYMBOLS = b"#*$%&|<>"

# Failure condition for each rule, as a SQL predicate over the text metrics.
RULES = {
    "too_short": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "stuttering": "100 * n_doubled_words > 30 * n_words",
    "symbol_heavy": "100 * n_symbols > 25 * n_words",
    "shouting": "n_upper > n_lower AND 100 * n_upper > 25 * word_chars",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "few_letters": "2 * (n_digits + n_punctuation) > word_chars",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "short_lines": "n_words < 4 * n_lines",
    "no_sentences": "200 * n_stops < n_words",
}


@dataclass(frozen=True)
class Policy:
    """A versioned set of rejection rules. Published versions are immutable; add a new one instead."""

    version: str
    rules: tuple[str, ...]

    def extended(self, version: str, *rules: str) -> "Policy":
        return Policy(version, self.rules + rules)


BASE_POLICY = Policy("base-1", ("too_short", "repeated_passages"))
STANDARD_POLICY = BASE_POLICY.extended(
    "standard-1",
    "stuttering",
    "symbol_heavy",
    "shouting",
    "odd_word_length",
    "few_letters",
    "repeated_lines",
)
STRICT_POLICY = STANDARD_POLICY.extended("strict-1", "short_lines", "no_sentences")


class TextMetrics(NamedTuple):
    """Counts for one text. Words are split on ASCII whitespace, and lines on ``\\n``."""

    n_words: int
    word_chars: int  # code points in words
    n_symbols: int
    n_lines: int  # non-blank lines
    n_dup_lines: int  # non-blank lines that duplicate an earlier line
    n_repeat_words: int  # words covered by a repeated 8-gram
    n_doubled_words: int  # words equal to the previous word
    n_upper: int  # this and the following fields count ASCII characters only
    n_lower: int
    n_digits: int
    n_punctuation: int
    n_stops: int


_CHARACTER_CLASSES = {
    "n_symbols": SYMBOLS,
    "n_upper": ascii_uppercase.encode(),
    "n_lower": ascii_lowercase.encode(),
    "n_digits": digits.encode(),
    "n_punctuation": punctuation.encode(),
    "n_stops": b".!?",
    # All bytes except whitespace and UTF-8 continuation bytes.
    "word_chars": bytes(
        b for b in range(256) if b >> 6 != 2 and not bytes([b]).isspace()
    ),
}
_CHARACTER_CLASS_MASKS = np.array(
    [np.isin(range(256), list(c)) for c in _CHARACTER_CLASSES.values()], int
)


def measure(text: bytes) -> TextMetrics:
    word_ids, _ = pd.factorize(np.array(text.split(), object))
    lines = [line for line in text.split(b"\n") if line.strip()]
    counts = _CHARACTER_CLASS_MASKS @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    return TextMetrics(
        n_words=len(word_ids),
        n_lines=len(lines),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_repeated_words(word_ids),
        n_doubled_words=int(np.count_nonzero(word_ids[1:] == word_ids[:-1])),
        **dict(zip(_CHARACTER_CLASSES, counts.tolist())),
    )


def _count_repeated_words(word_ids: np.ndarray) -> int:
    # Prefix doubling: combine word IDs into 2-, 4- and 8-gram IDs, so equal n-grams share an ID.
    ngram_ids = word_ids
    for offset in (1, 2, 4):
        ngram_ids, unique_ngrams = pd.factorize(
            ngram_ids[:-offset] * len(word_ids) + ngram_ids[offset:]
        )
        if len(unique_ngrams) == len(ngram_ids):
            return 0
    is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
    return int(np.count_nonzero(np.convolve(is_repeated, np.ones(8))))


def evaluate_rules(documents: DataFrame, rules: Mapping[str, str] = RULES) -> DataFrame:
    """Return ``doc_id``, the text metrics and a ``failures`` bitmask for each document.

    Bit ``i`` is set if the document fails the ``i``-th of at most 63 rules. Rule names are stored
    in the column metadata, which Parquet preserves, so saved results are self-describing. Null or
    empty text has all-zero metrics and fails only ``too_short``.
    """
    if len(rules) > 63:
        raise ValueError("a ledger holds at most 63 rules")
    metrics_df = documents.select(
        "doc_id", _compute_text_metrics(documents).alias("measured")
    )
    failures = _build_failure_bitmask(rules).alias(
        "failures", metadata={"rules": list(rules)}
    )
    return metrics_df.select("doc_id", "measured.*").select("*", failures)


def _compute_text_metrics(documents: DataFrame) -> Column:
    schema = ", ".join(f"{name} long" for name in TextMetrics._fields)
    metrics_udf = make_batch_udf(
        documents.sparkSession, lambda texts: list(map(measure, texts)), schema
    )
    return metrics_udf(sanitize_text().cast("binary"))


def _build_failure_bitmask(rules: Mapping[str, str]) -> Column:
    bits = [
        F.when(F.expr(predicate), 1 << i).otherwise(0)
        for i, predicate in enumerate(rules.values())
    ]
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits, F.lit(0).cast("long"))


def _bits(policy: Policy, rule_names: list[str]) -> dict[str, int]:
    if missing_rules := set(policy.rules) - set(rule_names):
        raise ValueError(
            f"{policy.version} needs rules that were not run: {sorted(missing_rules)}"
        )
    return {name: 1 << rule_names.index(name) for name in policy.rules}


def _get_policy_bits_from_metadata(
    results_df: DataFrame, policy: Policy
) -> dict[str, int]:
    return _bits(policy, results_df.schema["failures"].metadata["rules"])


def passes(results_df: DataFrame, policy: Policy) -> Column:
    """Return a boolean column that is true for rows that pass all of the policy's rules."""
    return (
        F.col("failures").bitwiseAND(
            sum(_get_policy_bits_from_metadata(results_df, policy).values())
        )
        == 0
    )


def apply_policy(results_df: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add a ``kept`` flag and the ``policy`` version that produced it to the rule results."""
    return results_df.withColumns(
        {"kept": passes(results_df, policy), "policy": F.lit(policy.version)}
    )


def compute_rule_ablations(
    results_df: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Compute the impact of each policy rule that at least one document fails.

    ``failed`` counts the documents that fail the ``rule``. ``regained`` and ``regained_words``
    count the additional documents and words kept if the rule is removed. ``implied`` is the bitmask
    of rules that all its failing documents fail; if any other bit is set, the rule is redundant.
    """
    rule_bits = _get_policy_bits_from_metadata(results_df, policy)
    failures = F.col("failures")
    mask_counts_df = results_df.groupBy(
        failures.bitwiseAND(sum(rule_bits.values())).alias("failures")
    ).agg(F.count("*").alias("documents"), F.sum("n_words").alias("words"))
    rule_bit_map = F.map_from_arrays(
        F.lit(list(rule_bits)), F.lit(list(rule_bits.values())).cast("array<long>")
    )
    is_only_failure = (failures == F.col("bit")).cast("long")
    return (
        mask_counts_df.select("*", F.explode(rule_bit_map).alias("rule", "bit"))
        .where(failures.bitwiseAND(F.col("bit")) != 0)
        .groupBy("rule", "bit")
        .agg(
            F.sum("documents").alias("failed"),
            F.sum(is_only_failure * F.col("documents")).alias("regained"),
            F.sum(is_only_failure * F.col("words")).alias("regained_words"),
            F.bit_and(failures).alias("implied"),
        )
    )


def filter_by_policy(
    documents: DataFrame,
    policy: Policy = STANDARD_POLICY,
    rules: Mapping[str, str] = RULES,
) -> DataFrame:
    """Return the documents that satisfy the policy, in a single pass without a shuffle."""
    policy_mask = sum(_bits(policy, list(rules)).values())
    return (
        documents.select(
            F.struct("*").alias("row"),
            _compute_text_metrics(documents).alias("measured"),
        )
        .select("row", "measured.*")
        .where(_build_failure_bitmask(rules).bitwiseAND(policy_mask) == 0)
        .select("row.*")
    )
