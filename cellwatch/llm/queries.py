"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and applies one operator.

``data_dir`` contains ``documents.parquet``, ``labels.parquet`` and ``benchmark.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.llm import (
    bpe,
    decontamination,
    line_dedup,
    pii,
    quality_classifier,
    quality_rules,
    simhash,
    toxicity,
)
from cellwatch.llm.pii_labelers import STRICT_KINDS
from cellwatch.queries.exports import Exports
from cellwatch.runtime.scratch import materialize

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.5


def load_standard_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the multilingual vocabulary from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    vocab_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return bpe.Vocabulary(bpe.read_ranks(os.path.join(vocab_dir, RANK_FILE)))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain a benchmark item, with the item and its position."""
    tables = Exports(spark, data_dir)
    return decontamination.find_contamination(
        tables.raw("documents"), tables.raw("benchmark")
    )


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, failure bitmask and whether it passes the standard policy."""
    results_df = materialize(
        quality_rules.evaluate_rules(Exports(spark, data_dir).raw("documents"))
    )
    flagged_df = quality_rules.apply_policy(results_df, quality_rules.STANDARD_POLICY)
    flagged_df = flagged_df.withColumn(
        "base_failed", ~quality_rules.passes(results_df, quality_rules.BASE_POLICY)
    )
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    leading_columns = ["doc_id", *metric_columns, "base_failed", "kept"]
    return flagged_df.select(
        *leading_columns, *flagged_df.drop(*leading_columns).columns
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by many sources and count the removed lines per document."""
    documents = (
        Exports(spark, data_dir).raw("documents").select("doc_id", "source", "text")
    )
    return line_dedup.remove_boilerplate(documents, count_as="n_removed_lines")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest ID in its near-duplicate group."""
    groups_df = simhash.find_near_duplicate_groups(
        Exports(spark, data_dir).raw("documents")
    )
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded text."""
    vocabulary = load_standard_vocabulary(tokenizer_dir)
    encoded_df = bpe.encode(Exports(spark, data_dir).raw("documents"), vocabulary)
    serialized_ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return bpe.decode(encoded_df.select("doc_id", "token_ids"), vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(serialized_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and flagged sentences."""
    tables = Exports(spark, data_dir)
    documents = tables.raw("documents")
    model = toxicity.fit(documents, _training_labels(tables, "toxic"))
    return _with_prediction(toxicity.score(documents, model), TOXICITY_THRESHOLD)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is high quality."""
    tables = Exports(spark, data_dir)
    documents = tables.raw("documents")
    network = quality_classifier.fit(documents, _training_labels(tables, "quality"))
    return _with_prediction(
        quality_classifier.score(documents, network), QUALITY_THRESHOLD
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the strict spans."""
    pii_df = pii.find_personal_data(Exports(spark, data_dir).raw("documents"))
    strict_spans = F.filter("spans", lambda span: span.strict)

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span.kind == kind)).cast("long")

    def serialize_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    return pii_df.select(
        "doc_id",
        *[count_spans(kind.name).alias(f"n_{kind.name}") for kind in STRICT_KINDS],
        F.sha2(serialize_spans(strict_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def _is_held_out() -> Column:
    """Flag the holdout set: a deterministic third of the documents, excluded from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _training_labels(tables: Exports, label_column: str) -> DataFrame:
    return (
        tables.raw("labels")
        .filter(~_is_held_out())
        .select("doc_id", F.col(label_column).alias("label"))
    )


def _with_prediction(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    other_columns = scored_df.drop("doc_id", "score").columns
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted, *other_columns
    )
