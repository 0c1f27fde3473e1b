"""Training corpus pipeline: filter, clean, deduplicate, decontaminate and tokenize raw documents.

Every stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing
``documents.parquet`` and ``benchmark.parquet``. All stages but the last preserve their input
columns, including any extra ones, and every stage accepts an empty DataFrame.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.llm import bpe, decontamination, line_dedup, quality_rules, simhash
from cellwatch.llm.columns import sanitize_text
from cellwatch.llm.queries import load_standard_vocabulary
from cellwatch.queries.exports import Exports
from cellwatch.runtime.scratch import load_or_compute, create_temp_dir
from cellwatch.runtime.session import build_session


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the standard quality policy, including null and empty texts."""
    return quality_rules.filter_by_policy(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources and recompute ``n_chars``. No rows are dropped.

    A text duplicated in full across many sources is not emptied, so the next stage keeps one copy.
    """
    cleaned_df = line_dedup.remove_boilerplate(docs, spare_whole_copies=True)
    return cleaned_df.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash group. Null and empty texts form a single group."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, Exports(spark, sf_dir).raw("benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and ``round_trips`` for each document.

    ``round_trips`` is true if the tokens decode back to the text. Null or empty text has no tokens.
    """
    vocabulary = load_standard_vocabulary()
    return bpe.decode(
        bpe.encode(docs.select("doc_id", "text"), vocabulary), vocabulary
    ).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == sanitize_text().cast("binary")).alias("round_trips"),
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents, writing each output as Parquet for the next stage to read.

    If ``work_dir`` is set, stage outputs persist after the application exits and a rerun resumes
    after the last completed stage. Each corpus therefore needs its own ``work_dir``.
    """
    stages_dir = work_dir or create_temp_dir(spark, "corpus")
    docs = Exports(spark, sf_dir).raw("documents")
    for name, stage in STAGES:
        docs = load_or_compute(
            spark, f"{stages_dir}/{name}", partial(stage, spark, docs, sf_dir)
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the tokens")
    parser.add_argument(
        "--work-dir", help="keep each stage's result here, and resume from it"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.tables, arguments.work_dir).write.parquet(
        arguments.output
    )
