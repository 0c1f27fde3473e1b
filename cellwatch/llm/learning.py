"""Shared training utilities for the corpus classifiers: bounded sampling and an Adam optimizer."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.llm.columns import sanitize_text


@dataclass(frozen=True)
class SampleLimit:
    """Maximum size of a training sample, in labelled rows and total bytes of text."""

    rows: int = 10_000
    text_bytes: int = 24_000_000


def draw(candidates: DataFrame, sample_limit: SampleLimit) -> DataFrame:
    """Sample the candidates with the lowest ``draw`` hashes, up to the row and byte limits.

    Texts are never truncated: a row whose ``bytes`` exceeds the remaining budget is skipped. The
    result has a broadcast hint.
    """
    candidate_table = (
        candidates.orderBy("draw").limit(sample_limit.rows).toArrow().sort_by("draw")
    )
    keep_mask = []
    remaining_bytes = sample_limit.text_bytes
    for size in candidate_table["bytes"].to_pylist():
        keep_mask.append(size <= remaining_bytes)
        remaining_bytes -= size * keep_mask[-1]
    sample_table = candidate_table.filter(pa.array(keep_mask, pa.bool_()))
    spark = candidates.sparkSession
    return F.broadcast(
        spark.createDataFrame(
            sample_table if len(sample_table) else [], candidates.schema
        )
    )


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, sample_limit: SampleLimit
) -> tuple[list[str], np.ndarray]:
    """Return a uniform sample of the distinct labelled texts and their binary labels.

    ``labels`` has ``doc_id`` and ``label`` columns. Rows with a null in either are ignored. Multiple
    labels for a text are resolved by majority vote, with ties going to 1. Sampling depends only on
    the texts, not on their ids or on partitioning.
    """
    texts_df = documents.select("doc_id", sanitize_text().alias("text"))
    texts_df = texts_df.withColumn("draw", F.xxhash64("text"))
    votes_df = labels.select(
        "doc_id", (F.col("label").cast("int") != 0).cast("int").alias("label")
    )
    candidates_df = (
        texts_df.select("doc_id", "draw", F.octet_length("text").alias("bytes"))
        .join(
            votes_df.dropna().groupBy("doc_id").agg(F.avg("label").alias("label")),
            "doc_id",
        )
        .groupBy("draw", "bytes")
        .agg((F.avg("label") >= 0.5).alias("label"))
    )
    sampled_df = texts_df.join(draw(candidates_df, sample_limit), "draw").select(
        "draw", "text", "label"
    )
    sample_table = sampled_df.distinct().toArrow().sort_by("draw")
    return sample_table["text"].to_pylist(), np.array(
        sample_table["label"].to_pylist(), float
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def optimize_with_adam(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rate: float,
    non_negative: Sequence[np.ndarray] = (),
) -> None:
    """Update the parameters in place using Adam, with cosine learning rate decay to zero."""
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in parameters]
    for step in range(1, steps + 1):
        step_size = rate * (1 + math.cos(math.pi * (step - 1) / steps)) / 2
        step_size *= math.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        for param, gradient, (first_moment, second_moment) in zip(
            parameters, gradient_fn(), moments, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
        for param in non_negative:
            np.maximum(param, 0, out=param)
