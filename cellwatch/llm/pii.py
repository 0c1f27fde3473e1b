"""PII detection using weak supervision, without labelled documents.

Labelers vote on candidate spans. Expectation-maximisation uses their agreement across the corpus
to estimate each labeler's accuracy, and from that the probability that each candidate is PII.
These probabilities are soft labels for a span classifier, which also uses the span's shape and
neighbouring words and makes the final prediction.

The texts are scanned once. All later steps use the materialized candidates.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwatch.llm.columns import make_batch_udf, broadcast_model, sanitize_text
from cellwatch.llm.learning import optimize_with_adam, sigmoid
from cellwatch.llm.pii_labelers import (
    FEATURE_BUCKETS,
    KINDS,
    LABELERS,
    Candidate,
    candidates,
)
from cellwatch.runtime.scratch import materialize

# Maximum number of training examples per PII kind for each of the 27 vote patterns.
EXAMPLES_PER_VOTE_PATTERN = 300

# Prior on labeler accuracy, and its strength as a pseudo-count of votes.
_PRIOR_ACCURACY = 0.85
_PRIOR_VOTES = 20
_EM_ITERATIONS = 100
_UNVOTED_WEIGHT = 0.25
_L2_PENALTY = 0.1
_CANDIDATES_SCHEMA = "array<struct<start: int, kind: int, end: int, votes: array<int>, features: array<int>>>"


@dataclass(frozen=True)
class SpanModel:
    """Estimated labeler accuracies per PII kind and the span classifier's feature weights."""

    accuracies: dict[str, np.ndarray]
    weights: np.ndarray

    def accepts(self, candidate: Candidate, threshold: float) -> bool:
        """Return whether the candidate is a strict match or scores above ``threshold``."""
        is_strict = candidate.votes is None
        return is_strict or sigmoid(self.weights[candidate.features].sum()) > threshold

    def masked(self, text: str, threshold: float) -> str:
        """Replace accepted spans with placeholders, merging spans that overlap."""
        parts, masked_end = [], 0
        for span in sorted(c for c in candidates(text) if self.accepts(c, threshold)):
            if span.start >= masked_end:
                parts += (
                    text[masked_end : span.start],
                    f"[{KINDS[span.kind].name.upper()}]",
                )
            masked_end = max(masked_end, span.end)
        return "".join([*parts, text[masked_end:]])


def generate_candidates(documents: DataFrame) -> DataFrame:
    """Materialize each ``doc_id`` with its ``candidates``, including their votes and features."""
    candidates_udf = make_batch_udf(
        documents.sparkSession,
        lambda texts: list(map(candidates, texts)),
        _CANDIDATES_SCHEMA,
    )
    return materialize(
        documents.select("doc_id", candidates_udf(sanitize_text()).alias("candidates"))
    )


def compute_posterior(
    vote_patterns: np.ndarray, accuracies: np.ndarray, prior: float
) -> np.ndarray:
    """Return the probability that a span is PII, assuming independent labeler errors."""
    return sigmoid(
        np.log(prior / (1 - prior))
        + vote_patterns @ np.log(accuracies / (1 - accuracies))
    )


def estimate_accuracies(
    vote_patterns: np.ndarray, counts: np.ndarray, prior: float
) -> np.ndarray:
    """Estimate labeler accuracies by EM from vote patterns (votes of 1, -1 or 0) and their counts.

    Labelers are assumed to be no worse than chance, which prevents label switching.
    """
    accuracies = np.full(len(LABELERS), _PRIOR_ACCURACY)
    total_votes = counts @ np.abs(vote_patterns) + _PRIOR_VOTES
    for _ in range(_EM_ITERATIONS):
        posterior = compute_posterior(vote_patterns, accuracies, prior)[:, None]
        expected_correct = counts @ (
            posterior * (vote_patterns > 0) + (1 - posterior) * (vote_patterns < 0)
        )
        accuracies = np.clip(
            (expected_correct + _PRIOR_ACCURACY * _PRIOR_VOTES) / total_votes,
            0.5,
            0.999,
        )
    return accuracies


def fit(
    candidates_df: DataFrame, examples_per_ballot: int = EXAMPLES_PER_VOTE_PATTERN
) -> SpanModel:
    """Estimate accuracies from all candidates and train the classifier on a bounded sample."""
    voted_df = candidates_df.select(F.inline("candidates")).dropna(subset="votes")
    vote_counts = sorted(voted_df.groupBy("kind", "votes").count().collect())
    accuracies = {}
    for kind in {row.kind for row in vote_counts}:
        _, vote_patterns, counts = map(
            np.array, zip(*(r for r in vote_counts if r.kind == kind))
        )
        accuracies[KINDS[kind].name] = estimate_accuracies(
            vote_patterns, counts, KINDS[kind].prior
        )

    # Stratified sample: hash-bucket each vote pattern and keep the lowest-hash candidate per bucket.
    sample_hash = F.xxhash64("start", "features")
    buckets = voted_df.groupBy(
        "kind", "votes", F.pmod(sample_hash, F.lit(examples_per_ballot)).alias("slot")
    )
    sample_df = buckets.agg(F.min_by("features", sample_hash).alias("features")).drop(
        "slot"
    )
    examples = sorted(sample_df.collect())
    targets = [
        compute_posterior(
            np.array(votes), accuracies[KINDS[kind].name], KINDS[kind].prior
        )
        for kind, votes, _ in examples
    ]
    sample_weights = [
        1 if any(example.votes) else _UNVOTED_WEIGHT for example in examples
    ]
    return SpanModel(
        accuracies,
        _fit_logistic_regression(
            [e.features for e in examples], targets, sample_weights
        ),
    )


def _fit_logistic_regression(
    examples: list[list[int]], targets: list[float], sample_weights: list[float]
) -> np.ndarray:
    """Fit a weighted logistic regression on soft labels and return the feature weights."""
    features = np.array([feature for example in examples for feature in example], int)
    row_indices = np.arange(len(examples)).repeat(
        [len(example) for example in examples]
    )
    weights, targets, sample_weights = (
        np.zeros(FEATURE_BUCKETS),
        np.array(targets),
        np.array(sample_weights),
    )

    def compute_gradients() -> list[np.ndarray]:
        errors = sample_weights * (
            sigmoid(np.bincount(row_indices, weights[features], len(examples)))
            - targets
        )
        return [
            np.bincount(features, errors[row_indices], len(weights))
            + _L2_PENALTY * weights
        ]

    optimize_with_adam([weights], compute_gradients, steps=300, rate=0.1)
    return weights


def classify(
    candidates_df: DataFrame, model: SpanModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` that are strict matches or score above ``threshold``."""
    weights = F.from_json(F.lit(str(model.weights.tolist())), "array<double>")
    kind_names = F.lit([kind.name for kind in KINDS])

    def score_candidate(candidate: Column) -> Column:
        logit = F.aggregate(
            candidate.features, F.lit(0.0), lambda acc, i: acc + weights[i]
        )
        return F.struct(
            kind_names[candidate.kind].alias("kind"),
            candidate.start.alias("start"),
            candidate.end.alias("end"),
            candidate.votes.isNull().alias("strict"),
            F.coalesce(1 / (1 + F.exp(-logit)), F.lit(1.0)).alias("score"),
        )

    spans = F.transform(F.sort_array("candidates"), score_candidate)
    accepted_spans = F.filter(
        spans, lambda span: span.strict | (span.score > threshold)
    )
    return candidates_df.select("doc_id", accepted_spans.alias("spans"))


def find_personal_data(
    documents: DataFrame,
    threshold: float = 0.5,
    examples_per_ballot: int = EXAMPLES_PER_VOTE_PATTERN,
) -> DataFrame:
    """Return ``doc_id`` and PII ``spans`` (kind, start, end, strict, score) for each row.

    Offsets are in code points and end-exclusive. Spans are sorted by start, then by kind in
    ``KINDS`` order. They may overlap, but a learned span never overlaps a strict one. Null or empty
    text has no spans. Rows are not deduplicated, so every duplicate contributes votes.
    """
    candidates_df = generate_candidates(documents)
    return classify(candidates_df, fit(candidates_df, examples_per_ballot), threshold)


def redact(documents: DataFrame, model: SpanModel, threshold: float = 0.5) -> DataFrame:
    """Replace each span that ``classify`` accepts with a placeholder such as ``[EMAIL]``.

    Overlapping spans share the first span's placeholder. Null text stays null. This runs in one
    pass without a shuffle, so a model fitted on one crawl can be applied to the next.
    """
    spark = documents.sparkSession
    model_broadcast = broadcast_model(spark, model)
    redact_udf = make_batch_udf(
        spark,
        lambda texts: [model_broadcast.value.masked(t, threshold) for t in texts],
        "string",
    )
    return documents.withColumn(
        "text", F.when(F.isnotnull("text"), redact_udf(sanitize_text()))
    )
