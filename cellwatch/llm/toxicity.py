"""Toxicity detection by multiple-instance learning: train on document labels, score sentences.

Sentence toxicity is a logistic model over words and their prefix stems. Document toxicity is the
noisy-OR of the sentence probabilities, with a small leak term for toxicity that no sentence
explains. Fitting this to document labels yields a sentence model that can locate toxic spans.

Weights are sparse and non-negative. Neutral words therefore have zero weight, documents are not
penalised for their length, and benign text cannot offset a toxic sentence.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame

from cellwatch.llm.columns import make_batch_udf, broadcast_model, sanitize_text
from cellwatch.llm.learning import (
    SampleLimit,
    optimize_with_adam,
    sample_labelled_texts,
    sigmoid,
)
from cellwatch.llm.words import KeyIndex, Words, WordSplitter

_STEM_LENGTHS = (3, 4, 5, 6, 7)
# Terminators end a sentence unless a word follows directly, as in "3.14". Hard breaks always do.
_SENTENCE_TERMINATORS = [ord(mark) for mark in ".!?…"]
_HARD_SENTENCE_BREAKS = [ord(mark) for mark in "\n。！？"]
# Minimum log-likelihood ratio of a feature's enrichment in toxic documents for it to be selected.
_MIN_EVIDENCE = 5.5
# Each weight's L1 penalty is this value divided by its feature's squared log-likelihood ratio.
_L1_PENALTY = 10
# Fraction of a toxic document's sentences dropped at each step. Without dropout, a few features
# would explain every label, and features that always co-occur with them would never be learned.
_DROPOUT_RATE = 0.5
_TRAINING_STEPS = 600
_SCORED_SCHEMA = (
    "score double, sentences array<struct<start: int, end: int, score: double>>"
)


@dataclass(frozen=True)
class _Sentences:
    """Sentence boundaries in a batch of texts. Sentence ``s`` starts at word ``bounds[s]``."""

    run: Words
    bounds: np.ndarray

    @classmethod
    def of(cls, batch: Words) -> "_Sentences":
        delimiters = np.flatnonzero(
            np.any(
                [
                    batch.codes == mark
                    for mark in _SENTENCE_TERMINATORS + _HARD_SENTENCE_BREAKS
                ],
                axis=0,
            )
        )
        next_words = np.searchsorted(batch.starts, delimiters)
        has_gap = np.append(batch.starts, -1)[next_words] != delimiters + 1
        sentence_starts = next_words[
            has_gap | np.isin(batch.codes[delimiters], _HARD_SENTENCE_BREAKS)
        ]
        return cls(batch, np.union1d(sentence_starts, [0, len(batch.starts)]))

    @property
    def texts(self) -> np.ndarray:
        return self.run.owners(self.bounds[:-1])

    def features(self) -> np.ndarray:
        """Return all word hashes, followed by the hashes of their stems."""
        stems = [
            self.run.hashes(length) + np.uint64(length) for length in _STEM_LENGTHS
        ]
        return np.concatenate([self.run.hashes(), *stems])

    def occurrences(self, vocabulary: KeyIndex) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence and feature index of each occurrence of a vocabulary feature."""
        positions, feature_ids = vocabulary.find(self.features())
        word_indices = positions % max(len(self.run.starts), 1)
        return np.searchsorted(self.bounds, word_indices, side="right") - 1, feature_ids


@dataclass(frozen=True)
class ToxicityModel:
    features: KeyIndex
    weights: np.ndarray
    bias: float
    leak: float
    _splitter: WordSplitter = field(default_factory=WordSplitter)

    def assess(
        self, texts: Sequence[str], threshold: float
    ) -> Iterator[tuple[float, list]]:
        """Yield each text's toxicity probability and its toxic sentences' spans and scores."""
        for sentences in map(_Sentences.of, self._splitter.runs(texts)):
            batch, text_ids = sentences.run, sentences.texts
            sentence_ids, feature_ids = sentences.occurrences(self.features)
            logits = self.bias + np.bincount(
                sentence_ids, self.weights[feature_ids], len(text_ids)
            )
            hazards = self.leak + np.bincount(
                text_ids, np.logaddexp(0, logits), batch.texts
            )
            scores = sigmoid(logits)
            toxic_spans = [[] for _ in range(batch.texts)]
            for s in np.flatnonzero(scores >= threshold):
                first_word = sentences.bounds[s]
                last_word = sentences.bounds[s + 1] - 1
                span = [
                    batch.starts[first_word],
                    batch.ends[last_word],
                ] - batch.offsets[text_ids[s]]
                toxic_spans[text_ids[s]].append((*span.tolist(), scores[s]))
            yield from zip(-np.expm1(-hazards), toxic_spans)


def fit(
    documents: DataFrame, labels: DataFrame, sample_limit: SampleLimit = SampleLimit()
) -> ToxicityModel:
    """Train on a bounded sample of the documents in ``labels`` (``doc_id``, ``label``).

    If there are no toxic examples, the model scores everything near 0.
    """
    return fit_toxicity_model(*sample_labelled_texts(documents, labels, sample_limit))


def fit_toxicity_model(texts: Sequence[str], labels: np.ndarray) -> ToxicityModel:
    """Maximise the noisy-OR likelihood of the labels, with an L1 penalty on the weights."""
    splitter = WordSplitter()
    vocabulary, llr = _select_toxic_features(splitter, texts, labels)
    text_ids, sentence_ids, feature_ids = _build_sentence_instances(
        splitter, texts, vocabulary
    )
    # Sentences without a selected feature all score the same, so keep only their count per text.
    active_sentences, sentence_ids = np.unique(sentence_ids, return_inverse=True)
    featureless_counts = np.bincount(
        np.delete(text_ids, active_sentences), minlength=len(texts)
    )
    text_ids = text_ids[active_sentences]
    weights = np.full(len(vocabulary.keys), 3.0)
    bias = np.array(-8.0)
    log_leak = np.array(-5.0)
    rng = np.random.default_rng(0)

    def compute_gradients() -> tuple[np.ndarray, ...]:
        logits = bias + np.bincount(sentence_ids, weights[feature_ids], len(text_ids))
        hazards = np.exp(log_leak) + featureless_counts * np.logaddexp(0, bias)
        keep_mask = (rng.random(len(text_ids)) >= _DROPOUT_RATE) | (
            labels[text_ids] == 0
        )
        hazards += np.bincount(
            text_ids, keep_mask * np.logaddexp(0, logits), len(texts)
        )
        hazard_grad = 1 + labels / np.expm1(-hazards)
        logit_grad = keep_mask * hazard_grad[text_ids] * sigmoid(logits)
        return (
            np.bincount(feature_ids, logit_grad[sentence_ids], len(weights))
            + _L1_PENALTY / llr**2,
            logit_grad.sum() + hazard_grad @ featureless_counts * sigmoid(bias),
            hazard_grad.sum() * np.exp(log_leak),
        )

    optimize_with_adam(
        [weights, bias, log_leak],
        compute_gradients,
        _TRAINING_STEPS,
        rate=0.15,
        non_negative=[weights],
    )
    nonzero = weights > 0
    return ToxicityModel(
        KeyIndex(vocabulary.keys[nonzero]),
        weights[nonzero],
        float(bias),
        np.exp(log_leak),
    )


def _select_toxic_features(
    splitter: WordSplitter, texts: Sequence[str], labels: np.ndarray
) -> tuple[KeyIndex, np.ndarray]:
    """Select significant features at least 3x as frequent in toxic documents as in clean ones."""
    clean_texts, toxic_texts = (
        [t for t, label in zip(texts, labels) if label == target] for target in (0, 1)
    )
    batch_features = [
        np.unique(_Sentences.of(batch).features())
        for batch in splitter.runs(toxic_texts)
    ]
    vocabulary = KeyIndex(
        np.unique(np.concatenate([np.empty(0, np.uint64), *batch_features]))
    )
    toxic_counts, clean_counts = (
        _compute_document_frequencies(splitter, group, vocabulary)
        for group in (toxic_texts, clean_texts)
    )
    base_rate = (sum(map(len, toxic_texts)) + 1) / (sum(map(len, texts)) + 2)
    toxic_rate = toxic_counts / (toxic_counts + clean_counts)
    llr = toxic_counts * np.log(toxic_rate / base_rate) + clean_counts * np.log(
        (1 - toxic_rate + 1e-12) / (1 - base_rate)
    )
    enriched = toxic_counts * (1 - base_rate) >= 3 * clean_counts * base_rate
    selected = enriched & (llr >= _MIN_EVIDENCE)
    return KeyIndex(vocabulary.keys[selected]), llr[selected]


def _compute_document_frequencies(
    splitter: WordSplitter, texts: Sequence[str], vocabulary: KeyIndex
) -> np.ndarray:
    counts = np.zeros(len(vocabulary.keys), int)
    for sentences in map(_Sentences.of, splitter.runs(texts)):
        sentence_ids, feature_ids = sentences.occurrences(vocabulary)
        pairs = np.unique(
            feature_ids * sentences.run.texts + sentences.texts[sentence_ids]
        )
        np.add.at(counts, pairs // sentences.run.texts, 1)
    return counts


def _build_sentence_instances(
    splitter: WordSplitter, texts: Sequence[str], vocabulary: KeyIndex
) -> list[np.ndarray]:
    """Return global indices of each sentence's text and each occurrence's sentence and feature."""
    parts = [np.empty((3, 0), int)]
    text_offset = sentence_offset = 0
    for sentences in map(_Sentences.of, splitter.runs(texts)):
        sentence_ids, feature_ids = sentences.occurrences(vocabulary)
        parts.append(
            (sentences.texts + text_offset, sentence_ids + sentence_offset, feature_ids)
        )
        text_offset += sentences.run.texts
        sentence_offset += len(sentences.bounds) - 1
    return [np.concatenate(column) for column in zip(*parts)]


def score(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` and the ``sentences`` scoring at least ``threshold``.

    A sentence's ``start`` and ``end`` are code point offsets spanning its first to its last word.
    A text without words has no sentences, so only the leak term contributes to its score.
    """
    spark = documents.sparkSession
    model_broadcast = broadcast_model(spark, model)
    score_udf = make_batch_udf(
        spark,
        lambda texts: list(model_broadcast.value.assess(texts, threshold)),
        _SCORED_SCHEMA,
    )
    return documents.select("doc_id", score_udf(sanitize_text()).alias("found")).select(
        "doc_id", "found.*"
    )
