"""Document quality scoring with a small byte-level convolutional network.

The full text is split into overlapping chunks. Each chunk passes through a convolution, max
pooling and a hidden layer, and the chunk embeddings are averaged to predict a single probability.
Pooling per chunk lets the network detect what a passage lacks, such as variety, and averaging
keeps the score independent of document length.
"""

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from cellwatch.llm.columns import make_batch_udf, broadcast_model, sanitize_text
from cellwatch.llm.learning import (
    SampleLimit,
    optimize_with_adam,
    sample_labelled_texts,
    sigmoid,
)

CHUNK_BYTES = 128
OVERLAP_BYTES = 16
FILTER_BYTES = 4
FILTERS = 32
HIDDEN_UNITS = 16

_VOCAB_SIZE = 257
_PADDING_ID = 256
_CHUNKS_PER_PASS = 32
# Documents per training batch, and chunks sampled from across each document.
_BATCH_DOCUMENTS = 48
_BATCH_CHUNKS = 4
_WEIGHT_DECAY = 1e-4


def chunk_text(text: bytes) -> np.ndarray:
    """Return one row of byte IDs per chunk. The last chunk is end-aligned; short text is padded."""
    byte_ids = np.full(max(len(text), CHUNK_BYTES), _PADDING_ID, np.int16)
    byte_ids[: len(text)] = np.frombuffer(text, np.uint8)
    last_start = len(byte_ids) - CHUNK_BYTES
    starts = np.append(
        np.arange(0, last_start, CHUNK_BYTES - OVERLAP_BYTES), last_start
    )
    return sliding_window_view(byte_ids, CHUNK_BYTES)[starts]


class ByteNetwork:
    """Byte-level CNN. ``filters[k, b]`` holds the filter weights for byte ``b`` at offset ``k``."""

    def __init__(self, rng: np.random.Generator) -> None:
        def init_normal(std: float, *shape: int) -> np.ndarray:
            return rng.normal(0, std, shape).astype(np.float32)

        self.filters = init_normal(0.1, FILTER_BYTES, _VOCAB_SIZE, FILTERS)
        self.hidden = init_normal(FILTERS**-0.5, FILTERS, HIDDEN_UNITS)
        self.hidden_bias = init_normal(0, HIDDEN_UNITS)
        self.output = init_normal(0, HIDDEN_UNITS)
        self.output_bias = init_normal(0, 1)

    @property
    def parameters(self) -> list[np.ndarray]:
        return [
            self.filters,
            self.hidden,
            self.hidden_bias,
            self.output,
            self.output_bias,
        ]

    def scores(self, texts: Sequence[bytes]) -> list[float]:
        """Return the probability that each text is high quality."""
        logits = [self._describe(chunk_text(text)) @ self.output for text in texts]
        return sigmoid(np.array(logits, float) + self.output_bias).tolist()

    def _describe(self, chunks: np.ndarray) -> np.ndarray:
        batches = (
            chunks[i : i + _CHUNKS_PER_PASS]
            for i in range(0, len(chunks), _CHUNKS_PER_PASS)
        )
        pooled = np.concatenate(
            [self._responses(batch).max(axis=0) for batch in batches]
        )
        return self._hidden_layer(pooled).mean(axis=0, dtype=float)

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Return the convolution activations with shape (position, chunk, filter)."""
        windows = sliding_window_view(chunks, FILTER_BYTES, axis=1).T
        activations = self.filters[0].take(windows[0], axis=0)
        for weights, byte_ids in zip(self.filters[1:], windows[1:]):
            activations += weights.take(byte_ids, axis=0)
        return activations

    def _hidden_layer(self, pooled: np.ndarray) -> np.ndarray:
        return np.tanh(pooled @ self.hidden + self.hidden_bias)

    def gradients(self, batch: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return mean log loss gradients for byte IDs with shape (document, chunk, position)."""
        batch_size, chunks_per_doc, _ = batch.shape
        chunks = batch.reshape(batch_size * chunks_per_doc, -1)
        activations = self._responses(chunks)
        pooled = activations.max(axis=0)
        hidden = self._hidden_layer(pooled)
        embeddings = hidden.reshape(batch_size, chunks_per_doc, -1).mean(axis=1)

        grad_logits = (
            sigmoid(embeddings @ self.output + self.output_bias) - labels
        ) / batch_size
        grad_hidden = np.outer(
            grad_logits.repeat(chunks_per_doc) / chunks_per_doc, self.output
        )
        grad_hidden *= 1 - hidden**2
        grad_pooled = grad_hidden @ self.hidden.T
        # Max pooling only propagates gradients to the bytes in each filter's argmax window.
        max_positions = (activations == pooled).argmax(axis=0)
        grad_filters = np.zeros(self.filters.shape)
        for offset, grad in enumerate(grad_filters):
            byte_ids = np.take_along_axis(chunks, max_positions + offset, axis=1)
            np.add.at(grad, (byte_ids, np.arange(FILTERS)), grad_pooled)
        grad_output = embeddings.T @ grad_logits, grad_logits.sum(keepdims=True)
        return [
            grad_filters,
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            *grad_output,
        ]


def fit(
    documents: DataFrame,
    labels: DataFrame,
    sample_limit: SampleLimit = SampleLimit(),
    steps: int = 700,
) -> ByteNetwork:
    """Train on a bounded sample of the documents in ``labels`` (``doc_id``, ``label``).

    If there are no labelled documents, the model scores every text 0.5.
    """
    return fit_byte_network(
        *sample_labelled_texts(documents, labels, sample_limit), steps
    )


def fit_byte_network(
    texts: Sequence[str], targets: np.ndarray, steps: int, seed: int = 0
) -> ByteNetwork:
    rng = np.random.default_rng(seed)
    network = ByteNetwork(rng)
    chunked_texts = [chunk_text(text.encode()) for text in texts]

    def compute_gradients() -> list[np.ndarray]:
        batch_indices = rng.integers(len(chunked_texts), size=_BATCH_DOCUMENTS)
        batch = np.stack(
            [rng.choice(chunked_texts[i], _BATCH_CHUNKS) for i in batch_indices]
        )
        loss_grads = network.gradients(batch, targets[batch_indices])
        return [
            grad + _WEIGHT_DECAY * param
            for grad, param in zip(loss_grads, network.parameters)
        ]

    if chunked_texts:
        optimize_with_adam(network.parameters, compute_gradients, steps, rate=0.01)
    return network


def score(documents: DataFrame, network: ByteNetwork) -> DataFrame:
    """Return ``doc_id`` and ``score`` per row. Null or empty text is scored as one padding chunk."""
    spark = documents.sparkSession
    model_broadcast = broadcast_model(spark, network)
    score_udf = make_batch_udf(
        spark, lambda texts: model_broadcast.value.scores(texts), "double"
    )
    return documents.select(
        "doc_id", score_udf(sanitize_text().cast("binary")).alias("score")
    )
