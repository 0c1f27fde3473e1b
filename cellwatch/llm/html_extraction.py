"""Extract a page's main text with a linear-chain conditional random field (CRF) over its blocks.

Each leaf block is labelled as main text or boilerplate. Its features give an emission score, and
transition scores couple adjacent labels, more strongly for blocks that are close in the DOM tree.
This keeps a two-word paragraph inside an article while dropping a long comment after it. Viterbi
decoding finds the highest-scoring label sequence.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher
from itertools import compress

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.llm.columns import make_batch_udf, broadcast_model, sanitize_text
from cellwatch.llm.html_blocks import MAX_GAP, Block, extract_blocks
from cellwatch.llm.learning import SampleLimit, optimize_with_adam, draw

TRAINING_SAMPLE_LIMIT = SampleLimit(rows=2_000, text_bytes=20_000_000)

_TRAINING_STEPS = 150
_L2_PENALTY = 0.3
_LABELLED_SCHEMA = "blocks array<struct<text: string, features: array<string>, gap: int>>, main array<int>"


@dataclass(frozen=True)
class BlockCrf:
    """``weights`` score main text. ``transitions[gap][a][b]`` scores label ``b`` after ``a``."""

    weights: dict[str, float]
    transitions: list[list[list[float]]]

    def main_text(self, html: str) -> str:
        blocks = extract_blocks(html)
        return "\n\n".join(
            block.text for block in compress(blocks, self.decode(blocks))
        )

    def decode(self, blocks: Sequence[Block]) -> list[bool]:
        """Return the highest-scoring label sequence (Viterbi). Ties resolve to boilerplate."""
        other_score = main_score = 0.0
        backpointers = []
        for position, block in enumerate(blocks):
            (stay_other, enter_main), (leave_main, stay_main) = (
                self.transitions[block.gap] if position else ((0, 0), (0, 0))
            )
            backpointers.append(
                (
                    main_score + leave_main > other_score + stay_other,
                    main_score + stay_main > other_score + enter_main,
                )
            )
            other_score, main_score = max(
                other_score + stay_other, main_score + leave_main
            ), max(other_score + enter_main, main_score + stay_main)
            main_score += sum(
                self.weights.get(feature, 0.0) for feature in block.features
            )
        labels, label = [], main_score > other_score
        for prev_labels in reversed(backpointers):
            labels.append(label)
            label = prev_labels[label]
        return labels[::-1]


def label_blocks(html: str, main_text: str) -> tuple[list[Block], list[int]]:
    """Return a page's blocks and labels: 1 if aligned with a ``main_text`` paragraph, else 0."""
    blocks = extract_blocks(html)
    paragraphs = [" ".join(paragraph.split()) for paragraph in main_text.split("\n\n")]
    aligner = SequenceMatcher(
        None, [block.text for block in blocks], paragraphs, autojunk=False
    )
    labels = [0] * len(blocks)
    for start, _, size in aligner.get_matching_blocks():
        labels[start : start + size] = [1] * size
    return blocks, labels


def fit(
    labelled_pages: DataFrame, sample_limit: SampleLimit = TRAINING_SAMPLE_LIMIT
) -> BlockCrf:
    """Train the CRF on a bounded sample of pages with ``html`` and ``main_text`` columns.

    Paragraphs in ``main_text`` are separated by a blank line. Pages with a null ``main_text`` are
    unlabelled, and duplicate pages count once. A model trained on no pages extracts no text.
    """
    page_col = F.array(sanitize_text("html"), sanitize_text("main_text"))
    pages_df = labelled_pages.dropna(subset="main_text").select(
        page_col.alias("page"),
        F.xxhash64(page_col).alias("draw"),
        F.octet_length(sanitize_text("html")).alias("bytes"),
    )
    sampled_df = pages_df.join(
        draw(pages_df.drop("page").distinct(), sample_limit), "draw", "left_semi"
    ).distinct()
    label_udf = make_batch_udf(
        pages_df.sparkSession,
        lambda rows: [label_blocks(*r) for r in rows],
        _LABELLED_SCHEMA,
    )
    sample_table = (
        sampled_df.select("draw", label_udf(F.col("page")).alias("page"))
        .toArrow()
        .sort_by("draw")
    )
    sequences = (page.as_py() for page in sample_table["page"])
    return fit_crf(
        [([Block(**b) for b in page["blocks"]], page["main"]) for page in sequences]
    )


def fit_crf(pages: Sequence[tuple[Sequence[Block], Sequence[int]]]) -> BlockCrf:
    """Maximise the conditional likelihood of the labels, with an L2 penalty."""
    blocks = [block for page_blocks, _ in pages for block in page_blocks]
    labels = np.array([label for _, page_labels in pages for label in page_labels], int)
    positions = np.array(
        [i for page_blocks, _ in pages for i in range(len(page_blocks))], int
    )
    gaps = np.array([block.gap for block in blocks], int)
    vocabulary: dict[str, int] = {}
    feature_ids = np.fromiter(
        (
            vocabulary.setdefault(name, len(vocabulary))
            for block in blocks
            for name in block.features
        ),
        int,
    )
    block_indices = np.arange(len(blocks)).repeat(
        [len(block.features) for block in blocks]
    )
    non_initial = np.flatnonzero(positions)
    weights = np.zeros(len(vocabulary))
    transitions = np.zeros((MAX_GAP + 1, 2, 2))
    observed_counts = np.zeros_like(transitions)
    np.add.at(
        observed_counts,
        (gaps[non_initial], labels[non_initial - 1], labels[non_initial]),
        1,
    )

    def compute_gradients() -> tuple[np.ndarray, np.ndarray]:
        emissions = np.bincount(block_indices, weights[feature_ids], len(blocks))
        main_probs, pair_probs = compute_marginals(
            emissions, transitions[gaps], positions
        )
        expected_counts = [
            pair_probs[gaps[non_initial] == gap].sum(axis=0)
            for gap in range(MAX_GAP + 1)
        ]
        return (
            np.bincount(feature_ids, (main_probs - labels)[block_indices], len(weights))
            + _L2_PENALTY * weights,
            expected_counts - observed_counts + _L2_PENALTY * transitions,
        )

    if blocks:
        optimize_with_adam(
            [weights, transitions], compute_gradients, _TRAINING_STEPS, rate=0.3
        )
    return BlockCrf(dict(zip(vocabulary, weights.tolist())), transitions.tolist())


def compute_marginals(
    emissions: np.ndarray, transitions: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward over concatenated pages, vectorized across pages at each position.

    Returns each block's marginal probability of being main text and, for every block except a
    page's first, the joint probabilities of the previous label and its own.
    """
    log_potentials = transitions * (positions > 0)[:, None, None]
    log_potentials[:, :, 1] += emissions[:, None]
    forward = log_potentials[:, 0].copy()
    backward = np.zeros((len(emissions), 2))
    indices_by_position = np.split(
        np.argsort(positions), np.cumsum(np.bincount(positions))
    )[1:-1]
    for indices in indices_by_position:
        forward[indices] = np.logaddexp.reduce(
            forward[indices - 1, :, None] + log_potentials[indices], axis=1
        )
    for indices in reversed(indices_by_position):
        backward[indices - 1] = np.logaddexp.reduce(
            log_potentials[indices] + backward[indices, None, :], axis=2
        )
    log_z = np.logaddexp.reduce(forward + backward, axis=1)
    non_initial = np.flatnonzero(positions)
    pair_scores = (
        forward[non_initial - 1, :, None]
        + log_potentials[non_initial]
        + backward[non_initial, None, :]
    )
    return np.exp((forward + backward)[:, 1] - log_z), np.exp(
        pair_scores - log_z[non_initial, None, None]
    )


def extract_main_text(pages: DataFrame, model: BlockCrf) -> DataFrame:
    """Replace ``html`` with a ``text`` column of each page's main blocks, joined by blank lines.

    An existing ``text`` column is overwritten. Null, empty or all-boilerplate pages get empty text.
    """
    spark = pages.sparkSession
    broadcast_crf = broadcast_model(spark, model)
    extract_udf = make_batch_udf(
        spark,
        lambda html_batch: list(map(broadcast_crf.value.main_text, html_batch)),
        "string",
    )
    return pages.withColumn("text", extract_udf(sanitize_text("html"))).drop("html")
