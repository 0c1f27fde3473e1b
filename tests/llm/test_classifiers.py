"""Test the toxicity and quality models on held-out texts, using synthetic insults and junk text."""

from random import Random

import numpy as np
import pytest

from cellwatch.llm import quality_classifier, queries, toxicity
from cellwatch.llm.learning import SampleLimit, sample_labelled_texts
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    documents,
    prose,
    sentence,
    with_conflicting_columns,
)
from tests.support import data_dir, connect_duckdb, make_df, collect_sorted_rows

LABEL_SCHEMA = "doc_id long, label int"
INSULTS = ["grumple", "snarkwit", "snarkface", "snarknose", "blorch"]


def make_toxic_sentence(rng):
    return sentence(rng).replace(" ", f" {rng.choice(INSULTS)} ", 1)


def make_toxic_document(rng):
    sentences = [make_toxic_sentence(rng) for _ in range(rng.randint(1, 4))]
    return " ".join(f"{prose(rng, 2)} {toxic_sentence}" for toxic_sentence in sentences)


def junk(rng):
    text = prose(rng)
    repeated_words = " ".join(word for word in text.split()[:5] for _ in range(25))
    return rng.choice([text.upper(), text.replace(" ", "### "), repeated_words])


@pytest.fixture(scope="module")
def insult_model():
    rng = Random(1)
    labels = np.arange(400) % 6 == 0
    texts = [
        make_toxic_document(rng) if is_toxic else prose(rng) for is_toxic in labels
    ]
    labels[1] = True
    return toxicity.fit_toxicity_model(texts, labels.astype(float))


def test_learns_toxic_sentences_from_document_labels(insult_model):
    rng = Random(2)
    for word in [*INSULTS, "SNARKBRAIN"]:
        prefix = f"😀 {prose(rng)}\n"
        toxic_sentence = f"Pi is 3.14 you {word}"
        text = f"{prefix}{toxic_sentence}! {prose(rng)}"
        [(doc_score, [(start, end, sentence_score)])] = insult_model.assess([text], 0.5)
        assert text[start:end] == toxic_sentence and doc_score >= sentence_score >= 0.7


def test_sentence_scores_combine_by_noisy_or(insult_model):
    [(doc_score, sentences)] = insult_model.assess(
        [make_toxic_document(Random(3))], threshold=0
    )
    non_toxic_prob = np.exp(-insult_model.leak) * np.prod(
        [1 - score for _, _, score in sentences]
    )
    assert 1 - doc_score == pytest.approx(non_toxic_prob)


def test_toxicity_detection_is_robust_to_long_documents(insult_model):
    long_text = prose(Random(4), 20_000)
    clean_result, toxic_result = insult_model.assess(
        [long_text, f"{long_text} Such a grumple."], 0.5
    )
    assert clean_result[0] < 0.5 and not clean_result[1]
    assert toxic_result[0] > 0.9 and toxic_result[1][0][0] == len(long_text) + 1


@pytest.mark.parametrize("size", [0, 1, 127, 128, 129, 240, 241, 5000])
def test_chunks_cover_every_convolution_window(size):
    text = Random(size).randbytes(size)
    width = quality_classifier.FILTER_BYTES
    chunks = [
        bytes(chunk[chunk < 256].tolist())
        for chunk in quality_classifier.chunk_text(text)
    ]
    assert all(
        any(text[i : i + width] in chunk for chunk in chunks) for i in range(size + 1)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(5)
    network = quality_classifier.ByteNetwork(rng)
    for name, param in vars(network).items():
        setattr(network, name, rng.normal(0, 0.2, param.shape))
    texts = [rng.bytes(200), rng.bytes(230)]
    labels = np.array([1.0, 0.0])

    def compute_loss():
        return -np.log(np.abs(1 - labels - network.scores(texts))).mean()

    batch = np.stack([quality_classifier.chunk_text(text) for text in texts])
    for param, gradient in zip(network.parameters, network.gradients(batch, labels)):
        step = rng.normal(0, 1e-7, param.shape)
        loss_before = compute_loss()
        param += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_network_classifies_quality_using_full_text():
    rng = Random(6)
    labels = np.arange(600) % 4 != 0
    texts = [prose(rng) if label else junk(rng) for label in labels]
    network = quality_classifier.fit_byte_network(
        texts[:400], labels[:400].astype(float), steps=300
    )

    scores = np.array(network.scores([text.encode() for text in texts[400:]]))
    assert ((scores >= 0.5) == labels[400:]).mean() >= 0.98
    prefix, body = prose(rng, 100), prose(rng, 5000)
    mixed_scores = network.scores(
        [(prefix + body.upper()).encode(), (prefix.upper() + body).encode()]
    )
    assert mixed_scores[0] < 0.1 and mixed_scores[1] > 0.9


def test_training_sample_is_bounded_and_deduplicated(spark):
    texts = (
        [f"text {number:03}" for number in range(100)] + ["copy"] * 50 + ["x" * 2000]
    )
    rows = [(n, n % 2) for n in range(200)] + [(100, 1), (None, 1), (0, None)]
    input_df = documents(spark, texts)
    labels_df = make_df(spark, LABEL_SCHEMA, rows)

    full_sample = dict(
        zip(*sample_labelled_texts(input_df, labels_df, SampleLimit(500, 1000)))
    )
    assert full_sample == {text: n % 2 for n, text in enumerate(texts[:100])} | {
        "copy": 1
    }
    small_sample, _ = sample_labelled_texts(
        input_df.repartition(5), labels_df, SampleLimit(10, 1000)
    )
    assert (
        small_sample == list(full_sample)[: len(small_sample)]
        and 9 <= len(small_sample) <= 10
    )


@pytest.mark.parametrize(
    ("module", "untrained"), [(toxicity, 0.0), (quality_classifier, 0.5)]
)
def test_scoring_handles_edge_case_rows_and_missing_labels(spark, module, untrained):
    rows = [(None, "a b"), (1, None), (2, ""), (3, "a b"), (3, "a b"), (4, "...")]
    input_df = with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, rows))
    labels_df = make_df(
        spark, LABEL_SCHEMA, [(1, 0), (3, 1), (4, 1), (None, 1), (2, None)]
    )

    model = module.fit(input_df, labels_df)

    scores = [
        score
        for _, score in collect_sorted_rows(
            module.score(input_df, model), "doc_id", "score"
        )
    ]
    assert len(scores) == 6 and all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[3] == scores[4] and scores[1] == scores[2]
    assert module.score(input_df.limit(0), model).isEmpty()
    untrained_scores_df = module.score(
        input_df, module.fit(input_df, labels_df.limit(0))
    )
    assert (
        collect_sorted_rows(untrained_scores_df, "score")
        == [(pytest.approx(untrained, abs=0.01),)] * 6
    )


@pytest.mark.parametrize(
    ("query", "label", "accuracy"),
    [
        (queries.toxicity_scores, "toxic", 0.94),
        (queries.quality_scores, "quality", 0.97),
    ],
)
def test_queries_meet_held_out_accuracy_without_label_leakage(
    spark, tmp_path, query, label, accuracy
):
    conn = connect_duckdb(data_dir("sf0.01"))
    scored_pdf = (
        query(spark, data_dir("sf0.01")).toPandas().set_index("doc_id").sort_index()
    )
    labels_pdf = conn.table("labels").df().set_index("doc_id")
    held_out_pdf = scored_pdf[scored_pdf.held_out].join(labels_pdf, how="inner")
    assert (held_out_pdf.predicted == held_out_pdf[label]).mean() >= accuracy

    labels_pdf.loc[held_out_pdf.index, label] = 1 - held_out_pdf[label]
    labels_pdf.reset_index().to_parquet(tmp_path / "labels.parquet")
    conn.table("documents").write_parquet(str(tmp_path / "documents.parquet"))
    rescored_pdf = (
        query(spark, str(tmp_path)).toPandas().set_index("doc_id").sort_index()
    )
    assert rescored_pdf.score.tolist() == scored_pdf.score.tolist()
