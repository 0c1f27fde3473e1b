"""Test PII detection and redaction. All names, addresses, numbers and credentials are synthetic."""

import re
from hashlib import sha256
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cellwatch.llm import pii, queries
from cellwatch.llm.pii_labelers import FEATURE_BUCKETS, KINDS, candidates
from tests.llm.corpus import DOCUMENT_SCHEMA, documents, prose, with_conflicting_columns
from tests.support import data_dir, connect_duckdb, make_df, collect_sorted_rows

PII_SAMPLES = {
    "Please contact [Mary Smith] today": "name",
    "Signed by Dr. [Quill J. Verne].": "name",
    "Our address is [12 Elm Street, Dunmore 18512]": "address",
    "Call [(212) 555-0142] now": "local_phone",
    "SSN: [123-45-6789]": "national_id",
    "Pay to [GB82 WEST 1234 5698 7654 32].": "bank_account",
    "She was born on [1984-03-07].": "birth_date",
    "password=[0123456789abcdef01]": "credential",
}
NON_PII_SAMPLES = [
    "The General Public License, version 3",
    "See page 12 Great Expectations",
    "Order 800-555-0100 has shipped",
    "Part 000-12-3456",
    "Serial XX00 ABCD 1234 5678",
    "Published 2021-05-04",
    "commit 0123456789abcdef0123",
]
FRAGMENTS = [*"a_@.-+ (é٣😀", "b@c.d", "1", "1.2", ".0255", "256", "0000", "4242"]


def is_luhn_valid(digits):
    doubled = [2 * int(digit) for digit in digits[-2::-2]]
    return (
        sum(map(int, digits[::-2])) + sum(n - 9 * (n > 9) for n in doubled)
    ) % 10 == 0


def find_reference_spans(text):
    """Return the expected strict PII spans using plain regular expressions."""
    validators = {
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+": lambda *_: True,
        r"[0-9]+(\.[0-9]+){3}": lambda span, _: max(map(int, span.split("."))) <= 255,
        r"[0-9]([ -]?[0-9])+": lambda _, digits: 12 <= len(digits) <= 19
        and is_luhn_valid(digits),
        r"\+[0-9][ ().0-9-]+[0-9]": lambda _, digits: 9 <= len(digits) <= 15,
    }
    return sorted(
        (match.start(), kind, match.end())
        for kind, (pattern, is_valid) in enumerate(validators.items())
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    )


@settings(deadline=None, max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_strict_spans_match_reference_regexes(fragments):
    text = "".join(fragments)
    assert [c[:3] for c in candidates(text) if c.votes is None] == find_reference_spans(
        text
    )


@pytest.mark.parametrize("unit", ["a", "1", "a@", "1 ", "a-", "+1 ", "A"])
def test_long_non_matching_input_avoids_catastrophic_backtracking(unit):
    assert all(c.votes for c in candidates(unit * 300_000 + " @ 1"))


def test_estimates_labeler_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    true_labels = np.where(rng.random(60_000) < 0.3, 1, -1)
    accuracies = [0.95, 0.8, 0.6]
    correctness = np.where(rng.random((len(true_labels), 3)) < accuracies, 1, -1)
    votes = (
        true_labels[:, None]
        * correctness
        * (rng.random(correctness.shape) < [0.5, 0.7, 0.9])
    )
    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)

    estimated = pii.estimate_accuracies(vote_patterns, counts, prior=0.3)

    assert estimated == pytest.approx(accuracies, abs=0.02)
    weighted_vote_correct = (pii.compute_posterior(votes, estimated, 0.3) > 0.5) == (
        true_labels > 0
    )
    assert (
        weighted_vote_correct.mean()
        > ((votes.sum(axis=1) > 0) == (true_labels > 0)).mean() + 0.02
    )


def test_detects_and_redacts_pii_in_unseen_documents(spark):
    def make_corpus(seed, num_copies):
        rng = Random(seed)
        lines = [
            re.sub(r"[][]", "", line) for line in [*PII_SAMPLES, *NON_PII_SAMPLES]
        ] * num_copies
        return [f"{prose(rng, 3)} {line} {prose(rng, 2).lower()}" for line in lines]

    model = pii.fit(
        pii.generate_candidates(documents(spark, make_corpus(1, 20))),
        examples_per_ballot=10,
    )
    texts = make_corpus(2, 1)
    detections = (
        pii.classify(pii.generate_candidates(documents(spark, texts)), model)
        .orderBy("doc_id")
        .collect()
    )

    assert [
        [(texts[doc_id][s.start : s.end], s.kind) for s in spans]
        for doc_id, spans in detections
    ] == [
        *(
            [(re.search(r"\[(.*)]", line)[1], kind)]
            for line, kind in PII_SAMPLES.items()
        ),
        *([] for _ in NON_PII_SAMPLES),
    ]
    for doc_id, spans in detections:
        for kind, start, end, *_ in spans:
            texts[doc_id] = (
                f"{texts[doc_id][:start]}[{kind.upper()}]{texts[doc_id][end:]}"
            )
    redacted_df = pii.redact(documents(spark, make_corpus(2, 1)), model)
    assert collect_sorted_rows(redacted_df, "doc_id", "text") == list(enumerate(texts))


def test_redaction_merges_overlapping_spans_and_preserves_rows(spark):
    long_text = prose(Random(4), 5_000)
    cases = [
        ((None, "😀 1.2.3.4@a.bc, or +1 4242 4242 4242!"), "😀 [EMAIL], or [PHONE]!"),
        ((1, None), None),
        ((2, ""), ""),
        *[((3, f"{long_text} a@b.cd"), f"{long_text} [EMAIL]")] * 2,
    ]
    input_df = with_conflicting_columns(
        make_df(spark, DOCUMENT_SCHEMA, [row for row, _ in cases])
    )
    untrained_model = pii.SpanModel({}, np.zeros(FEATURE_BUCKETS))

    redacted_df = pii.redact(input_df, untrained_model)

    assert collect_sorted_rows(redacted_df, "doc_id", "text") == [
        (row[0], text) for row, text in cases
    ]
    assert collect_sorted_rows(redacted_df.drop("text")) == collect_sorted_rows(
        input_df.drop("text")
    )
    assert pii.redact(input_df.limit(0), untrained_model).isEmpty()


def test_detection_handles_edge_case_rows(spark):
    long_text = prose(Random(3), 20_000)
    rows = [
        (None, "😀 1.2.3.4@a.bc"),
        (1, None),
        (2, ""),
        *[(3, f"{long_text} a@b.cd")] * 2,
    ]
    input_df = with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, rows))
    assert collect_sorted_rows(pii.find_personal_data(input_df)) == [
        (None, [("email", 2, 14, True, 1.0), ("ip", 2, 9, True, 1.0)]),
        (1, []),
        (2, []),
        *[(3, [("email", len(long_text) + 1, len(long_text) + 7, True, 1.0)])] * 2,
    ]
    assert pii.find_personal_data(input_df.limit(0)).isEmpty()


def test_query_returns_strict_spans_and_adds_only_credentials(spark):
    input_dir, extra_kinds = data_dir("sf0.01"), set()
    texts = dict(
        connect_duckdb(input_dir).sql("SELECT doc_id, text FROM documents").fetchall()
    )
    for doc_id, *counts, digest, spans in queries.personal_data(
        spark, input_dir
    ).collect():
        strict_spans = find_reference_spans(texts.pop(doc_id))
        expected = [
            f"{KINDS[kind].name}:{start}:{end}" for start, kind, end in strict_spans
        ]
        assert counts == [
            sum(span[1] == kind for span in strict_spans) for kind in range(4)
        ]
        assert digest == sha256(",".join(expected).encode()).hexdigest()
        assert [span for span in spans.split(",") if span in expected] == expected
        extra_kinds |= {
            span.split(":")[0]
            for span in spans.split(",")
            if span and span not in expected
        }
    assert not texts and extra_kinds == {"credential"}
