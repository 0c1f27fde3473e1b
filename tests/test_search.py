"""Tests comparing keyword and similarity search with brute-force results on synthetic text."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from cellwatch.operators import keyword_search, nearest, similarity
from cellwatch.queries import estimates
from tests.support import (
    data_dir,
    connect_duckdb,
    make_df,
    in_order,
    collect_sorted_rows,
)


@pytest.mark.parametrize(
    ("stem_bytes", "most"), [(2**20, 1000), (120, 1000), (0, 1000), (120, 50)]
)
def test_keyword_matches_are_literal_overlapping_and_case_insensitive(
    spark, stem_bytes, most
):
    rng = random.Random(1)
    texts = {
        f"p{n:03}": "".join(rng.choices("aAbÄä.*% 確", k=n % 40)) for n in range(150)
    }
    texts["q"] = "x" * 5000 + "needle"
    keywords = [
        "",
        "a",
        "A",
        "ab",
        "aab",
        "ÄB",
        ".*",
        "%",
        "_",
        " b ",
        "確確",
        "NEEDLE",
        "absent",
    ]
    limits = {keyword: rng.choice([1, 3, most]) for keyword in keywords}

    expected = []
    for keyword, limit in limits.items():
        paths = [
            path for path in sorted(texts) if keyword.lower() in texts[path].lower()
        ]
        for rank, path in enumerate(paths[:limit], 1):
            expected.append((keyword, rank, path, texts[path][:10], len(paths)))

    documents = make_df(spark, "path string, text string", texts.items()).repartition(3)
    searches = [*limits.items(), ("a", 1), ("b", 0), (None, 3)]
    results = keyword_search.find_first_matches(
        documents,
        make_df(spark, "keyword string, wanted int", searches),
        10,
        stem_bytes,
    )
    assert collect_sorted_rows(results) == in_order(expected)


def validate_and_score_results(results, queries, documents):
    """Check result counts, ranking and scores; return the total score relative to the exact top 3."""

    def count_terms(text):
        return Counter(term.lower() for term in re.findall("[A-Za-z]+", text))

    doc_freq = Counter(
        term for text in documents.values() for term in count_terms(text)
    )

    def compute_normalized_tfidf(text):
        term_freq = {
            term: n for term, n in count_terms(text).items() if term in doc_freq
        }
        weights = {
            term: n * math.log(len(documents) / doc_freq[term])
            for term, n in term_freq.items()
        }
        norm = math.hypot(*weights.values())
        return {term: weight / norm for term, weight in weights.items() if weight}

    doc_index = {doc_id: i for i, doc_id in enumerate(documents)}
    term_vectors = {term: np.zeros(len(documents)) for term in doc_freq}
    for doc_id, text in documents.items():
        for term, weight in compute_normalized_tfidf(text).items():
            term_vectors[term][doc_index[doc_id]] = weight
    matches = {query_id: [] for query_id in queries}
    for query_id, rank, match_id, score in sorted(results.collect()):
        assert rank == len(matches[query_id]) + 1
        matches[query_id].append((match_id, score))

    actual_total = optimal_total = 0
    for query_id, text in queries.items():
        exact_scores = sum(
            (
                w * term_vectors[term]
                for term, w in compute_normalized_tfidf(text).items()
            ),
            np.zeros(len(doc_index)),
        )
        top_scores = np.sort(exact_scores[exact_scores > 0])[-3:]
        scores = dict(matches[query_id])
        assert len(scores) == len(matches[query_id]) == len(top_scores)
        assert list(scores.values()) == sorted(scores.values(), reverse=True)
        assert scores == pytest.approx(
            {doc_id: exact_scores[doc_index[doc_id]] for doc_id in scores}
        )
        actual_total = actual_total + sum(scores.values())
        optimal_total = optimal_total + sum(top_scores)
    return actual_total / optimal_total


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_similar_notes_score_close_to_exact_search(spark, scale):
    conn = connect_duckdb(data_dir(scale))
    notes = conn.sql(
        "SELECT path, content FROM noc_note_files WHERE path ~~ '%.txt'"
    ).fetchall()
    findings = conn.sql(
        "SELECT finding_id, concat_ws(' ', root_cause_hypothesis, narrative) FROM triage_findings"
    ).fetchall()

    results = estimates.similar_past_notes(spark, data_dir(scale))
    texts = {path: content.decode(errors="replace") for path, content in notes}
    assert validate_and_score_results(results, dict(findings), texts) >= 0.95


def test_indexed_search_scores_close_to_exact_search_with_duplicates_and_rare_terms(
    spark,
):
    rng = random.Random(2)
    vocabulary = [
        "".join(rng.choices("abcdefgh", k=6)) for _ in range(nearest.BLOCK_ROWS * 2)
    ]
    topics = [rng.sample(vocabulary, 15) for _ in range(25)]

    def generate_text(length):
        topic_terms = rng.choices(rng.choice(topics), k=length) + rng.choices(
            rng.choice(topics), k=3
        )
        return " ".join(["everywhere", *topic_terms, *rng.choices(vocabulary, k=4)])

    documents = {f"d{n}": generate_text(20) for n in range(600)} | {
        "lonely": "everywhere unique"
    }
    documents |= {f"copy{n}": documents["d0"] for n in range(300)}
    edge_cases = ["unique", "everywhere", "unseen", ""]
    queries = dict(enumerate([generate_text(8) for _ in range(500)] + edge_cases))
    queries |= dict.fromkeys(range(1000, 1100), documents["d0"])

    results = similarity.find_similar_texts(
        make_df(spark, "id long, text string", queries.items()),
        make_df(spark, "id string, text string", documents.items()),
        k=3,
        block_rows=40,
    )
    assert validate_and_score_results(results, queries, documents) >= 0.95
