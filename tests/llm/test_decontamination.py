"""Test decontamination with synthetic benchmark items, including deliberately corrupted copies."""

from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cellwatch.llm import decontamination, queries
from cellwatch.llm.decontamination import (
    ItemIndex,
    SearchConfig,
    CgkEmbedding,
    closest_passage,
)
from tests.llm.corpus import DOCUMENT_SCHEMA, prose, with_conflicting_columns, words
from tests.support import (
    data_dir,
    connect_duckdb,
    get_executed_plan,
    make_df,
    collect_sorted_rows,
)

ITEM_SCHEMA = "item_id long, text string"


def distance(source, target):
    costs = list(range(len(target) + 1))
    for i, left in enumerate(source, 1):
        prev_costs, costs = costs, [i]
        for j, right in enumerate(target):
            costs.append(
                min(
                    prev_costs[j] + (left != right), prev_costs[j + 1] + 1, costs[j] + 1
                )
            )
    return costs[-1]


def apply_random_edits(rng, item, num_edits):
    result = list(item)
    for position in sorted(rng.sample(range(len(item)), num_edits), reverse=True):
        new_words = words(rng, 1)
        result[position : position + 1] = rng.choice(
            [[], new_words, [*new_words, item[position]]]
        )
    return " ".join(result)


@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=6),
    st.lists(st.integers(0, 2), max_size=10),
    st.integers(0, 2),
)
def test_closest_passage_matches_brute_force(item, text, max_edits):
    max_edits = min(max_edits, len(item) - 1)
    ends = range(len(text) + 1)
    best = min((distance(item, text[i:j]), i, j) for j in ends for i in range(j + 1))
    expected = best if best[0] <= max_edits else None
    assert closest_passage(np.array(item), np.array(text), max_edits) == expected


def test_signatures_match_per_window_cgk_embedding():
    rng = np.random.default_rng(1)
    symbols = rng.integers(1 << 32, size=200, dtype=np.uint32)
    cgk = CgkEmbedding(16, rng)
    signatures = cgk.signatures(symbols)
    last_words = cgk.last_words(symbols)
    for start in range(150):
        position, embedding = start, [int(symbols[start])]
        for multiplier in cgk._coins.tolist():
            position += embedding[-1] * multiplier % 2**32 >> 31
            embedding.append(int(symbols[position]))
        weighted_sum = sum(
            embedding[step] * int(weight) for step, weight in cgk._weights.items()
        )
        assert (signatures[start], last_words[start]) == (
            weighted_sum % 2**32,
            position,
        )


@pytest.mark.parametrize(
    "search", [SearchConfig(), SearchConfig(max_edit_share=0.3, recall=0.99)]
)
def test_meets_target_recall_at_max_allowed_edits(search):
    rng = Random(2)
    items = [words(rng, rng.randint(8, 120)) for _ in range(150)]
    index = ItemIndex([(n, " ".join(item)) for n, item in enumerate(items)], search)

    copies = [
        apply_random_edits(rng, item, search.allowed_edits(len(item)))
        for item in items * 6
    ]
    results = index.matches(
        [f"{prose(rng, 2)} {copy} {prose(rng, 2)}" for copy in copies]
    )

    hits = [
        [match[0] for match in matches] == [n % 150]
        for n, matches in enumerate(results)
    ]
    assert np.mean(hits) >= search.recall
    truncated_items = [" ".join(item[: len(item) // 2]) for item in items]
    assert not any(index.matches([*truncated_items, prose(rng, 2000)]))


def test_finds_exact_matches_of_any_length():
    rng = Random(3)
    texts = [" ".join(f"{w}{n}" for w in words(rng, n)) for n in [*range(1, 70), 1500]]
    results = ItemIndex(list(enumerate(texts)), SearchConfig(max_edit_share=0)).matches(
        texts
    )
    assert results == [
        [(n, len(text.split()), 0, 0, len(text))] for n, text in enumerate(texts)
    ]


def test_distinguishes_items_with_shared_template():
    rng = Random(6)
    template = " ".join(words(rng, 20))
    items = [(n, " ".join([template, *words(rng, 10)])) for n in range(3000)]
    results = ItemIndex(items).matches([items[7][1], f"{template} {prose(rng)}"])
    assert [[match.item_id for match in matches] for matches in results] == [[7], []]


def test_matches_individual_long_lines_of_multiline_item():
    rng = Random(5)
    question, hint, answer = (" ".join(words(rng, count)) for count in (25, 9, 12))
    index = ItemIndex([(7, item := f"{question}\n{hint}\n{answer}")])
    results = index.matches(
        [item, f"{answer} {question}", f"{prose(rng)} {answer}", hint]
    )
    assert [[match[:3] for match in matches] for matches in results] == [
        [(7, 46, 0)],
        [(7, 25, 0)],
        [(7, 12, 0)],
        [],
    ]


def test_verifies_only_words_near_signature_collisions(monkeypatch):
    rng, verified_lengths = Random(7), []
    item, filler = words(rng, 40), prose(rng, 3000)
    prefix = f"{apply_random_edits(rng, item, 2)} {filler} "
    item_text = " ".join(item)

    def closest_passage_spy(item, text, max_edits):
        verified_lengths.append(len(text))
        return closest_passage(item, text, max_edits)

    monkeypatch.setattr(decontamination, "closest_passage", closest_passage_spy)
    results = ItemIndex([(1, item_text)]).matches(
        [f"{prefix}{item_text} {filler} {item_text}"]
    )

    assert results == [[(1, 40, 0, len(prefix), len(prefix) + len(item_text))]]
    assert sum(verified_lengths) < 3 * 4 * len(item)


@pytest.mark.parametrize("search", [SearchConfig(), SearchConfig(block_characters=100)])
def test_handles_edge_case_documents_and_items(spark, search):
    rng = Random(4)
    random_item = " ".join(words(rng, 30))
    repetitive_item = "what " * 19 + "what"
    long_text = prose(rng, 20_000)
    items = [
        (1, random_item),
        (1, random_item),
        (None, repetitive_item),
        (3, None),
        (4, "?!"),
    ]
    reformatted_item = random_item.upper().replace(" ", ",\n")
    rows = [
        (1, f"{long_text} {random_item}"),
        (2, long_text),
        (None, f"😀 {reformatted_item}"),
        (3, None),
        (4, ""),
    ]
    rows += [(5, repetitive_item * 50)] * 2 + [
        (6, random_item[:90]),
        (7, random_item[90:]),
    ]
    input_df = with_conflicting_columns(
        make_df(spark, DOCUMENT_SCHEMA, rows).coalesce(1)
    )
    benchmark_df = with_conflicting_columns(make_df(spark, ITEM_SCHEMA, items))

    assert collect_sorted_rows(
        decontamination.find_contamination(input_df, benchmark_df, search)
    ) == [
        (None, 1, 30, 0, 2, 2 + len(reformatted_item)),
        (1, 1, 30, 0, len(long_text) + 1, len(long_text) + 1 + len(random_item)),
        *[(5, None, 20, 1, 0, 94)] * 2,
    ]
    clean_df = decontamination.drop_contaminated(input_df, benchmark_df, search)
    assert collect_sorted_rows(clean_df) == collect_sorted_rows(
        input_df.filter("doc_id IN (2, 3, 4, 6, 7)")
    )
    assert "Exchange" not in get_executed_plan(clean_df)
    assert decontamination.find_contamination(input_df.limit(0), benchmark_df).isEmpty()
    assert decontamination.drop_contaminated(
        input_df, benchmark_df.limit(0)
    ).count() == len(rows)


def test_query_finds_all_exact_matches_with_few_extra_matches(spark):
    input_dir = data_dir("sf0.01")
    exact_matches = connect_duckdb(input_dir).sql(
        "SELECT doc_id, item_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    )
    matches = collect_sorted_rows(
        queries.benchmark_matches(spark, input_dir), "doc_id", "item_id"
    )
    assert set(exact_matches.fetchall()) <= set(matches) and 10 < len(
        matches
    ) <= 1.1 * len(exact_matches)
