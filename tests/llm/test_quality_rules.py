"""Test the quality rules on synthetic texts designed to fail specific rules."""

import re
from collections import Counter
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cellwatch.llm import quality_rules as rules
from cellwatch.llm import queries, queries_sql
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    documents,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import (
    assert_matches_sql,
    data_dir,
    get_executed_plan,
    make_df,
    collect_sorted_rows,
)

RANDOM = Random(1)
CLEAN_TEXT = prose(RANDOM)
EXPECTED_FAILURES_BY_TEXT = {
    CLEAN_TEXT: set(),
    "": {"too_short"},
    f"{CLEAN_TEXT} {CLEAN_TEXT}": {"repeated_passages"},
    " ".join(f"{word} {word}" for word in CLEAN_TEXT.split()): {"stuttering"},
    CLEAN_TEXT.replace(" ", " | "): {"symbol_heavy"},
    CLEAN_TEXT.upper(): {"shouting"},
    CLEAN_TEXT.upper().replace(" ", "# "): {"shouting", "symbol_heavy"},
    " ".join(word * 4 for word in CLEAN_TEXT.split()): {"odd_word_length"},
    " ".join(f"{number}." for number in range(100, 130)): {"few_letters"},
    CLEAN_TEXT + "\nmore" * 6: {"repeated_lines"},
    CLEAN_TEXT.replace(" ", "\n"): {"short_lines"},
    " ".join(words(RANDOM, 40)): {"no_sentences"},
}


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            ["a ", "a b ", "é\n", "#\x0b", "\r\n", "\xa0", "\x1c", "a " * 4]
        )
    )
)
def test_text_metrics_match_reference_implementation(fragments):
    text = "".join(fragments)
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    assert rules.measure(text.encode())[:6] == (
        len(tokens),
        len("".join(tokens)),
        text.count("#"),
        len(lines),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(repeated_positions),
    )


def test_saved_rule_results_support_all_policies_and_ablations(spark, tmp_path):
    rules.evaluate_rules(documents(spark, EXPECTED_FAILURES_BY_TEXT)).write.parquet(
        str(tmp_path / "ledger")
    )
    rule_results_df = spark.read.parquet(str(tmp_path / "ledger"))

    masks = [
        mask for _, mask in collect_sorted_rows(rule_results_df, "doc_id", "failures")
    ]
    failed_rules = [
        {name for i, name in enumerate(rules.RULES) if mask >> i & 1} for mask in masks
    ]
    assert failed_rules == list(EXPECTED_FAILURES_BY_TEXT.values())
    for policy in (rules.BASE_POLICY, rules.STANDARD_POLICY, rules.STRICT_POLICY):
        violations = [names & set(policy.rules) for names in failed_rules]
        decisions = collect_sorted_rows(
            rules.apply_policy(rule_results_df, policy), "doc_id", "kept", "policy"
        )
        assert decisions == [
            (i, not names, policy.version) for i, names in enumerate(violations)
        ]
        assert collect_sorted_rows(
            rules.compute_rule_ablations(rule_results_df, policy),
            "rule",
            "failed",
            "regained",
        ) == [
            (rule, sum(rule in names for names in violations), violations.count({rule}))
            for rule in sorted(policy.rules)
        ]


def test_ablations_identify_redundant_rule_and_policy_raises_on_missing_rules(spark):
    custom_rules = {"short": "n_words < 5", "tiny": "n_words < 2"}
    rule_results_df = rules.evaluate_rules(
        documents(spark, ["a", "a b c", CLEAN_TEXT]), custom_rules
    )
    assert collect_sorted_rows(
        rules.compute_rule_ablations(
            rule_results_df, rules.Policy("own-1", tuple(custom_rules))
        )
    ) == [
        ("short", 1, 2, 1, 3, 0b01),
        ("tiny", 2, 1, 0, 0, 0b11),
    ]
    with pytest.raises(ValueError, match="too_short"):
        rules.apply_policy(rule_results_df)


def test_filter_computes_metrics_once_and_preserves_valid_edge_case_rows(spark):
    long_text = prose(RANDOM, 30_000)
    rows = [
        (None, CLEAN_TEXT),
        (1, None),
        (2, CLEAN_TEXT),
        (2, CLEAN_TEXT),
        (3, long_text),
        (4, f"{long_text} {long_text}"),
    ]
    input_df = with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, rows))

    filtered_df = rules.filter_by_policy(input_df)

    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        input_df.where("doc_id IS NULL OR doc_id IN (2, 3)")
    )
    assert filtered_df.columns == input_df.columns
    assert get_executed_plan(filtered_df).count("ArrowEvalPython") == 1
    assert collect_sorted_rows(rules.evaluate_rules(input_df), "failures") == [
        (0,)
    ] * 4 + [(1,), (2,)]
    assert rules.filter_by_policy(input_df.limit(0)).isEmpty()
    assert rules.compute_rule_ablations(
        rules.evaluate_rules(input_df.limit(0))
    ).isEmpty()


def test_query_matches_reference_sql_and_labels(spark):
    input_dir = data_dir("sf0.01")
    rule_results_df = queries.quality_ledger(spark, input_dir)
    assert_matches_sql(
        rule_results_df.select(rule_results_df.columns[:7]),
        queries_sql.TEXT_MEASUREMENTS,
        input_dir,
    )
    labelled_pdf = rule_results_df.join(
        spark.read.parquet(f"{input_dir}/labels.parquet"), "doc_id"
    ).toPandas()
    base_passed_pdf = labelled_pdf[~labelled_pdf.base_failed]
    assert not labelled_pdf.kept[labelled_pdf.base_failed].any()
    assert (base_passed_pdf.kept == base_passed_pdf.quality).mean() > 0.99
