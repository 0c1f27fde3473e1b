from functools import partial

import pytest
from pyspark.sql import functions as F

from cellwatch.llm import line_dedup, queries, queries_sql
from tests.llm.corpus import DOCUMENT_SCHEMA, with_conflicting_columns
from tests.support import (
    assert_matches_sql,
    data_dir,
    get_executed_plan,
    make_df,
    in_order,
    collect_sorted_rows,
)


@pytest.fixture(params=[line_dedup.MAX_BROADCAST_LINES, 0], ids=["lookup", "join"])
def remove_boilerplate(request):
    return partial(line_dedup.remove_boilerplate, broadcast_lines=request.param)


def test_removes_only_cross_site_boilerplate_from_edge_case_rows(
    spark, remove_boilerplate
):
    long_text = "\n".join(f"Home\nline {number}" for number in range(50_000))
    cases = [
        ((1, "Home\nfirst\n\n  Home \r\nlast\n", "a"), "first\n\nlast\n", 2),
        ((1, "other\nHome", "a"), "other", 1),
        *[((2, "Home\ntwice", "b"), "twice", 1)] * 2,
        ((None, "Home", None), "", 1),
        ((None, "nameless\n\nHome", None), "nameless\n", 1),
        ((3, None, "c"), None, 0),
        ((4, "", "d"), "", 0),
        ((5, long_text, "a"), long_text.replace("Home\n", ""), 50_000),
        *[
            ((n, "our own footer\n ", "ab"[n % 2]), "our own footer\n ", 0)
            for n in range(10, 60)
        ],
    ]
    input_df = with_conflicting_columns(
        make_df(spark, DOCUMENT_SCHEMA, [row for row, _, _ in cases])
    )

    cleaned_df = remove_boilerplate(
        input_df.repartition(3), min_sites=3, count_as="removed"
    )

    assert cleaned_df.columns == [*input_df.columns, "removed"]
    assert collect_sorted_rows(
        cleaned_df.drop("text", "removed")
    ) == collect_sorted_rows(input_df.drop("text"))
    expected = in_order((row[0], text, num_removed) for row, text, num_removed in cases)
    assert collect_sorted_rows(cleaned_df, "doc_id", "text", "removed") == expected
    assert remove_boilerplate(input_df.limit(0)).isEmpty()


def test_can_exempt_duplicate_documents_from_boilerplate_removal(
    spark, remove_boilerplate
):
    article = "Home\n\nstory\n \r\nstory\n"
    rows = [(n, article, site) for n, site in enumerate("abc")] * 2
    rows += [(3, "Home\nstory\nremark", "d"), (4, None, "d"), (5, " \n", "d")]
    input_df = with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, rows))

    cleaned_df = remove_boilerplate(
        input_df, min_sites=3, count_as="removed", spare_whole_copies=True
    )

    exempt_rows = [(n, article, 0) for n in (0, 0, 1, 1, 2, 2)]
    other_rows = [(3, "remark", 2), (4, None, 0), (5, " \n", 0)]
    assert (
        collect_sorted_rows(cleaned_df, "doc_id", "text", "removed")
        == exempt_rows + other_rows
    )


@pytest.mark.parametrize("sketch_bits", [6, line_dedup.SKETCH_BITS])
def test_site_threshold_is_exact_despite_sketch_error(spark, sketch_bits):
    site_counts = [1, 50, *range(380, 420), 3000]
    occurrences_df = make_df(
        spark, "line long", [(count,) for count in site_counts]
    ).select("line", F.explode(F.sequence(F.lit(1), F.col("line") * 2)).alias("visit"))
    line_sites_df = occurrences_df.select(
        "line", F.xxhash64("line", F.expr("visit % line")).alias("site")
    )

    boilerplate_df = line_dedup.find_boilerplate_lines(
        line_sites_df.repartition(4), 400, sketch_bits
    )

    assert collect_sorted_rows(boilerplate_df, "line", "exact") == [
        *((n, True) for n in range(400, 420)),
        (3000, False),
    ]
    assert boilerplate_df.filter("exact AND sites <> line").isEmpty()


def test_query_matches_reference_sql(spark):
    input_dir = data_dir("sf0.01")
    cleaned_df = queries.documents_without_boilerplate(spark, input_dir)
    assert_matches_sql(cleaned_df, queries_sql.DOCUMENTS_WITHOUT_BOILERPLATE, input_dir)
    assert cleaned_df.filter("n_removed_lines > 0").count() > 100


def test_broadcast_lookup_matches_join_without_shuffling_text(spark):
    documents_df = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    lookup_result_df = line_dedup.remove_boilerplate(documents_df)
    join_result_df = line_dedup.remove_boilerplate(documents_df, broadcast_lines=0)
    assert collect_sorted_rows(lookup_result_df) == collect_sorted_rows(join_result_df)
    assert "Exchange" not in get_executed_plan(
        lookup_result_df
    ) and "Join" in get_executed_plan(join_result_df)
