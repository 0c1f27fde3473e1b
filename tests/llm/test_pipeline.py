"""Test the pipeline end to end on a small synthetic corpus that exercises every stage."""

from random import Random

import pytest
from pyspark.errors import AnalysisException

import corpus_pipeline
from cellwatch.llm import bpe
from cellwatch.llm.queries import load_standard_vocabulary
from cellwatch.runtime.scratch import materialize
from tests.llm.corpus import DOCUMENT_SCHEMA, prose, with_conflicting_columns
from tests.support import make_df, collect_sorted_rows

INPUT_SCHEMA = f"{DOCUMENT_SCHEMA}, lang string, n_chars long"


def write_tables(spark, output_dir, documents_df, benchmark_items):
    documents_df.write.parquet(f"{output_dir}/documents.parquet")
    make_df(spark, "item_id long, text string", benchmark_items).write.parquet(
        f"{output_dir}/benchmark.parquet"
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = Random(1)
    benchmark_item, *clean_texts = (prose(rng) for _ in range(13))
    rows = [
        (n, f"Home | News\n{text}", f"site {n}")
        for n, text in enumerate(clean_texts[:11])
    ]
    rows += [(None, clean_texts[11], None), rows[0], (20, clean_texts[1], None)]
    rows += [
        (30, f"{prose(rng)} {benchmark_item}"),
        (40, None),
        (41, ""),
        (42, clean_texts[2].upper()),
    ]
    docs_df = input_df = with_conflicting_columns(make_df(spark, INPUT_SCHEMA, rows))
    write_tables(spark, tmp_path, input_df, [(1, benchmark_item)])

    row_counts = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        cleaned_df = docs_df
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        row_counts.append(docs_df.count())

    assert row_counts == [15, 15, 13, 12, 12]
    expected = [(None, clean_texts[11]), *enumerate(clean_texts[:11])]
    assert collect_sorted_rows(cleaned_df, "doc_id", "n_chars") == [
        (n, len(text)) for n, text in expected
    ]
    assert collect_sorted_rows(
        bpe.decode(docs_df, load_standard_vocabulary()),
        "doc_id",
        "decoded",
        "round_trips",
    ) == [(n, text.encode(), True) for n, text in expected]


def test_keeps_one_copy_of_articles_duplicated_across_sites(spark, tmp_path):
    articles = [f"{prose(Random(n))}\n\n{prose(Random(n + 2))}" for n in range(2)]
    rows = [(n, articles[n % 2], f"site {n}") for n in range(30)]
    write_tables(spark, tmp_path, make_df(spark, INPUT_SCHEMA, rows), [])

    tokens_df = corpus_pipeline.run(spark, str(tmp_path))

    decoded = collect_sorted_rows(
        bpe.decode(tokens_df, load_standard_vocabulary()), "doc_id", "decoded"
    )
    assert decoded == [(n, article.encode()) for n, article in enumerate(articles)]


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, written):
    input_dir = str(tmp_path)
    work_dir = f"{tmp_path}/work"
    make_df(spark, INPUT_SCHEMA, [(1, prose(Random(1)))]).write.parquet(
        f"{input_dir}/documents.parquet"
    )
    with pytest.raises(AnalysisException, match="benchmark"):
        corpus_pipeline.run(spark, input_dir, work_dir)
    make_df(spark, "item_id long, text string", []).write.parquet(
        f"{input_dir}/benchmark.parquet"
    )
    written.clear()

    assert collect_sorted_rows(
        corpus_pipeline.run(spark, input_dir, work_dir), "doc_id", "round_trips"
    ) == [(1, True)]
    assert [path.split("/")[-2] for _, path in written] == [
        "benchmark_decontamination",
        "byte_bpe",
    ]


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    write_tables(spark, tmp_path, make_df(spark, INPUT_SCHEMA, []), [])
    tokens_df = corpus_pipeline.run(spark, str(tmp_path))
    assert tokens_df.isEmpty() and tokens_df.columns == [
        "doc_id",
        "token_ids",
        "n_tokens",
        "round_trips",
    ]
