"""Tests for the shuffle and write volume of CDR jobs. All calls and phone numbers are synthetic."""

from collections import Counter
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F
from cellwatch.operators.layout import Layout
from cellwatch.operators.schemas import tag_columns
from cellwatch.plans.silver import CDR_FEED
from cellwatch.queries import layers, layers_sql
from cellwatch.sources.lake import TABLES
from cellwatch.streaming.layers import update_layers
from tests.support import (
    assert_matches_sql,
    make_df,
    make_raw_calls,
    collect_sorted_rows,
)

ROWS = 20_000
# Total pseudonym size in bytes: two 64-character hashes per call.
PSEUDONYMS = ROWS * 128
# Total size in bytes of the column added by the ``traced`` fixture.
TRACES = ROWS * 128


@contextmanager
def moved_bytes(spark):
    """Yield a counter of bytes ``shuffled`` and ``written`` in the block, valid only after exit."""
    spark_context = spark.sparkContext._jsc.sc()
    byte_counts = Counter()

    def get_byte_totals():
        spark_context.listenerBus().waitUntilEmpty()
        filesystem_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return {
            "shuffled": spark_context.statusStore()
            .executorSummary("driver")
            .totalShuffleWrite(),
            "written": sum(stats.getBytesWritten() for stats in filesystem_stats),
        }

    byte_counts.subtract(get_byte_totals())
    yield byte_counts
    byte_counts.update(get_byte_totals())


@pytest.fixture(scope="module")
def exports(spark, tmp_path_factory) -> str:
    """Export two days of calls. The last 25% arrive late, and every 100th row is a correction."""
    export_dir = tmp_path_factory.mktemp("calls")
    seq_col = "record_seq"
    column_exprs = {
        "cdr_id": f"concat('c', if({seq_col} % 100 = 99, {seq_col} DIV 3, {seq_col}))",
        "caller_msisdn": f"concat('+9991', {seq_col})",
        "callee_msisdn": f"concat('+9991', {seq_col} + 7)",
        "start_timestamp": f"start_timestamp + make_dt_interval(int({seq_col} % 2))",
        "landed_at": f"landed_at + make_dt_interval(if({seq_col} < {ROWS * 0.75}, 1, 40))",
    }
    calls_df = (
        spark.range(0, ROWS, 1, 1)
        .toDF(seq_col)
        .crossJoin(make_raw_calls(spark, {}).drop(seq_col))
    )
    calls_df = calls_df.withColumns(
        {name: F.expr(expr) for name, expr in column_exprs.items()}
    )
    calls_df.write.parquet(f"{export_dir}/call_records.parquet")
    return str(export_dir)


@pytest.fixture
def raw(spark, exports):
    return spark.read.parquet(f"{exports}/call_records.parquet")


@pytest.fixture
def traced(raw, monkeypatch):
    """Add a wide pass-through column to the calls and lower the silver table's rows per file."""
    monkeypatch.setitem(TABLES, "silver.cdr", Layout("event_date", rows_per_file=ROWS))
    return raw.withColumn("trace", F.sha2(F.col("record_seq").cast("string"), 512))


@pytest.fixture
def deliver(spark, raw, tmp_path):
    def append_to_stream(condition):
        raw.filter(condition).write.mode("append").parquet(str(tmp_path / "topic"))
        return spark.readStream.schema(raw.schema).parquet(str(tmp_path / "topic"))

    return append_to_stream


@pytest.fixture(autouse=True)
def joins_as_of_large_tables(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_streaming_corrections_do_not_shuffle_existing_calls(spark, lake, raw, deliver):
    update_layers(lake, CDR_FEED, deliver("record_seq % 100 != 99"))
    with moved_bytes(spark) as byte_counts:
        silver_table = update_layers(lake, CDR_FEED, deliver("record_seq % 100 >= 98"))
    assert byte_counts["shuffled"] < PSEUDONYMS / 10
    assert collect_sorted_rows(silver_table.read()) == collect_sorted_rows(
        CDR_FEED.clean(raw)
    )


def test_cdr_upsert_does_not_shuffle_pseudonyms(spark, exports):
    with moved_bytes(spark) as byte_counts:
        merged_df = layers.cdr_upsert(spark, exports)
    assert byte_counts["shuffled"] < PSEUDONYMS
    assert_matches_sql(merged_df, layers_sql.CDR_UPSERT, exports)


def test_clustering_preserves_pseudonyms_in_any_format(spark):
    pseudonyms = [None, "", "0a", "0A", "abc", "x", "t0a", "é", "00" * 32]
    df = make_df(spark, "id int, name string", enumerate(pseudonyms))
    tagged_df = tag_columns(df, {"name": {"pii": "pseudonymised"}})
    assert collect_sorted_rows(Layout(cluster_by=("id",)).arrange(tagged_df)) == list(
        enumerate(pseudonyms)
    )


def test_incremental_gold_refresh_does_not_shuffle_pseudonyms(spark, exports):
    with moved_bytes(spark) as byte_counts:
        health_df = layers.incremental_gold_refresh(spark, exports)
    assert byte_counts["shuffled"] < PSEUDONYMS
    assert_matches_sql(health_df, layers_sql.INCREMENTAL_GOLD_REFRESH, exports)


def test_initial_load_compresses_pseudonyms_without_shuffling_them(spark, exports):
    with moved_bytes(spark) as byte_counts:
        silver_df = layers.silver_cdr(spark, exports)
    assert 0 < byte_counts["shuffled"] < 0.75 * PSEUDONYMS
    assert 0 < byte_counts["written"] < 0.75 * PSEUDONYMS
    assert_matches_sql(silver_df, layers_sql.SILVER_CDR, exports)
