from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from cellwatch.plans.gold import customer_experience_daily, daily_network_health
from cellwatch.plans.silver import CDR_FEED, KPI_FEED
from tests.support import (
    at,
    day,
    make_raw_calls,
    make_raw_readings,
    collect_sorted_rows,
)


def test_validation_rejects_only_missing_required_values(spark):
    null_overrides = [{column: None} for column in CDR_FEED.required]
    raw_df = make_raw_calls(
        spark, {"cell_tower_id": ""}, {"duration_sec": None}, *null_overrides
    )
    assert collect_sorted_rows(CDR_FEED.clean(raw_df), "record_seq") == [(0,), (1,)]
    assert collect_sorted_rows(
        CDR_FEED.rejects(raw_df.union(raw_df)), "record_seq"
    ) == [(2,), (3,), (4,), (5,)]


def test_deduplication_keeps_latest_valid_record(spark):
    raw_df = make_raw_calls(
        spark, {"cdr_id": "x"}, {"cdr_id": "x"}, {"cdr_id": "x", "cell_tower_id": None}
    )
    assert collect_sorted_rows(CDR_FEED.clean(raw_df), "record_seq") == [(1,)]


def test_deduplication_is_order_independent_without_record_seq(spark):
    versions = [{"cdr_id": "x", "duration_sec": seconds} for seconds in range(9)]
    raw_df = make_raw_calls(spark, *versions).drop("record_seq")
    results = [
        collect_sorted_rows(CDR_FEED.clean(raw_df.orderBy(sort("duration_sec"))))
        for sort in (F.asc, F.desc)
    ]
    assert results[0] == results[1] and len(results[0]) == 1


def test_pseudonyms_are_stable_within_a_day_and_rotate_daily(spark):
    raw_df = make_raw_calls(
        spark,
        {"callee_msisdn": "+9991"},
        {"start_timestamp": at(2), "callee_msisdn": None},
    )
    day1_row, day2_row = CDR_FEED.clean(raw_df).orderBy("record_seq").collect()
    peppered_row = (
        replace(CDR_FEED, secret="made-up pepper")
        .clean(raw_df)
        .orderBy("record_seq")
        .first()
    )

    assert day1_row.caller_msisdn_hashed == day1_row.callee_msisdn_hashed
    assert (
        len({row.caller_msisdn_hashed for row in (day1_row, day2_row, peppered_row)})
        == 3
    )
    assert day2_row.callee_msisdn_hashed is None
    assert "+999" not in str(day1_row)


def test_readings_are_deduplicated_across_technologies_and_rounded(spark):
    raw_df = make_raw_readings(
        spark, {}, {"technology": "5G", "dl_throughput_mbps": 1.005}
    )
    assert collect_sorted_rows(
        KPI_FEED.clean(raw_df), "technology", "dl_throughput_mbps"
    ) == [("5G", 1.01)]


def test_unparseable_timestamps_are_quarantined_unless_check_is_disabled(spark):
    raw_df = make_raw_readings(spark, {}).withColumn("timestamp", F.lit("soon"))
    assert collect_sorted_rows(
        KPI_FEED.rejects(raw_df), "timestamp", "quarantine_reason"
    ) == [("soon", "bad_timestamp")]
    lenient_feed = replace(KPI_FEED, rejects_unreadable_time=False)
    assert collect_sorted_rows(lenient_feed.clean(raw_df), "cell_id", "event_date") == [
        ("A", None)
    ]


def test_metrics_are_null_when_all_source_values_are_null(spark):
    null_overrides = dict.fromkeys(
        ["disconnect_reason", "duration_sec", "roaming_flag", "call_type"]
    )
    calls_df = CDR_FEED.clean(make_raw_calls(spark, null_overrides, null_overrides))
    assert collect_sorted_rows(daily_network_health(calls_df)) == [
        (day(1), "A", 2, None, None, None, 1.0, None, None, 0)
    ]
    assert collect_sorted_rows(customer_experience_daily(calls_df)) == [
        (day(1), 1, 2, *[None] * 7)
    ]
