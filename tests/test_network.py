"""Tests for plans that combine multiple feeds, using small synthetic datasets."""

from dataclasses import replace

from cellwatch.plans import cells, customers, faults
from cellwatch.plans.silver import CDR_FEED, KPI_FEED
from tests.support import (
    at,
    day,
    make_df,
    make_raw_calls,
    make_raw_readings,
    collect_sorted_rows,
)

CALLS_WITH_SECRET = replace(CDR_FEED, secret="made-up pepper")


def test_calls_left_join_latest_reading_without_filling_nulls(spark):
    readings = make_raw_readings(
        spark,
        {"timestamp": at(1, hours=22), "dl_prb_utilization": 0.5},
        {"timestamp": at(1, hours=23)},
    )
    calls = make_raw_calls(
        spark, *[{"start_timestamp": at(1, hours=hour)} for hour in (21, 22, 25, 26)]
    )
    joined = cells.join_calls_to_latest_readings(
        CDR_FEED.clean(calls), KPI_FEED.clean(readings)
    )
    assert collect_sorted_rows(
        joined, "cdr_id", "reading_time", "dl_prb_utilization"
    ) == [
        ("c0", None, None),
        ("c1", at(1, hours=22), 0.5),
        ("c2", at(1, hours=23), None),
        ("c3", None, None),
    ]


def test_busy_hour_breaks_ties_by_earliest_hour(spark):
    dropped_call = {
        "start_timestamp": at(1, hours=23),
        "disconnect_reason": "CONGESTION",
    }
    calls = make_raw_calls(
        spark, {"start_timestamp": at(1), "disconnect_reason": None}, dropped_call
    )
    assert collect_sorted_rows(cells.busy_hour(CDR_FEED.clean(calls))) == [
        (day(1), "A", 0, 1, 2, 0, 1)
    ]


def test_alarm_impact_ignores_unmatched_clears_and_duplicates_and_includes_open_alarms(
    spark,
):
    trap_events = [
        (0, "CLEARED"),
        (1, "MINOR"),
        (2, "critical"),
        (30, "MAJOR"),
        (50, "CLEARED"),
    ]
    trap_events += [(50, "CRITICAL"), (51, "INFO")]
    rows = [
        (i, "A", "LINK", at(1, hours=hour), severity)
        for i, (hour, severity) in enumerate(trap_events)
    ]
    schema = """trap_id long, device_id string, alarm_type string, trap_time timestamp_ntz,
        severity string"""
    calls = make_raw_calls(
        spark, *[{"start_timestamp": at(1, hours=hour)} for hour in (0, 1, 50, 900)]
    )

    impact = faults.compute_alarm_call_impact(
        make_df(spark, schema, rows * 2), CDR_FEED.clean(calls)
    )

    assert collect_sorted_rows(impact, "alarm_id", "cleared_at", "raises", "calls") == [
        (1, at(1, hours=50), 2, 1),
        (5, None, 1, 2),
    ]


def test_flatten_varbinds_handles_null_and_empty_values(spark):
    varbinds = [None, [], [{"name": "slot"}, {"value": "7"}, None]]
    traps = make_df(
        spark, "varbinds array<struct<name string, value string>>", zip(varbinds)
    )
    assert collect_sorted_rows(faults.flatten_varbinds(traps)) == [
        (None, None),
        (0, ""),
        (3, "slot=;=7;="),
    ]


def test_upstream_suspects_require_at_least_two_and_half_of_downstream_cells_elevated(
    spark,
):
    devices = [(cell, "CELL", "site") for cell in "abc"] + [
        (cell, "CELL", "ring") for cell in "de"
    ]
    devices += [
        ("site", "SITE", "ring"),
        ("ring", "ROUTER", "ring"),
        ("f", "CELL", "unlisted"),
    ]
    inventory = make_df(
        spark, "device_id string, device_type string, parent_id string", devices
    )
    anomalies = make_df(
        spark, "cell_tower_id string, z_score double", zip("abcz", [3, 2, -4, 9])
    )
    assert collect_sorted_rows(faults.find_upstream_suspects(inventory, anomalies)) == [
        ("ring", "ROUTER", 5, 2, 2, False),
        ("site", "SITE", 3, 1, 2, True),
    ]


def test_incidents_are_grouped_transitively_by_shared_devices_on_adjacent_days(spark):
    rows = [
        ("a", 1, "X, ,"),
        ("b", 2, " X ,Y"),
        ("c", 3, "Y"),
        ("d", 5, "Y,"),
        ("e", None, "X"),
    ]
    dated_rows = [
        (path, day_num and day(day_num), devices) for path, day_num, devices in rows
    ]
    notes = make_df(
        spark, "source_file string, file_date date, devices string", dated_rows
    )
    assert collect_sorted_rows(faults.group_related_incidents(notes)) == [
        *[(path, "a", 3, day(1), day(3)) for path in "abc"],
        ("d", "d", 1, day(5), day(5)),
        ("e", "e", 1, None, None),
    ]


def test_msisdn_maps_to_latest_current_customer(spark):
    versions = [(1, 1, "+9991", "OLD"), (2, 2, "+9991", "NEW"), (3, 3, "+9991", "GONE")]
    versions += [(4, 3, "+9993", None), (5, None, "+9994", "NOBODY")]
    schema = "record_seq long, customer_id long, msisdn string, plan_name string"
    calls = make_raw_calls(
        spark, {}, {}, {"caller_msisdn": "+9993"}, {"caller_msisdn": "+9994"}
    )

    by_plan = customers.aggregate_daily_experience_by_plan(
        calls, make_df(spark, schema, versions)
    )

    assert collect_sorted_rows(
        by_plan, "plan_name", "active_subscribers", "total_calls"
    ) == [
        ("NEW", 1, 2),
        ("UNKNOWN", 2, 2),
    ]


def test_care_call_summary_uses_one_week_lookback(spark):
    dropped_calls = [
        {
            "start_timestamp": at(day_num),
            "cell_tower_id": cell,
            "disconnect_reason": "CONGESTION",
        }
        for day_num, cell in [(1, "A"), (2, "C"), (8, "B"), (9, "A")]
    ]
    rows = [
        ("known", day(8), "CALLER: +9991"),
        ("quiet", day(8), "CALLER: +9997"),
        ("undated", None, "CALLER: +9991"),
        ("withheld", day(8), "CALLER: withheld"),
    ]
    transcripts = make_df(
        spark, "source_file string, file_date date, raw_text string", rows
    )
    calls = CALLS_WITH_SECRET.clean(make_raw_calls(spark, *dropped_calls))

    summary = customers.summarize_drops_before_care_calls(
        transcripts, calls, secret=CALLS_WITH_SECRET.secret
    )

    assert collect_sorted_rows(summary.drop("file_date")) == [
        ("known", True, 2, 2, "B"),
        ("quiet", True, 0, 0, None),
        ("undated", False, None, None, None),
        ("withheld", False, None, None, None),
    ]
