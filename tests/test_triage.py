"""Tests for incident triage. All requests, notes, findings and model replies are synthetic."""

import json
import math
from pathlib import Path

import pytest

from cellwatch.jobs import triage
from cellwatch.models import investigators
from cellwatch.operators.row_functions import apply_to_rows
from cellwatch.plans import (
    events,
    evidence,
    findings,
    gold,
    investigation,
    lookups,
    replies,
)
from cellwatch.plans.silver import CDR_FEED, KPI_FEED
from cellwatch.queries import triage as queries
from cellwatch.queries import triage_sql
from cellwatch.runtime.scratch import materialize
from tests.support import (
    assert_matches_sql,
    at,
    data_dir,
    connect_duckdb,
    day,
    make_df,
    make_raw_calls,
    make_raw_readings,
    collect_sorted_rows,
)

EVENT = {"cell_id": "A", "metric": "m", "value": 0.5, "date": "2025-06-01"}


def requests(spark, *bodies):
    payloads = [json.dumps(body) if isinstance(body, dict) else body for body in bodies]
    rows = [(request_id, at(1), payload) for request_id, payload in enumerate(payloads)]
    return make_df(
        spark, "request_id long, received_at timestamp_ntz, body string", rows
    )


def make_findings(spark, *overrides):
    schema = """finding_id long, request_id long, submitted_at timestamp_ntz, severity string,
        cell_id string, root_cause_hypothesis string, narrative string,
        recommended_actions array<string>, confidence double, event_date string"""
    defaults = {
        "request_id": 0,
        "submitted_at": at(1, seconds=5.9),
        "severity": "P2",
        "cell_id": "A",
        "root_cause_hypothesis": "Cut fibre | {x} 100%s",
        "narrative": "",
        "recommended_actions": ["one", "two", "two"],
        "confidence": 0.125,
        "event_date": "",
    }
    return make_df(
        spark,
        schema,
        [defaults | {"finding_id": i} | row for i, row in enumerate(overrides)],
    )


@pytest.fixture(scope="module")
def sources(spark):
    """Return the daily network health, daily KPI performance and NOC notes DataFrames."""
    calls_df = make_raw_calls(spark, {"duration_sec": None}, {"start_timestamp": at(2)})
    readings = [
        {"timestamp": at(day_number, minutes=minute), "technology": technology}
        for day_number in (1, 2)
        for minute, technology in enumerate(["5G", "4G"])
    ]
    return (
        gold.daily_network_health(CDR_FEED.clean(calls_df)),
        gold.kpi_daily_performance(KPI_FEED.clean(make_raw_readings(spark, *readings))),
        make_df(
            spark,
            "path string, text string",
            [("n/1.txt", "a backhaul fault"), ("2.txt", "")],
        ),
    )


def test_parse_requests_distinguishes_invalid_json_from_missing_fields(spark):
    duplicate_key_body = """{"cell_id": 1, "cell_id": "B", "metric": null, "value": "1", "date": 7,
        "z_score": 2, "severity": null}"""
    invalid_bodies = [
        None,
        f"[{json.dumps(EVENT)}]",
        json.dumps(EVENT) + "x",
        {"CELL_ID": 1, "value": 1},
    ]
    parsed_df = events.parse_requests(
        requests(spark, *invalid_bodies, EVENT, duplicate_key_body)
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            parsed_df, "request_id", "status", "missing_fields"
        )
    ] == [
        *[("invalid_json", None)] * 3,
        ("missing_fields", "cell_id,metric,date"),
        *[("accepted", None)] * 2,
    ]
    assert collect_sorted_rows(parsed_df, *events.FIELD_LABELS) == [
        *[(None,) * 6] * 4,
        ("A", "m", 0.5, None, "2025-06-01", "P1"),
        ("B", None, None, 2.0, None, None),
    ]


def test_brief_preserves_request_value_formatting(spark):
    body = '{"cell_id": "\\u00e9", "metric": [1,  2], "value": 1.50e0, "date": null}'
    accepted_df = events.extract_accepted_events(requests(spark, body, "{"))
    [(brief,)] = collect_sorted_rows(events.with_brief(accepted_df), "brief")
    assert brief.split("\n") == [
        "Anomaly detected — investigate and write an incident report:",
        "",
        "  Cell ID  : é",
        "  Metric   : [1,  2]",
        "  Value    : 1.50e0",
        "  Z-score  : None",
        "  Date     : None",
        "  Severity : P1",
        "",
    ]


def test_context_lookup_prunes_date_partitions(spark, lake, sources):
    health_table = lake.table("gold.daily_network_health")
    health_table.replace(sources[0])
    for part_file in Path(health_table.data_path, f"event_date={day(2)}").glob(
        "part-*"
    ):
        part_file.write_bytes(b"made unreadable for the test")
    parsed_df = materialize(events.parse_requests(requests(spark, EVENT)))
    context_df = lookups.with_context(
        events.split_requests(parsed_df).passed, health_table.read(), "date"
    )
    assert collect_sorted_rows(context_df, "total_calls", "error") == [(1, None)]


def test_radio_trend_limits_by_rows_or_days(spark, sources):
    lookups_df = make_df(
        spark, "cell_id string, days int", [("A", 2), ("A", 0), (None, 5), ("A'--", 5)]
    )
    trend_df = lookups.get_radio_trend(lookups_df, sources[1])
    assert collect_sorted_rows(trend_df, "position", "event_date", "technology") == [
        (1, day(2), "4G"),
        (2, day(2), "5G"),
    ]
    assert lookups.get_radio_trend(lookups_df, sources[1], by="days").count() == 4


def test_gather_evidence_supports_custom_keyword_column(spark, sources):
    events_df = make_df(
        spark, "cell_id string, date string, word string", [("A", "2025-6-1", "FAULT")]
    )
    [row] = evidence.gather_evidence(events_df, *sources, keyword="word").collect()
    assert (row.context, len(row.cdr_trend), len(row.kpi_trend)) == (None, 2, 4)
    assert [(note.file, note.excerpt) for note in row.notes] == [
        ("1.txt", "a backhaul fault")
    ]
    assert row.evidence_sources == 2


def test_apply_to_rows_isolates_errors_per_row(spark):
    def compute_reciprocal(row):
        return {1: {"value": "text"}, 2: None}.get(row["n"], {"value": 1 / row["n"]})

    df = make_df(spark, "n long", [(0,), (1,), (2,), (4,)])
    results = collect_sorted_rows(
        apply_to_rows(df.coalesce(1), compute_reciprocal, "value double", keep=["n"])
    )
    assert [(n, value, bool(error)) for n, value, error in results] == [
        (0, None, True),
        (1, None, True),
        (2, None, True),
        (4, 0.25, False),
    ]


def test_validate_findings_lists_all_violations(spark):
    validated_df = findings.validate_findings(
        make_findings(
            spark,
            {"confidence": 1.0},
            {"severity": "p1", "narrative": None, "confidence": math.nan},
            {"recommended_actions": ["a", None, "c"]},
            {"recommended_actions": None, "confidence": None},
        )
    )
    assert [row.problems for row in validated_df.orderBy("finding_id").collect()] == [
        "",
        "severity,narrative,confidence",
        "recommended_actions",
        "recommended_actions,confidence",
    ]


def test_report_writes_are_idempotent_and_use_unique_paths(spark, lake):
    findings_df = make_findings(
        spark, {"finding_id": 255}, {"finding_id": 255 - 2**32}, {"severity": None}
    )
    for _ in range(2):
        incidents = triage.report_findings(lake, findings_df).collect()

    report_paths = sorted(map(str, Path(lake.root).rglob("INCIDENT_*.md")))
    assert (
        report_paths == sorted(row.path for row in incidents) and len(report_paths) == 2
    )
    assert lake.table(triage.REJECTED_FINDINGS).count() == 1
    assert Path(report_paths[0]).read_text("utf-8") == incidents[0].report
    assert incidents[0].report.splitlines() == [
        "# P2 Incident — A — 000000FF",
        "",
        "| Field | Value |",
        "|---|---|",
        "| **Incident ID** | 000000FF |",
        "| **Severity** | P2 |",
        "| **Cell** | A |",
        "| **Event Date** | N/A |",
        "| **Detected** | 2025-06-01T00:00:05Z |",
        "| **Confidence** | 12% |",
        "",
        "## Root Cause Hypothesis",
        "Cut fibre | {x} 100%s",
        "",
        "## Narrative",
        "",
        "",
        "## Recommended Actions",
        "- [ ] one",
        "- [ ] two",
        "- [ ] two",
    ]


def test_writes_report_for_each_valid_exported_finding(spark, rough_tables):
    reports_df = queries.incident_reports(spark, rough_tables)
    assert_matches_sql(
        reports_df.drop("path", "report"), triage_sql.REPORT_PARTS, rough_tables
    )
    for row in reports_df.collect():
        assert Path(row.path).read_bytes().decode() == row.report


def test_run_produces_status_and_at_most_one_report_per_request(spark, lake, sources):
    requests_df = requests(spark, EVENT, EVENT, EVENT, EVENT | {"cell_id": "Z"}, "{")
    invalid_finding = {"request_id": 1, "cell_id": None}
    findings_df = make_findings(
        spark, {}, invalid_finding, {"request_id": 3}, {"severity": "P1"}
    )

    triage.run(lake, requests_df, findings_df.where("finding_id < 3"), *sources)
    assert collect_sorted_rows(
        triage.run(lake, requests_df, findings_df, *sources)
    ) == [
        (0, "written", "A", 3, 3, "P1", "00000000"),
        (1, "invalid_finding", "A", 3, None, None, None),
        (2, "no_finding", "A", 3, None, None, None),
        (3, "thin_evidence", "Z", 0, None, None, None),
        (4, "rejected", None, None, None, None, None),
    ]
    [report_path] = Path(lake.root).rglob("INCIDENT_*.md")
    assert report_path.read_text("utf-8").startswith("# P1")
    assert collect_sorted_rows(
        lake.table(triage.REJECTED_REQUESTS).read(), "status"
    ) == [("invalid_json",)]


def test_upsert_evidence_preserves_earlier_requests(spark, lake, sources):
    accepted_df = materialize(
        events.extract_accepted_events(requests(spark, EVENT, EVENT, EVENT))
    )
    triage.upsert_evidence(lake, accepted_df.where("request_id < 2"), *sources)
    upserted_df = triage.upsert_evidence(
        lake, accepted_df.where("request_id > 0"), *sources
    )
    assert collect_sorted_rows(upserted_df, "request_id") == [(1,), (2,)]
    assert collect_sorted_rows(lake.table(triage.EVIDENCE).read(), "request_id") == [
        (0,),
        (1,),
        (2,),
    ]


def test_investigation_runs_lookups_requested_by_llm(spark, sources):
    def fake_llm(prompt):
        if "Metric   : down" in prompt:
            raise TimeoutError("no reply")
        if "Metric   : hasty" in prompt:
            return '{"finding": {"severity": "P1"}}'
        if "Metric   : endless" in prompt or "a backhaul fault" not in prompt:
            tool_calls = [
                {"tool": "get_weather"},
                {"tool": "get_noc_history", "keyword": "BACKHAUL"},
            ]
            cell_id = "Z" if "Metric   : thin" in prompt else "A"
            tool_calls.append({"tool": "get_metric_trend", "cell_id": cell_id})
            return f"Let me check. {json.dumps({'lookups': tool_calls})}"
        finding = {
            "severity": "P2",
            "root_cause_hypothesis": "backhaul",
            "narrative": prompt,
            "recommended_actions": ["a", "b", "c"],
            "confidence": 0.7,
        }
        return json.dumps({"finding": finding})

    metrics = ("m", "down", "hasty", "endless", "thin")
    requests_df = requests(spark, *[EVENT | {"metric": metric} for metric in metrics])
    investigator = investigators.make_llm_investigator(fake_llm)
    accepted_df = events.extract_accepted_events(requests_df)
    outcomes_df = investigation.investigate(
        accepted_df, *sources, investigator, max_turns=3
    )

    assert collect_sorted_rows(
        outcomes_df, "request_id", "status", "turns", "lookups"
    ) == [
        (0, "complete", 2, 3),
        (1, "failed", 1, 0),
        (2, "invalid_finding", 1, 0),
        (3, "out_of_turns", 3, 6),
        (4, "thin_evidence", 2, 3),
    ]
    assert (
        "No such lookup: get_weather"
        in outcomes_df.where("request_id = 0").first().narrative
    )


def test_playbook_produces_finding_for_each_exported_event_with_cell_id(spark):
    input_dir = data_dir("sf0.001")
    accepted_events = connect_duckdb(input_dir).sql(triage_sql.TRIAGE_EVIDENCE)
    cell_by_request = dict(accepted_events.select("request_id", "cell_id").fetchall())
    outcomes = queries.live_root_cause_triage(spark, input_dir).collect()
    assert sorted(row.request_id for row in outcomes) == sorted(cell_by_request)
    for row in outcomes:
        expected_status = "complete" if row.evidence_sources >= 2 else "thin_evidence"
        assert row.status == (
            "failed" if cell_by_request[row.request_id] is None else expected_status
        )
        assert (row.incident_id is not None) == (row.status == "complete")


def test_replay_stops_at_final_reply_missing_turn_or_turn_limit(spark, sources):
    context_call = (
        "get_anomaly_context",
        '{"cell_id": "A", "event_date": "2025-06-01"}',
    )
    trend_call = ("get_metric_trend", '{"cell_id": "A", "days": "many"}')
    no_evidence_calls = [
        ("get_noc_history", '{"keyword": "absent"}'),
        (context_call[0], '{"cell'),
        (None, None),
    ]

    def make_report_call(severity):
        text_fields = {
            "severity": severity,
            "root_cause_hypothesis": "why",
            "narrative": "story",
        }
        finding = text_fields | {
            "recommended_actions": ["a", "b", "c"],
            "confidence": 1,
        }
        return replies.REPORT_TOOL, json.dumps(finding)

    transcripts = [
        [
            (1, []),
            (1, [context_call, trend_call]),
            (2, [*map(make_report_call, ("P1", "P2", "P9"))]),
            (3, None),
        ],
        [
            (
                1,
                [
                    context_call,
                    context_call,
                    *no_evidence_calls,
                    make_report_call("P1"),
                    trend_call,
                ],
            ),
            (2, []),
        ],
        [(1, [context_call, trend_call]), (2, [make_report_call(None)]), (3, [])],
        [(1, [context_call, trend_call]), (2, []), (3, [make_report_call("P1")])],
        [(1, [context_call, trend_call]), (3, [make_report_call("P1")])],
        [
            *((turn, [context_call]) for turn in range(1, 11)),
            (11, [make_report_call("P1")]),
        ],
        [],
    ]
    reply_rows = [
        (request_id, *reply)
        for request_id, transcript in enumerate(transcripts)
        for reply in transcript
    ]
    schema = """reply_id long, request_id long, turn int,
        tool_calls array<struct<name string, arguments string>>"""
    replies_df = make_df(
        spark, schema, [(i, *row) for i, row in enumerate([*reply_rows, (99, 1, [])])]
    )
    accepted_df = materialize(
        events.extract_accepted_events(requests(spark, *[EVENT] * len(transcripts)))
    )

    outcomes_df = replies.replay(accepted_df, *sources, replies_df)

    columns = (
        "request_id",
        "status",
        "turns",
        "lookups",
        "evidence_sources",
        "severity",
        "error",
    )
    assert collect_sorted_rows(outcomes_df, *columns) == [
        (0, "complete", 3, 2, 2, "P2", None),
        (1, "thin_evidence", 2, 6, 1, "P1", None),
        (2, "invalid_finding", 3, 2, 2, None, "severity"),
        (3, "no_finding", 2, 2, 2, None, None),
        (4, "failed", 1, 2, 2, None, "no reply was recorded for turn 2"),
        (5, "out_of_turns", 10, 10, 1, None, None),
        (6, "failed", 0, 0, 0, None, "no reply was recorded for turn 1"),
    ]


def test_exported_replies_produce_reports_only_with_sufficient_evidence(
    spark, rough_tables
):
    outcomes_pdf = queries.model_root_cause_triage(spark, rough_tables).toPandas()
    accepted_pdf = connect_duckdb(rough_tables).sql(triage_sql.TRIAGE_EVIDENCE).df()
    assert sorted(outcomes_pdf.request_id) == sorted(accepted_pdf.request_id)
    reported_pdf = outcomes_pdf.dropna(subset="incident_id")
    assert (
        len(reported_pdf)
        == (outcomes_pdf.status == "complete").sum()
        > len(outcomes_pdf) / 2
    )
    assert (
        reported_pdf.evidence_sources.min() >= 2
        and reported_pdf.root_cause_hypothesis.nunique() > 4
    )
