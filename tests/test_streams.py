"""Streaming tests. Each delivery forms one micro-batch, which fails once and is then replayed."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from cellwatch.plans.silver import CDR_FEED, KPI_FEED
from cellwatch.runtime.streams import drain
from cellwatch.streaming import alerts, hourly, layers, storms, triage
from tests.support import at, make_df, make_raw_calls, collect_sorted_rows

REQUEST_SCHEMA = "request_id long, received_at timestamp_ntz, body string"
FINDING_SCHEMA = "finding_id long, request_id long, submitted_at timestamp_ntz"


@pytest.fixture(autouse=True)
def stop_and_restart(monkeypatch):
    """Fail each query after its sink writes the first batch, then restart it from the checkpoint."""

    def drain_with_restart(stream, sink, checkpoint):
        def write_then_fail(batch_df, batch_id):
            sink(batch_df, batch_id)
            raise OSError("stopped")

        with pytest.raises(StreamingQueryException, match="stopped"):
            drain(stream, write_then_fail, checkpoint)
        drain(stream, sink, checkpoint)

    for module in (alerts, hourly, layers, storms, triage):
        monkeypatch.setattr(module, "drain", drain_with_restart)


@pytest.fixture
def deliver(spark, tmp_path):
    def append_to_source(df, topic="rows"):
        df.coalesce(1).write.mode("append").parquet(str(tmp_path / topic))
        return spark.readStream.schema(df.schema).parquet(str(tmp_path / topic))

    return append_to_source


def test_hourly_null_rate_counts_first_arrivals_and_drops_late_records(
    spark, lake, deliver
):
    raw_df = make_raw_calls(
        spark,
        {"cdr_id": "x", "landed_at": at(1, hours=15)},
        {"cdr_id": "x", "duration_sec": None, "disconnect_reason": None},
        {"cdr_id": "x", "landed_at": at(2)},
        {"cdr_id": "x", "landed_at": at(2), "start_timestamp": at(1, hours=11)},
        {"landed_at": at(2, hours=10), "disconnect_reason": "CONGESTION"},
        {"landed_at": at(2, hours=10, microseconds=1)},
    )
    for batch_filter in ("record_seq < 2", "record_seq >= 2"):
        table = hourly.update_hourly_null_rate(
            lake, deliver(raw_df.filter(batch_filter))
        )
    assert collect_sorted_rows(table.read().drop("event_date")) == [
        (at(1, hours=10), "A", 2, 1, 1, 0.5),
        (at(1, hours=11), "A", 1, 0, 0, 0.0),
    ]


def test_late_trap_merges_two_bursts_across_midnight(spark, lake, deliver):
    schema = "trap_id long, device_id string, trap_time timestamp_ntz, severity string"
    for minutes in ([-11, -6, 4, 9, 15, 9000], [9, -1, -1]):
        traps = [
            (m, "D", at(2, minutes=m), "CRITICAL" if m > 0 else None) for m in minutes
        ]
        bursts = storms.update_trap_bursts(lake, deliver(make_df(spark, schema, traps)))
    expected_storm = ("D", at(2, minutes=-11), at(2, minutes=9), 5, 2)
    assert collect_sorted_rows(storms.filter_storms(bursts.read())) == [expected_storm]
    assert bursts.count() == 3


def test_alert_suppression_state_persists_across_runs(spark, lake, deliver):
    body = '{"cell_id": null, "metric": "m", "value": 1, "date": null}'
    for hours in ([20, 0], [23], [48, 40, 24]):
        requests = make_df(
            spark, REQUEST_SCHEMA, [(hour, at(1, hours=hour), body) for hour in hours]
        )
        table = alerts.fire_alerts(lake, deliver(requests))
    assert collect_sorted_rows(table.read(), "request_id", "previous_fired_at") == [
        (0, None),
        (24, at(1)),
        (48, at(2)),
    ]


@pytest.mark.parametrize("ahead", ["requests", "findings"])
def test_findings_join_requests_regardless_of_arrival_order(
    spark, lake, deliver, ahead
):
    epoch = datetime(1970, 1, 1)
    request_times = {
        1: at(1, minutes=30),
        2: at(3, minutes=30),
        3: at(5),
        4: at(9),
        5: epoch,
    }
    finding_rows = [
        (11, 1, at(1, minutes=30, seconds=59.9999)),
        (10, 1, at(1, minutes=30, seconds=59.9999)),
        (20, 2, at(3, minutes=29)),
        (21, 2, at(3, minutes=90)),
        (30, 3, at(5, hours=1, microseconds=1)),
        (50, 5, epoch),
        (99, 99, at(20)),
    ]
    sources = {
        "requests": make_df(spark, REQUEST_SCHEMA, request_times.items()),
        "findings": make_df(spark, FINDING_SCHEMA, finding_rows),
    }
    for first_run in (True, False):
        streams = [
            deliver(
                (
                    sources[topic]
                    if (topic == ahead) == first_run
                    else sources[topic].limit(0)
                ),
                topic,
            )
            for topic in sources
        ]
        answers = triage.log_answers(lake, *streams)

    assert collect_sorted_rows(
        triage.compute_report_latency(answers.read()).drop("received_at")
    ) == [
        (1, 10, 59_999, "on_time"),
        (2, 21, 3_600_000, "slow"),
        (3, None, None, "unanswered"),
        (4, None, None, "unanswered"),
        (5, 50, 0, "on_time"),
    ]


def test_rows_arriving_one_day_late_are_still_joined(spark, lake, deliver):
    for day_num in (3, 4, 2):
        requests = make_df(spark, REQUEST_SCHEMA, [(day_num, at(day_num, seconds=-2))])
        findings = make_df(
            spark, FINDING_SCHEMA, [(day_num, day_num, at(day_num, seconds=3))]
        )
        answers = triage.log_answers(
            lake, deliver(requests, "asked"), deliver(findings, "found")
        )
    outcomes = collect_sorted_rows(
        triage.compute_report_latency(answers.read()),
        "request_id",
        "latency_ms",
        "outcome",
    )
    assert outcomes == [(day_num, 5000, "on_time") for day_num in (2, 3, 4)]
