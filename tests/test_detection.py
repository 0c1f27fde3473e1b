import math
import statistics

import pytest

from cellwatch.jobs import detection as checks
from cellwatch.operators import baselines
from cellwatch.plans import alerts, anomalies, dashboard
from cellwatch.queries import detection
from tests.support import (
    at,
    data_dir,
    day,
    get_executed_plan,
    make_df,
    collect_sorted_rows,
)

BASELINE_VALUES = [0.25, 0.375, 0.5]


def health(spark, **rates_by_cell):
    """Create a daily health DataFrame from per-cell null rates starting on day 1. None skips a day."""
    schema_ddl = """event_date date, cell_tower_id string, null_rate_duration double,
        total_calls long, drop_rate_pct double"""
    rows = [
        (day(day_number), cell, rate, 10, 1.5)
        for cell, series in rates_by_cell.items()
        for day_number, rate in enumerate(series, 1)
        if rate is not None
    ]
    return make_df(spark, schema_ddl, rows)


def test_latest_day_anomalies_have_severity_and_are_sorted_by_signed_z_score(spark):
    latest_rates = {"a": 0.0, "b": 0.5, "c": 0.625, "d": 0.75, "e": 1.0}
    health_df = health(
        spark, **{cell: [*BASELINE_VALUES, rate] for cell, rate in latest_rates.items()}
    )
    anomaly_rows = anomalies.detect_null_rate_anomalies(health_df, day(4)).collect()
    assert [(row.cell_tower_id, row.z_score, row.severity) for row in anomaly_rows] == [
        ("e", 5.0, "P1"),
        ("d", 3.0, "P2"),
        ("c", 2.0, "P3"),
        ("a", -3.0, "P2"),
    ]


def test_cells_without_a_usable_baseline_or_value_are_not_flagged(spark):
    health_df = health(
        spark,
        short=[None, 0.1, 0.2, 1.0],
        flat=[0.1, 0.1, 0.1, 1.0],
        silent=BASELINE_VALUES,
        undefined=[*BASELINE_VALUES, math.nan],
    )
    assert anomalies.detect_null_rate_anomalies(health_df, day(4)).isEmpty()
    assert collect_sorted_rows(
        anomalies.detect_call_volume_anomalies(health_df, day(4))
    ) == [(day(4), "silent", 0, True, 10.0, 0.0, None, "P3")]


def test_large_constant_has_zero_stddev_across_partitions(spark):
    daily_df = spark.range(0, 5000, numPartitions=13).selectExpr(
        "id % 97 AS key", "1e9 / 7 AS value"
    )
    stddev_df = baselines.compute_baseline(daily_df, ["key"], value="value").select(
        "stddev_value"
    )
    assert collect_sorted_rows(stddev_df.distinct()) == [(0.0,)]


def test_including_scored_day_in_baseline_lowers_z_score(spark):
    health_df = health(spark, a=[*BASELINE_VALUES, 1.0])
    assert collect_sorted_rows(
        alerts.evaluate_any_anomaly_alert(health_df, [day(4), day(5)])
    ) == [
        (day(4), 1, 0, 0, 1, True),
        (day(5), 0, 0, 0, 0, False),
    ]


def test_alert_returns_one_row_for_empty_input(spark):
    assert collect_sorted_rows(alerts.evaluate_p1_alert(health(spark), day(1))) == [
        (day(1), 0, False, None, None)
    ]


def test_rolling_baseline_window_uses_calendar_days(spark):
    health_df = health(
        spark,
        near=[*BASELINE_VALUES, *[None] * 27, 1.0],
        far=[*BASELINE_VALUES, *[None] * 28, 1.0],
    )
    anomalies_df = anomalies.detect_rolling_null_rate_anomalies(health_df)
    assert collect_sorted_rows(
        anomalies_df, "cell_tower_id", "event_date", "z_score"
    ) == [("near", day(31), 5.0)]


def test_day_without_calls_ends_anomaly_episode(spark):
    health_df = health(spark, a=[*[0.0, 0.01] * 10, 0.3, 0.6, None, 1.0])
    episodes = collect_sorted_rows(
        anomalies.find_anomaly_episodes(health_df),
        "first_date",
        "days",
        "peak_null_rate",
    )
    assert episodes == [(day(21), 2, 0.6), (day(24), 1, 1.0)]


def test_sigma_clipping_iterates_until_convergence(spark):
    inliers = [0.0, 1e-7] * 15
    outliers = [0.2**power for power in range(8)]
    health_df = health(
        spark, wild=inliers + outliers, flat=[0.1] * 20 + [1.0], short=[0.1, 0.2]
    )
    flat_row, volatile_row = collect_sorted_rows(
        anomalies.compute_clipped_null_rate_baseline(health_df, day(99))
    )
    assert flat_row == ("flat", 1, 20, 1, pytest.approx(0.1), 0.0)
    assert volatile_row == (
        "wild",
        8,
        30,
        8,
        pytest.approx(5e-8),
        pytest.approx(statistics.stdev(inliers)),
    )


def test_trend_has_thirty_day_lookback_and_no_upper_bound(spark):
    trend = dashboard.network_trend(health(spark, a=[0.125] * 33), day(32)).collect()
    assert [row.event_date for row in trend] == [
        day(day_number) for day_number in range(2, 34)
    ]
    assert tuple(trend[0])[1:] == (12.5, 1.5, 150.0, 10)


def test_detector_scans_raw_calls_once_and_prunes_columns(spark):
    anomalies_df = detection.null_rate_anomalies(spark, data_dir("sf0.01"))
    assert anomalies_df.collect()
    plan = get_executed_plan(anomalies_df)
    assert "ReusedExchange" in plan and "Partial" in plan
    assert "callee_msisdn" not in plan and "sha2" not in plan


def test_alert_notifies_once_per_day_across_failures_and_retries(
    spark, lake, monkeypatch
):
    anomalous_df = health(spark, a=[*BASELINE_VALUES, 1.0])
    normal_df = health(spark, a=[*BASELINE_VALUES, 0.4])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(checks, "append_unseen", lambda *_: 1 / 0)
        checks.check_alert(lake, anomalous_df, at(4))
    for hours, health_df in [
        (0, normal_df),
        (6, normal_df),
        (23.9, anomalous_df),
        (24, anomalous_df),
        (24, anomalous_df),
    ]:
        checks.check_alert(lake, health_df, at(4, hours=hours), day(4))

    assert collect_sorted_rows(
        lake.table(checks.ALERT_LOG).read(), "checked_at", "state", "last_fired_at"
    ) == [
        (at(4), "fired", at(4)),
        (at(4, hours=6), "ok", at(4)),
        (at(4, hours=23.9), "suppressed", at(4)),
        (at(5), "fired", at(5)),
    ]
    assert collect_sorted_rows(
        lake.table(checks.NOTIFICATIONS).read(), "checked_at"
    ) == [(at(4),), (at(5),)]
