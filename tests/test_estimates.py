"""Compare sketch estimates with exact results, and models with simple baselines on held-out data."""

from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellwatch.models import notes, radio, traffic
from cellwatch.plans.estimates import (
    active_subscribers,
    estimate_duration_percentiles,
    find_noisy_devices,
)
from cellwatch.queries import audits, estimates
from cellwatch.queries import exports_sql as sql
from cellwatch.queries.exports import Exports
from tests.support import (
    at,
    data_dir,
    connect_duckdb,
    day,
    make_df,
    make_raw_readings,
    collect_sorted_rows,
)


def test_subscriber_estimates_are_within_tolerance(spark, rough_tables):
    exact = connect_duckdb(rough_tables).sql(f"""
        SELECT event_date, cell_tower_id, count(*), count(DISTINCT caller_msisdn) FROM ({sql.CALLS})
        GROUP BY event_date, ROLLUP (cell_tower_id)""")
    expected = {(date, cell): counts for date, cell, *counts in exact.fetchall()}

    for row in estimates.approx_active_subscribers(spark, rough_tables).collect():
        call_count, caller_count = expected.pop((row.event_date, row.cell_tower_id))
        assert row.scope == ("network" if row.cell_tower_id is None else "cell")
        assert 1 <= row.active_subscribers <= row.total_calls == call_count
        assert abs(row.active_subscribers - caller_count) <= max(0.05 * caller_count, 1)
    assert not expected


def test_network_count_deduplicates_callers_across_cells(spark):
    calls_df = spark.range(300_000).selectExpr(
        "DATE '2025-06-01' AS event_date",
        "CAST(id % 3 AS string) AS cell_tower_id",
        "CAST(id DIV 3 AS string) AS caller_msisdn_hashed",
    )
    counts = [row.active_subscribers for row in active_subscribers(calls_df).collect()]
    assert counts == pytest.approx([100_000] * 4, rel=0.04)


def test_percentiles_are_within_rank_error_tolerance(spark, rough_tables):
    exact = connect_duckdb(rough_tables).sql(f"""
        SELECT event_date, call_type, list(duration_sec ORDER BY duration_sec) FROM ({sql.CALLS})
        WHERE duration_sec IS NOT NULL GROUP BY ALL""")
    expected = {
        (date, call_type): durations for date, call_type, durations in exact.fetchall()
    }

    for row in estimates.approx_duration_percentiles(spark, rough_tables).collect():
        durations = expected.pop((row.event_date, row.call_type))
        assert row.calls == len(durations)
        for quantile, value in zip((0.5, 0.95, 0.99), row[3:]):
            min_rank = bisect_left(durations, value) + 1
            max_rank = bisect_right(durations, value)
            tolerance = 0.005 * row.calls + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * row.calls <= max_rank + tolerance
            )
    assert not expected


def test_percentiles_are_accurate_when_group_exceeds_sketch_capacity(spark):
    calls = spark.range(0, 400_001, numPartitions=40).selectExpr(
        "DATE '2025-06-01' AS event_date",
        "CAST(NULL AS string) AS call_type",
        "CAST(nullif(id, 0) AS int) AS duration_sec",
    )
    [(_, call_type, calls, *percentiles)] = collect_sorted_rows(
        estimate_duration_percentiles(calls)
    )
    assert (call_type, calls) == (None, 400_000)
    assert percentiles == pytest.approx([200_000, 380_000, 396_000], abs=2000)


def test_finds_noisy_devices_when_cardinality_exceeds_sketch_capacity(spark):
    traps_df = spark.range(0, 400_000, numPartitions=16).selectExpr("""
        CASE WHEN id % 100 = 0 THEN 'steady' WHEN id >= 395000 THEN 'late' WHEN id % 250 = 1
        THEN 'mild' ELSE CAST(id AS string) END AS device_id""")
    assert collect_sorted_rows(find_noisy_devices(traps_df)) == [
        ("late", pytest.approx(4950, abs=1000), 400_000),
        ("steady", pytest.approx(4000, abs=1000), 400_000),
    ]


def test_noisy_device_estimates_are_within_tolerance_on_exported_feed(
    spark, rough_tables
):
    counts = Counter(
        connect_duckdb(rough_tables).table("snmp_traps").df().device_id.dropna()
    )
    total = counts.total()

    noisy_devices = estimates.approx_noisy_devices(spark, rough_tables).collect()

    heavy_hitters = {device for device in counts if counts[device] >= total / 100}
    assert heavy_hitters <= {row.device_id for row in noisy_devices}
    for device, estimate, reported_total in noisy_devices:
        assert counts[device] >= total / 200 and reported_total == total
        assert abs(estimate - counts[device]) <= total / 400


def test_customer_sample_returns_three_source_rows(spark, rough_tables):
    sample = collect_sorted_rows(audits.customer_sample(spark, rough_tables))
    customers = connect_duckdb(rough_tables).table("subscribers").fetchall()
    assert len(sample) == 3 and set(sample) <= set(customers)


def test_each_cell_is_assigned_to_nearest_centroid(spark):
    tables_dir, profiles = data_dir("sf0.01"), {}
    hours_by_cell = connect_duckdb(tables_dir).sql(
        f"SELECT cell_tower_id, list(hour) FROM ({sql.CALLS}) GROUP BY 1"
    )
    for cell, call_hours in hours_by_cell.fetchall():
        if len(call_hours) >= 24:
            profiles[cell] = np.bincount(call_hours, minlength=24) / len(call_hours)

    clusters_pdf = estimates.cell_traffic_clusters(spark, tables_dir).toPandas()

    assert sorted(clusters_pdf.cell_tower_id) == sorted(profiles)
    points = np.array([profiles[cell] for cell in clusters_pdf.cell_tower_id])
    centroids = np.array(
        [points[clusters_pdf.cluster == label].mean(axis=0) for label in range(4)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert list(distances.argmin(axis=1)) == list(clusters_pdf.cluster)
    assert list(distances.min(axis=1)) == pytest.approx(list(clusters_pdf.distance))
    assert list(points.argmax(axis=1)) == list(clusters_pdf.peak_hour)


@pytest.mark.parametrize("shapes", [1, 2, 4])
def test_clustering_recovers_synthetic_traffic_profiles(spark, shapes):
    calls_df = spark.range(24 * 200).selectExpr(
        "CAST(id % 200 AS string) AS cell_tower_id",
        f"least(id % 200, {shapes - 1}) AS hour",
    )
    clusters = sorted(
        set(
            collect_sorted_rows(
                traffic.cluster_cells(calls_df), "cluster", "distance", "peak_hour"
            )
        )
    )
    assert [cluster[:2] for cluster in clusters] == [
        (label, 0.0) for label in range(shapes)
    ]


def test_clustering_cost_is_at_most_twice_optimal_on_random_profiles(spark):
    hours_by_cell = (
        np.random.default_rng(1).integers(24, size=(8, 30)) // np.arange(1, 9)[:, None]
    )
    points = np.array(
        [np.bincount(call_hours, minlength=24) / 30 for call_hours in hours_by_cell]
    )
    assignments = np.eye(4)[list(product(range(4), repeat=len(points)))].transpose(
        0, 2, 1
    )
    explained_ss = ((assignments @ points) ** 2).sum(axis=2) / np.maximum(
        assignments.sum(axis=2), 1
    )
    optimal_cost = (points**2).sum() - explained_ss.sum(axis=1).max()

    calls = [
        (str(cell), int(hour))
        for cell, call_hours in enumerate(hours_by_cell)
        for hour in call_hours
    ]
    cells = traffic.cluster_cells(
        make_df(spark, "cell_tower_id string, hour int", calls)
    ).collect()
    assert (
        0
        < optimal_cost - 1e-9
        <= sum(cell.distance**2 for cell in cells)
        <= 2 * optimal_cost
    )


def test_forecast_beats_seasonal_naive_baseline_without_leakage(spark):
    backtest_df = estimates.cell_traffic_forecast(spark, data_dir("sf0.01"))
    backtest_pdf = backtest_df.toPandas()
    assert set(backtest_pdf.groupby("cell_tower_id").size()) == {7}
    total_abs_error = (
        (backtest_pdf.forecast_calls - backtest_pdf.actual_calls).abs().sum()
    )
    assert (
        total_abs_error
        <= 0.95 * (backtest_pdf.naive_calls - backtest_pdf.actual_calls).abs().sum()
    )

    history_df = (
        Exports(spark, data_dir("sf0.01")).health().where(F.col("event_date") < day(24))
    )
    forecast_df = traffic.forecast_calls(history_df, day(24))
    assert collect_sorted_rows(forecast_df) == collect_sorted_rows(
        backtest_df, *forecast_df.columns
    )


def test_forecast_handles_weekends_and_new_or_inactive_cells(spark):
    active_days = {"steady": range(1, 24), "new": range(11, 24), "silent": range(1, 16)}
    rows = [
        (cell, day(day_number), 10 if day(day_number).weekday() >= 5 else 100)
        for cell, day_numbers in active_days.items()
        for day_number in day_numbers
    ]
    health_df = make_df(
        spark, "cell_tower_id string, event_date date, total_calls long", rows
    )
    forecast = [
        (row[0], row[2])
        for row in collect_sorted_rows(traffic.forecast_calls(health_df, day(24)))
    ]
    expected_steady = [
        ("steady", pytest.approx(calls, abs=5))
        for calls in (100, 100, 100, 100, 10, 10, 100)
    ]
    assert forecast == [("silent", 0.0)] * 7 + expected_steady


def test_throughput_model_error_matches_least_squares(spark, rough_tables):
    readings = connect_duckdb(rough_tables).sql(
        f"""
        SELECT technology, timestamp < {sql.FIRST_LOAD_SQL} AS trains, dl_throughput_mbps AS y,
            1 AS one, dl_prb_utilization AS load, interference_level_dbm AS noise
        FROM kpi_readings WHERE {sql.COMPLETE_READING_PREDICATE}
        QUALIFY row_number() OVER (PARTITION BY cell_id, timestamp ORDER BY record_seq DESC) = 1"""
    )
    expected_sse = {}
    for technology, group_pdf in readings.df().dropna().groupby("technology"):
        features = group_pdf[["one", "load", "noise"]]
        if group_pdf.trains.sum() >= 100:
            weights = np.linalg.lstsq(
                features[group_pdf.trains], group_pdf.y[group_pdf.trains]
            )[0]
            expected_sse[technology] = (
                (features @ weights - group_pdf.y)[~group_pdf.trains] ** 2
            ).sum()

    metrics_df = estimates.throughput_model(spark, rough_tables)
    sse_df = metrics_df.groupBy("technology").agg(
        F.sum(F.col("rmse_mbps") ** 2 * F.col("readings"))
    )
    assert dict(sse_df.collect()) == pytest.approx(expected_sse)


@pytest.mark.parametrize("noise_per_load", [0, -30])
def test_throughput_fit_handles_constant_or_collinear_feature(spark, noise_per_load):
    samples = [
        (n / 200, -100.1 + noise_per_load * n / 200, 80 - n / 4) for n in range(200)
    ]
    metric_columns = (radio.LOAD, radio.NOISE, radio.THROUGHPUT)
    readings_df = make_raw_readings(
        spark, *[dict(zip(metric_columns, sample)) for sample in samples]
    )
    fit = radio.fit_throughput(readings_df.repartition(7)).first()
    for load, noise, throughput in samples:
        predicted = fit.intercept + fit.per_load * load + fit.per_dbm * noise
        assert predicted == pytest.approx(throughput, abs=1e-3)


def test_risk_model_auc_is_comparable_to_handover_rate_baseline(spark):
    def compute_auc(scores, labels):
        positives = labels.sum()
        negatives = (~labels).sum()
        return (scores.rank()[labels].mean() - (positives + 1) / 2) / negatives

    tables_dir = data_dir("sf0.1")
    daily_handover = connect_duckdb(tables_dir).sql(
        f"SELECT event_date, cell_id, avg(handover_success_rate) FROM ({sql.READINGS}) GROUP BY ALL"
    )
    rates = {(date, cell): rate for date, cell, rate in daily_handover.fetchall()}

    scored_pdf = estimates.next_day_degradation_model(spark, tables_dir).toPandas()

    scored_pdf["rival"] = [
        -(rates[key] or np.inf)
        for key in zip(scored_pdf.event_date, scored_pdf.cell_id)
    ]
    assert scored_pdf.risk.between(0, 1).all() and scored_pdf.degraded.sum() >= 20
    model_auc, baseline_auc = (
        compute_auc(scored_pdf[column], scored_pdf.degraded)
        for column in ("risk", "rival")
    )
    assert model_auc >= max(baseline_auc - 0.05, 0.6)


def test_risk_scoring_works_after_table_write_in_same_session(spark, lake):
    lake.table("test.rows").replace(spark.range(1))
    rates = [(0.8, 0.99), (0.99, 0.9)] * 4 + [(None, 0.99)]
    readings = [
        {
            "timestamp": at(n),
            "handover_success_rate": handover,
            "call_setup_success_rate": setup,
        }
        for n, (handover, setup) in enumerate(rates, 1)
    ]
    readings_df = make_raw_readings(spark, *readings).withColumn(
        "event_date", F.to_date("timestamp")
    )
    daily_df = radio.cell_days(readings_df)

    scored_df = radio.predict_degradation_risk(
        daily_df.dropna(subset="degraded"), daily_df
    )

    risks = [risk for _, risk in collect_sorted_rows(scored_df, "event_date", "risk")]
    assert all(0.5 < risk < 1 for risk in risks[::2])
    assert all(0 < risk < 0.5 for risk in risks[1::2])


def test_risk_is_constant_for_single_class_and_requires_next_day_label(spark):
    readings_df = make_raw_readings(
        spark,
        *[{"timestamp": at(n), "call_setup_success_rate": 0.99} for n in (1, 2, 3, 5)],
        {"timestamp": at(6), "call_setup_success_rate": 0.94999},
        {"timestamp": at(7)},
    ).withColumn("event_date", F.to_date("timestamp"))
    assert collect_sorted_rows(radio.backtest_degradation(readings_df, day(2))) == [
        (day(2), "A", False, 0.0),
        (day(5), "A", True, 0.0),
    ]


def test_cause_classifier_beats_majority_class_baseline(spark):
    labelled_pdf = (
        estimates.note_cause_classifier(spark, data_dir("sf0.01")).toPandas().dropna()
    )
    baseline_accuracy = labelled_pdf.cause.value_counts(normalize=True).max()
    assert (
        labelled_pdf.cause == labelled_pdf.predicted_cause
    ).mean() >= baseline_accuracy + 0.25


def test_cause_classifier_has_no_label_leakage(spark):
    # Synthetic notes; the last two are held out for scoring.
    texts = ["battery flat\nCAUSE: power", "clock drift\nCAUSE: timing"]
    texts += ["CAUSE: timing clock drift\r\nbattery", "CAUSE: \nCAUSE: power\nclock"]
    rows = [(f"n{n}", at(n), text) for n, text in enumerate(texts)]
    schema_ddl = "source_file string, modification_time timestamp_ntz, raw_text string"
    notes_df = make_df(spark, schema_ddl, rows)
    assert collect_sorted_rows(notes.suggest_causes(notes_df, day(2))) == [
        ("n2", "timing", "power"),
        ("n3", None, "timing"),
    ]
    assert set(
        collect_sorted_rows(notes.suggest_causes(notes_df, day(1)), "predicted_cause")
    ) == {("power",)}
    assert set(
        collect_sorted_rows(notes.suggest_causes(notes_df, day(0)), "predicted_cause")
    ) == {(None,)}
