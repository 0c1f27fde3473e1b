"""Tests comparing timeline operators with brute-force results, including ties and boundary cases."""

import random
from datetime import timedelta
from itertools import pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cellwatch.operators import running, suppression, timeline
from tests.support import at, make_df, in_order, collect_sorted_rows

EVENT_SCHEMA = "key string, time timestamp_ntz, id long"


def events(seed, count, span_hours=48, step_minutes=15):
    rng = random.Random(seed)
    num_steps = span_hours * 60 // step_minutes
    keys = rng.choices(["hot", "warm", "cold", f"rare{seed}"], [30, 8, 2, 1], k=count)

    def generate_timestamp():
        jitter = rng.choice([0, 0, 1, -1])
        return at(
            1, minutes=step_minutes * rng.randrange(num_steps), microseconds=jitter
        )

    return [(key, generate_timestamp(), event_id) for event_id, key in enumerate(keys)]


def group_times_by_key(rows):
    return {key: sorted(time for k, time, _ in rows if k == key) for key, _, _ in rows}


@pytest.mark.parametrize("rows_per_lane", [timeline.ROWS_PER_PARTITION, 4])
def test_asof_join(spark, rows_per_lane):
    tolerance = timedelta(hours=3)
    left = events(1, 600)
    right = list({row[:2]: row for row in events(2, 60)}.values())

    def find_match(key, time):
        candidates = [
            (t, id) for k, t, id in right if k == key and t <= time < t + tolerance
        ]
        return max(candidates, default=(None, None))

    joined = timeline.asof_join(
        make_df(spark, EVENT_SCHEMA, left),
        make_df(spark, "key string, since timestamp_ntz, value long", right),
        ["key"],
        "time",
        "since",
        tolerance,
        rows_per_lane,
    )
    assert collect_sorted_rows(joined) == in_order(
        (key, time, id, *find_match(key, time)) for key, time, id in left
    )


def test_fill_backward_propagates_across_all_null_partitions(spark):
    rows = [(*row, row[2] if row[2] % 9 == 0 else None) for row in events(3, 300)]

    def find_next_value(row):
        candidates = [
            r
            for r in rows
            if r[0] == row[0] and r[1:3] >= row[1:3] and r[3] is not None
        ]
        return min(candidates)[3] if candidates else None

    df = make_df(spark, f"{EVENT_SCHEMA}, value long", rows)
    filled = timeline.fill_backward(df, ["key"], ["time", "id"], "value")
    assert collect_sorted_rows(filled) == in_order(
        (*row[:3], find_next_value(row)) for row in rows
    )


def test_skewed_key_with_tied_timestamps_is_partitioned_evenly_and_filled_correctly(
    spark,
):
    df = spark.range(0, 60_000, numPartitions=4).selectExpr(
        "IF(id % 3 = 0, -1, id % 500) AS key",
        "TIMESTAMP_NTZ '2025-06-01' + IF(id % 3 = 0, 0, id) * INTERVAL 1 SECOND AS time",
        "id",
        "IF(id % 20001 = 0, id, NULL) AS value",
    )
    partitioned_df = running.assign_range_partitions(df, ["key", "time", "id"]).select(
        F.count("*").over(Window.partitionBy("key", "_lane")).alias("sorted_together"),
        F.spark_partition_id().alias("task"),
    )
    task_stats = (
        partitioned_df.groupBy("task")
        .agg(F.count("*"), F.max("sorted_together"))
        .collect()
    )
    assert max(stats[1] for stats in task_stats) < 1.5 * 60_000 / 8

    descending_window = Window.partitionBy("key").orderBy(F.desc("time"), F.desc("id"))
    expected = df.withColumn(
        "value", F.last("value", ignorenulls=True).over(descending_window)
    )
    filled = timeline.fill_backward(df, ["key"], ["time", "id"], "value")
    assert filled.count() == 60_000 and filled.exceptAll(expected).isEmpty()


def test_counts_in_overlapping_empty_and_open_intervals(spark):
    rows = events(4, 500)
    durations = [timedelta(0), timedelta(minutes=15), timedelta(hours=7), None]
    intervals = [
        (
            key,
            start,
            None if durations[id % 4] is None else start + durations[id % 4],
            id,
        )
        for key, start, id in events(5, 120)
    ]

    def count_events(key, start, end):
        ids = [
            id
            for k, t, id in rows
            if k == key and start <= t and (end is None or t < end)
        ]
        return len(ids), sum(id % 2 for id in ids)

    result = timeline.count_in_intervals(
        make_df(
            spark,
            "key string, start timestamp_ntz, end timestamp_ntz, span long",
            intervals,
        ),
        make_df(spark, EVENT_SCHEMA, rows),
        ["key"],
        ("start", "end"),
        "time",
        {"every": F.lit(True), "odd": F.when(F.col("id") % 2 == 1, True)},
    )
    assert collect_sorted_rows(result) == in_order(
        (*interval, *count_events(*interval[:3])) for interval in intervals
    )


def test_find_gaps(spark):
    rows = events(6, 150)
    threshold = timedelta(hours=1)
    expected = [
        (key, start, end)
        for key, times in group_times_by_key(rows).items()
        for start, end in pairwise(times)
        if end - start > threshold
    ]
    gaps = timeline.find_gaps(
        make_df(spark, EVENT_SCHEMA, rows), ["key"], "time", threshold
    )
    assert collect_sorted_rows(gaps) == in_order(expected)


def test_intervals_can_be_merged_incrementally(spark):
    rows = events(7, 400, span_hours=20, step_minutes=5)
    max_gap = timedelta(minutes=5)
    expected = []
    for key, times in group_times_by_key(rows).items():
        for time in times:
            if (
                expected
                and expected[-1][0] == key
                and time - expected[-1][2] <= max_gap
            ):
                expected[-1][2:] = time, expected[-1][3] + 1
            else:
                expected.append([key, time, time, 1])

    def merge(intervals):
        return timeline.merge_intervals(
            intervals, ["key"], ("first", "last"), max_gap, ["size"]
        )

    intervals = make_df(spark, EVENT_SCHEMA, rows).selectExpr(
        "*", "time AS first", "time AS last", "1 AS size"
    )
    partially_merged = merge(intervals.filter("id % 2 = 0")).unionByName(
        merge(intervals.filter("id % 2 = 1"))
    )
    assert collect_sorted_rows(merge(partially_merged)) == in_order(expected)


@pytest.mark.parametrize("walk_limit", [suppression.SEQUENTIAL_SCAN_LIMIT, 100])
def test_alert_suppression(spark, walk_limit):
    rows = events(8, 500, span_hours=24 * 11, step_minutes=240)
    rows = [(None if key == "warm" else key, time, id) for key, time, id in rows]
    expected, last_fired = [], {}
    for key, time, id in sorted(rows, key=lambda row: row[1:]):
        if key not in last_fired or time - last_fired[key][0] >= timedelta(hours=24):
            last_fired[key] = time, id
        expected.append((key, time, id, last_fired[key][1] == id, last_fired[key][1]))

    alerts = make_df(spark, EVENT_SCHEMA, rows)
    result = suppression.flag_fired_alerts(
        alerts, ["key"], "time", "id", walk_limit=walk_limit
    )
    assert collect_sorted_rows(result) == in_order(expected)


@pytest.mark.parametrize("walk_limit", [suppression.SEQUENTIAL_SCAN_LIMIT, 0])
def test_suppressed_alerts_do_not_extend_suppression_window(spark, walk_limit):
    alerts = make_df(
        spark,
        EVENT_SCHEMA,
        [(None, at(1, hours=hour), hour) for hour in (0, 20, 24, 40, 48)],
    )
    fired = suppression.select_fired_alerts(
        alerts, ["key"], "time", "id", walk_limit=walk_limit
    )
    assert collect_sorted_rows(fired, "id") == [(0,), (24,), (48,)]
