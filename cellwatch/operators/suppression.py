"""Alert suppression: an alert fires only if its key has not fired within the cooldown period.

Whether an alert fires depends on the last alert that *fired*, not the last one received. This
sequential dependency within each key cannot be expressed as a window function.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwatch.functions.temporal import interval_literal, time_bucket
from cellwatch.operators.schemas import null_safe_key
from cellwatch.operators.timeline import fill_backward
from cellwatch.runtime.scratch import materialize

SUPPRESSION_WINDOW = timedelta(hours=24)

# Keys with up to this many distinct alert timestamps are scanned sequentially in a single array.
SEQUENTIAL_SCAN_LIMIT = 10_000


def select_fired_alerts(
    alerts: DataFrame,
    keys: Sequence[str],
    time_col: str,
    id_col: str,
    cooldown: timedelta = SUPPRESSION_WINDOW,
    walk_limit: int = SEQUENTIAL_SCAN_LIMIT,
) -> DataFrame:
    """Return the keys, timestamp and ID of the alerts that fire.

    Each key's first alert fires, as does the first one at least ``cooldown`` after each fired
    alert. Null keys are grouped together, and timestamp ties are broken by the lowest ID.
    """
    deduped_df = materialize(
        alerts.groupBy(
            null_safe_key(keys).alias("key"), F.col(time_col).alias("time")
        ).agg(F.min(id_col).alias("id"))
    )
    hot_keys = deduped_df.groupBy("key").count().filter(F.col("count") > walk_limit)
    if hot_keys.isEmpty():
        fired_df = _walk(deduped_df, cooldown)
    else:
        hot_keys = materialize(hot_keys)
        cold_fired_df = _walk(deduped_df.join(hot_keys, "key", "left_anti"), cooldown)
        fired_df = cold_fired_df.unionByName(
            _select_fired_by_pointer_doubling(
                deduped_df.join(hot_keys, "key", "left_semi"), cooldown
            )
        )
    return fired_df.select(
        "key.*", F.col("time").alias(time_col), F.col("id").alias(id_col)
    )


def _walk(alerts: DataFrame, cooldown: timedelta) -> DataFrame:
    """Select fired alerts by sequentially scanning a sorted array of each key's alerts."""

    def append_if_fired(acc: Column, alert: Column) -> Column:
        is_suppressed = alert["time"] < F.try_element_at(acc, F.lit(-1))[
            "time"
        ] + interval_literal(cooldown)
        return F.when(is_suppressed, acc).otherwise(F.concat(acc, F.array(alert)))

    history = F.sort_array(F.collect_list(F.struct("time", "id"))).alias("history")
    fired_alerts = F.aggregate("history", F.slice("history", 1, 0), append_if_fired)
    return alerts.groupBy("key").agg(history).select("key", F.inline(fired_alerts))


def _select_fired_by_pointer_doubling(
    alerts: DataFrame, cooldown: timedelta
) -> DataFrame:
    """Select fired alerts by pointer doubling, for hot keys too large for a single task.

    Each alert points to the one that would fire next. Each iteration follows the pointers from all
    known fired alerts and then doubles the jump length, so a year of data takes nine iterations.
    """
    arrivals = alerts.select(
        "key", F.col("time").alias("at"), F.col("time").alias("next")
    )
    cooldown_ends = alerts.select(
        "key", (F.col("time") + interval_literal(cooldown)).alias("at"), "time"
    )
    events = cooldown_ends.unionByName(arrivals, allowMissingColumns=True)
    pointers = materialize(
        fill_backward(
            events.withColumn("is_arrival", F.isnull("time")),
            ["key"],
            ["at", "is_arrival"],
            "next",
        )
        .select("key", "time", "next")
        .dropna()
    )
    fired_df = materialize(alerts.groupBy("key").agg(F.min("time").alias("time")))
    while not pointers.isEmpty():
        next_fired_df = fired_df.join(pointers, ["key", "time"]).select(
            "key", F.col("next").alias("time")
        )
        fired_df = materialize(fired_df.unionByName(next_fired_df))
        pointers = materialize(
            pointers.withColumnRenamed("next", "via")
            .join(pointers.withColumnRenamed("time", "via"), ["key", "via"])
            .drop("via")
        )
    return alerts.join(fired_df, ["key", "time"], "left_semi")


def flag_fired_alerts(
    alerts: DataFrame,
    keys: Sequence[str],
    time_col: str,
    id_col: str,
    cooldown: timedelta = SUPPRESSION_WINDOW,
    walk_limit: int = SEQUENTIAL_SCAN_LIMIT,
) -> DataFrame:
    """Add a ``fired`` flag and ``fired_<id_col>``, the key's latest fired alert as of each row."""
    # An alert is less than one cooldown after its fired alert, so it falls in the same cooldown-sized
    # time bucket or the next. This allows an equi-join with at most two candidates per alert.
    bucket = time_bucket(F.col(time_col), cooldown)
    fired_df = select_fired_alerts(
        alerts, keys, time_col, id_col, cooldown, walk_limit
    ).select(
        null_safe_key(keys).alias("_key"),
        F.explode(F.array(bucket, bucket + 1)).alias("_slice"),
        F.col(time_col).alias("_fired_at"),
        F.col(id_col).alias(f"fired_{id_col}"),
    )
    elapsed = F.col(time_col) - F.col("_fired_at")
    return (
        alerts.withColumns({"_key": null_safe_key(keys), "_slice": bucket})
        .join(fired_df, ["_key", "_slice"])
        .filter(
            (elapsed >= interval_literal(timedelta(0)))
            & (elapsed < interval_literal(cooldown))
        )
        .select(
            *alerts.columns,
            (F.col(id_col) == F.col(f"fired_{id_col}")).alias("fired"),
            f"fired_{id_col}",
        )
    )
