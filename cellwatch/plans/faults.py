"""Cross-device fault analysis: alarm call impact, upstream suspects and related incident notes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellwatch.operators import graph, timeline
from cellwatch.plans.silver import is_congestion_drop, is_duration_null
from cellwatch.runtime.scratch import materialize

RAISING_SEVERITIES = ("CRITICAL", "MAJOR", "MINOR")
CLEARED = "CLEARED"


def flatten_varbinds(traps: DataFrame) -> DataFrame:
    """Replace ``varbinds`` with a count and a ``name=value;...`` string, both null if it is null."""
    entries = F.transform(
        "varbinds",
        lambda bind: F.array_join(
            F.array(bind["name"], bind["value"]), "=", null_replacement=""
        ),
    )
    flat_columns = {
        "varbind_count": F.array_size("varbinds"),
        "varbind_text": F.array_join(entries, ";"),
    }
    return traps.withColumns(flat_columns).drop("varbinds")


def pair_traps_into_alarms(traps: DataFrame) -> DataFrame:
    """Group all raise traps up to the next clear into one alarm, per device and alarm type.

    ``cleared_at`` is null while an alarm is open. A clear without an open alarm is ignored.
    """
    alarm_keys = ["device_id", "alarm_type"]
    order_by = ["trap_time", "trap_id"]
    alarm_events = (
        traps.dropna(subset=[*alarm_keys, "trap_time"])
        .filter(F.col("severity").isin(*RAISING_SEVERITIES, CLEARED))
        .select(*alarm_keys, *order_by, (F.col("severity") == CLEARED).alias("clears"))
        .distinct()
        .withColumn("next_clear", F.when(F.col("clears"), F.struct(*order_by)))
    )
    return (
        timeline.fill_backward(alarm_events, alarm_keys, order_by, "next_clear")
        .filter(~F.col("clears"))
        .groupBy(*alarm_keys, "next_clear")
        .agg(F.min(F.struct(*order_by)).alias("opening"), F.count("*").alias("raises"))
        .select(
            F.col("opening.trap_id").alias("alarm_id"),
            *alarm_keys,
            F.col("opening.trap_time").alias("raised_at"),
            F.col("next_clear.trap_time").alias("cleared_at"),
            "raises",
        )
    )


def compute_alarm_call_impact(traps: DataFrame, calls: DataFrame) -> DataFrame:
    """Count calls, null durations and congestion drops on each alarm's cell while it was active."""
    return timeline.count_in_intervals(
        pair_traps_into_alarms(traps),
        calls.withColumnRenamed("cell_tower_id", "device_id"),
        keys=["device_id"],
        bounds=("raised_at", "cleared_at"),
        time="start_timestamp",
        counts={
            "calls": F.lit(True),
            "null_durations": is_duration_null(),
            "congestion_drops": is_congestion_drop(),
        },
    )


def find_upstream_suspects(inventory: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Count the descendant cells with an elevated null rate for each upstream device.

    A device is a ``suspect`` if at least two, and at least half, of its cells are anomalous.
    """
    known_parents = inventory.select(F.col("device_id").alias("parent_id"))
    uplinks = inventory.join(known_parents, "parent_id", "left_semi").select(
        "device_id", "parent_id"
    )
    cells = inventory.filter(F.col("device_type") == "CELL").select("device_id")
    anomalous_cells = anomalies.filter(F.col("z_score") > 0).select(
        F.col("cell_tower_id").alias("device_id"), F.lit(1).alias("raised")
    )
    cell_counts = cells.join(anomalous_cells, "device_id", "left").select(
        "device_id",
        F.lit(1).alias("cells_below"),
        F.zeroifnull("raised").alias("anomalous_cells"),
    )
    descendant_counts = graph.aggregate_descendants(cell_counts, uplinks).select(
        F.col("node").alias("device_id"), "cells_below", "max_hops", "anomalous_cells"
    )
    anomalous_count = F.col("anomalous_cells")
    return (
        inventory.select("device_id", "device_type")
        .join(descendant_counts, "device_id")
        .withColumn(
            "suspect",
            (anomalous_count >= 2) & (2 * anomalous_count >= F.col("cells_below")),
        )
    )


def group_related_incidents(notes: DataFrame) -> DataFrame:
    """Group notes transitively connected by shared devices on the same or consecutive days.

    All notes that mention a device within a run of consecutive days are related, so each is linked
    only to the run's first path. This creates one edge per mention instead of one per pair of notes.
    """
    notes = materialize(
        notes.select(F.col("source_file").alias("path"), "file_date", "devices")
    )
    mentions = (
        notes.filter(F.col("file_date").isNotNull())
        .select("path", "file_date", F.explode(F.split("devices", ",")).alias("device"))
        .withColumn("device", F.trim("device"))
        .filter(F.col("device") != "")
    )
    device_days = mentions.groupBy("device", "file_date").agg(
        F.min("path").alias("first_path")
    )
    runs = timeline.group_consecutive_days(
        device_days, ["device"], "file_date"
    ).withColumn(
        "first_path", F.min("first_path").over(Window.partitionBy("device", "run"))
    )
    edges = mentions.join(runs, ["device", "file_date"]).select("path", "first_path")

    components = graph.connected_components(edges).withColumnRenamed("node", "path")
    members = notes.join(components, "path", "left").withColumn(
        "group_path", F.coalesce("component", "path")
    )
    groups = members.groupBy("group_path").agg(
        F.count("*").alias("group_size"),
        F.min("file_date").alias("first_date"),
        F.max("file_date").alias("last_date"),
    )
    return members.join(groups, "group_path").select("path", *groups.columns)
