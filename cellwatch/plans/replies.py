"""Replay a language model's recorded investigations against the stored tables.

A recorded reply has a ``request_id``, a 1-based ``turn``, and the ``tool_calls`` that the model
made: lookups or the report. Recorded replies cannot depend on the current lookup results, so all
turns of all requests run in a single batch and each table is read once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellwatch.functions import json_values as J
from cellwatch.operators.json_records import with_records
from cellwatch.operators.quality import split
from cellwatch.operators.ranking import first_per_key
from cellwatch.plans.findings import validate_findings
from cellwatch.plans.investigation import (
    FINDING_SCHEMA,
    LOOKUP_SCHEMA,
    MAX_TURNS,
    execute_lookups,
    assign_final_status,
)
from cellwatch.runtime.scratch import materialize

REPORT_TOOL = "write_incident_report"


def replay(
    events: DataFrame,
    health: DataFrame,
    performance: DataFrame,
    notes: DataFrame,
    replies: DataFrame,
    max_turns: int = MAX_TURNS,
) -> DataFrame:
    """Replay recorded replies and return one row per event, like ``investigation.investigate``.

    An investigation ends at a reply with no tool calls, at a missing turn, or after ``max_turns``.
    If there are several reports, the last valid one is used, and only lookups made before it count
    as evidence. Arguments that are malformed or of the wrong type are treated as omitted.
    """
    cases = events.select("request_id", "cell_id", "date")
    turns = materialize(
        _select_replay_turns(replies, max_turns).join(cases, "request_id")
    )
    reports, lookups = split(
        materialize(_extract_tool_calls(turns)), F.col("lookup.tool") == REPORT_TOOL
    )

    validated_reports = validate_findings(reports.select("*", "finding.*"))
    selected_reports = first_per_key(
        validated_reports, ["request_id"], [F.desc("valid"), F.desc("number")]
    )
    first_hit_number = F.min(F.when(F.col("found"), F.col("number")))
    lookup_stats = (
        execute_lookups(
            lookups.select("request_id", "number", "lookup"), health, performance, notes
        )
        .groupBy("request_id", "lookup.tool")
        .agg(F.count("*").alias("lookups"), first_hit_number.alias("found_at"))
        .groupBy("request_id")
        .agg(
            F.sum("lookups").alias("lookups"),
            F.collect_list("found_at").alias("found_at"),
        )
    )
    progress = turns.groupBy("request_id").agg(
        F.max("turn").alias("turns"), F.bool_or("closes").alias("closed")
    )

    turn_count = F.zeroifnull("turns")
    is_unfinished = F.isnull("finding") & ~F.col("closed").eqNullSafe(True)
    hits_before_report = F.filter(
        "found_at",
        lambda hit_number: F.isnull("number") | (hit_number < F.col("number")),
    )
    missing_reply_error = F.format_string(
        "no reply was recorded for turn %d", turn_count + 1
    )
    return assign_final_status(
        cases.join(progress, "request_id", "left")
        .join(lookup_stats, "request_id", "left")
        .join(
            selected_reports.select("request_id", "number", "finding"),
            "request_id",
            "left",
        )
        .withColumns(
            {
                "turns": turn_count,
                "lookups": F.zeroifnull("lookups").cast("int"),
                "evidence_sources": F.zeroifnull(F.array_size(hits_before_report)),
                "still_asking": is_unfinished & (turn_count == max_turns),
                "error": F.when(
                    is_unfinished & (turn_count < max_turns), missing_reply_error
                ),
            }
        )
    )


def _select_replay_turns(replies: DataFrame, max_turns: int) -> DataFrame:
    """Return the latest reply per turn, stopping at a reply with no tool calls or a missing turn."""
    replies_in_range = replies.filter(F.col("turn").between(1, max_turns))
    latest_replies = first_per_key(
        replies_in_range, ["request_id", "turn"], [F.desc("reply_id")]
    ).select(
        "request_id",
        "turn",
        "tool_calls",
        F.zeroifnull(F.array_size("tool_calls")).alias("calls"),
    )
    turn_window = Window.partitionBy("request_id").orderBy("turn")
    prior_turns_with_calls = F.count_if(F.col("calls") > 0).over(
        turn_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flags = {
        "reached": prior_turns_with_calls == F.col("turn") - 1,
        "closes": F.col("calls") == 0,
    }
    return latest_replies.withColumns(flags).filter("reached")


def _extract_tool_calls(turns: DataFrame) -> DataFrame:
    """Explode tool calls, add a sequence ``number``, and parse arguments as lookup and finding."""
    calls = turns.select("*", F.posexplode("tool_calls").alias("position", "call"))

    def parse_arguments(schema_ddl: str) -> Column:
        arguments = F.get("records", 0)
        schema = StructType.fromDDL(schema_ddl)
        values = [
            J.try_cast(J.get_field(arguments, f.name), f.dataType).alias(f.name)
            for f in schema
        ]
        return F.struct(*values)

    return with_records(calls, F.col("call.arguments"), allow_array=False).select(
        "request_id",
        "cell_id",
        (F.col("turn") * 2**32 + F.col("position")).alias("number"),
        parse_arguments(LOOKUP_SCHEMA)
        .withField("tool", F.col("call.name"))
        .alias("lookup"),
        parse_arguments(FINDING_SCHEMA).alias("finding"),
    )
