"""Multi-turn investigation of all anomalies by an investigator, such as a language model.

In each turn, the investigator is called on the executors once per open case, and either requests
lookups or submits a finding. The lookups for all cases are then batched and resolved with joins, so
a turn costs one pass over the tables regardless of the number of open cases.

An investigator is a function that takes a case: a dict with the event's fields, its ``brief``, and
the lookup history in ``seen``, where each entry has a ``lookup`` and its JSON ``answer``. It returns
``{"lookups": [...]}`` or ``{"finding": {...}}``, following the schemas below.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwatch.functions.text import or_none
from cellwatch.operators.quality import split
from cellwatch.operators.row_functions import RowFunction, apply_to_rows
from cellwatch.plans import lookups
from cellwatch.plans.events import FIELD_LABELS, with_brief
from cellwatch.plans.evidence import MIN_EVIDENCE_SOURCES, collect_ordered_structs
from cellwatch.plans.findings import validate_findings
from cellwatch.runtime.scratch import materialize

MAX_TURNS = 10

LOOKUP_SCHEMA = """struct<
    tool string, cell_id string, event_date string, days int, keyword string, max_notes int
>"""
FINDING_SCHEMA = """struct<
    severity string, root_cause_hypothesis string, narrative string,
    recommended_actions array<string>, confidence double
>"""

_LOOKUP_KEYS = ["request_id", "number"]


def investigate(
    events: DataFrame,
    health: DataFrame,
    performance: DataFrame,
    notes: DataFrame,
    investigator: RowFunction,
    max_turns: int = MAX_TURNS,
) -> DataFrame:
    """Return one row per event with its ``status``, ``turns`` and ``lookups`` counts, and finding.

    See ``assign_final_status`` for the statuses. Each turn is materialized before the next, so
    executor loss never re-invokes the investigator for an earlier turn.
    """
    step_schema = (
        f"struct<number int, lookup {LOOKUP_SCHEMA}, answer string, found boolean>"
    )
    empty_history = F.array().cast(f"array<{step_schema}>").alias("seen")
    cases = with_brief(events).select(
        "request_id", *FIELD_LABELS, "brief", empty_history
    )
    reply_schema = f"lookups array<{LOOKUP_SCHEMA}>, finding {FINDING_SCHEMA}"
    closed_batches = []
    for turn in range(1, max_turns + 1):
        replies = materialize(
            apply_to_rows(cases, investigator, reply_schema, keep=cases.columns)
        )
        needs_lookups = F.isnull("finding") & (F.size("lookups") > 0)
        open_cases, closed_cases = split(
            replies, needs_lookups & F.lit(turn < max_turns)
        )
        closed_batches.append(
            closed_cases.withColumns(
                {"turns": F.lit(turn), "still_asking": needs_lookups}
            )
        )
        if open_cases.isEmpty():
            break
        lookup_calls = open_cases.select(
            "request_id", F.posexplode("lookups").alias("number", "lookup")
        )
        sorted_answers = F.sort_array(
            F.collect_list(F.struct("number", "lookup", "answer", "found"))
        )
        answers_by_request = execute_lookups(
            lookup_calls, health, performance, notes
        ).groupBy("request_id")
        cases = (
            open_cases.join(
                answers_by_request.agg(sorted_answers.alias("answers")), "request_id"
            )
            .withColumn("seen", F.concat("seen", "answers"))
            .select(cases.columns)
        )
    tools_with_data = F.filter("seen", lambda step: step.found)["lookup"]["tool"]
    counts = {
        "lookups": F.size("seen"),
        "evidence_sources": F.size(F.array_distinct(tools_with_data)),
    }
    return assign_final_status(
        reduce(DataFrame.unionByName, closed_batches).withColumns(counts)
    )


def execute_lookups(
    lookup_calls: DataFrame, health: DataFrame, performance: DataFrame, notes: DataFrame
) -> DataFrame:
    """Add a JSON ``answer`` and a ``found`` flag to each ``(request_id, number, lookup)`` row."""

    def select_tool_calls(tool: str, *argument_names: str) -> DataFrame:
        tool_calls = lookup_calls.filter(F.col("lookup.tool") == tool)
        return tool_calls.select(
            *_LOOKUP_KEYS, *[f"lookup.{name}" for name in argument_names]
        )

    def collect_per_lookup(
        df: DataFrame, columns: tuple[str, ...], name: str
    ) -> DataFrame:
        return df.groupBy(_LOOKUP_KEYS).agg(
            collect_ordered_structs(columns).alias(name)
        )

    def serialize_answers(
        df: DataFrame, found: Column, *columns: Column | str
    ) -> DataFrame:
        answer_json = F.to_json(F.struct(*columns))
        return df.select(
            *_LOOKUP_KEYS, answer_json.alias("answer"), found.alias("found")
        )

    context = lookups.with_context(
        select_tool_calls(lookups.CONTEXT_TOOL, "cell_id", "event_date"), health
    )
    trend_requests = select_tool_calls(lookups.TREND_TOOL, "cell_id", "days")
    call_trends = collect_per_lookup(
        lookups.get_call_trend(trend_requests, health),
        lookups.CALL_TREND_COLUMNS,
        "cdr_trend",
    )
    radio_trends = collect_per_lookup(
        lookups.get_radio_trend(trend_requests, performance),
        lookups.RADIO_TREND_COLUMNS,
        "kpi_trend",
    )
    trends = call_trends.join(radio_trends, _LOOKUP_KEYS, "full")
    history = lookups.search_notes(
        select_tool_calls(lookups.HISTORY_TOOL, "keyword", "max_notes"), notes
    )
    excerpts = collect_per_lookup(history, ("file", "excerpt", "message"), "notes")
    answers = (
        serialize_answers(
            context, F.isnull("error"), *lookups.CONTEXT_MEASURES, "error"
        )
        .union(serialize_answers(trends, F.lit(True), "cdr_trend", "kpi_trend"))
        .union(
            serialize_answers(excerpts, F.isnull(F.col("notes")[0]["message"]), "notes")
        )
    )
    tool = F.col("lookup.tool")
    error_message = F.when(tool.isin(*lookups.TOOLS), "No data found").otherwise(
        F.concat(F.lit("No such lookup: "), or_none(tool))
    )
    return (
        lookup_calls.join(answers, _LOOKUP_KEYS, "left")
        .withColumn(
            "answer",
            F.coalesce("answer", F.to_json(F.struct(error_message.alias("error")))),
        )
        .fillna({"found": False})
    )


def assign_final_status(closed_cases: DataFrame) -> DataFrame:
    """Assign a status to each closed investigation. Only ``complete`` ones may be reported.

    ``complete`` requires a valid finding and data from enough distinct tools. The other statuses are
    ``failed``, ``out_of_turns``, ``no_finding``, ``invalid_finding`` and ``thin_evidence``.
    """
    validated_cases = validate_findings(
        closed_cases.drop("severity").select("*", "finding.*")
    )
    status = (
        F.when(F.isnotnull("error"), "failed")
        .when(F.col("still_asking"), "out_of_turns")
        .when(F.isnull("finding"), "no_finding")
        .when(~F.col("valid"), "invalid_finding")
        .when(F.col("evidence_sources") < MIN_EVIDENCE_SOURCES, "thin_evidence")
        .otherwise("complete")
    )
    return validated_cases.select(
        "request_id",
        "cell_id",
        F.col("date").alias("event_date"),
        status.alias("status"),
        "turns",
        "lookups",
        "evidence_sources",
        "finding.*",
        F.coalesce(
            "error", F.when(status == "invalid_finding", F.col("problems"))
        ).alias("error"),
    )
