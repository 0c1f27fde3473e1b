"""LLM-backed and rule-based investigators for ``plans.investigation``."""

import json
from collections.abc import Callable
from typing import Any

from cellwatch.operators.row_functions import RowFunction
from cellwatch.plans.lookups import CONTEXT_TOOL, HISTORY_TOOL, TREND_TOOL

Case = dict[str, Any]

PROMPT_INSTRUCTIONS = f"""\
Find the root cause of the mobile network anomaly below. Reply with nothing but one JSON object.

To see more data, reply {{"lookups": [...]}} with any of:
  {{"tool": "{CONTEXT_TOOL}", "cell_id": "...", "event_date": "YYYY-MM-DD"}}
  {{"tool": "{TREND_TOOL}", "cell_id": "...", "days": 5}}
  {{"tool": "{HISTORY_TOOL}", "keyword": "...", "max_notes": 3}}

Once two kinds of lookup are answered, you may reply {{"finding": {{...}}}} with "severity" (P1, P2
or P3), "root_cause_hypothesis", "narrative", 3 to 5 "recommended_actions" and a "confidence" from
0 to 1. Stay below 0.9 unless the trend and past notes both bear your hypothesis out.
"""


def make_llm_investigator(completion_fn: Callable[[str], str]) -> RowFunction:
    """Create an investigator from ``completion_fn``, which maps a prompt to an LLM response.

    The function runs on the executors, so it should open its own connection on first use.
    """

    def investigate(case: Case) -> dict[str, Any]:
        lookup_history = [
            f"You asked: {json.dumps(step['lookup'])}\nAnswer: {step['answer']}\n"
            for step in case["seen"]
        ]
        response = completion_fn(
            "\n".join([PROMPT_INSTRUCTIONS, case["brief"], *lookup_history])
        )
        return json.loads(response[response.find("{") : response.rfind("}") + 1])

    return investigate


# Maps each symptom to (note search keyword, root cause hypothesis, first recommended action).
_PLAYBOOK = {
    "congested": (
        "congestion",
        "The cell is short of capacity.",
        "Shift load to neighbour cells",
    ),
    "failing setups": (
        "interference",
        "The radio link is impaired.",
        "Sweep the uplink for noise",
    ),
    "lost durations": (
        "backhaul",
        "Call records are cut in transit.",
        "Test the backhaul link",
    ),
    "no symptom": (
        None,
        "The stored figures do not confirm the alert.",
        "Ask the alert's sender",
    ),
}


def playbook(case: Case) -> dict[str, Any]:
    """Investigate a case with fixed rules, for deployments without an LLM.

    Requests the cell's metrics and trend, searches past notes for the cell and the detected
    symptom, then returns a finding.
    """
    cell_id = case["cell_id"]
    lookup_results = [json.loads(step["answer"]) for step in case["seen"]]
    if cell_id is None:
        raise ValueError("the event names no cell")
    if not lookup_results:
        context_lookup = {
            "tool": CONTEXT_TOOL,
            "cell_id": cell_id,
            "event_date": case["date"],
        }
        return {
            "lookups": [
                context_lookup,
                {"tool": TREND_TOOL, "cell_id": cell_id, "days": 14},
            ]
        }

    metrics, trend, *search_results = lookup_results
    symptom = _classify_symptom(metrics, trend, case["date"])
    keyword, hypothesis, first_action = _PLAYBOOK[symptom]
    if not search_results:
        keywords = [cell_id] if keyword is None else [cell_id, keyword]
        return {
            "lookups": [{"tool": HISTORY_TOOL, "keyword": word} for word in keywords]
        }

    files = [
        note["file"]
        for result in search_results
        for note in result["notes"]
        if "file" in note
    ]
    num_sources = ("error" not in metrics) + ("error" not in trend) + bool(files)
    narrative = (
        f"{case['metric']} of {cell_id} was reported as {case['value']} on {case['date']}. "
        f"The stored figures show: {symptom}. Related notes: {', '.join(files) or 'none'}."
    )
    finding = {
        "severity": (case["severity"] or "P2") if keyword else "P3",
        "root_cause_hypothesis": hypothesis,
        "narrative": narrative,
        "recommended_actions": [
            first_action,
            f"Review the alarms of {cell_id}",
            "Recheck tomorrow",
        ],
        "confidence": (0.25 if keyword else 0.125) * num_sources,
    }
    return {"finding": finding}


def _classify_symptom(
    metrics: dict[str, Any], trend: dict[str, Any], event_date: str | None
) -> str:
    radio_kpis = [
        row for row in trend.get("kpi_trend", []) if row["event_date"] == event_date
    ]
    if metrics.get("drop_rate_pct", 0) >= 10:
        return "congested"
    if any(row.get("avg_call_setup_success_rate", 1) < 0.95 for row in radio_kpis):
        return "failing setups"
    return (
        "lost durations"
        if metrics.get("null_rate_duration", 0) >= 0.2
        else "no symptom"
    )
