"""Validation and reporting of findings, the conclusions submitted by investigators."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.functions.numeric import nan_to_null
from cellwatch.functions.scoring import SEVERITY_THRESHOLDS
from cellwatch.functions.temporal import iso_seconds
from cellwatch.functions.text import fill_template
from cellwatch.operators.quality import ValidationSplit, split
from cellwatch.operators.ranking import first_per_key
from cellwatch.plans import lookups
from cellwatch.plans.evidence import MIN_EVIDENCE_SOURCES

MIN_ACTIONS, MAX_ACTIONS = 3, 5
HIGH_CONFIDENCE_THRESHOLD = 0.9

# Markdown template for an incident report. Each placeholder is a column name.
REPORT_TEMPLATE = """\
# {severity} Incident — {cell_id} — {incident_id}

| Field | Value |
|---|---|
| **Incident ID** | {incident_id} |
| **Severity** | {severity} |
| **Cell** | {cell_id} |
| **Event Date** | {date_text} |
| **Detected** | {detected_text} |
| **Confidence** | {confidence_text} |

## Root Cause Hypothesis
{root_cause_hypothesis}

## Narrative
{narrative}

## Recommended Actions
{actions_text}
"""

_BITS_PER_FOLDER = 12


def validate_findings(findings: DataFrame) -> DataFrame:
    """Add a ``valid`` flag and a ``problems`` column listing every field that fails validation."""
    actions = F.col("recommended_actions")
    rules = {
        "severity": F.col("severity").isin(*SEVERITY_THRESHOLDS),
        "cell_id": F.isnotnull("cell_id"),
        "root_cause_hypothesis": F.isnotnull("root_cause_hypothesis"),
        "narrative": F.isnotnull("narrative"),
        "recommended_actions": F.size(actions).between(MIN_ACTIONS, MAX_ACTIONS)
        & F.forall(actions, lambda action: action.isNotNull()),
        "confidence": F.col("confidence").between(0, 1),
    }
    violations = [
        F.when(~condition.eqNullSafe(True), name) for name, condition in rules.items()
    ]
    problems = F.concat_ws(",", *violations)
    return findings.withColumns({"valid": problems == "", "problems": problems})


def split_findings(findings: DataFrame) -> ValidationSplit:
    """Validate findings and split them into valid (reportable) and invalid rows."""
    return split(validate_findings(findings), F.col("valid"))


def render_reports(valid_findings: DataFrame, key: str = "finding_id") -> DataFrame:
    """Add ``incident_id``, a relative ``path``, the Markdown ``report`` and its formatted fields.

    The ID is the low 32 bits of the numeric ``key``, so it is stable across reruns. The folder name
    comes from the key's higher bits, which prevents path collisions and bounds the folder size.
    """
    numeric_key = F.col(key).cast("long")
    checklist = F.transform(
        "recommended_actions", lambda action: F.concat(F.lit("- [ ] "), action)
    )
    template_columns = {
        "incident_id": F.lpad(F.hex(numeric_key.bitwiseAND(0xFFFFFFFF)), 8, "0"),
        "date_text": F.coalesce(F.nullif("event_date", F.lit("")), F.lit("N/A")),
        "detected_text": iso_seconds(F.col("submitted_at")),
        "confidence_text": F.concat(
            F.rint(F.col("confidence") * 100).cast("int"), F.lit("%")
        ),
        "actions_text": F.array_join(checklist, "\n"),
        "_folder": F.hex(F.shiftrightunsigned(numeric_key, _BITS_PER_FOLDER)),
    }
    rendered_columns = {
        "path": fill_template("{_folder}/INCIDENT_{incident_id}.md"),
        "report": fill_template(REPORT_TEMPLATE),
    }
    return (
        valid_findings.withColumns(template_columns)
        .withColumns(rendered_columns)
        .drop("_folder")
    )


def resolve_request_statuses(evidence: DataFrame, findings: DataFrame) -> DataFrame:
    """Return the ``status`` of each request with evidence, plus its ``finding`` if ``written``.

    The other statuses explain why there is no report: ``no_finding``, ``invalid_finding`` or
    ``thin_evidence``. If a request has several valid findings, the latest is used.
    """
    priority_order = [F.desc("valid"), F.desc("finding_id")]
    selected_findings = first_per_key(
        validate_findings(findings), ["request_id"], priority_order
    ).select("request_id", "valid", F.struct(*findings.columns).alias("finding"))
    status = (
        F.when(F.isnull("valid"), "no_finding")
        .when(~F.col("valid"), "invalid_finding")
        .when(F.col("evidence_sources") < MIN_EVIDENCE_SOURCES, "thin_evidence")
        .otherwise("written")
    )
    return evidence.join(selected_findings, "request_id", "left").select(
        "request_id",
        status.alias("status"),
        "cell_id",
        "evidence_sources",
        F.when(status == "written", F.col("finding")).alias("finding"),
    )


def audit_triage_protocol(findings: DataFrame, lookup_calls: DataFrame) -> DataFrame:
    """Summarize tool usage per finding, flagging too few tools and unsupported high confidence."""
    tool = F.col("tool")
    tool_usage = lookup_calls.groupBy("request_id").agg(
        F.count("*").alias("lookups"),
        F.count_if(~tool.isin(*lookups.TOOLS)).alias("unknown_lookups"),
        *[F.bool_or(tool == name).alias(name) for name in lookups.TOOLS],
    )
    usage_flags = {name: F.col(name).eqNullSafe(True) for name in lookups.TOOLS}
    tools_used = sum(flag.cast("int") for flag in usage_flags.values())
    is_high_confidence = (
        nan_to_null(F.col("confidence")) >= HIGH_CONFIDENCE_THRESHOLD
    ).eqNullSafe(True)
    is_supported = usage_flags[lookups.TREND_TOOL] & usage_flags[lookups.HISTORY_TOOL]
    return findings.join(tool_usage, "request_id", "left").select(
        "finding_id",
        "request_id",
        F.zeroifnull("lookups").alias("lookups"),
        tools_used.alias("tools_used"),
        F.zeroifnull("unknown_lookups").alias("unknown_lookups"),
        (tools_used < MIN_EVIDENCE_SOURCES).alias("too_few_tools"),
        (is_high_confidence & ~is_supported).alias("overconfident"),
    )
