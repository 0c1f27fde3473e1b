"""Generate incident reports from submitted anomalies and findings."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.functions.temporal import timestamp_literal, utc_now
from cellwatch.jobs.maintenance import append_unseen, upsert
from cellwatch.operators.layout import Layout
from cellwatch.plans import events, evidence
from cellwatch.plans.findings import (
    resolve_request_statuses,
    render_reports,
    split_findings,
)
from cellwatch.runtime.scratch import materialize
from cellwatch.runtime.session import run_concurrently
from cellwatch.sources.file_sink import write_files
from cellwatch.sources.lake import Lake

EVIDENCE = "triage.evidence"
VALID_FINDINGS = "triage.valid_findings"
INCIDENTS = "triage.incidents"
REJECTED_REQUESTS = "quarantine.requests"
REJECTED_FINDINGS = "quarantine.findings"


def upsert_evidence(
    lake: Lake,
    anomalies_df: DataFrame,
    health_df: DataFrame,
    performance_df: DataFrame,
    notes_df: DataFrame,
) -> DataFrame:
    """Upsert all evidence for the given anomalies into ``triage.evidence`` and return it."""
    table = lake.table(EVIDENCE)
    upsert(
        table,
        evidence.gather_evidence(anomalies_df, health_df, performance_df, notes_df),
        ["request_id"],
    )
    return table.read().join(anomalies_df, "request_id", "left_semi")


def route_findings(lake: Lake, findings_df: DataFrame) -> DataFrame:
    """Append valid and rejected findings to their tables and return the union of both tables."""
    tables = lake.table(VALID_FINDINGS), lake.table(REJECTED_FINDINGS)
    valid_df, rejected_df = split_findings(findings_df)
    run_concurrently(
        lake.spark,
        lambda: append_unseen(tables[0], valid_df),
        lambda: append_unseen(tables[1], rejected_df),
    )
    return (
        tables[0]
        .read_or_empty(valid_df)
        .unionByName(tables[1].read_or_empty(rejected_df))
    )


def write_reports(
    lake: Lake, reports_df: DataFrame, key: str = "finding_id"
) -> DataFrame:
    """Write one Markdown file per ``key`` under ``<lake>/incidents``; return the incidents table.

    ``reports_df`` must be rendered and materialized, since it is read twice. Files are written
    first, so the table never references a missing report. Use the same ``key`` throughout a lake,
    since report ids and paths are derived from it.
    """
    output_dir = f"{lake.root.rstrip('/')}/incidents"
    write_files(reports_df.select("path", F.col("report").alias("content")), output_dir)
    incidents_df = reports_df.select(
        "finding_id",
        "request_id",
        "severity",
        "cell_id",
        F.lit("written").alias("status"),
        "incident_id",
        F.concat(F.lit(f"{output_dir}/"), "path").alias("path"),
        "date_text",
        "detected_text",
        "confidence_text",
        "actions_text",
        "report",
        F.to_date("submitted_at").alias("report_date"),
    )
    table = lake.table(INCIDENTS, Layout("report_date"))
    upsert(table, incidents_df, [key])
    return table.read().drop("report_date")


def report_findings(lake: Lake, findings_df: DataFrame) -> DataFrame:
    """Write a report for every valid finding and quarantine the rest."""
    valid_df, rejected_df = split_findings(findings_df)
    incidents_df, _ = run_concurrently(
        lake.spark,
        lambda: write_reports(lake, materialize(render_reports(valid_df))),
        lambda: append_unseen(lake.table(REJECTED_FINDINGS), rejected_df),
    )
    return incidents_df


def run(
    lake: Lake,
    requests_df: DataFrame,
    findings_df: DataFrame,
    health_df: DataFrame,
    performance_df: DataFrame,
    notes_df: DataFrame,
) -> DataFrame:
    """Run triage and return one row per request, with its incident or the reason it has no report.

    Reports are keyed by request, so a later finding replaces the existing report and reruns create
    no duplicates. ``health_df`` is read more than once, so it should be a persisted table.
    """
    accepted_df, rejected_df = events.split_requests(
        materialize(events.parse_requests(requests_df))
    )
    evidence_df, _, _ = run_concurrently(
        lake.spark,
        lambda: upsert_evidence(
            lake, accepted_df.drop("body"), health_df, performance_df, notes_df
        ),
        lambda: append_unseen(lake.table(REJECTED_REQUESTS), rejected_df),
        lambda: append_unseen(
            lake.table(REJECTED_FINDINGS), split_findings(findings_df).rejected
        ),
    )
    outcome = F.struct("request_id", "status", "cell_id", "evidence_sources").alias(
        "outcome"
    )
    resolved_df = resolve_request_statuses(evidence_df, findings_df).select(
        outcome, "finding.*"
    )
    rendered_df = materialize(render_reports(resolved_df, key="request_id"))
    write_reports(
        lake, rendered_df.filter(F.col("outcome.status") == "written"), key="request_id"
    )

    rejected_status_df = rejected_df.select(
        "request_id", F.lit("rejected").alias("status")
    )
    accepted_status_df = rendered_df.select(
        "outcome.*", "finding_id", "severity", "incident_id"
    )
    return accepted_status_df.unionByName(rejected_status_df, allowMissingColumns=True)


def report_investigations(
    lake: Lake, outcomes_df: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Write a report for each completed investigation and return outcomes with ``incident_id``."""
    is_complete = F.col("status") == "complete"
    findings_df = outcomes_df.withColumns(
        {
            "finding_id": F.col("request_id"),
            "submitted_at": timestamp_literal(now or utc_now()),
        }
    )
    rendered_df = materialize(render_reports(findings_df, key="request_id"))
    write_reports(lake, rendered_df.filter(is_complete), key="request_id")
    incident_id = F.when(is_complete, F.col("incident_id")).alias("incident_id")
    return rendered_df.select(*outcomes_df.columns, incident_id)
