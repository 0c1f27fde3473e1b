"""Anomaly triage queries: request parsing, evidence gathering, finding validation and reporting."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cellwatch.jobs import triage
from cellwatch.models.investigators import playbook
from cellwatch.operators.row_functions import RowFunction
from cellwatch.plans import (
    anomalies,
    events,
    evidence,
    findings,
    investigation,
    lookups,
    replies,
)
from cellwatch.queries.exports import REPORT_DATE, Exports
from cellwatch.runtime.scratch import materialize, materialize_all
from cellwatch.sources.lake import Lake


def parse_anomaly_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each request body and return its status and, if accepted, its six event fields."""
    parsed_df = events.parse_requests(Exports(spark, data_dir).raw("anomaly_requests"))
    return parsed_df.select(
        "request_id", "status", "missing_fields", *events.FIELD_LABELS
    )


def anomaly_brief(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the investigator prompt for each accepted anomaly."""
    return events.with_brief(Exports(spark, data_dir).events()).select(
        "request_id", "brief"
    )


def anomaly_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of all context lookups."""
    exports = Exports(spark, data_dir)
    lookup_calls = exports.lookups(lookups.CONTEXT_TOOL, "cell_id", "event_date")
    return lookups.with_context(lookup_calls, exports.health())


def cdr_trend_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the call health results of all trend lookups."""
    exports = Exports(spark, data_dir)
    lookup_calls = exports.lookups(lookups.TREND_TOOL, "cell_id", "days")
    return lookups.get_call_trend(lookup_calls, exports.health())


def kpi_trend_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the radio performance results of all trend lookups."""
    exports = Exports(spark, data_dir)
    lookup_calls = exports.lookups(lookups.TREND_TOOL, "cell_id", "days")
    return lookups.get_radio_trend(lookup_calls, exports.performance())


def note_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of all keyword searches over past engineer notes."""
    exports = Exports(spark, data_dir)
    lookup_calls = exports.lookups(lookups.HISTORY_TOOL, "keyword", "max_notes")
    return lookups.search_notes(lookup_calls, exports.searchable_notes())


def _load_daily_tables(exports: Exports) -> list[DataFrame]:
    return [
        exports.health().select(*lookups.HEALTH_COLUMNS),
        exports.performance().select(*lookups.PERFORMANCE_COLUMNS),
    ]


def _load_triage_inputs(exports: Exports) -> list[DataFrame]:
    """Load accepted events, daily health, daily performance and notes, computing each once."""
    return [
        *materialize_all(exports.events(), *_load_daily_tables(exports)),
        exports.searchable_notes(),
    ]


def triage_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the full evidence for each accepted request and return a summary."""
    inputs = _load_triage_inputs(Exports(spark, data_dir))
    return evidence.summarize_requests(
        triage.upsert_evidence(Lake.scratch(spark), *inputs)
    )


def diagnose_evidence(
    spark: SparkSession,
    data_dir: str,
    diagnosis: RowFunction = evidence.threshold_diagnosis,
) -> DataFrame:
    """Apply ``diagnosis`` to each accepted request's evidence and return its result or error."""
    evidence_df = evidence.gather_evidence(
        *_load_triage_inputs(Exports(spark, data_dir))
    )
    return evidence.diagnose(evidence.summarize_requests(evidence_df), diagnosis)


def model_root_cause_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each anomaly's recorded LLM investigation, then validate and report the outcome."""
    exports = Exports(spark, data_dir)
    outcomes = replies.replay(
        *_load_triage_inputs(exports), exports.raw("model_replies")
    )
    return triage.report_investigations(Lake.scratch(spark), outcomes)


def live_root_cause_triage(
    spark: SparkSession, data_dir: str, investigator: RowFunction = playbook
) -> DataFrame:
    """Investigate each accepted anomaly over up to ten turns of lookups and report the outcome.

    The default investigator is rule-based. To use an LLM instead, pass
    ``cellwatch.models.investigators.make_llm_investigator(...)``.
    """
    outcomes = investigation.investigate(
        *_load_triage_inputs(Exports(spark, data_dir)), investigator
    )
    return triage.report_investigations(Lake.scratch(spark), outcomes)


def detect_to_evidence(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Detect the latest day's null-rate anomalies, upsert their evidence and return a summary."""
    exports = Exports(spark, data_dir)
    health, performance = materialize_all(*_load_daily_tables(exports))
    events_df = events.build_null_rate_events(
        anomalies.detect_null_rate_anomalies(health, as_of)
    )
    events_df = materialize(events.with_request_id(events_df))
    evidence_df = triage.upsert_evidence(
        Lake.scratch(spark), events_df, health, performance, exports.searchable_notes()
    )
    return evidence.summarize_detections(evidence_df, performance)


def validate_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid and rejected findings separately and return each finding's validation result."""
    findings_df = Exports(spark, data_dir).raw("triage_findings")
    validated_df = triage.route_findings(Lake.scratch(spark), findings_df)
    return validated_df.select("finding_id", "request_id", "valid", "problems")


def triage_protocol_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each finding used enough distinct lookup tools to justify its confidence."""
    exports = Exports(spark, data_dir)
    return findings.audit_triage_protocol(
        exports.raw("triage_findings"), exports.raw("lookup_calls")
    )


def incident_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a Markdown report for each valid finding, and return the incidents table."""
    findings_df = Exports(spark, data_dir).raw("triage_findings")
    return triage.report_findings(Lake.scratch(spark), findings_df)


def triage_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triage each anomaly request end to end, writing a report or recording why none was written."""
    exports = Exports(spark, data_dir)
    return triage.run(
        Lake.scratch(spark),
        exports.raw("anomaly_requests"),
        exports.raw("triage_findings"),
        *materialize_all(*_load_daily_tables(exports)),
        exports.searchable_notes(),
    )
