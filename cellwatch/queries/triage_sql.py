"""DuckDB SQL equivalents of the queries in ``triage``."""

from cellwatch.queries import exports_sql as sql
from cellwatch.queries.detection_sql import NULL_RATE_ANOMALIES
from cellwatch.queries.exports_sql import count_where

PARSE_ANOMALY_REQUESTS = f"SELECT * EXCLUDE (received_at, event) FROM ({sql.REQUESTS})"

ANOMALY_BRIEF = f"""
SELECT request_id, concat_ws(chr(10),
    'Anomaly detected — investigate and write an incident report:',
    '',
    '  Cell ID  : ' || coalesce(event ->> 'cell_id', 'None'),
    '  Metric   : ' || coalesce(event ->> 'metric', 'None'),
    '  Value    : ' || coalesce(event ->> 'value', 'None'),
    '  Z-score  : ' || coalesce(event ->> 'z_score', 'None'),
    '  Date     : ' || coalesce(event ->> 'date', 'None'),
    '  Severity : ' || coalesce(event ->> 'severity', severity, 'None'),
    '') AS brief
FROM ({sql.EVENTS})"""


def context_lookup_sql(requests_sql: str, date_column: str) -> str:
    return f"""
    SELECT asked.*, health.* EXCLUDE (event_date, cell_tower_id, distinct_call_types),
        CASE WHEN total_calls IS NULL THEN printf('No data found for %s on %s',
            coalesce(cell_id, 'None'), coalesce(asked.{date_column}, 'None')) END AS error
    FROM ({requests_sql}) AS asked LEFT JOIN ({sql.HEALTH}) AS health
        ON cell_tower_id = cell_id AND health.event_date::VARCHAR = asked.{date_column}"""


ANOMALY_CONTEXT = context_lookup_sql(
    "SELECT lookup_id, cell_id, event_date FROM lookup_calls WHERE tool = 'get_anomaly_context'",
    "event_date",
)

_TREND_LOOKUP_CALLS = """
SELECT lookup_id, cell_id, coalesce(days, 5) AS wanted
FROM lookup_calls WHERE tool = 'get_metric_trend'"""

CDR_TREND_LOOKUP = f"""
SELECT lookup_id,
    row_number() OVER (PARTITION BY lookup_id ORDER BY event_date DESC)::INTEGER AS position,
    cell_id, event_date, total_calls, drop_rate_pct, null_rate_duration, avg_duration_sec
FROM ({_TREND_LOOKUP_CALLS}) JOIN ({sql.HEALTH}) ON cell_tower_id = cell_id
QUALIFY position <= wanted"""

KPI_TREND_LOOKUP = f"""
SELECT lookup_id, row_number() OVER newest_first::INTEGER AS position, cell_id, event_date,
    technology, avg_call_setup_success_rate, avg_handover_success_rate, avg_dl_throughput_mbps
FROM ({_TREND_LOOKUP_CALLS}) JOIN ({sql.PERFORMANCE}) USING (cell_id)
WINDOW newest_first AS (PARTITION BY lookup_id ORDER BY event_date DESC, technology)
QUALIFY position <= wanted"""

NOTE_SEARCH = f"""
WITH searches AS (
    SELECT lookup_id, coalesce(keyword, '') AS word, coalesce(max_notes, 3) AS wanted
    FROM lookup_calls WHERE tool = 'get_noc_history'
), found AS (
    SELECT lookup_id, row_number() OVER (PARTITION BY lookup_id ORDER BY path) AS position,
        file, left(text, 600) AS excerpt
    FROM searches JOIN ({sql.SEARCHABLE_NOTES}) ON contains(lowered, lower(word))
    QUALIFY position <= wanted
)
SELECT lookup_id, coalesce(position, 0)::INTEGER AS position, file, excerpt,
    CASE WHEN file IS NULL THEN 'No NOC notes found matching ''' || word || '''' END AS message
FROM searches LEFT JOIN found USING (lookup_id)"""

TRIAGE_EVIDENCE = f"""
WITH health AS ({sql.HEALTH}), performance AS ({sql.PERFORMANCE}),
    notes AS ({sql.SEARCHABLE_NOTES}), events AS ({sql.EVENTS}),
gathered AS (
    SELECT request_id, cell_id, date, total_calls, null_rate_duration,
        (SELECT list(event_date ORDER BY event_date DESC)[:5] FROM health AS trend
         WHERE trend.cell_tower_id = events.cell_id) AS days,
        (SELECT list(event_date || '/' || technology ORDER BY event_date DESC, technology)[:5]
         FROM performance WHERE performance.cell_id = events.cell_id) AS radio,
        (SELECT list(file ORDER BY path)[:3] FROM notes
         WHERE contains(lowered, lower(events.cell_id))) AS files
    FROM events LEFT JOIN health ON cell_tower_id = cell_id AND event_date::VARCHAR = date
)
SELECT request_id, cell_id, date, total_calls, null_rate_duration,
    coalesce(array_to_string(days, ','), '') AS cdr_trend,
    coalesce(array_to_string(radio, ','), '') AS kpi_trend,
    coalesce(array_to_string(files, ','), '') AS note_files,
    (total_calls IS NOT NULL)::INTEGER + (days IS NOT NULL OR radio IS NOT NULL)::INTEGER
        + (files IS NOT NULL)::INTEGER AS evidence_sources,
    evidence_sources >= 2 AS enough
FROM gathered"""

DIAGNOSE_EVIDENCE = f"""
SELECT request_id, cell_id,
    CASE WHEN null_rate_duration >= 0.2 THEN 'lost durations'
        WHEN null_rate_duration < 0.2 THEN 'unclear' END AS hypothesis,
    CASE WHEN total_calls > 0 THEN if(evidence_sources = 3, 0.9, 0.5)::DOUBLE END AS confidence,
    CASE WHEN total_calls IS NULL THEN 'no context' END AS error
FROM ({TRIAGE_EVIDENCE})"""

DETECT_TO_EVIDENCE = f"""
WITH performance AS ({sql.PERFORMANCE}), notes AS ({sql.SEARCHABLE_NOTES}), trend AS (
    FROM ({sql.HEALTH})
    QUALIFY row_number() OVER (PARTITION BY cell_tower_id ORDER BY event_date DESC) <= 5
)
SELECT event_date, cell_tower_id, observed_null_rate, z_score, severity,
    (SELECT count(*)::INTEGER FROM trend WHERE cell_tower_id = found.cell_tower_id) AS trend_days,
    (SELECT max(null_rate_duration) FROM trend WHERE cell_tower_id = found.cell_tower_id
        AND event_date <> found.event_date) AS previous_peak_rate,
    (SELECT min(avg_call_setup_success_rate) FROM performance WHERE cell_id = found.cell_tower_id
        AND event_date = found.event_date) AS lowest_cssr,
    (SELECT count(*) FROM notes WHERE contains(lowered, lower(cell_tower_id))) AS note_count,
    (SELECT min_by(file, path) FROM notes
        WHERE contains(lowered, lower(cell_tower_id))) AS first_note
FROM ({NULL_RATE_ANOMALIES}) AS found"""

VALIDATE_FINDINGS = """
SELECT finding_id, request_id, problems = '' AS valid, problems FROM (
    SELECT *, concat_ws(',',
        if(severity IN ('P1', 'P2', 'P3'), NULL, 'severity'),
        if(cell_id IS NOT NULL, NULL, 'cell_id'),
        if(root_cause_hypothesis IS NOT NULL, NULL, 'root_cause_hypothesis'),
        if(narrative IS NOT NULL, NULL, 'narrative'),
        if(len(recommended_actions) BETWEEN 3 AND 5
            AND list_count(recommended_actions) = len(recommended_actions),
            NULL, 'recommended_actions'),
        if(confidence BETWEEN 0 AND 1, NULL, 'confidence')) AS problems
    FROM triage_findings
)"""

_KNOWN_TOOL_PREDICATE = (
    "tool IN ('get_anomaly_context', 'get_metric_trend', 'get_noc_history')"
)

TRIAGE_PROTOCOL_AUDIT = f"""
SELECT finding_id, request_id, count(tool) AS lookups,
    count(DISTINCT tool) FILTER (WHERE {_KNOWN_TOOL_PREDICATE})::INTEGER AS tools_used,
    {count_where(f"NOT {_KNOWN_TOOL_PREDICATE}")} AS unknown_lookups,
    tools_used < 2 AS too_few_tools,
    coalesce(confidence >= 0.9 AND NOT isnan(confidence), false)
        AND NOT list_has_all(list(tool), ['get_metric_trend', 'get_noc_history']) AS overconfident
FROM triage_findings LEFT JOIN lookup_calls USING (request_id)
GROUP BY finding_id, request_id, confidence"""

TRIAGE_RUN = f"""
WITH concluded AS (
    SELECT request_id, true AS has_finding, max(finding_id) FILTER (WHERE valid) AS best
    FROM ({VALIDATE_FINDINGS}) GROUP BY request_id
), decided AS (
    SELECT request_id,
        CASE WHEN evidence_sources IS NULL THEN 'rejected'
            WHEN has_finding IS NULL THEN 'no_finding'
            WHEN best IS NULL THEN 'invalid_finding'
            WHEN evidence_sources < 2 THEN 'thin_evidence' ELSE 'written' END AS status,
        cell_id, evidence_sources, if(status = 'written', best, NULL) AS finding_id
    FROM anomaly_requests
    LEFT JOIN ({TRIAGE_EVIDENCE}) USING (request_id) LEFT JOIN concluded USING (request_id)
)
SELECT decided.*, severity,
    if(status = 'written', printf('%08X', decided.request_id & 4294967295), NULL) AS incident_id
FROM decided LEFT JOIN triage_findings USING (finding_id)"""

# The incidents table without the full report text or the path, which depends on the lake location.
REPORT_PARTS = f"""
SELECT finding_id, request_id, severity, cell_id, 'written' AS status,
    printf('%08X', finding_id & 4294967295) AS incident_id,
    coalesce(nullif(event_date, ''), 'N/A') AS date_text,
    strftime(submitted_at, '%Y-%m-%dT%H:%M:%SZ') AS detected_text,
    round_even(confidence * 100, 0)::INTEGER || '%' AS confidence_text,
    '- [ ] ' || array_to_string(recommended_actions, chr(10) || '- [ ] ') AS actions_text
FROM triage_findings JOIN ({VALIDATE_FINDINGS}) USING (finding_id, request_id) WHERE valid"""
