"""DuckDB SQL equivalents of the queries in ``audits``."""

from cellwatch.plans.audits import EXPECTED_FEEDS
from cellwatch.plans.reading_files import MEASURES
from cellwatch.queries import exports_sql as sql
from cellwatch.queries.exports_sql import count_where, json_text, rounded, top_k
from cellwatch.queries.layers_sql import GOLD_CUSTOMER_EXPERIENCE

LANDING_INVENTORY = f"""
WITH feeds AS (
    SELECT feed, {count_where("NOT is_directory")} AS file_count, count(path) > 0 AS found
    FROM unnest({list(EXPECTED_FEEDS)}) AS expected(feed)
    LEFT JOIN landing_listing ON starts_with(path || '/', 'landing/' || feed || '/')
    GROUP BY feed
)
FROM feeds UNION ALL SELECT 'TOTAL', sum(file_count)::BIGINT, sum(file_count) > 0 FROM feeds"""


def _daily_loads_sql(table: str, feed: str, event_time_col: str) -> str:
    return f"""
    SELECT '{feed}' AS feed, landed_at::DATE AS load_date, count(*) AS rows_added,
        count(DISTINCT landed_at) AS deliveries,
        count(*) - count(DISTINCT whole_row) AS repeated_rows,
        {count_where(f"landed_at > {event_time_col} + INTERVAL 24 HOURS")} AS late_rows,
        sum(count(*)) OVER (ORDER BY load_date)::BIGINT AS rows_after_load
    FROM {table} AS whole_row GROUP BY load_date"""


INGEST_AUDIT = f"""
{_daily_loads_sql("call_records", "cdr", "start_timestamp")}
UNION ALL {_daily_loads_sql("kpi_readings", "kpi", "timestamp")}
UNION ALL {_daily_loads_sql("snmp_traps", "snmp", "trap_time")}
UNION ALL {_daily_loads_sql("subscribers", "customers", "landed_at")}"""


def _reconciliation_sql(
    table: str, feed: str, valid_predicate: str, silver_sql: str, gold_sql: str
) -> str:
    return f"""
    SELECT '{feed}' AS feed, count(*) AS bronze_rows,
        {count_where(valid_predicate)} AS passed_rows,
        {count_where(f"NOT {valid_predicate}")} AS rejected_rows,
        count(DISTINCT whole_row) FILTER (WHERE NOT {valid_predicate}) AS quarantined_rows,
        (SELECT count(*) FROM ({silver_sql})) AS silver_rows,
        {count_where(valid_predicate)} - (SELECT count(*) FROM ({silver_sql})) AS superseded_rows,
        (SELECT count(*) FROM ({gold_sql})) AS gold_rows
    FROM {table} AS whole_row"""


LAYER_RECONCILIATION = f"""
{_reconciliation_sql("call_records", "cdr", sql.COMPLETE_CALL_PREDICATE, sql.CALLS, sql.HEALTH)}
UNION ALL {_reconciliation_sql("kpi_readings", "kpi", sql.COMPLETE_READING_PREDICATE, sql.READINGS, sql.PERFORMANCE)}
"""

KPI_SCHEMA_INFERENCE = f"""
WITH members AS (
    SELECT member.key AS column_name, modification_time, nullif(member.type, 'NULL') AS kind
    FROM ({sql.READING_RECORDS}), json_each(record) AS member
)
SELECT column_name,
    CASE WHEN bool_and(kind IN ('BIGINT', 'UBIGINT')) THEN 'bigint'
        WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
        WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
        WHEN bool_and(kind = 'ARRAY') THEN 'array'
        WHEN bool_and(kind = 'OBJECT') THEN 'struct'
        ELSE 'string' END AS data_type,
    count(*) AS objects, {count_where("kind IS NULL")} AS null_values,
    min(modification_time) AS first_seen
FROM members GROUP BY column_name"""

KPI_STRICT_GATE = rf"""
WITH verdicts AS (
    SELECT path, {json_text("record", "timestamp")} AS written,
        CASE WHEN (record ->> 'cell_id') IS NULL OR (record ->> 'timestamp') IS NULL
                OR (record ->> 'technology') IS NULL THEN 'null_mandatory'
            WHEN try_strptime(rtrim(written, 'Z'), '%Y-%m-%dT%H:%M:%S') IS NULL
                OR NOT regexp_full_match(written, '\d\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\dZ?')
                THEN 'bad_timestamp'
            WHEN list_has_any([json_type(record, '$.' || key) FOR key IN {list(MEASURES)}],
                ['VARCHAR', 'BOOLEAN', 'ARRAY', 'OBJECT']) THEN 'bad_number'
            ELSE 'passed' END AS verdict
    FROM ({sql.READING_RECORDS})
)
SELECT path, records IS NOT NULL AS sound, count(verdict) AS readings,
    {count_where("verdict = 'null_mandatory'")} AS null_mandatory,
    {count_where("verdict = 'bad_timestamp'")} AS bad_timestamp,
    {count_where("verdict = 'bad_number'")} AS bad_number,
    {count_where("verdict = 'passed'")} AS passed
FROM ({sql.READING_FILES}) LEFT JOIN verdicts USING (path) GROUP BY path, sound"""

KPI_BY_TECHNOLOGY = (
    "SELECT technology, count(*) AS records FROM kpi_readings GROUP BY technology"
)

TRAPS_BY_SEVERITY = """
SELECT severity, count(*) AS trap_count FROM snmp_traps
GROUP BY severity ORDER BY trap_count DESC, severity NULLS FIRST"""

NOTE_PREVIEW = top_k(
    sql.NOTES,
    "incident_id, engineer, region, file_date, left(raw_text, 150) AS text_preview",
    "file_date NULLS FIRST, incident_id, path",
    5,
)

TRANSCRIPT_PREVIEW = top_k(
    sql.TRANSCRIPTS,
    "call_id, file_date, file_size_bytes, left(raw_text, 200) AS text_preview",
    "file_date NULLS FIRST, call_id, path",
    5,
)

CDR_DAILY_PROFILE = f"""
SELECT event_date, count(*) AS total_calls, count(*) - count(duration_sec) AS null_duration,
    {rounded("avg(duration_sec)", 1)} AS avg_duration_sec
FROM ({sql.CALLS}) GROUP BY event_date ORDER BY event_date"""

KPI_DAILY_PROFILE = f"""
SELECT technology, event_date, count(*) AS readings,
    {rounded("avg(handover_success_rate)", 4)} AS avg_handover,
    {rounded("avg(call_setup_success_rate)", 4)} AS avg_cssr
FROM ({sql.READINGS}) GROUP BY technology, event_date ORDER BY technology, event_date"""

TOP_NULL_RATE_DAYS = top_k(
    sql.HEALTH,
    "event_date, cell_tower_id, total_calls, null_rate_duration, drop_rate_pct, avg_duration_sec",
    "null_rate_duration DESC, event_date, cell_tower_id",
    10,
)

WORST_CELL_DAY = f"""
SELECT cell_tower_id, event_date, null_rate_duration FROM ({TOP_NULL_RATE_DAYS}) WHERE position = 1
"""

LOWEST_CSSR_DAYS = top_k(
    sql.PERFORMANCE,
    """event_date, cell_id, technology,
    avg_call_setup_success_rate, min_call_setup_success_rate, avg_dl_throughput_mbps""",
    "avg_call_setup_success_rate NULLS FIRST, event_date, cell_id, technology",
    10,
)

HEALTH_LISTING = top_k(
    sql.HEALTH, "*", "event_date, null_rate_duration DESC, cell_tower_id", 10
)

EXPERIENCE_SUMMARY = f"""
SELECT event_date, active_subscribers, total_calls, avg_call_duration_sec, network_drop_rate_pct
FROM ({GOLD_CUSTOMER_EXPERIENCE}) ORDER BY event_date"""
