"""DuckDB SQL equivalents of the queries in ``layers``."""

from cellwatch.queries import exports_sql as sql
from cellwatch.queries.exports_sql import (
    FIRST_LOAD_SQL,
    LAST_LOAD_SQL,
    pseudonymize,
    rounded,
)

SILVER_CDR = f"""
SELECT cdr_id, record_seq,
    {pseudonymize("caller_msisdn")} AS caller_msisdn_hashed,
    {pseudonymize("callee_msisdn")} AS callee_msisdn_hashed,
    call_type, start_timestamp, duration_sec, cell_tower_id, disconnect_reason, roaming_flag,
    data_volume_mb, landed_at, event_date, hour
FROM ({sql.CALLS})"""

SILVER_KPI = sql.READINGS
GOLD_NETWORK_HEALTH = sql.HEALTH
GOLD_KPI_PERFORMANCE = sql.PERFORMANCE

GOLD_CUSTOMER_EXPERIENCE = f"""
SELECT event_date,
    count(DISTINCT caller_msisdn) AS active_subscribers,
    count(*) AS total_calls,
    {rounded("avg(duration_sec)", 1)} AS avg_call_duration_sec,
    {rounded(f"100 * {sql.CONGESTION_DROPS} / count(*)", 2)} AS network_drop_rate_pct,
    sum(roaming_flag::INTEGER)::BIGINT AS roaming_calls,
    {rounded("avg(data_volume_mb)", 3)} AS avg_data_volume_mb,
    sum((call_type = 'VOICE')::INTEGER)::BIGINT AS voice_calls,
    sum((call_type = 'DATA')::INTEGER)::BIGINT AS data_sessions,
    sum((call_type = 'SMS')::INTEGER)::BIGINT AS sms_count
FROM ({sql.CALLS}) GROUP BY event_date ORDER BY event_date"""

CDR_QUARANTINE = f"""
SELECT DISTINCT *, 'null_mandatory_field' AS quarantine_reason,
    if(landed_at < {FIRST_LOAD_SQL}, {FIRST_LOAD_SQL}, {LAST_LOAD_SQL}) + INTERVAL 6 HOURS AS quarantine_ts
FROM call_records WHERE NOT {sql.COMPLETE_CALL_PREDICATE}"""

KPI_QUARANTINE = f"""
SELECT DISTINCT *, 'null_mandatory_field' AS quarantine_reason
FROM kpi_readings WHERE NOT {sql.COMPLETE_READING_PREDICATE}"""


def _upsert_sql(target_sql: str, source_sql: str, merge_keys: str) -> str:
    return f"""
    SELECT *,
        CASE WHEN count(*) OVER same_key = 2 THEN 'updated'
            WHEN is_source THEN 'inserted' ELSE 'kept' END AS action,
        max(event_date) FILTER (WHERE NOT is_source) OVER same_key AS previous_date
    FROM (SELECT *, false AS is_source FROM ({target_sql}) UNION ALL SELECT *, true FROM ({source_sql}))
    WINDOW same_key AS (PARTITION BY {merge_keys})
    QUALIFY is_source = max(is_source) OVER same_key"""


_EARLIER = f"landed_at < {FIRST_LOAD_SQL}"
_LATER = f"landed_at >= {FIRST_LOAD_SQL}"

CDR_UPSERT = f"""
SELECT cdr_id, record_seq, event_date, start_timestamp, cell_tower_id,
    {pseudonymize("caller_msisdn")} AS caller_msisdn_hashed,
    duration_sec, data_volume_mb, action, previous_date
FROM ({_upsert_sql(sql.calls(_EARLIER), sql.calls(_LATER), "cdr_id")})"""

KPI_UPSERT = f"""
SELECT * EXCLUDE (hour, is_source, previous_date)
FROM ({_upsert_sql(sql.readings(_EARLIER), sql.readings(_LATER), "cell_id, timestamp")})"""

INCREMENTAL_GOLD_REFRESH = f"""
WITH old AS (SELECT event_date, record_seq FROM ({sql.calls(f"landed_at < {LAST_LOAD_SQL}")})),
    new AS (SELECT event_date, record_seq FROM ({sql.CALLS})),
    differences AS ((FROM old EXCEPT FROM new) UNION (FROM new EXCEPT FROM old))
SELECT *, event_date IN (SELECT event_date FROM differences) AS recomputed FROM ({sql.HEALTH})"""
