"""DuckDB SQL equivalents of the queries in ``network``."""

from cellwatch.queries import exports_sql as sql
from cellwatch.queries.detection_sql import NULL_RATE_ANOMALIES
from cellwatch.queries.exports_sql import count_where

_CONGESTION_DROPS = count_where("disconnect_reason = 'CONGESTION'")
_NULL_DURATIONS = "count(cdr_id) - count(duration_sec)"

CELL_DAY_SCORECARD = f"""
WITH health AS (SELECT *, cell_tower_id AS cell_id FROM ({sql.HEALTH})), radio AS (
    SELECT event_date, cell_id, count(*) AS readings, min(call_setup_success_rate) AS min_cssr
    FROM ({sql.READINGS}) GROUP BY ALL
), cell_days AS (FROM health FULL JOIN radio USING (event_date, cell_id))
SELECT event_date, cell_id,
    (SELECT region FROM network_inventory WHERE device_id = cell_id) AS region,
    coalesce(total_calls, 0) AS total_calls, null_rate_duration,
    coalesce(readings, 0) AS readings, min_cssr,
    (SELECT count(DISTINCT trap_id) FROM snmp_traps WHERE severity = 'CRITICAL'
        AND device_id = cell_id AND trap_time::DATE = event_date) AS critical_traps
FROM cell_days"""

CELL_BUSY_HOUR = f"""
SELECT event_date, cell_tower_id, hour AS busy_hour, count(*) AS busy_calls,
    sum(count(*)) OVER cell_day::BIGINT AS total_calls,
    {_CONGESTION_DROPS} AS busy_drops, sum({_CONGESTION_DROPS}) OVER cell_day::BIGINT AS total_drops
FROM ({sql.CALLS}) GROUP BY event_date, cell_tower_id, hour
WINDOW cell_day AS (PARTITION BY event_date, cell_tower_id)
QUALIFY row_number() OVER (cell_day ORDER BY count(*) DESC, hour) = 1"""

CALLS_WITH_RADIO_CONDITIONS = f"""
SELECT cdr_id, cell_tower_id, start_timestamp, duration_sec, disconnect_reason,
    timestamp AS reading_time, technology, call_setup_success_rate, dl_prb_utilization
FROM ({sql.CALLS}) LEFT JOIN ({sql.READINGS}) ON cell_id = cell_tower_id
    AND timestamp <= start_timestamp AND timestamp > start_timestamp - INTERVAL 3 HOURS
QUALIFY row_number() OVER (PARTITION BY cdr_id ORDER BY timestamp DESC) = 1"""

KPI_REPORTING_GAPS = f"""
WITH gaps AS (
    SELECT cell_id, timestamp AS gap_start,
        lead(timestamp) OVER (PARTITION BY cell_id ORDER BY timestamp) AS gap_end
    FROM ({sql.READINGS}) QUALIFY gap_end > gap_start + INTERVAL 3 HOURS
)
SELECT cell_id, gap_start, gap_end, date_sub('second', gap_start, gap_end) AS gap_seconds,
    count(cdr_id) AS calls_in_gap
FROM gaps LEFT JOIN ({sql.CALLS}) ON cell_tower_id = cell_id
    AND start_timestamp >= gap_start AND start_timestamp < gap_end
GROUP BY cell_id, gap_start, gap_end"""

ALARM_CALL_IMPACT = f"""
WITH signals AS (
    SELECT *, NOT clears AND lag(clears, 1, true) OVER in_order AS opens
    FROM (
        SELECT DISTINCT trap_id, device_id, alarm_type, trap_time, severity = 'CLEARED' AS clears
        FROM snmp_traps WHERE severity IN ('CRITICAL', 'MAJOR', 'MINOR', 'CLEARED')
            AND device_id IS NOT NULL AND alarm_type IS NOT NULL AND trap_time IS NOT NULL
    ) WINDOW in_order AS (PARTITION BY device_id, alarm_type ORDER BY trap_time, trap_id)
), numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (
        PARTITION BY device_id, alarm_type ORDER BY trap_time, trap_id) AS alarm
    FROM signals
), alarms AS (
    SELECT max(trap_id) FILTER (WHERE opens) AS alarm_id, device_id, alarm_type,
        min(trap_time) AS raised_at, min(trap_time) FILTER (WHERE clears) AS cleared_at,
        {count_where("NOT clears")} AS raises
    FROM numbered WHERE alarm > 0 GROUP BY device_id, alarm_type, alarm
)
SELECT alarms.*, count(cdr_id) AS calls, {_NULL_DURATIONS} AS null_durations,
    {_CONGESTION_DROPS} AS congestion_drops
FROM alarms LEFT JOIN ({sql.CALLS}) ON cell_tower_id = device_id
    AND start_timestamp >= raised_at AND start_timestamp < coalesce(cleared_at, 'infinity')
GROUP BY ALL"""

UPSTREAM_FAULT_SUSPECTS = f"""
WITH RECURSIVE walks AS (
    SELECT device_id AS cell, device_id, device_type, parent_id, [device_id] AS visited
    FROM network_inventory WHERE device_type = 'CELL'
    UNION ALL
    SELECT cell, up.device_id, up.device_type, up.parent_id, list_append(visited, up.device_id)
    FROM walks JOIN network_inventory AS up ON up.device_id = walks.parent_id
    WHERE NOT list_contains(visited, up.device_id)
)
SELECT device_id, device_type, count(*) AS cells_below, max(len(visited) - 1)::INTEGER AS max_hops,
    {count_where("z_score > 0")} AS anomalous_cells,
    anomalous_cells >= 2 AND anomalous_cells >= cells_below / 2 AS suspect
FROM walks LEFT JOIN ({NULL_RATE_ANOMALIES}) ON cell_tower_id = cell
WHERE len(visited) > 1 GROUP BY device_id, device_type"""

RELATED_INCIDENT_GROUPS = f"""
WITH RECURSIVE notes AS ({sql.NOTES}), mentions AS (
    SELECT path, file_date, trim(unnest(string_split(devices, ',')), ' ') AS device FROM notes
), links AS (
    SELECT DISTINCT one.path AS here, other.path AS there
    FROM mentions AS one JOIN mentions AS other USING (device)
    WHERE device <> '' AND abs(one.file_date - other.file_date) <= 1
), reach AS (
    SELECT path, path AS reached FROM notes
    UNION SELECT path, there FROM reach JOIN links ON here = reached
), members AS (SELECT path, min(reached) AS group_path FROM reach GROUP BY path)
SELECT path, group_path, count(*) OVER whole_group AS group_size,
    min(file_date) OVER whole_group AS first_date, max(file_date) OVER whole_group AS last_date
FROM members JOIN notes USING (path) WINDOW whole_group AS (PARTITION BY group_path)"""

PLAN_EXPERIENCE_DAILY = f"""
WITH customers AS (
    FROM subscribers WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY record_seq DESC) = 1
), owners AS (
    FROM customers QUALIFY row_number() OVER (PARTITION BY msisdn ORDER BY record_seq DESC) = 1
)
SELECT event_date, coalesce(plan_name, 'UNKNOWN') AS plan_name,
    count(DISTINCT caller_msisdn) AS active_subscribers, count(*) AS total_calls,
    {_NULL_DURATIONS} AS null_durations, {_CONGESTION_DROPS} AS congestion_drops
FROM ({sql.CALLS}) LEFT JOIN owners ON msisdn = caller_msisdn GROUP BY 1, 2"""

CARE_CALLS_AFTER_DROPS = rf"""
WITH contacts AS (
    SELECT path, file_date, regexp_extract(raw_text, 'CALLER: (\+[0-9]+)', 1) AS number,
        number <> '' AND file_date IS NOT NULL AS linked
    FROM ({sql.TRANSCRIPTS})
), per_cell AS (
    SELECT path, file_date, linked, cell_tower_id, count(cdr_id) AS calls, {_CONGESTION_DROPS} AS drops
    FROM contacts LEFT JOIN ({sql.CALLS}) ON caller_msisdn = nullif(number, '')
        AND event_date BETWEEN file_date - 6 AND file_date
    GROUP BY ALL
)
SELECT path, file_date, linked, if(linked, sum(calls), NULL)::BIGINT AS recent_calls,
    if(linked, sum(drops), NULL)::BIGINT AS congestion_drops,
    first(cell_tower_id ORDER BY drops DESC, cell_tower_id) FILTER (WHERE drops > 0) AS worst_cell
FROM per_cell GROUP BY path, file_date, linked"""
