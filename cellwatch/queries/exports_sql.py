"""DuckDB SQL for shared query inputs, over views named after the exported tables.

The statements are written for clarity and not for scale, and share no code with the Spark plans.
"""

from cellwatch.queries.exports import FIRST_LOAD_DATE, LAST_LOAD_DATE, REPORT_DATE

AS_OF = f"DATE '{REPORT_DATE}'"
FIRST_LOAD_SQL = f"DATE '{FIRST_LOAD_DATE}'"
LAST_LOAD_SQL = f"DATE '{LAST_LOAD_DATE}'"


def rounded(expr: str, scale: int) -> str:
    """Return SQL that rounds ``expr`` half away from zero, with a 1e-9 tolerance for ties."""
    return f"(round(({expr}) + sign({expr}) * 1e-9, {scale})::DOUBLE + 0.0)"


def count_where(predicate: str) -> str:
    return f"count(*) FILTER (WHERE {predicate})"


def json_text(json_col: str, key: str) -> str:
    return f"if(json_type({json_col}, '$.{key}') = 'VARCHAR', {json_col} ->> '$.{key}', NULL)"


def json_number(json_col: str, key: str) -> str:
    return f"""CASE WHEN json_type({json_col}, '$.{key}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN ({json_col} ->> '$.{key}')::DOUBLE END"""


def pseudonymize(msisdn_col: str) -> str:
    return f"sha256({msisdn_col} || event_date::VARCHAR)"


COMPLETE_CALL_PREDICATE = """(cdr_id IS NOT NULL AND caller_msisdn IS NOT NULL
    AND start_timestamp IS NOT NULL AND cell_tower_id IS NOT NULL)"""
COMPLETE_READING_PREDICATE = (
    "(cell_id IS NOT NULL AND timestamp IS NOT NULL AND technology IS NOT NULL)"
)


def calls(predicate: str = "true") -> str:
    return f"""
    SELECT *, start_timestamp::DATE AS event_date, hour(start_timestamp)::INTEGER AS hour
    FROM call_records WHERE {COMPLETE_CALL_PREDICATE} AND {predicate}
    QUALIFY row_number() OVER (PARTITION BY cdr_id ORDER BY record_seq DESC) = 1"""


def readings(predicate: str = "true") -> str:
    return f"""
    SELECT * REPLACE (
            {rounded("handover_success_rate", 4)} AS handover_success_rate,
            {rounded("call_setup_success_rate", 4)} AS call_setup_success_rate,
            {rounded("dl_prb_utilization", 4)} AS dl_prb_utilization,
            {rounded("dl_throughput_mbps", 2)} AS dl_throughput_mbps,
            {rounded("ul_throughput_mbps", 2)} AS ul_throughput_mbps),
        timestamp::DATE AS event_date, hour(timestamp)::INTEGER AS hour
    FROM kpi_readings WHERE {COMPLETE_READING_PREDICATE} AND {predicate}
    QUALIFY row_number() OVER (PARTITION BY cell_id, timestamp ORDER BY record_seq DESC) = 1"""


CALLS = calls()
READINGS = readings()

CONGESTION_DROPS = "sum((disconnect_reason = 'CONGESTION')::INTEGER)"


def health(clean_calls_sql: str) -> str:
    return f"""
    SELECT event_date, cell_tower_id,
        count(*) AS total_calls,
        {CONGESTION_DROPS}::BIGINT AS congestion_drops,
        {rounded(f"100 * {CONGESTION_DROPS} / count(*)", 2)} AS drop_rate_pct,
        {rounded("avg(duration_sec)", 1)} AS avg_duration_sec,
        {rounded("avg((duration_sec IS NULL)::INTEGER)", 4)} AS null_rate_duration,
        sum(roaming_flag::INTEGER)::BIGINT AS roaming_calls,
        {rounded("avg(data_volume_mb)", 3)} AS avg_data_volume_mb,
        count(DISTINCT call_type) AS distinct_call_types
    FROM ({clean_calls_sql}) GROUP BY event_date, cell_tower_id"""


HEALTH = health(CALLS)

PERFORMANCE = f"""
SELECT event_date, cell_id, technology,
    {rounded("avg(dl_throughput_mbps)", 2)} AS avg_dl_throughput_mbps,
    {rounded("avg(ul_throughput_mbps)", 2)} AS avg_ul_throughput_mbps,
    {rounded("avg(handover_success_rate)", 4)} AS avg_handover_success_rate,
    {rounded("avg(call_setup_success_rate)", 4)} AS avg_call_setup_success_rate,
    min(call_setup_success_rate) AS min_call_setup_success_rate,
    {rounded("avg(dl_prb_utilization)", 4)} AS avg_prb_utilization,
    {rounded("avg(interference_level_dbm)", 2)} AS avg_interference_dbm,
    max(rrc_connected_users) AS peak_connected_users
FROM ({READINGS}) GROUP BY event_date, cell_id, technology"""

# Split hex-encoded file content into ASCII runs and individual UTF-8 sequences. Any sequence that
# fails to decode is replaced with U+FFFD.
_UTF8_SEQUENCE_PATTERN = (
    "(?:[0-7].)+|[CD].(?:[89AB].)?|E.(?:[89AB].){0,2}|F[0-4](?:[89AB].){0,3}|.."
)
_DECODED_TEXT = f"""coalesce(array_to_string(
    [coalesce(try(decode(unhex(piece))), chr(65533))
     FOR piece IN regexp_extract_all(hex(content), '{_UTF8_SEQUENCE_PATTERN}')], ''), '')"""
FILE_NAME = "regexp_extract(path, '[^/]*$')"


def _documents_sql(table: str, feed: str) -> str:
    return rf"""
    SELECT path, modification_time, octet_length(content) AS length, {_DECODED_TEXT} AS raw_text,
        {FILE_NAME} AS file_name,
        try_cast(regexp_extract(path, '{feed}/(\d\d\d\d-\d\d-\d\d)/', 1) AS DATE) AS file_date
    FROM {table} WHERE octet_length(content) > 0"""


NOTES = rf"""
SELECT *, regexp_extract(file_name, 'INC-\d+') AS incident_id,
    regexp_extract(raw_text, 'ENGINEER:\s*([^\r\n]+)', 1) AS engineer,
    regexp_extract(raw_text, 'REGION:\s*([^\r\n]+)', 1) AS region,
    regexp_extract(raw_text, 'DEVICES:\s*([^\r\n]+)', 1) AS devices
FROM ({_documents_sql("noc_note_files", "noc_notes")})"""

TRANSCRIPTS = rf"""
SELECT *, regexp_extract(file_name, 'CALL-\d+') AS call_id, length AS file_size_bytes
FROM ({_documents_sql("transcript_files", "transcripts")})"""

SEARCHABLE_NOTES = f"""
SELECT path, {FILE_NAME} AS file, {_DECODED_TEXT} AS text, lower(text) AS lowered
FROM noc_note_files WHERE ends_with(path, '.txt')"""

REQUESTS = f"""
WITH documents AS (
    SELECT *, CASE WHEN try(json_type(body)) = 'OBJECT' THEN body::JSON END AS document
    FROM anomaly_requests
), checked AS (
    SELECT *,
        [key FOR key IN ['cell_id', 'metric', 'value', 'date']
         IF NOT list_contains(json_keys(document), key)] AS missing,
        CASE WHEN document IS NULL THEN 'invalid_json'
            WHEN len(missing) > 0 THEN 'missing_fields' ELSE 'accepted' END AS status,
        CASE WHEN status = 'accepted' THEN document END AS event
    FROM documents
)
SELECT request_id, status, nullif(array_to_string(missing, ','), '') AS missing_fields,
    {json_text("event", "cell_id")} AS cell_id,
    {json_text("event", "metric")} AS metric,
    {json_number("event", "value")} AS value,
    {json_number("event", "z_score")} AS z_score,
    {json_text("event", "date")} AS date,
    CASE WHEN NOT json_exists(event, '$.severity') THEN 'P1'
        ELSE {json_text("event", "severity")} END AS severity,
    received_at, event
FROM checked"""

EVENTS = f"SELECT * FROM ({REQUESTS}) WHERE status = 'accepted'"

# One row per KPI JSON file with its parsed records, or null records if the file is malformed.
READING_FILES = """
WITH listed AS (
    SELECT path, modification_time,
        CASE try(json_type(content))
            WHEN 'OBJECT' THEN [content::JSON] WHEN 'ARRAY' THEN json_extract(content, '$[*]')
        END AS items
    FROM kpi_json_files
)
SELECT path, modification_time,
    CASE WHEN len([item FOR item IN items IF json_type(item) = 'OBJECT']) = len(items)
        THEN items END AS records
FROM listed"""

READING_RECORDS = f"""
SELECT path, modification_time, unnest(records) AS record FROM ({READING_FILES})"""


def top_k(source_sql: str, columns: str, order_by: str, k: int) -> str:
    return f"""
    SELECT row_number() OVER (ORDER BY {order_by})::INTEGER AS position, {columns}
    FROM ({source_sql}) ORDER BY position LIMIT {k}"""
