"""DuckDB SQL for the SCD Type 2 subscriber history and the table contents after erasure."""

from cellwatch.queries import exports_sql as sql

SUBSCRIBER_HISTORY = """
WITH versions AS (
    SELECT *, (plan_name, region, monthly_fee, status) AS tracked
    FROM subscribers WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, landed_at ORDER BY record_seq DESC) = 1
), openings AS (
    FROM versions
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY customer_id ORDER BY landed_at)
)
SELECT customer_id, landed_at AS valid_from,
    lead(landed_at) OVER (PARTITION BY customer_id ORDER BY landed_at) AS valid_to,
    valid_to IS NULL AS is_current, record_seq, plan_name, region, monthly_fee, status
FROM openings"""


def _redact_msisdn_sql(column: str) -> str:
    return f"if({column} IN (FROM erased), 'ERASED', {column})"


_CALLER = _redact_msisdn_sql("caller_msisdn")
_CALLEE = _redact_msisdn_sql("callee_msisdn")

SUBSCRIBER_ERASURE = f"""
WITH latest AS (
    FROM subscribers WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY record_seq DESC) = 1
), departed AS (
    SELECT customer_id FROM latest WHERE status = 'CLOSED'
), erased AS (
    SELECT msisdn FROM subscribers SEMI JOIN departed USING (customer_id) WHERE msisdn <> ''
    EXCEPT SELECT msisdn FROM latest ANTI JOIN departed USING (customer_id)
)
SELECT 'bronze.customers' AS table_name, record_seq, {_redact_msisdn_sql("msisdn")} AS party,
    NULL::VARCHAR AS other_party
FROM subscribers ANTI JOIN departed USING (customer_id)
UNION ALL SELECT 'bronze.cdr', record_seq, {_CALLER}, {_CALLEE} FROM call_records
UNION ALL SELECT 'quarantine.cdr', record_seq, {_CALLER}, {_CALLEE}
FROM (SELECT DISTINCT * FROM call_records WHERE NOT {sql.COMPLETE_CALL_PREDICATE})
UNION ALL SELECT 'silver.cdr', record_seq, {sql.pseudonymize(_CALLER)}, {sql.pseudonymize(_CALLEE)}
FROM ({sql.CALLS})"""
