"""DuckDB SQL equivalents of the queries in ``detection``."""

from cellwatch.plans.alerts import P1_RULE
from cellwatch.queries import exports_sql as sql
from cellwatch.queries.detection import CHECK_TIMES
from cellwatch.queries.exports_sql import AS_OF, count_where, rounded, top_k


def _stddev_sql(expr: str) -> str:
    return f"if(stddev_samp({expr}) <= 1e-12, 0, stddev_samp({expr}))"


def _z(expr: str) -> str:
    return f"CASE WHEN deviation > 1e-12 THEN ({expr} - mean) / deviation END"


def _severity_sql(z_score: str) -> str:
    return f"""CASE WHEN {z_score} >= 5 - 1e-9 THEN 'P1' WHEN {z_score} >= 3 - 1e-9 THEN 'P2'
        WHEN {z_score} >= 2 - 1e-9 THEN 'P3' END"""


def _latest_z_scores_sql(
    daily_sql: str, keys: str, metric: str, as_of: str = AS_OF
) -> str:
    return f"""
    WITH daily AS ({daily_sql}), baseline AS (
        SELECT {keys}, avg({metric}) AS mean, stddev_samp({metric}) AS deviation
        FROM daily WHERE event_date < {as_of} GROUP BY {keys} HAVING count(*) >= 3
    )
    SELECT *, {_z(metric)} AS z FROM daily JOIN baseline USING ({keys})
    WHERE event_date = (SELECT max(event_date) FROM daily)"""


def _rolling_z_scores_sql(lookback_condition: str) -> str:
    return f"""
    WITH health AS ({sql.HEALTH}), baselines AS (
        SELECT today.*, count(earlier.event_date) AS baseline_days,
            avg(earlier.null_rate_duration) AS mean,
            stddev_samp(earlier.null_rate_duration) AS deviation
        FROM health AS today LEFT JOIN health AS earlier
            ON today.cell_tower_id = earlier.cell_tower_id
            AND today.event_date - earlier.event_date {lookback_condition}
        GROUP BY ALL
    )
    SELECT *, CASE WHEN baseline_days >= 3 THEN {_z("null_rate_duration")} END AS z
    FROM baselines"""


_ROUNDED_SCORE_COLUMNS = f"""{rounded("mean", 4)} AS baseline_mean,
    {rounded("deviation", 4)} AS baseline_stddev, {rounded("z", 2)} AS z_score"""

_SEVERITY_COUNTS = ", ".join(
    count_where(f"{_severity_sql('abs(z)')} = 'P{level}'") + f" AS p{level}_count"
    for level in "123"
)

NULL_RATE_BASELINE = f"""
SELECT cell_tower_id, count(*) AS baseline_days,
    avg(null_rate_duration) AS mean_null_rate,
    {_stddev_sql("null_rate_duration")} AS stddev_null_rate,
    avg(total_calls) AS mean_total_calls, {_stddev_sql("total_calls")} AS stddev_total_calls
FROM ({sql.HEALTH}) WHERE event_date < {AS_OF} GROUP BY cell_tower_id HAVING count(*) >= 3"""

CSSR_BASELINE = f"""
SELECT cell_id, technology, count(*) AS baseline_days,
    avg(avg_call_setup_success_rate) AS mean_cssr,
    {_stddev_sql("avg_call_setup_success_rate")} AS stddev_cssr
FROM ({sql.PERFORMANCE}) WHERE event_date < {AS_OF} GROUP BY ALL HAVING count(*) >= 3"""

NULL_RATE_HISTORY = f"""
SELECT cell_tower_id, count(*) AS baseline_days, avg(null_rate_duration) AS mean_null_rate,
    {_stddev_sql("null_rate_duration")} AS stddev_null_rate
FROM ({sql.HEALTH}) GROUP BY cell_tower_id"""

CLIPPED_NULL_RATE_BASELINE = f"""
WITH RECURSIVE passes AS (
    SELECT cell_tower_id, 0 AS done, list(null_rate_duration) AS rates, count(*) AS days
    FROM ({sql.HEALTH}) WHERE event_date < {AS_OF} GROUP BY cell_tower_id HAVING count(*) >= 3
    UNION ALL
    SELECT cell_tower_id, done + 1,
        [rate FOR rate IN rates
         IF abs(rate - list_avg(rates)) <= 3 * list_stddev_samp(rates) + 1e-9] AS kept, days
    FROM passes WHERE len(kept) < len(rates)
)
SELECT cell_tower_id, done AS rounds, len(rates) AS kept_days, days - len(rates) AS removed_days,
    list_avg(rates) AS baseline_mean,
    if(list_stddev_samp(rates) <= 1e-12, 0, list_stddev_samp(rates)) AS baseline_stddev
FROM passes QUALIFY done = max(done) OVER (PARTITION BY cell_tower_id)"""

NULL_RATE_ANOMALIES = f"""
SELECT event_date, cell_tower_id, null_rate_duration AS observed_null_rate, {_ROUNDED_SCORE_COLUMNS},
    {_severity_sql("abs(z)")} AS severity, total_calls, drop_rate_pct
FROM ({_latest_z_scores_sql(sql.HEALTH, "cell_tower_id", "null_rate_duration")})
WHERE severity IS NOT NULL ORDER BY z_score DESC, cell_tower_id"""

CSSR_ANOMALIES = f"""
SELECT event_date, cell_id, technology, avg_call_setup_success_rate AS observed_cssr,
    {rounded("mean", 4)} AS baseline_mean, {rounded("z", 2)} AS z_score,
    {_severity_sql("-z")} AS severity, avg_dl_throughput_mbps, peak_connected_users
FROM ({_latest_z_scores_sql(sql.PERFORMANCE, "cell_id, technology", "avg_call_setup_success_rate")})
WHERE severity IS NOT NULL ORDER BY z_score, cell_id, technology"""

CALL_VOLUME_ANOMALIES = f"""
WITH health AS ({sql.HEALTH}), cells AS (
    SELECT (SELECT max(event_date) FROM health) AS event_date, cell_tower_id,
        mean_total_calls AS mean, stddev_total_calls AS deviation
    FROM ({NULL_RATE_BASELINE})
), scored AS (
    SELECT cells.*, coalesce(total_calls, 0) AS calls, {_z("calls")} AS z
    FROM cells LEFT JOIN health USING (event_date, cell_tower_id)
)
SELECT event_date, cell_tower_id, calls AS total_calls, calls = 0 AS silent, {_ROUNDED_SCORE_COLUMNS},
    coalesce({_severity_sql("abs(z)")}, 'P3') AS severity
FROM scored WHERE calls = 0 OR abs(z) >= 2 - 1e-9"""

ROLLING_NULL_RATE_ANOMALIES = f"""
SELECT event_date, cell_tower_id, null_rate_duration AS observed_null_rate, baseline_days,
    {_ROUNDED_SCORE_COLUMNS}, {_severity_sql("abs(z)")} AS severity
FROM ({_rolling_z_scores_sql("BETWEEN 1 AND 30")}) WHERE severity IS NOT NULL"""

_SPIKES = f"""
SELECT event_date, cell_tower_id, {rounded("100 * null_rate_duration", 2)} AS null_rate_pct,
    {rounded("z", 2)} AS z_score, total_calls, {_severity_sql("z")} AS severity
FROM (
    SELECT *, mean_null_rate AS mean, stddev_null_rate AS deviation, {_z("null_rate_duration")} AS z
    FROM ({sql.HEALTH}) JOIN ({NULL_RATE_HISTORY}) USING (cell_tower_id)
) WHERE z >= 3 - 1e-9"""

ANOMALY_FEED = top_k(_SPIKES, "*", "z_score DESC, event_date DESC, cell_tower_id", 50)

ANOMALY_EPISODES = f"""
WITH high AS (FROM ({_rolling_z_scores_sql("BETWEEN 1 AND 30")}) WHERE z >= 2 - 1e-9),
starts AS (
    SELECT cell_tower_id, event_date AS first_date FROM high
    EXCEPT SELECT cell_tower_id, event_date + 1 FROM high
)
SELECT high.cell_tower_id, first_date, max(event_date) AS last_date, count(*)::INTEGER AS days,
    sum(total_calls)::BIGINT AS total_calls, max(null_rate_duration) AS peak_null_rate,
    {rounded("max(z)", 2)} AS peak_z_score
FROM high ASOF JOIN starts ON high.cell_tower_id = starts.cell_tower_id AND event_date >= first_date
GROUP BY ALL"""

ANOMALY_EVENTS = f"""
SELECT *, json_object('cell_id', cell_id, 'metric', metric, 'value', value, 'z_score', z_score,
    'date', date, 'severity', severity)::VARCHAR AS payload
FROM (
    SELECT cell_tower_id AS cell_id, 'null_rate_duration' AS metric, NULL AS technology,
        observed_null_rate AS value, z_score, event_date::VARCHAR AS date, severity
    FROM ({NULL_RATE_ANOMALIES})
    UNION ALL
    SELECT cell_id, 'avg_call_setup_success_rate', technology,
        observed_cssr, z_score, event_date::VARCHAR, severity
    FROM ({CSSR_ANOMALIES})
)"""


def _alert_sql(as_of: str, health_sql: str = sql.HEALTH) -> str:
    return f"""
    SELECT {as_of} AS as_of, {_SEVERITY_COUNTS},
        p1_count + p2_count + p3_count AS anomalies, anomalies > 0 AS fires
    FROM ({_latest_z_scores_sql(health_sql, "cell_tower_id", "null_rate_duration", as_of)})"""


ANY_ANOMALY_ALERT = f"{_alert_sql(AS_OF)} UNION ALL {_alert_sql(f'{AS_OF} + 1')}"

P1_ALERT = f"""
SELECT as_of, p1_count, p1_count > 0 AS fires,
    if(p1_count > 0, $${P1_RULE.subject}$$, NULL) AS subject,
    if(p1_count > 0, $${P1_RULE.body}$$, NULL) AS body
FROM ({_alert_sql(AS_OF)})"""


def _scheduled_check_sql(check_number: int, check_time: str) -> str:
    health_sql = sql.health(sql.calls(f"landed_at <= {check_time}"))
    return f"""
    SELECT {check_number} AS number, {check_time} AS checked_at, p1_count,
        (SELECT max(event_date) FROM ({health_sql})) AS scored_date
    FROM ({_alert_sql(f"CAST({check_time} AS DATE)", health_sql)})"""


SCHEDULED_ALERT_REARM = f"""
WITH RECURSIVE checks AS MATERIALIZED (
    {" UNION ALL ".join(_scheduled_check_sql(n, f"TIMESTAMP '{ts}'") for n, ts in enumerate(CHECK_TIMES, 1))}
), clock AS (
    SELECT 0 AS number, NULL::TIMESTAMP AS last_fired_at
    UNION ALL
    SELECT checks.number,
        if(p1_count > 0 AND coalesce(checked_at >= last_fired_at + INTERVAL 24 HOURS, true),
            checked_at, last_fired_at)
    FROM clock JOIN checks ON checks.number = clock.number + 1
)
SELECT checked_at, scored_date, p1_count,
    if(p1_count = 0, 'ok', if(last_fired_at = checked_at, 'fired', 'suppressed')) AS state,
    last_fired_at,
    if(state = 'fired', $${P1_RULE.subject}$$, NULL) AS subject,
    if(state = 'fired', $${P1_RULE.body}$$, NULL) AS body
FROM checks JOIN clock USING (number)"""

ALERT_BACKTEST = f"""
SELECT event_date, count(*) AS active_cells, count(z) AS scored_cells, {_SEVERITY_COUNTS},
    p1_count > 0 AS fires
FROM ({_rolling_z_scores_sql(">= 1")}) GROUP BY event_date"""

ALERT_SUPPRESSION = f"""
WITH RECURSIVE alerts AS (
    SELECT request_id, cell_id, metric, received_at,
        dense_rank() OVER (ORDER BY cell_id, metric) AS alert_key,
        row_number() OVER (PARTITION BY cell_id, metric ORDER BY received_at, request_id) AS number
    FROM ({sql.EVENTS})
), walk AS (
    SELECT alert_key, number, request_id AS fired_request_id, received_at AS fired_at
    FROM alerts WHERE number = 1
    UNION ALL
    SELECT alerts.alert_key, alerts.number,
        if(received_at >= fired_at + INTERVAL 24 HOURS, request_id, fired_request_id),
        if(received_at >= fired_at + INTERVAL 24 HOURS, received_at, fired_at)
    FROM walk JOIN alerts ON alerts.alert_key = walk.alert_key AND alerts.number = walk.number + 1
)
SELECT request_id, cell_id, metric, received_at, request_id = fired_request_id AS fired,
    fired_request_id
FROM alerts JOIN walk USING (alert_key, number)"""
