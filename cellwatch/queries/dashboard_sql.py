"""DuckDB SQL equivalents of the queries in ``dashboard``."""

from cellwatch.queries import exports_sql as sql
from cellwatch.queries.detection_sql import ANOMALY_FEED
from cellwatch.queries.exports_sql import AS_OF, rounded, top_k

_RECENT_HEALTH = f"({sql.HEALTH}) WHERE event_date >= {AS_OF} - 30"
_RECENT_PERFORMANCE = f"({sql.PERFORMANCE}) WHERE event_date >= {AS_OF} - 30"

NETWORK_TREND = f"""
SELECT event_date, {rounded("100 * avg(null_rate_duration)", 2)} AS null_rate_pct,
    {rounded("avg(drop_rate_pct)", 2)} AS drop_rate_pct,
    {rounded("100 * avg(drop_rate_pct)", 2)} AS drop_rate_x100,
    sum(total_calls)::BIGINT AS total_calls
FROM {_RECENT_HEALTH} GROUP BY event_date ORDER BY event_date"""

CELL_HEALTH_TREND = f"""
SELECT event_date, cell_tower_id, {rounded("100 * null_rate_duration", 2)} AS null_rate_pct,
    drop_rate_pct, {rounded("100 * drop_rate_pct", 2)} AS drop_rate_x100, total_calls
FROM {_RECENT_HEALTH} ORDER BY event_date DESC, null_rate_pct DESC, cell_tower_id"""

_CELL_MEANS = f"""
SELECT cell_tower_id, {rounded("100 * avg(null_rate_duration)", 2)} AS avg_null_rate_pct,
    {rounded("avg(drop_rate_pct)", 2)} AS avg_drop_rate_pct,
    {rounded("100 * avg(drop_rate_pct)", 2)} AS avg_drop_rate_x100,
    sum(total_calls)::BIGINT AS total_calls_30d
FROM {_RECENT_HEALTH} GROUP BY cell_tower_id"""

WORST_CELLS = top_k(_CELL_MEANS, "*", "avg_null_rate_pct DESC, cell_tower_id", 10)

TOP_CELLS_NULL_RATE = f"""
SELECT position, cell_tower_id, avg_null_rate_pct, total_calls_30d
FROM ({WORST_CELLS}) ORDER BY position"""

_RADIO_MEANS = f"""
    {rounded("avg(avg_dl_throughput_mbps)", 2)} AS dl_mbps,
    {rounded("avg(avg_ul_throughput_mbps)", 2)} AS ul_mbps,
    {rounded("100 * avg(avg_handover_success_rate)", 2)} AS handover_pct,
    {rounded("100 * avg(avg_call_setup_success_rate)", 2)} AS call_setup_pct"""

KPI_TREND = f"""
SELECT event_date, {_RADIO_MEANS} FROM {_RECENT_PERFORMANCE} GROUP BY ALL ORDER BY event_date"""

KPI_TREND_BY_TECHNOLOGY = f"""
SELECT event_date, technology, {_RADIO_MEANS}
FROM {_RECENT_PERFORMANCE} GROUP BY ALL ORDER BY event_date DESC, technology"""

DASHBOARD_REFRESH = f"""
SELECT 'anomaly_feed' AS chart, event_date, cell_tower_id, z_score AS value FROM ({ANOMALY_FEED})
UNION ALL SELECT 'null_rate_pct', event_date, NULL, null_rate_pct FROM ({NETWORK_TREND})
UNION ALL SELECT 'top_cells', NULL, cell_tower_id, avg_null_rate_pct FROM ({WORST_CELLS})
UNION ALL SELECT chart, event_date, NULL, value FROM ({KPI_TREND})
    UNPIVOT INCLUDE NULLS (value FOR chart IN (dl_mbps, ul_mbps, handover_pct, call_setup_pct))"""
