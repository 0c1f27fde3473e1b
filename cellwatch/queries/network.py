"""Queries that join calls, KPI readings, SNMP traps, customers, notes and the network inventory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cellwatch.plans import anomalies, cells, customers, faults
from cellwatch.queries.exports import REPORT_DATE, Exports


def cell_day_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return call health, radio KPIs, critical trap counts and region per cell and day."""
    exports = Exports(spark, data_dir)
    traps = exports.raw("snmp_traps")
    inventory = exports.raw("network_inventory")
    return cells.build_daily_scorecard(
        exports.calls(), exports.readings(), traps, inventory
    )


def cell_busy_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell's busiest hour per day and the congestion drops in that hour."""
    return cells.busy_hour(Exports(spark, data_dir).calls())


def calls_with_radio_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each call to its cell's latest KPI reading as of the call's start time."""
    exports = Exports(spark, data_dir)
    return cells.join_calls_to_latest_readings(exports.calls(), exports.readings())


def kpi_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each cell's KPI readings and count the calls during each gap."""
    exports = Exports(spark, data_dir)
    return cells.find_reporting_gaps(exports.readings(), exports.calls())


def alarm_call_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and dropped calls on each alarm's cell while the alarm was active."""
    exports = Exports(spark, data_dir)
    return faults.compute_alarm_call_impact(exports.raw("snmp_traps"), exports.calls())


def upstream_fault_suspects(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Count anomalous cells per upstream device and flag suspected root causes."""
    exports = Exports(spark, data_dir)
    anomalies_df = anomalies.detect_null_rate_anomalies(exports.health(), as_of)
    return faults.find_upstream_suspects(exports.raw("network_inventory"), anomalies_df)


def related_incident_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each engineer note to a group of notes about the same incident."""
    return faults.group_related_incidents(Exports(spark, data_dir).notes())


def plan_experience_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily customer experience metrics by tariff plan."""
    exports = Exports(spark, data_dir)
    return customers.aggregate_daily_experience_by_plan(
        exports.raw("call_records"), exports.raw("subscribers")
    )


def care_calls_after_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the caller's calls and drops in the week ending on each care transcript's date."""
    exports = Exports(spark, data_dir)
    return customers.summarize_drops_before_care_calls(
        exports.transcripts(), exports.calls()
    )
