"""Approximate and ML queries. These have no SQL equivalents; tests check error bounds instead."""

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from cellwatch.models import notes, radio, traffic
from cellwatch.plans import estimates
from cellwatch.plans.silver import KPI_FEED
from cellwatch.queries.exports import FIRST_LOAD_DATE, REPORT_DATE, Exports


def approx_active_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily distinct callers, per cell and network-wide."""
    return estimates.active_subscribers(Exports(spark, data_dir).calls())


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of call duration per day and call type."""
    return estimates.estimate_duration_percentiles(Exports(spark, data_dir).calls())


def approx_noisy_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy-hitter devices in the SNMP trap feed, with approximate counts."""
    return estimates.find_noisy_devices(Exports(spark, data_dir).raw("snmp_traps"))


def cell_traffic_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cells into four clusters by daily traffic profile."""
    return traffic.cluster_cells(Exports(spark, data_dir).calls())


def cell_traffic_forecast(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return forecast and actual call volume per cell for the holdout week ending on ``as_of``."""
    return traffic.backtest_forecast(
        Exports(spark, data_dir).health(), as_of - timedelta(days=6)
    )


def _load_unrounded_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return replace(KPI_FEED, places={}).clean(
        Exports(spark, data_dir).raw("kpi_readings")
    )


def throughput_model(
    spark: SparkSession, data_dir: str, since: date = FIRST_LOAD_DATE
) -> DataFrame:
    """Compare each cell's actual and predicted throughput from ``since`` onwards.

    Predictions are based on cell load and interference.
    """
    return radio.compute_throughput_shortfall(
        _load_unrounded_readings(spark, data_dir), since
    )


def next_day_degradation_model(
    spark: SparkSession, data_dir: str, since: date = FIRST_LOAD_DATE
) -> DataFrame:
    """Predict next-day call setup degradation risk for each cell-day from ``since`` onwards."""
    return radio.backtest_degradation(_load_unrounded_readings(spark, data_dir), since)


def note_cause_classifier(
    spark: SparkSession, data_dir: str, since: date = FIRST_LOAD_DATE
) -> DataFrame:
    """Predict a cause for each note that is unlabelled or dated on or after ``since``."""
    return notes.suggest_causes(Exports(spark, data_dir).notes(), since)


def similar_past_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most similar engineer notes for each triage finding."""
    exports = Exports(spark, data_dir)
    return notes.find_similar_notes(
        exports.raw("triage_findings"), exports.searchable_notes()
    )
