"""Operations dashboard queries, covering dates from 30 days before ``as_of`` onwards."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cellwatch.jobs.dashboard import refresh
from cellwatch.plans import dashboard
from cellwatch.queries.exports import REPORT_DATE, Exports
from cellwatch.sources.lake import Lake


def network_trend(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the network-wide daily null rate, drop rate and call volume."""
    return dashboard.network_trend(Exports(spark, data_dir).health(), as_of)


def cell_health_trend(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return daily null rate, drop rate and volume per cell, by descending date and null rate."""
    return dashboard.compute_cell_health_trend(Exports(spark, data_dir).health(), as_of)


def worst_cells(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the ten cells with the highest mean null rate, including their drop rates."""
    return dashboard.rank_cells_by_null_rate(Exports(spark, data_dir).health(), as_of)


def top_cells_null_rate(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the bar chart data for the ten cells with the highest mean null rate."""
    return dashboard.top_cells(Exports(spark, data_dir).health(), as_of)


def kpi_trend(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the network-wide daily throughput and success rates."""
    return dashboard.kpi_trend(Exports(spark, data_dir).performance(), as_of)


def kpi_trend_by_technology(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return daily throughput and success rates per technology."""
    return dashboard.compute_kpi_trend_by_technology(
        Exports(spark, data_dir).performance(), as_of
    )


def dashboard_refresh(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Write the four dashboard datasets and return the data points for all seven charts."""
    exports = Exports(spark, data_dir)
    return refresh(Lake.scratch(spark), exports.health(), exports.performance(), as_of)
