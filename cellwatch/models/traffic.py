"""Call traffic models: clustering cells by hourly profile and forecasting next week's volume."""

from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwatch.operators.baselines import history_before
from cellwatch.runtime.scratch import materialize
from cellwatch.runtime.session import run_concurrently

HOURS = range(24)

# K-means can converge to a poor local optimum, so try several seeds and keep the lowest cost.
_SEEDS = (1, 2, 3)
# Half-life of the exponential decay applied to historical days in a forecast.
_HALF_LIFE_DAYS = 21.0
# Relative weight of workdays in a weekend forecast, and vice versa.
_OTHER_DAY_TYPE_WEIGHT = 0.02


def compute_hourly_profiles(calls: DataFrame, min_calls: int = 24) -> DataFrame:
    """Compute the hourly call distribution and peak hour of cells with at least ``min_calls``."""
    counts = calls.groupBy("cell_tower_id").agg(
        F.count("*").alias("total_calls"),
        F.array(*[F.count_if(F.col("hour") == hour) for hour in HOURS]).alias(
            "by_hour"
        ),
    )
    return counts.filter(F.col("total_calls") >= min_calls).select(
        "cell_tower_id",
        "total_calls",
        (F.array_position("by_hour", F.array_max("by_hour")) - 1)
        .cast("int")
        .alias("peak_hour"),
        F.transform("by_hour", lambda count: count / F.col("total_calls")).alias(
            "profile"
        ),
    )


def cluster_cells(calls: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster cells by hourly profile and compute each cell's ``distance`` to its centroid."""
    profiles = materialize(compute_hourly_profiles(calls))
    if profiles.isEmpty():
        clustered = profiles.withColumn("cluster", F.lit(0))
    else:
        points = profiles.withColumn("features", array_to_vector("profile"))
        params = {
            "initSteps": 4,
            "maxIter": 300,
            "tol": 0.0,
            "predictionCol": "cluster",
        }
        estimators = [KMeans(k=num_clusters, seed=seed, **params) for seed in _SEEDS]
        models = run_concurrently(
            calls.sparkSession,
            *[partial(estimator.fit, points) for estimator in estimators]
        )
        clustered = min(models, key=lambda model: model.summary.trainingCost).transform(
            points
        )

    centroids = clustered.groupBy("cluster").agg(
        F.array(*[F.avg(F.col("profile")[hour]) for hour in HOURS]).alias("centre")
    )
    squared_diffs = F.zip_with(
        "profile", "centre", lambda share, mean: (share - mean) * (share - mean)
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    # Safe to broadcast: there is only one centroid per cluster.
    return clustered.join(F.broadcast(centroids), "cluster").select(
        "cell_tower_id",
        "total_calls",
        "peak_hour",
        "cluster",
        distance.alias("distance"),
    )


def forecast_calls(
    health: DataFrame,
    start_date: date,
    horizon_days: int = 7,
    min_history_days: int = 14,
) -> DataFrame:
    """Return ``forecast_calls`` per cell for ``horizon_days`` days from ``start_date``.

    The forecast is an exponentially weighted mean of the cell's earlier days, favouring the same
    day type (workday or weekend). A cell with no activity in the past week is forecast as zero.
    """
    is_weekend = F.weekday("event_date") >= 5
    age_days = F.datediff(F.lit(start_date), "event_date")
    recency_weight = F.pow(0.5, age_days / _HALF_LIFE_DAYS)

    def compute_weighted_mean(is_same_day_type: Column) -> Column:
        weight = recency_weight * F.when(is_same_day_type, 1.0).otherwise(
            _OTHER_DAY_TYPE_WEIGHT
        )
        return F.try_divide(F.sum(weight * F.col("total_calls")), F.sum(weight))

    cell_baselines = (
        history_before(health, start_date)
        .groupBy("cell_tower_id")
        .agg(
            F.count("*").alias("known_days"),
            (F.min(age_days) > 7).alias("silent"),
            compute_weighted_mean(is_weekend).alias("weekend_level"),
            compute_weighted_mean(~is_weekend).alias("workday_level"),
        )
        .filter(F.col("known_days") >= min_history_days)
    )
    forecast_dates = F.sequence(
        F.lit(start_date), F.date_add(F.lit(start_date), horizon_days - 1)
    )
    forecast = (
        F.when(F.col("silent"), 0.0)
        .when(is_weekend, F.col("weekend_level"))
        .otherwise(F.col("workday_level"))
    )
    return cell_baselines.withColumn("event_date", F.explode(forecast_dates)).select(
        "cell_tower_id", "event_date", forecast.alias("forecast_calls")
    )


def backtest_forecast(health: DataFrame, start_date: date) -> DataFrame:
    """Return a past week's forecast with actual counts and a seasonal naive (7-day lag) baseline."""
    join_keys = ["cell_tower_id", "event_date"]
    counts = materialize(health.select(*join_keys, "total_calls"))
    lagged_counts = counts.withColumn("event_date", F.date_add("event_date", 7))
    return (
        forecast_calls(counts, start_date)
        .join(
            counts.withColumnRenamed("total_calls", "actual_calls"), join_keys, "left"
        )
        .join(
            lagged_counts.withColumnRenamed("total_calls", "naive_calls"),
            join_keys,
            "left",
        )
        .select(*join_keys, "actual_calls", "naive_calls", "forecast_calls")
        .fillna(0, ["actual_calls", "naive_calls"])
    )
