"""Z-score anomaly detection for daily metrics, using a historical baseline per key.

The input has one row per key and ``event_date``, so group size is bounded by the number of days
even for hot keys. Scoring adds ``baseline_days``, ``baseline_mean``, ``baseline_stddev`` (the
sample standard deviation) and the unrounded ``z``, which is null when the baseline has too few
days or zero variance.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cellwatch.functions.numeric import TOLERANCE, nan_to_null, round_half_away
from cellwatch.functions.scoring import Direction, severity, z_score, zero_if_negligible

MIN_DAYS = 3


def history_before(daily_df: DataFrame, as_of: date) -> DataFrame:
    """Return all rows dated before ``as_of``, with no lower bound."""
    return daily_df.filter(F.col("event_date") < F.lit(as_of))


def trailing_days(daily_df: DataFrame, as_of: date, days: int = 30) -> DataFrame:
    """Return rows dated on or after ``as_of`` minus ``days``, with no upper bound."""
    return daily_df.filter(F.col("event_date") >= F.date_sub(F.lit(as_of), days))


def deviation(value: Column, window: WindowSpec | None = None) -> Column:
    """Aggregate to the sample standard deviation, exactly 0 for a constant of any magnitude."""
    stddev, min_value, max_value = (
        agg_func(value).over(window) if window else agg_func(value)
        for agg_func in (F.stddev_samp, F.min, F.max)
    )
    return zero_if_negligible(stddev * (min_value < max_value).cast("int"))


def compute_baseline(
    daily_df: DataFrame, keys: Sequence[str], min_days: int = MIN_DAYS, **metrics: str
) -> DataFrame:
    """Compute baseline statistics for each key with at least ``min_days`` days.

    Returns ``baseline_days``, plus ``mean_<label>`` and ``stddev_<label>`` for each
    ``label=column`` in ``metrics``.
    """
    agg_exprs = [F.count("*").alias("baseline_days")]
    for label, column in metrics.items():
        value = nan_to_null(F.col(column))
        agg_exprs += [
            F.avg(value).alias(f"mean_{label}"),
            deviation(value).alias(f"stddev_{label}"),
        ]
    return (
        daily_df.groupBy(*keys)
        .agg(*agg_exprs)
        .filter(F.col("baseline_days") >= min_days)
    )


def score_latest(
    daily_df: DataFrame,
    keys: Sequence[str],
    metric: str,
    as_of: date | Column,
    min_days: int = MIN_DAYS,
    if_silent: float | None = None,
) -> DataFrame:
    """Score the table's latest date against a baseline of the days before ``as_of``.

    Returns one row per key with at least ``min_days`` baseline days. A key with no row on the
    latest date is flagged ``silent``: its metric is ``if_silent`` and its other value columns are
    null. If ``as_of`` is after the latest date, the scored day is included in its own baseline,
    which limits ``|z|`` to ``(n - 1) / sqrt(n)``.
    """
    value_cols = [
        name for name in daily_df.columns if name not in (*keys, "event_date")
    ]
    in_baseline = F.col("event_date") < F.lit(as_of)
    baseline_value = F.when(in_baseline, nan_to_null(F.col(metric)))
    stats_df = daily_df.groupBy(*keys).agg(
        F.max(F.struct("event_date", *value_cols)).alias("newest"),
        F.count_if(in_baseline).alias("baseline_days"),
        F.avg(baseline_value).alias("baseline_mean"),
        deviation(baseline_value).alias("baseline_stddev"),
    )
    # Taking the max of the whole row, not just the date, gives the subquery the same columns as the
    # main plan. Spark then reuses the upstream shuffles and computes ``daily_df`` only once.
    latest_date = stats_df.select(
        F.max(F.struct("newest.event_date", "*"))["event_date"]
    ).scalar()
    is_silent = F.col("newest.event_date") < F.col("event_date")
    latest_df = (
        stats_df.filter(F.col("baseline_days") >= min_days)
        .withColumn("event_date", latest_date)
        .withColumns(
            {name: F.when(~is_silent, F.col("newest")[name]) for name in value_cols}
        )
        .withColumns(
            {
                "silent": is_silent,
                metric: F.when(is_silent, if_silent).otherwise(F.col(metric)),
            }
        )
    )
    return _with_z_score(latest_df.drop("newest"), metric, min_days)


def score_history(daily_df: DataFrame, keys: Sequence[str], metric: str) -> DataFrame:
    """Score each day against its key's full history, including that day."""
    return _score_over_window(daily_df, Window.partitionBy(*keys), metric, min_days=2)


def score_rolling(
    daily_df: DataFrame,
    keys: Sequence[str],
    metric: str,
    days: int | None = 30,
    min_days: int = MIN_DAYS,
) -> DataFrame:
    """Score each day against the preceding ``days`` calendar days, or all earlier days if None."""
    start = Window.unboundedPreceding if days is None else -days
    window = (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(start, -1)
    )
    return _score_over_window(daily_df, window, metric, min_days)


def _score_over_window(
    daily_df: DataFrame, window: WindowSpec, metric: str, min_days: int
) -> DataFrame:
    value = nan_to_null(F.col(metric))
    baseline_df = daily_df.withColumns(
        {
            "baseline_days": F.count("*").over(window),
            "baseline_mean": F.avg(value).over(window),
            "baseline_stddev": deviation(value, window),
        }
    )
    return _with_z_score(baseline_df, metric, min_days)


def _with_z_score(df: DataFrame, metric: str, min_days: int) -> DataFrame:
    z = z_score(F.col(metric), F.col("baseline_mean"), F.col("baseline_stddev"))
    return df.withColumn("z", F.when(F.col("baseline_days") >= min_days, z))


def assign_severity(scored_df: DataFrame, direction: Direction = "both") -> DataFrame:
    """Add ``severity`` (null for normal days) and round the z-score and baseline for display."""
    return scored_df.withColumns(
        {
            "baseline_mean": round_half_away("baseline_mean", 4),
            "baseline_stddev": round_half_away("baseline_stddev", 4),
            "z_score": round_half_away("z", 2),
            "severity": severity(F.col("z"), direction),
        }
    )


def filter_anomalies(scored_df: DataFrame, direction: Direction = "both") -> DataFrame:
    """Assign ``severity`` and return the rows where it is not null."""
    return assign_severity(scored_df, direction).filter(F.col("severity").isNotNull())


def compute_sigma_clipped_baseline(
    daily_df: DataFrame,
    keys: Sequence[str],
    metric: str,
    sigma_threshold: float = 3.0,
    min_days: int = MIN_DAYS,
) -> DataFrame:
    """Compute each key's baseline after iteratively removing outlier days until convergence.

    A key's daily values fit in one array, so all iterations run in one expression after a single
    shuffle. Every iteration but the last removes a day, so the day count bounds the iterations.
    """

    def clip_outliers(state: Column, _: Column) -> Column:
        max_deviation = sigma_threshold * state["stddev"] + TOLERANCE

        def update_state(remaining: Column) -> Column:
            has_converged = F.size(remaining) == F.size(state["kept"])
            converged_state = state.withField("settled", F.lit(True))
            return F.when(has_converged, converged_state).otherwise(
                _clipping_state(remaining, state["passes"] + 1)
            )

        inliers = F.filter(
            state["kept"], lambda value: F.abs(value - state["mean"]) <= max_deviation
        )
        return F.when(state["settled"], state).otherwise(_let(inliers, update_state))

    daily_values = F.col("days")
    series_df = daily_df.groupBy(*keys).agg(
        F.sort_array(F.collect_list(nan_to_null(F.col(metric)))).alias("days")
    )
    clipped_df = series_df.filter(F.size(daily_values) >= min_days).withColumn(
        "final",
        F.aggregate(
            daily_values, _clipping_state(daily_values, F.lit(0)), clip_outliers
        ),
    )
    return clipped_df.select(
        *keys,
        F.col("final.passes").alias("rounds"),
        F.size("final.kept").cast("long").alias("kept_days"),
        (F.size(daily_values) - F.size("final.kept"))
        .cast("long")
        .alias("removed_days"),
        F.col("final.mean").alias("baseline_mean"),
        zero_if_negligible(F.col("final.stddev")).alias("baseline_stddev"),
    )


def _clipping_state(values: Column, iterations: Column) -> Column:
    count = F.size(values)

    def build_state(mean: Column) -> Column:
        sum_of_squares = F.aggregate(
            values, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean)
        )
        return F.struct(
            values.alias("kept"),
            mean.alias("mean"),
            F.sqrt(F.try_divide(sum_of_squares, count - 1)).alias("stddev"),
            iterations.alias("passes"),
            (count < 2).alias("settled"),
        )

    return _let(
        F.try_divide(F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x), count),
        build_state,
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``func``.

    Inside a lambda, Spark would otherwise re-evaluate the expression at every reference.
    """
    return F.transform(F.array(value), func)[0]
