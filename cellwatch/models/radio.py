"""Models that predict throughput and next-day degradation risk from radio readings."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellwatch.functions.numeric import is_finite
from cellwatch.runtime.scratch import materialize

THROUGHPUT = "dl_throughput_mbps"
LOAD = "dl_prb_utilization"
NOISE = "interference_level_dbm"
DEGRADATION_THRESHOLD = 0.95

# Keeps the regression solvable when load and interference are constant or collinear.
_RIDGE_PENALTY = 1e-9

# Daily features per cell, as (source column, aggregate function, valid minimum, valid maximum).
_DAY_FEATURES = {
    "mean_handover": ("handover_success_rate", F.avg, 0, 1),
    "mean_cssr": ("call_setup_success_rate", F.avg, 0, 1),
    "lowest_cssr": ("call_setup_success_rate", F.min, 0, 1),
    "mean_load": (LOAD, F.avg, 0, 1),
    "mean_noise": (NOISE, F.avg, -150, 0),
}


def fit_throughput(readings: DataFrame, min_readings: int = 100) -> DataFrame:
    """Fit throughput by least squares per technology: ``intercept``, ``per_load``, ``per_dbm``.

    With two predictors, the normal equations have a closed-form solution in terms of covariances,
    so one aggregation fits all technologies at once.
    """
    var_load, var_noise = (
        F.var_pop(x) * (1 + _RIDGE_PENALTY) + _RIDGE_PENALTY**2 for x in (LOAD, NOISE)
    )
    cov_load_noise = F.covar_pop(LOAD, NOISE)
    cov_load_target = F.covar_pop(LOAD, THROUGHPUT)
    cov_noise_target = F.covar_pop(NOISE, THROUGHPUT)
    determinant = var_load * var_noise - cov_load_noise * cov_load_noise
    load_coef = (
        cov_load_target * var_noise - cov_noise_target * cov_load_noise
    ) / determinant
    noise_coef = (
        cov_noise_target * var_load - cov_load_target * cov_load_noise
    ) / determinant
    intercept = F.avg(THROUGHPUT) - load_coef * F.avg(LOAD) - noise_coef * F.avg(NOISE)
    return (
        readings.groupBy("technology")
        .agg(
            F.count("*").alias("trained_on"),
            intercept.alias("intercept"),
            load_coef.alias("per_load"),
            noise_coef.alias("per_dbm"),
        )
        .filter(F.col("trained_on") >= min_readings)
    )


def compute_throughput_shortfall(readings: DataFrame, cutoff_date: date) -> DataFrame:
    """Return each cell's actual and expected throughput from ``cutoff_date`` onwards.

    The model is trained on earlier readings.
    """
    valid_readings = materialize(
        readings.filter(
            is_finite(THROUGHPUT) & is_finite(LOAD) & is_finite(NOISE)
        ).select("event_date", "cell_id", "technology", THROUGHPUT, LOAD, NOISE)
    )
    is_training = F.col("event_date") < F.lit(cutoff_date)
    linear_terms = F.col("per_load") * F.col(LOAD) + F.col("per_dbm") * F.col(NOISE)
    expected = F.col("intercept") + linear_terms
    return (
        valid_readings.filter(~is_training)
        .join(
            materialize(fit_throughput(valid_readings.filter(is_training))),
            "technology",
        )
        .groupBy("cell_id", "technology")
        .agg(
            F.count("*").alias("readings"),
            F.avg(THROUGHPUT).alias("actual_mbps"),
            F.avg(expected).alias("expected_mbps"),
            F.sqrt(F.avg(F.pow(expected - F.col(THROUGHPUT), 2))).alias("rmse_mbps"),
        )
    )


def cell_days(readings: DataFrame) -> DataFrame:
    """Aggregate daily features per cell, with a next-day ``degraded`` label (null if unknown)."""
    features = [
        agg_fn(F.when(F.col(metric).between(low, high), F.col(metric))).alias(name)
        for name, (metric, agg_fn, low, high) in _DAY_FEATURES.items()
    ]
    is_degraded = F.bool_or(F.col("call_setup_success_rate") < DEGRADATION_THRESHOLD)
    next_day_window = (
        Window.partitionBy("cell_id")
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(1, 1)
    )
    return (
        readings.groupBy("event_date", "cell_id")
        .agg(*features, is_degraded.alias("degraded"))
        .withColumn("degraded", F.max("degraded").over(next_day_window))
    )


def predict_degradation_risk(
    training: DataFrame, daily_features: DataFrame
) -> DataFrame:
    """Add ``risk`` to ``daily_features`` using a logistic regression fitted on ``training``.

    Missing features are imputed with their training mean. If the training set has fewer than two
    classes, every row gets the base rate.
    """
    labelled = training.withColumn("label", F.col("degraded").cast("double"))
    means = labelled.agg(
        *[F.avg(name).alias(name) for name in ["label", *_DAY_FEATURES]]
    ).first()
    if means.label in (None, 0.0, 1.0):
        return daily_features.withColumn("risk", F.lit(means.label or 0.0))

    imputed = {
        name: F.coalesce(name, F.lit(means[name] or 0.0)) for name in _DAY_FEATURES
    }
    assembler = VectorAssembler(inputCols=list(imputed), outputCol="features")
    examples = assembler.transform(labelled.withColumns(imputed))
    model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(examples)
    # Send only the coefficients to the tasks. The model's training summary references the session,
    # which cannot be serialized once it has observed a metric, as it does on every table write.
    linear_terms = [
        value * float(weight)
        for value, weight in zip(imputed.values(), model.coefficients)
    ]
    return daily_features.withColumn(
        "risk", 1 / (1 + F.exp(-sum(linear_terms, F.lit(model.intercept))))
    )


def backtest_degradation(readings: DataFrame, cutoff_date: date) -> DataFrame:
    """Train on days before ``cutoff_date`` and return the risk and actual outcome for the rest."""
    examples = materialize(cell_days(readings).dropna(subset="degraded"))
    is_training = F.col("event_date") < F.lit(cutoff_date)
    scored = predict_degradation_risk(
        examples.filter(is_training), examples.filter(~is_training)
    )
    return scored.select("event_date", "cell_id", "degraded", "risk")
