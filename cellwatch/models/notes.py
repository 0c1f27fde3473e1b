"""Root cause classification and similarity search for engineer notes."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, Normalizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.functions.temporal import timestamp_literal
from cellwatch.functions.text import words
from cellwatch.operators import similarity
from cellwatch.operators.quality import split
from cellwatch.runtime.scratch import materialize

# Patterns to extract the engineer's label and to strip every line that could leak it.
CAUSE_LABEL_PATTERN = r"(?m)^CAUSE: ([a-z]*)"
CAUSE_LINE_PATTERN = r"(?m)^CAUSE:.*"

_WORD_BUCKETS = 2**15


def with_cause(notes: DataFrame) -> DataFrame:
    """Add each note's ``cause`` label (null if absent) and the ``words`` of its other lines."""
    return notes.withColumns(
        {
            "cause": F.nullif(
                F.regexp_extract("raw_text", CAUSE_LABEL_PATTERN, 1), F.lit("")
            ),
            "words": words(F.regexp_replace("raw_text", CAUSE_LINE_PATTERN, "")),
        }
    )


def predict_causes(training: DataFrame, notes: DataFrame) -> DataFrame:
    """Add ``predicted_cause`` to ``notes``. It is null if the training set is empty.

    The model is complement naive Bayes over L2-normalised hashed term frequencies (Rennie et al.,
    2003), which is robust to very long notes and class imbalance.
    """
    if training.isEmpty():
        return notes.withColumn("predicted_cause", F.lit(None).cast("string"))
    model = Pipeline(
        stages=[
            StringIndexer(
                inputCol="cause", outputCol="label", stringOrderType="alphabetAsc"
            ),
            HashingTF(inputCol="words", outputCol="counts", numFeatures=_WORD_BUCKETS),
            Normalizer(inputCol="counts", outputCol="features"),
            # Most hash buckets are empty, so add-one smoothing would dominate the weights.
            NaiveBayes(modelType="complement", smoothing=0.001),
        ]
    ).fit(training)
    indexer, *scoring_stages = model.stages
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_cause", labels=indexer.labels
    )
    predictions = PipelineModel([*scoring_stages, label_decoder]).transform(notes)
    return predictions.select(*notes.columns, "predicted_cause")


def suggest_causes(notes: DataFrame, cutoff_date: date) -> DataFrame:
    """Train on labelled notes modified before ``cutoff_date`` and predict causes for the rest."""
    prepared = materialize(
        with_cause(notes).select(
            F.col("source_file").alias("path"), "modification_time", "cause", "words"
        )
    )
    is_training = F.isnotnull("cause") & (
        F.col("modification_time") < timestamp_literal(cutoff_date)
    )
    return predict_causes(*split(prepared, is_training)).select(
        "path", "cause", "predicted_cause"
    )


def find_similar_notes(findings: DataFrame, notes: DataFrame, k: int = 3) -> DataFrame:
    """Return the ``k`` notes most similar to each finding's hypothesis and narrative text."""
    queries = findings.select(
        F.col("finding_id").alias("id"),
        F.concat_ws(" ", "root_cause_hypothesis", "narrative").alias("text"),
    )
    nearest = similarity.find_similar_texts(
        queries, notes.withColumnRenamed("path", "id"), k
    )
    return nearest.toDF("finding_id", "position", "path", "similarity")
