"""File-level statistics for measuring how well a stored table is clustered."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def compute_file_ranges(
    table_df: DataFrame, partition_col: str, columns: Sequence[str]
) -> DataFrame:
    """Return each data file's ``row_count`` and per-column min/max (``lowest_*``/``highest_*``)."""
    min_max_exprs = [
        agg_func(name).alias(f"{prefix}_{name}")
        for name in columns
        for prefix, agg_func in (("lowest", F.min), ("highest", F.max))
    ]
    return (
        table_df.withColumn("file", F.input_file_name())
        .groupBy(partition_col, "file")
        .agg(F.count("*").alias("row_count"), *min_max_exprs)
    )


def count_file_overlaps(
    ranges_df: DataFrame, partition_col: str, column: str
) -> DataFrame:
    """Count the files in each partition and the file pairs whose value ranges overlap.

    Ranges that only share an endpoint do not overlap. A sweep line over the output of
    ``compute_file_ranges`` counts the pairs without a self-join: each file overlaps the ranges that
    are open at its start. On ties, range ends sort first and range starts last; a single-value file
    sorts between them and never counts as open.
    """
    min_value = F.col(f"lowest_{column}")
    max_value = F.col(f"highest_{column}")
    open_delta = (min_value < max_value).cast("int")
    start_event = F.struct(
        min_value.alias("value"), open_delta.alias("step"), F.lit(True).alias("starts")
    )
    end_event = F.struct(
        max_value.alias("value"),
        (-open_delta).alias("step"),
        F.lit(False).alias("starts"),
    )
    preceding_window = (
        Window.partitionBy(partition_col)
        .orderBy("value", "step")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges_df.select(partition_col, F.inline(F.array(start_event, end_event)))
        .withColumn("open_files", F.zeroifnull(F.sum("step").over(preceding_window)))
        .filter("starts")
        .groupBy(partition_col)
        .agg(
            F.count("*").alias("files"), F.sum("open_files").alias("overlapping_files")
        )
    )
