"""Column expressions shared by all corpus operators."""

import pickle
from collections.abc import Callable

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20


def sanitize_text(name: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit(""))


def row_key() -> Column:
    """Build a 16-byte join key that distinguishes documents even with null or duplicate ids."""
    return F.struct(F.xxhash64("doc_id").alias("id"), F.xxhash64("text").alias("text"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


class _PickleByValue:
    """Pickles a value with its code, so it unpickles (unwrapped) without this package installed."""

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Each worker loads it once and reuses it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def make_batch_udf(
    spark: SparkSession, function: Callable[[list], list], return_type: str
) -> Callable[[Column], Column]:
    """Create a UDF from a function that maps a list of values to a list of the same length."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_batch(values: pa.Array) -> pa.Array:
        return pa.array(function(values.to_pylist()), arrow_type)

    return make_arrow_udf(spark, process_batch, return_type)


def make_arrow_udf(
    spark: SparkSession, function: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create a UDF from a function over Arrow arrays, called on batches of a few megabytes."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)

    def apply(values: pa.Array) -> pa.Array:
        return function(values)

    # Marked nondeterministic only to stop the optimizer repeating it in each filter and projection.
    return F.arrow_udf(apply, return_type).asNondeterministic()
