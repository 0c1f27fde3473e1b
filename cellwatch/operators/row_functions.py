"""Apply user-defined Python functions with row-level error handling."""

from collections.abc import Callable, Iterator, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cellwatch.runtime.session import get_parallelism

RowFunction = Callable[[dict[str, Any]], Mapping[str, Any]]


def apply_to_rows(
    df: DataFrame, func: RowFunction, return_schema: str, keep: list[str]
) -> DataFrame:
    """Apply ``func`` to each row and return the ``keep`` columns, its results and ``error``.

    The function takes the row as a dict and returns a dict matching ``return_schema``. If it raises
    or returns an incompatible value, that row gets null results and the message in ``error``.
    """
    result_schema = StructType.fromDDL(return_schema).add("error", "string")
    result_type = pa.struct(to_arrow_schema(result_schema))

    def try_apply(row: dict[str, Any]) -> pa.StructScalar:
        try:
            return pa.scalar({**func(row), "error": None}, result_type)
        except Exception as exc:
            return pa.scalar({"error": str(exc) or type(exc).__name__}, result_type)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = pa.array(
                [try_apply(row) for row in batch.to_pylist()], result_type
            )
            columns = [*batch.select(keep).columns, *results.flatten()]
            yield pa.record_batch(columns, names=[*keep, *result_schema.names])

    # The function may be slow (e.g. a model call), so repartition even small inputs across all cores.
    repartitioned_df = df.repartition(get_parallelism(df.sparkSession))
    return repartitioned_df.mapInArrow(
        process_batches, StructType([*df.select(keep).schema, *result_schema])
    )
