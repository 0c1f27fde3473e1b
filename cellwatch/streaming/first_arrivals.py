"""Deduplication across micro-batches, with no limit on how late a duplicate may arrive.

Spark's ``dropDuplicates`` keeps an arbitrary row within a batch, shuffles all duplicates of a row
to one task, and either evicts keys behind a watermark or holds all of them in memory. A
date-partitioned state table of seen keys has none of these limitations.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.operators.layout import Layout
from cellwatch.operators.ranking import first_per_key
from cellwatch.runtime.scratch import materialize
from cellwatch.sources.table import BATCH_ID, Table

_KEY_DATE = "key_date"


def deduplicate_across_batches(
    batch_df: DataFrame,
    batch_id: int,
    output_table: Table,
    keys: Sequence[str],
    order_by: Sequence[str],
    time_column: str,
) -> DataFrame:
    """Return the first row per key by ``order_by``, excluding keys seen in earlier batches.

    Seen keys are tracked per ``output_table``. ``time_column`` must be constant within a key, as
    only the state partitions for its dates are read. A replayed batch returns the same rows,
    because it ignores its own state entries.
    """
    state_table = Table(
        output_table.spark, f"{output_table.path}/seen", Layout(_KEY_DATE)
    )
    dated_df = batch_df.withColumn(_KEY_DATE, F.to_date(time_column))
    deduped_df = materialize(first_per_key(dated_df, keys, order_by))
    if state_table.exists():
        seen_keys = state_table.read(state_table.layout.count_rows(deduped_df)).filter(
            F.col(BATCH_ID) < batch_id
        )
        deduped_df = materialize(deduped_df.join(seen_keys, list(keys), "left_anti"))
    state_table.append(
        deduped_df.select(
            *keys, _KEY_DATE, F.lit(batch_id).cast("long").alias(BATCH_ID)
        )
    )
    return deduped_df.drop(_KEY_DATE)
