"""Run a streaming query until all available data has been processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from cellwatch.runtime.scratch import short_lived


def drain(
    stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str
) -> None:
    """Pass all available data to ``sink`` in micro-batches, then stop.

    After a failure, the next call replays the uncommitted batch with the same batch ID, so the sink
    must be idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived():
            sink(batch_df, batch_id)

    query = (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
