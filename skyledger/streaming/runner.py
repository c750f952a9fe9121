"""Helper for starting streaming queries that checkpoint to a warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skyledger.storage.warehouse import Warehouse


def start_foreach_batch(
    stream_df: DataFrame,
    warehouse: Warehouse,
    checkpoint_name: str,
    process_batch: Callable[[DataFrame, Warehouse], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Start an update-mode query that calls ``process_batch`` on each micro-batch.

    ``process_batch`` must be idempotent. With a trigger ``interval`` such as ``"1 minute"``, the
    query keeps running. Without one, it processes all available data in micro-batches and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", warehouse.checkpoint_path(checkpoint_name))
        .trigger(**trigger)
        .foreachBatch(lambda batch_df, _: process_batch(batch_df, warehouse))
        .start()
    )
