"""Helpers for running streaming queries that store their output and checkpoints in a workspace."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from launchcast.sources.storage import temporarily_stored
from launchcast.sources.workspace import Workspace


def run(
    writer: DataStreamWriter,
    workspace: Workspace,
    name: str,
    trigger_interval: str | None = None,
) -> None:
    """Process all new data since the last run and stop, or run indefinitely if ``trigger_interval`` is set."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    query = (
        writer.option("checkpointLocation", workspace.path(f"progress/{name}"))
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def foreach_batch_writer(
    stream_df: DataFrame,
    write_batch: Callable[[int, DataFrame], None],
    reduce: Callable[[DataFrame], DataFrame] | None = None,
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch's ID and rows to ``write_batch``, applying ``reduce`` first if set.

    Batches may be replayed, so ``write_batch`` must be idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits state when the batch is computed, so do that exactly once, however often it is read afterwards.
        with temporarily_stored(
            reduce(batch_df) if reduce else batch_df
        ) as materialized_df:
            write_batch(batch_id, materialized_df)

    return stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
