"""Streaming sinks with exactly-once semantics across restarts.

Each sink function returns an unstarted writer. Use ``run_available_now`` to process the available
input and stop, or ``writer.trigger(processingTime=...).start()`` to keep it running. A stream's
checkpoint is stored in its table's folder, so it can't be paired with the wrong table.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from shopmirror.operators.totals import add_to_totals
from shopmirror.storage.snapshots import Snapshot


def append_to(df: DataFrame, path: str) -> DataStreamWriter:
    """Append to a Parquet table. Spark readers see only committed micro-batches."""
    return df.writeStream.format("parquet").options(
        path=path, checkpointLocation=f"{path}/_progress"
    )


def foreach_batch(
    df: DataFrame, target: Snapshot, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Pass each micro-batch and its ID to ``process_batch``, which must be idempotent."""
    checkpoint_path = f"{target.path}/_progress"
    return df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_path
    )


def accumulate_totals(
    df: DataFrame,
    totals: Snapshot,
    aggregate_batch: Callable[[DataFrame], DataFrame],
    group_cols: list[str],
    count_col: str,
) -> DataStreamWriter:
    """Aggregate each micro-batch and add the result to the stored totals.

    ``aggregate_batch`` builds a regular batch plan, so it can aggregate before joining and use
    adaptive query execution, neither of which a stateful streaming plan allows.
    """

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        if not add_to_totals(
            totals, aggregate_batch(batch_df), group_cols, count_col, batch_id
        ):
            # Consume the replayed batch, or upstream stateful operators won't rebuild their state.
            batch_df.write.save(format="noop", mode="overwrite")

    return foreach_batch(df, totals, update_totals)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process everything that has arrived since the last run, then stop."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
