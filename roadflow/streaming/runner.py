"""Streaming query startup and idempotent micro-batch sinks."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from roadflow.sources.folder_table import FolderTable


def start(
    writer: DataStreamWriter, checkpoint_path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query with a ``trigger_interval`` such as ``"1 minute"``; without one, process available data and stop.

    The checkpoint and the stream's tables must stay in sync: keep both or reset both.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )


def is_applied(table: FolderTable, batch_id: int) -> bool:
    """Return whether the batch is already committed to ``table``. Spark replays the last batch after a failure.

    The failure may have occurred between the commit and the file move, so any pending change is completed first.
    """
    table.complete_change()
    last_batch_id = table.progress().get("batch", -1)
    if batch_id < last_batch_id:
        raise RuntimeError(
            f"{table.root} is at batch {last_batch_id}, not {batch_id}: it had another checkpoint."
        )
    return batch_id == last_batch_id


def merge_into(
    stream_df: DataFrame,
    table: FolderTable,
    aggregate: Callable[[DataFrame], DataFrame],
    combine: Callable[[DataFrame], DataFrame],
) -> DataStreamWriter:
    """Merge each batch into ``table`` exactly once: ``aggregate`` it, then ``combine`` it with the existing rows."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not is_applied(table, batch_id):
            table.merge(aggregate(batch_df), combine, progress={"batch": batch_id})

    return stream_df.writeStream.foreachBatch(process_batch)


def write_batch(batch_df: DataFrame, root: str, batch_id: int) -> None:
    """Write a batch idempotently to an output that has no key. A replayed batch overwrites its own partition."""
    batch_df.write.mode("overwrite").parquet(f"{root}/batch={batch_id}")
