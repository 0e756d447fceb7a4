"""Shared helpers for running streaming jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from territory_stats.errors import InputError
from territory_stats.storage import files
from territory_stats.storage.scratch import cached
from territory_stats.storage.table import Table

BatchWriter = Callable[[DataFrame, int], object]


@dataclass(frozen=True)
class StreamJob:
    """A running streaming query and its target table."""

    query: StreamingQuery
    table: Table

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        self.query.awaitTermination()
        return self.table.read()


def start_job(
    updates: DataFrame,
    table: Table,
    write_batch: BatchWriter,
    interval: str | None = None,
) -> StreamJob:
    """Start a query that triggers every ``interval`` or, by default, until the source is drained.

    After a restart, Spark replays the unfinished batch with the same id. ``write_batch`` passes
    that id to its tables as the high-water mark, so each batch is applied exactly once.
    """
    checkpoint_dir = f"{table.path}/checkpoint"
    if table.mark is not None and not files.exists(table.spark, checkpoint_dir):
        raise InputError(
            f"{table.path} has no checkpoint to resume from; use a new output folder"
        )
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .foreachBatch(write_batch)
    )
    return StreamJob(writer.start(), table)


def with_materialized_batch(write_batch: BatchWriter) -> BatchWriter:
    """Wrap ``write_batch`` so that each batch is fully computed and cached before it is read.

    Stateful queries need this even if they read each batch only once: if a table skipped a replayed
    batch without consuming it, Spark would not commit that batch's state.
    """

    def materialize_and_write(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            write_batch(batch, batch_id)

    return materialize_and_write
