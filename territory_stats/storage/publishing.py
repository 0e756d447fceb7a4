"""Publish a table and quarantine its rejected input."""

from __future__ import annotations

from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from territory_stats.concurrency import run_concurrently
from territory_stats.errors import RejectedRowsError
from territory_stats.storage.scratch import cached, resolve_output_dir
from territory_stats.storage.table import Table


@dataclass(frozen=True)
class TablePlan:
    """A table definition that has not been materialized yet.

    ``shared`` is an optional expensive upstream DataFrame used by both ``rows`` and ``rejects``.
    """

    name: str
    rows: DataFrame
    rejects: DataFrame | None = None
    shared: DataFrame | None = None

    def refuse_rejects(self) -> None:
        """Raise ``RejectedRowsError`` if any input would be quarantined."""
        if (
            self.rejects is not None
            and (sample_row := self.rejects.first()) is not None
        ):
            raise RejectedRowsError(f"{self.name} rejects input such as {sample_row}")


def get_quarantine_table(
    spark: SparkSession, output_dir: str, table_name: str
) -> Table:
    """Return the quarantine table that stores the rejected rows for ``table_name``."""
    return Table(spark, f"{output_dir}/quarantine/{table_name}")


def publish(
    draft: TablePlan, output_dir: str | None = None, strict: bool = False
) -> Table:
    """Overwrite the table and its quarantine. In strict mode, fail on any reject before writing."""
    spark = draft.rows.sparkSession
    target_dir = resolve_output_dir(spark, output_dir)
    table = Table(spark, f"{target_dir}/{draft.name}")
    write_tasks = [partial(table.replace, draft.rows)]
    with nullcontext() if draft.shared is None else cached(draft.shared):
        if strict:
            draft.refuse_rejects()
        if draft.rejects is not None:
            write_tasks.append(
                partial(
                    get_quarantine_table(spark, target_dir, draft.name).replace,
                    draft.rejects,
                )
            )
        run_concurrently(spark, write_tasks)
    return table
