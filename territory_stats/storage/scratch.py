"""Intermediate results that survive executor loss.

They are stored in the shared directory configured by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from territory_stats.storage import files


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting it on first use.

    It must be configured on a cluster. In local mode it defaults to a temporary directory that is
    removed when the application ends.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        directory = spark.conf.get("spark.checkpoint.dir", None)
        if not directory:
            if context.master.split("[")[0] != "local":
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share"
                )
            directory = files.new_temporary_folder(
                spark, f"file:{tempfile.gettempdir()}", "scratch"
            )
        context.setCheckpointDir(directory)
    return context.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, defaulting to a new temporary directory scoped to the application."""
    if output_dir is not None:
        return output_dir.rstrip("/")
    return files.new_temporary_folder(spark, get_checkpoint_dir(spark), "output")


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so that repeated reads don't recompute them."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block; lost partitions are recomputed.

    Materializing the cache eagerly also gives the planner accurate sizes for join selection.
    """
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()
