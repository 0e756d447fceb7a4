"""Scale shuffle partition counts with input size to limit the data per task."""

from __future__ import annotations

import math
from collections.abc import Sequence
from statistics import fmean
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from territory_stats.storage import files

ROWS_PER_TASK = 300_000

# String data is 30 to 50 times larger in memory than in Parquet.
FILE_BYTES_PER_TASK = 4 * 1024 * 1024

# Each file size lookup is a storage request, so long file lists are sampled.
_MAX_SAMPLED_FILES = 200

# Up to this many partitions, Spark by default writes a shuffle without buffering rows in memory.
_BYPASS_MERGE_THRESHOLD = 200


def repartition_by_file_size(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repartition by ``key``, deriving the partition count from the size of the input files.

    Spark splits a scan by compressed bytes. The resulting partitions are far too large for
    operations that buffer all their rows, such as a sort or a high-cardinality aggregation.
    """
    spark = rows.sparkSession
    paths = sorted(rows.inputFiles())
    if not paths:
        return rows.repartition(*key)
    sampled_paths = paths[:: math.ceil(len(paths) / _MAX_SAMPLED_FILES)]
    estimated_bytes = len(paths) * fmean(
        files.size(spark, unquote(path)) for path in sampled_paths
    )
    return rows.repartition(
        _task_count(spark, estimated_bytes / FILE_BYTES_PER_TASK), *key
    )


def estimate_task_count(rows: DataFrame) -> int:
    """Estimate the number of tasks needed. Runs a count, so ``rows`` should be cheap to read."""
    return _task_count(rows.sparkSession, rows.count() / ROWS_PER_TASK)


def _task_count(spark: SparkSession, shares: float) -> int:
    """Return the task count for an input that is ``shares`` times the target task size.

    Tasks shrink to as little as a tenth of the target if cores would otherwise be idle, and grow
    to as much as four times the target to stay within the shuffle bypass merge threshold.
    """
    usable_cores = min(spark.sparkContext.defaultParallelism, 10 * shares)
    return math.ceil(
        max(2, usable_cores, min(shares, _BYPASS_MERGE_THRESHOLD), shares / 4)
    )
