"""Global sorting and row numbering, using range partitions rather than a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from territory_stats.functions.codes import department_sort_key
from territory_stats.functions.names import ColumnOrName, as_column
from territory_stats.storage.scratch import truncate_lineage


def sort_rows(df: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Sort ascending with nulls last. Codes compare as strings: 29, 2A, 2B, 30."""
    return df.orderBy(*[as_column(column).asc_nulls_last() for column in order])


def sort_departments(
    df: DataFrame, code_column: str, tiebreakers: Sequence[str] = ()
) -> DataFrame:
    """Sort by department number: 30, 971, 2A, 2B, and codes without a number last."""
    return sort_rows(df, [*department_sort_key(code_column), code_column, *tiebreakers])


def add_row_numbers(sorted_df: DataFrame, output_column: str) -> DataFrame:
    """Add consecutive row numbers, starting at 1, to a sorted DataFrame.

    Rows are numbered within each partition, then offset by the sizes of the preceding partitions.
    """
    indexed_df = truncate_lineage(
        sorted_df.withColumns(
            {"_part": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats = indexed_df.groupBy("_part").agg(
        F.min("_serial").alias("first"), count("*").alias("size")
    )
    # There is one row per partition, so the unpartitioned window and the broadcast stay small.
    preceding_rows = F.sum("size").over(Window.orderBy("_part")) - col("size")
    offsets = partition_stats.select(
        "_part", (preceding_rows + 1 - col("first")).alias("_shift")
    )
    return (
        indexed_df.join(broadcast(offsets), "_part")
        .withColumn(output_column, col("_serial") + col("_shift"))
        .drop("_part", "_serial", "_shift")
    )
