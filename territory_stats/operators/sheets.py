"""Position-based operations on report sheets.

A sheet is one row whose ``records`` column holds its records in order, each an array of cells.
Positions are therefore array indices, and none of these operations requires a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    get,
    greatest,
    lit,
    nullif,
    posexplode,
    size,
)


def explode_sheets(sheets: DataFrame) -> DataFrame:
    """Explode sheets into one row per record, with a zero-based ``row_idx`` and its ``cells``."""
    return sheets.select("*", posexplode("records").alias("row_idx", "cells")).drop(
        "records"
    )


def trim_footer(sheets: DataFrame, num_records: int) -> DataFrame:
    """Drop the last ``num_records`` records of each sheet, regardless of content."""
    trimmed_length = greatest(size("records") - num_records, lit(0))
    return sheets.withColumn("records", F.slice("records", 1, trimmed_length))


def promote_header(
    sheets: DataFrame, header_idx: int, **derived_columns: Column
) -> DataFrame:
    """Return one row per record after ``header_idx``, with its sheet's ``header`` attached.

    ``derived_columns`` adds columns that are computed from ``header`` once per sheet.
    """
    with_header = sheets.withColumn("header", get("records", header_idx)).withColumns(
        derived_columns
    )
    return explode_sheets(with_header).filter(col("row_idx") > header_idx)


def column_index(column_name: str, header: Column | str = "header") -> Column:
    """Return the zero-based index of the first exact match in ``header``, or null if absent."""
    return (nullif(array_position(header, column_name), lit(0)) - 1).cast("int")
