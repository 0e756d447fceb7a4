"""Readers for report sheets exported as CSV.

These sheets have a positional layout, but Spark's CSV reader skips blank lines and does not track
record numbers. Each sheet is therefore parsed into records and cells within a single row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    struct,
    transform,
    when,
)

from territory_stats.operators.columns import (
    evaluate_once,
    require_columns,
    with_defaults,
)
from territory_stats.sources import tables

SHEET_COLUMNS = ["sheet_id", "file_name", "sheet_name", "published_at", "csv_text"]

# A quote only opens a quoted field at the start of a cell. Possessive quantifiers keep matching
# linear and non-recursive regardless of input length.
_QUOTED = r'"(?:[^"]++|"")*+"'
_RECORD = rf'\G(?!\z)((?:[^"\r\n]++|(?<![^,\n]){_QUOTED}|"|\r(?!\n))*+)(?:\r?\n|\z)'
_CELL = rf"\G,((?:{_QUOTED})?+[^,]*+)"


def read_sheet_texts(
    spark: SparkSession, data_dir: str, sheet_names: Sequence[str] | None = None
) -> DataFrame:
    """Read the unparsed sheets whose names exactly match ``sheet_names`` (all by default).

    The source is the ``report_sheets`` table or the files at ``report_sheets/sheet=<name>/<file>``.
    """
    if tables.should_read_table(spark, data_dir, "report_sheets"):
        raw_df = tables.read_table(spark, data_dir, "report_sheets", SHEET_COLUMNS)
    else:
        raw_df = tables.read_landed_texts(
            spark, f"{data_dir}/report_sheets", "sheet"
        ).select(
            tables.landed_file_id().alias("sheet_id"),
            col("_metadata.file_name").alias("file_name"),
            col("sheet").alias("sheet_name"),
            tables.landed_file_mtime().alias("published_at"),
            tables.landed_text().alias("csv_text"),
        )
    if sheet_names is not None:
        raw_df = raw_df.filter(col("sheet_name").isin(list(sheet_names)))
    return tables.spread(raw_df.select(*SHEET_COLUMNS), "sheet_id")


def parse_sheets(raw_df: DataFrame) -> DataFrame:
    """Replace ``csv_text`` with ``records``: arrays of unquoted cells, with empty cells as null."""
    lines = regexp_extract_all(coalesce("csv_text", lit("")), lit(_RECORD), 1)
    return evaluate_once(raw_df, "records", transform(lines, _cells)).drop("csv_text")


def scan_sheet(
    spark: SparkSession, data_dir: str, sheet_names: Sequence[str] | None = None
) -> DataFrame:
    """Read and parse the named sheets (all by default), one row each with ordered ``records``."""
    return parse_sheets(read_sheet_texts(spark, data_dir, sheet_names))


def as_sheets(raw_df: DataFrame, sheet_name: str) -> DataFrame:
    """Filter the input to ``sheet_name`` and normalize it to the ``scan_sheet`` output format.

    ``raw_df`` must have ``csv_text``, ``records``, or both ``row_idx`` and ``cells``. Input without
    sheet identifier columns is treated as a single release of the requested sheet.
    """
    defaults = {
        "sheet_id": lit(0).cast("long"),
        "file_name": lit(""),
        "sheet_name": lit(sheet_name),
        "published_at": lit(None).cast("timestamp_ntz"),
    }
    sheets = with_defaults(raw_df, defaults).filter(col("sheet_name") == sheet_name)
    if "records" in raw_df.columns:
        return sheets
    if "csv_text" in raw_df.columns:
        return parse_sheets(sheets)
    grid_df = require_columns(
        sheets, ["row_idx", "cells"], "A table of sheets without csv_text"
    )
    sorted_records = array_sort(collect_list(struct("row_idx", "cells")))
    return grid_df.groupBy(*defaults).agg(sorted_records["cells"].alias("records"))


def _cells(record: Column) -> Column:
    raw_cells = regexp_extract_all(concat(lit(","), record), lit(_CELL), 1)
    cells = when(record.contains('"'), transform(raw_cells, _unquote)).otherwise(
        split(record, ",")
    )
    return transform(cells, lambda cell: when(cell != "", cell))


def _unquote(cell: Column) -> Column:
    unquoted = replace(cell.substr(lit(2), length(cell) - 2), lit('""'), lit('"'))
    return when(cell.startswith('"') & cell.endswith('"'), unquoted).otherwise(cell)
