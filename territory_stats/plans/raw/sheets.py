"""Ingest report sheets as a grid of records, or unpivot them to long format."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, posexplode

from territory_stats.functions.text import zero_pad
from territory_stats.operators.sheets import (
    column_index,
    promote_header,
    explode_sheets,
    trim_footer,
)
from territory_stats.plans.silver.sheet_cells import (
    CODE_HEADING,
    FOOTER_RECORDS,
    HEADER_IDX,
    LABEL_HEADING,
)
from territory_stats.sources.sheets import scan_sheet
from territory_stats.storage.publishing import TablePlan, publish

GRID_COLUMNS = ["sheet_id", "row_idx", "file_name", "sheet_name", "cells"]


def raw_sheet_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sheets: Sequence[str] | None = None,
) -> DataFrame:
    """Write every record of the named exported sheets (all by default), preserving their order.

    Preamble, blank lines and notes are kept so that row indexes match the source. Empty cells are
    null, and short records are not padded.
    """
    grid_df = explode_sheets(scan_sheet(spark, data_dir, sheets)).select(*GRID_COLUMNS)
    return publish(TablePlan("raw/sheet_grid", grid_df), output_dir).read()


def sheet_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each wide sheet to one row per cell, keeping empty cells and unknown columns.

    All sheets are read, each with its own header. Values remain strings and releases are not
    deduplicated, so the output shows what was published before any cleaning.
    """
    records = promote_header(
        trim_footer(scan_sheet(spark, data_dir), FOOTER_RECORDS),
        HEADER_IDX,
        code_idx=column_index(CODE_HEADING),
        label_idx=column_index(LABEL_HEADING),
    )
    cells = records.filter(col("code_idx").isNotNull()).select(
        "*", posexplode("header").alias("col_idx", "column_name")
    )
    return cells.filter(~col("column_name").isin(CODE_HEADING, LABEL_HEADING)).select(
        "sheet_id",
        "row_idx",
        "col_idx",
        zero_pad(get("cells", "code_idx")).alias("area_code"),
        get("cells", "label_idx").alias("area_label"),
        "column_name",
        get("cells", "col_idx").alias("cell_text"),
    )
