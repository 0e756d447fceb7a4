"""Helpers shared by the unemployment jobs for extracting quarterly cells from report sheets.

A sheet has three preamble records, a header, one record per area and four footer records.
Releases overlap and contain revisions, so the latest sheet containing a quarter takes precedence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, get, lit, posexplode, transform

from territory_stats.functions.codes import (
    parse_quarter,
    quarter_label,
    quarter_number,
    quarter_year,
)
from territory_stats.functions.numbers import cast_lenient
from territory_stats.functions.text import is_blank, zero_pad
from territory_stats.operators.aggregates import get_latest_rows
from territory_stats.operators.reshape import union_tables
from territory_stats.operators.sheets import column_index, promote_header, trim_footer
from territory_stats.plans.keys import CODE, SHEET_RECENCY
from territory_stats.sources.sheets import scan_sheet

# Report layout.
DEPARTMENT_SHEET = "Département"
REGION_SHEET = "Région"
HEADER_IDX = 3
FOOTER_RECORDS = 4
CODE_HEADING = "Code"
LABEL_HEADING = "Libellé"

DEPARTMENT_QUARTER_KEY = [CODE, "quarter"]


def read_quarter_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all department sheets and unpivot them with ``explode_quarter_cells``."""
    return explode_quarter_cells(scan_sheet(spark, data_dir, [DEPARTMENT_SHEET]))


def explode_quarter_cells(sheets: DataFrame) -> DataFrame:
    """Unpivot quarter columns into rows, keeping blank cells and dropping records with no code."""
    records_df = promote_header(
        trim_footer(sheets, FOOTER_RECORDS),
        HEADER_IDX,
        code_idx=column_index(CODE_HEADING),
        quarters=transform("header", parse_quarter),
    )
    code = get("cells", "code_idx")
    cells_df = records_df.filter(~is_blank(code)).select(
        *SHEET_RECENCY,
        "file_name",
        "sheet_name",
        "row_idx",
        "cells",
        zero_pad(code).alias(CODE),
        posexplode("quarters").alias("col_idx", "quarter"),
    )
    cell_text = get("cells", "col_idx")
    return cells_df.filter(col("quarter").isNotNull()).select(
        *SHEET_RECENCY,
        "file_name",
        "sheet_name",
        "row_idx",
        *DEPARTMENT_QUARTER_KEY,
        cell_text.alias("cell_text"),
        cast_lenient(cell_text).alias("rate"),
    )


def compute_sheet_rates(cells_df: DataFrame) -> DataFrame:
    """Compute the mean ``rate`` per sheet, department and quarter; null if no value is numeric."""
    return cells_df.groupBy(*DEPARTMENT_QUARTER_KEY, *SHEET_RECENCY).agg(
        avg("rate").alias("rate"), count("rate").alias("numbers")
    )


def current_rates(cells_df: DataFrame) -> DataFrame:
    """Apply ``compute_sheet_rates`` to the latest sheet for each department and quarter."""
    return compute_sheet_rates(
        get_latest_rows(cells_df, DEPARTMENT_QUARTER_KEY, SHEET_RECENCY)
    )


def read_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current ``rate`` per department and ``quarter``, dropping null rates."""
    rates_df = current_rates(read_quarter_cells(spark, data_dir))
    return rates_df.filter(col("rate").isNotNull()).select(
        *DEPARTMENT_QUARTER_KEY, "rate"
    )


def calendar_quarter(year_column: str = "annee") -> list[Column]:
    """Split the ``quarter`` index into year and ``quarter_no`` columns."""
    return [
        quarter_year("quarter").alias(year_column),
        quarter_number("quarter").alias("quarter_no"),
    ]


def get_sheet_rejects(sheets: DataFrame) -> DataFrame:
    """Return rejects for sheets with no code column and for non-blank, non-numeric rate cells."""
    missing_code_df = sheets.filter(
        column_index(CODE_HEADING, get("records", HEADER_IDX)).isNull()
    )
    non_numeric_df = explode_quarter_cells(sheets).filter(
        col("rate").isNull() & ~is_blank("cell_text")
    )
    return union_tables(
        [
            missing_code_df.select(
                lit("no_code_column").alias("reason"), "sheet_id", "file_name"
            ),
            non_numeric_df.select(
                lit("not_a_number").alias("reason"),
                "sheet_id",
                "file_name",
                "row_idx",
                CODE,
                quarter_label("quarter").alias("column_name"),
                "cell_text",
            ),
        ]
    )
