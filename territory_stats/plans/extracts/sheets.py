"""Extracts of the unemployment report sheets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, get

from territory_stats.functions.text import is_blank, zero_pad
from territory_stats.operators.sheets import (
    column_index,
    promote_header,
    explode_sheets,
    trim_footer,
)
from territory_stats.plans.keys import CODE
from territory_stats.plans.silver.sheet_cells import (
    CODE_HEADING,
    FOOTER_RECORDS,
    HEADER_IDX,
    LABEL_HEADING,
    explode_quarter_cells,
)
from territory_stats.plans.silver.unemployment import compute_annual_rates
from territory_stats.sources.sheets import scan_sheet


def named_sheet_grid(
    spark: SparkSession, data_dir: str, sheets: Sequence[str] | None = None
) -> DataFrame:
    """Return all records from the named sheets, or from every sheet by default."""
    records = explode_sheets(scan_sheet(spark, data_dir, sheets))
    return records.select("sheet_id", "sheet_name", "row_idx", "cells")


def sheets_without_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records from every sheet, excluding footers."""
    sheets = trim_footer(scan_sheet(spark, data_dir), FOOTER_RECORDS)
    return explode_sheets(sheets).select("sheet_id", "row_idx", "cells")


def area_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each data record's area code and label, resolving columns from its sheet's header."""
    sheets = trim_footer(scan_sheet(spark, data_dir), FOOTER_RECORDS)
    return promote_header(sheets, HEADER_IDX).select(
        "sheet_id",
        "row_idx",
        "sheet_name",
        get("cells", column_index(CODE_HEADING)).alias("written_code"),
        get("cells", column_index(LABEL_HEADING)).alias("area_label"),
    )


def area_code_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per sheet name and area code variant. Raw codes often lack the leading zero."""
    return (
        area_labels(spark, data_dir)
        .filter(~is_blank("written_code"))
        .groupBy(
            "sheet_name", zero_pad("written_code").alias("area_code"), "written_code"
        )
        .agg(count("*").alias("records"))
    )


def unemployment_by_area(
    spark: SparkSession, data_dir: str, sheets: Sequence[str] | None = None
) -> DataFrame:
    """Compute the mean unemployment rate per sheet name, area (region or department) and year."""
    cells = explode_quarter_cells(scan_sheet(spark, data_dir, sheets))
    return compute_annual_rates(cells, apart=["sheet_name"]).withColumnRenamed(
        CODE, "area_code"
    )
