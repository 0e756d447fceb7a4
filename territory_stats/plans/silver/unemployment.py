"""Annual unemployment rates from quarterly report sheets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from territory_stats.operators.aggregates import annual_mean, get_latest_rows
from territory_stats.operators.columns import rename_columns
from territory_stats.operators.ordering import sort_rows
from territory_stats.plans.keys import CODE, DEPARTMENT_YEAR_KEY, SHEET_RECENCY
from territory_stats.plans.silver.naming import sanitize_column_names
from territory_stats.plans.silver.sheet_cells import (
    DEPARTMENT_QUARTER_KEY,
    DEPARTMENT_SHEET,
    explode_quarter_cells,
    get_sheet_rejects,
)
from territory_stats.sources.sheets import as_sheets, scan_sheet
from territory_stats.storage.publishing import TablePlan, publish

NAME = "unemployment_by_department"
STORED_COLUMNS = ["Code_departement", "annee", "[taux_chomage]Taux_moyen"]


def unemployment_by_department(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
    sheet_name: str = DEPARTMENT_SHEET,
) -> DataFrame:
    """Publish the mean unemployment rate per department and year from the ``sheet_name`` sheets.

    Non-numeric rate cells and sheets without a code column are quarantined. A year with only
    blank cells is kept with a null rate.
    """
    return sanitize_column_names(
        publish(draft(spark, data_dir, sheet_name), output_dir, strict).read()
    )


def draft(
    spark: SparkSession, data_dir: str, sheet_name: str = DEPARTMENT_SHEET
) -> TablePlan:
    """Validate the inputs and build the table plan."""
    sheets = scan_sheet(spark, data_dir, [sheet_name])
    return TablePlan(NAME, _to_silver(sheets), get_sheet_rejects(sheets), sheets)


def clean_unemployment(
    sheets: DataFrame, sheet_name: str = DEPARTMENT_SHEET
) -> DataFrame:
    """Build the silver table from report sheets provided as CSV text or a grid of records."""
    return _to_silver(as_sheets(sheets, sheet_name))


def _to_silver(sheets: DataFrame) -> DataFrame:
    sorted_df = sort_rows(
        compute_annual_rates(explode_quarter_cells(sheets)), DEPARTMENT_YEAR_KEY
    )
    return rename_columns(sorted_df, STORED_COLUMNS)


def compute_annual_rates(cells_df: DataFrame, apart: Sequence[str] = ()) -> DataFrame:
    """Average the quarterly rates by year. A blank cell in a newer sheet overrides older values.

    ``apart`` lists additional grouping columns that identify separate series.
    """
    latest_df = get_latest_rows(
        cells_df, [*apart, *DEPARTMENT_QUARTER_KEY], SHEET_RECENCY
    )
    annual_df = annual_mean(latest_df, [*apart, CODE], "quarter", "rate")
    return annual_df.withColumnRenamed("rate", "taux_chomage_taux_moyen")
