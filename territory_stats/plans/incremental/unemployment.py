"""Merge overlapping report releases into one quarterly unemployment series per department."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from territory_stats.plans.keys import CODE, DEPARTMENT_YEAR_KEY, SHEET_RECENCY
from territory_stats.plans.silver.sheet_cells import (
    DEPARTMENT_SHEET,
    calendar_quarter,
    current_rates,
    explode_quarter_cells,
)
from territory_stats.sources.sheets import SHEET_COLUMNS, parse_sheets
from territory_stats.sources.tables import read_table, spread
from territory_stats.storage.merging import (
    DEFAULT_BATCHES,
    merge_in_batches,
    upsert_latest,
)
from territory_stats.storage.scratch import resolve_output_dir
from territory_stats.storage.table import Table

SERIES_KEY = [*DEPARTMENT_YEAR_KEY, "quarter_no"]


def unemployment_release_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Upsert report releases into the stored quarterly series, giving newer releases precedence.

    Each rate is stored with its source sheet, so a late-arriving older release only updates
    quarters that no newer release covers.
    """
    table = Table(
        spark,
        f"{resolve_output_dir(spark, output_dir)}/unemployment_quarters",
        SERIES_KEY,
    )
    raw_sheets = read_table(spark, data_dir, "report_sheets", SHEET_COLUMNS)
    raw_sheets = raw_sheets.filter(col("sheet_name") == DEPARTMENT_SHEET)

    def merge_batch(batch: DataFrame) -> None:
        upsert_latest(
            table,
            get_latest_rates(parse_sheets(spread(batch, "sheet_id"))),
            SHEET_RECENCY,
        )

    merge_in_batches(table, raw_sheets, "sheet_id", merge_batch, batches)
    return table.read().select(*SERIES_KEY, "rate", "sheet_id")


def get_latest_rates(sheets: DataFrame) -> DataFrame:
    """Return the latest rate per department and quarter, in the target table's schema."""
    rates = current_rates(explode_quarter_cells(sheets))
    return rates.select(CODE, *calendar_quarter(), "rate", "numbers", *SHEET_RECENCY)
