"""Maintain an SCD Type 2 history of income values across repeated downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from territory_stats.operators.aggregates import last_per_key
from territory_stats.operators.scans import fits_in_windows, scan_groups
from territory_stats.plans.keys import DEPARTMENT_YEAR_KEY
from territory_stats.plans.silver.cube_cells import (
    filter_valid_observations,
    requested_observations,
)
from territory_stats.plans.silver.income import REQUEST
from territory_stats.sources.cubes import PAGE_COLUMNS
from territory_stats.sources.tables import read_table, spread
from territory_stats.storage.merging import DEFAULT_BATCHES, merge_in_batches
from territory_stats.storage.scratch import cached, resolve_output_dir
from territory_stats.storage.table import Table

READING_KEY = [*DEPARTMENT_YEAR_KEY, "fetched_at"]


def income_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Store every version of each department-year's income with its validity interval.

    A version is valid from the download that first reported its value until the one that changed
    it; the current version has a null ``valid_to``. Reverting to an earlier value creates a new
    version.
    """
    history = IncomeHistory(spark, resolve_output_dir(spark, output_dir))
    pages = read_table(spark, data_dir, "cube_pages", PAGE_COLUMNS)
    pages = pages.filter(col("dataset") == REQUEST.dataset)
    merge_in_batches(history.versions, pages, "page_id", history.merge, batches)
    return history.versions.read()


class IncomeHistory:
    """Stored income versions and the readings they are derived from.

    Readings are retained because a late-arriving page can split a version. The second interval then
    starts at a previously unchanged reading, which the versions table alone does not record.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.readings = Table(spark, f"{output_dir}/income_readings", READING_KEY)
        self.versions = Table(
            spark, f"{output_dir}/income_history", DEPARTMENT_YEAR_KEY
        )

    def merge(self, pages: DataFrame) -> None:
        """Append the readings from ``pages`` and rebuild the versions for the affected keys."""
        values = filter_valid_observations(
            requested_observations(spread(pages, "page_id"), REQUEST)
        )
        values = values.select(*READING_KEY, "page_id", col("value").alias("income"))
        with cached(deduplicate_readings(values)) as incoming:
            self.readings.append(incoming)
            with cached(
                self.readings.rows_for(incoming, on=DEPARTMENT_YEAR_KEY)
            ) as affected:
                self.versions.upsert(build_versions(affected))


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Keep one reading per department-year and fetch time, by highest page ID, then income."""
    return last_per_key(readings, READING_KEY, ["page_id", "income"])


def build_versions(readings: DataFrame) -> DataFrame:
    """Collapse consecutive readings with the same income into versions per department-year."""
    fits = fits_in_windows(readings, DEPARTMENT_YEAR_KEY)
    readings = deduplicate_readings(readings)
    lagged = scan_groups(
        readings,
        DEPARTMENT_YEAR_KEY,
        ["fetched_at"],
        neighbours=["income", "page_id"],
        fits=fits,
    )
    changed = isnull("previous_page_id") | ~col("income").eqNullSafe(
        col("previous_income")
    )
    version_starts = lagged.filter(changed).select(
        *READING_KEY, "income", lit(1).alias("one")
    )
    numbered = scan_groups(
        version_starts,
        DEPARTMENT_YEAR_KEY,
        ["fetched_at"],
        sums=["one"],
        neighbours=["fetched_at"],
        fits=fits,
    )
    return numbered.select(
        *DEPARTMENT_YEAR_KEY,
        col("running_one").cast("int").alias("version_no"),
        "income",
        col("fetched_at").alias("valid_from"),
        col("next_fetched_at").alias("valid_to"),
    )
