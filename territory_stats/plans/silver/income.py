"""Standard of living by department and year. Despite its name, ``revenu_moyen`` is a median."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from territory_stats.operators.aggregates import get_latest_rows
from territory_stats.operators.columns import rename_columns
from territory_stats.operators.cubes import CubeRequest
from territory_stats.operators.ordering import sort_departments
from territory_stats.plans.keys import CODE, DEPARTMENT_YEAR_KEY, PAGE_RECENCY
from territory_stats.plans.silver.cube_cells import (
    filter_valid_observations,
    get_cube_rejects,
    select_flat_observations,
    read_requested_observations,
)
from territory_stats.plans.silver.naming import sanitize_column_names
from territory_stats.storage.publishing import TablePlan, publish

NAME = "income_by_department"

# Median annual income in euros by department, across all household types.
REQUEST = CubeRequest(
    "DS_FILOSOFI_MEN_TP_NIVVIE",
    {
        "FILOSOFI_MEASURE": ["MED_SL"],
        "TPH_FISCAL": ["_T"],
        "UNIT_MEASURE": ["EUR_YR"],
        "GEO": ["DEP"],
    },
)
STORED_COLUMNS = ["Code_departement", "annee", "[revenu]moyen"]


def income_by_department(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Publish the median income per department and year, sorted numerically by department code.

    Rows are not aggregated: duplicates within a page are preserved and suppressed values are null.
    Unreadable pages and malformed periods are quarantined.
    """
    return sanitize_column_names(
        publish(draft(spark, data_dir), output_dir, strict).read()
    )


def draft(spark: SparkSession, data_dir: str) -> TablePlan:
    """Validate the inputs and build the table plan."""
    observations = read_requested_observations(spark, data_dir, REQUEST)
    return TablePlan(
        NAME, _to_silver(observations), get_cube_rejects(observations), observations
    )


def clean_income(cube_df: DataFrame) -> DataFrame:
    """Build the silver table from a flattened income cube.

    Input without page columns is treated as a single response.
    """
    return _to_silver(select_flat_observations(cube_df, REQUEST, []))


def _to_silver(observations: DataFrame) -> DataFrame:
    sorted_df = sort_departments(
        get_latest_income_values(observations), CODE, ["annee", "revenu_moyen"]
    )
    return rename_columns(sorted_df, STORED_COLUMNS)


def get_latest_income_values(observations: DataFrame) -> DataFrame:
    """Return the values from the latest page for each department and year, including duplicates."""
    latest_df = get_latest_rows(
        filter_valid_observations(observations), DEPARTMENT_YEAR_KEY, PAGE_RECENCY
    )
    return latest_df.select(*DEPARTMENT_YEAR_KEY, col("value").alias("revenu_moyen"))


def read_known_incomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean of the non-null values per department and year as ``income``."""
    income_df = get_latest_income_values(
        read_requested_observations(spark, data_dir, REQUEST)
    )
    non_null_df = income_df.filter(col("revenu_moyen").isNotNull())
    return non_null_df.groupBy(*DEPARTMENT_YEAR_KEY).agg(
        avg("revenu_moyen").alias("income")
    )
