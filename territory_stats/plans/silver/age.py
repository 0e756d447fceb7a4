"""Population in three age bands per department and census."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from territory_stats.operators.columns import rename_columns
from territory_stats.operators.cubes import CubeRequest
from territory_stats.operators.ordering import sort_rows
from territory_stats.plans.keys import DEPARTMENT_YEAR_KEY
from territory_stats.plans.silver.cube_cells import (
    filter_valid_observations,
    deduplicate_cells,
    select_flat_observations,
    pivot_latest_values,
    read_requested_observations,
    deduplicate_with_rejects,
    get_dedup_rejects,
    pivot_deduplicated_cells,
)
from territory_stats.plans.silver.naming import sanitize_column_names
from territory_stats.storage.publishing import TablePlan, publish

NAME = "age_structure"

# Totals across both sexes and all social groups, by department.
REQUEST = CubeRequest(
    "DS_RP_POPULATION_COMP", {"SEX": ["_T"], "PCS": ["_T"], "GEO": ["DEP"]}
)
TOTAL_BAND = "Y_GE15"
BANDS = {
    "Y15T24": "age_moyen_entre15et24",
    "Y25T54": "age_moyen_entre25et54",
    "Y_GE55": "age_moyen_plus55",
}
STORED_COLUMNS = [
    "Code_departement",
    "annee",
    "[age_moyen]entre15et24",
    "[age_moyen]entre25et54",
    "[age_moyen]plus55",
]


def age_structure(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Publish the population aged 15-24, 25-54 and 55 or more per department and year.

    Unreadable pages, malformed periods and cells duplicated within a page are quarantined. The
    published total is dropped; ``cube_total_check`` reconciles it with the bands.
    """
    return sanitize_column_names(
        publish(draft(spark, data_dir), output_dir, strict).read()
    )


def draft(spark: SparkSession, data_dir: str) -> TablePlan:
    """Validate the inputs and build the table plan."""
    cells = deduplicate_with_rejects(
        read_requested_observations(spark, data_dir, REQUEST, ["AGE"]), ["AGE"]
    )
    return TablePlan(NAME, _to_silver(cells), get_dedup_rejects(cells), cells)


def clean_age_structure(cube: DataFrame) -> DataFrame:
    """Clean a flat population cube, treating it as a single response if it has no page columns."""
    return _to_silver(
        deduplicate_with_rejects(
            select_flat_observations(cube, REQUEST, ["AGE"]), ["AGE"]
        )
    )


def _to_silver(cells: DataFrame) -> DataFrame:
    pivoted_df = pivot_deduplicated_cells(cells, DEPARTMENT_YEAR_KEY, "AGE", BANDS)
    return rename_columns(sort_rows(pivoted_df, DEPARTMENT_YEAR_KEY), STORED_COLUMNS)


def read_age_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the deduplicated cells of every age band, including totals."""
    return deduplicate_cells(
        read_requested_observations(spark, data_dir, REQUEST, ["AGE"]), ["AGE"]
    )


def pivot_age_bands(observations: DataFrame) -> DataFrame:
    """Pivot to one column per age band, with null for missing, rejected or non-numeric cells."""
    return (
        filter_valid_observations(observations)
        .groupBy(*DEPARTMENT_YEAR_KEY)
        .agg(*pivot_latest_values("AGE", BANDS))
    )
