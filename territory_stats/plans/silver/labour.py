"""Population by employment status and age band, assigned to the year before the census."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from territory_stats.functions.numbers import shift_year
from territory_stats.operators.columns import (
    drop_columns,
    fill_nulls,
    rename_columns,
    select_columns,
)
from territory_stats.operators.cubes import CubeRequest
from territory_stats.operators.joins import Lookup, lookup_join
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
from territory_stats.sources.metadata import STATUSES, load_lookup, scan_lookup
from territory_stats.storage.publishing import TablePlan, publish

NAME = "labour_status"

# Census employment status dimension and its codes.
STATUS = "EMPSTA_ENQ"
EMPLOYED = "1"
UNEMPLOYED = "2"
INACTIVE = ["31", "33", "35", "36"]
TOTAL_STATUS = "_T"

# Department totals across both sexes and all education levels.
REQUEST = CubeRequest(
    "DS_RP_EMPLOI_LR_PRINC",
    {"SEX": ["_T"], "EDUC": ["_T"], STATUS: [EMPLOYED, *INACTIVE], "GEO": ["DEP"]},
)
FIELDS = [STATUS, "AGE"]
ROW_KEY = [*DEPARTMENT_YEAR_KEY, STATUS]
TOTAL_BAND = "Y15T64"
BANDS = {
    "Y15T24": "population_active_entre15et24",
    "Y25T54": "population_active_entre25et54",
    "Y55T64": "population_active_entre55et64",
}
STORED_COLUMNS = [
    "Code_departement",
    "annee",
    "Statut_emploi",
    "[population_active]entre15et24",
    "[population_active]entre25et54",
    "[population_active]entre55et64",
]


def labour_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
    statuses: str | None = None,
) -> DataFrame:
    """Publish the population per department, year, employment status and age band.

    Covers the employed status and the four inactive statuses. All nulls are filled with 0, so a
    status missing from the lookup is labelled '0'. Rejection rules match the age job. ``statuses``
    is the name or path of a lookup to use instead of statuses.json.
    """
    return sanitize_column_names(
        publish(draft(spark, data_dir, statuses), output_dir, strict).read()
    )


def draft(spark: SparkSession, data_dir: str, statuses: str | None = None) -> TablePlan:
    """Validate the inputs and build the table plan."""
    lookup = scan_lookup(spark, data_dir, STATUSES, statuses)
    cells_df = deduplicate_with_rejects(
        read_requested_observations(spark, data_dir, REQUEST, FIELDS), FIELDS
    )
    return TablePlan(
        NAME, _to_silver(cells_df, lookup), get_dedup_rejects(cells_df), cells_df
    )


def clean_labour_status(cube_df: DataFrame, statuses: Lookup | str) -> DataFrame:
    """Build the silver table from a flattened labour cube and a status lookup or its file path."""
    cells_df = deduplicate_with_rejects(
        select_flat_observations(cube_df, REQUEST, FIELDS), FIELDS
    )
    return _to_silver(cells_df, load_lookup(cube_df.sparkSession, STATUSES, statuses))


def _to_silver(cells_df: DataFrame, statuses: Lookup) -> DataFrame:
    bands_df = shift_to_prior_year(
        pivot_deduplicated_cells(cells_df, ROW_KEY, "AGE", BANDS)
    )
    rows = sort_rows(label_statuses(bands_df, statuses), ROW_KEY)
    return rename_columns(drop_columns(rows, [STATUS]), STORED_COLUMNS)


def read_labour_cells(
    spark: SparkSession, data_dir: str, request: CubeRequest = REQUEST
) -> DataFrame:
    """Read the deduplicated cells, including totals, with their original census year."""
    return deduplicate_cells(
        read_requested_observations(spark, data_dir, request, FIELDS), FIELDS
    )


def shift_to_prior_year(rows: DataFrame) -> DataFrame:
    """Shift ``annee`` from the census year to the prior year, as used in the labour table."""
    return rows.withColumn("annee", shift_year("annee"))


def pivot_labour_bands(observations: DataFrame) -> DataFrame:
    """Pivot age bands into columns, using 0 for missing, rejected or non-numeric cells."""
    bands_df = (
        filter_valid_observations(observations)
        .groupBy(*ROW_KEY)
        .agg(*pivot_latest_values("AGE", BANDS))
    )
    return fill_nulls(shift_to_prior_year(bands_df))


def label_statuses(bands_df: DataFrame, statuses: Lookup) -> DataFrame:
    """Join the status labels and fill nulls with 0, including the labels of unmatched statuses."""
    labelled_df = fill_nulls(lookup_join(bands_df, statuses, STATUS, "statut_emploi"))
    return select_columns(labelled_df, [*ROW_KEY, "statut_emploi", *BANDS.values()])
