"""Extracts of the crime statistics and their revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, when

from territory_stats.functions.numbers import shift_year
from territory_stats.functions.text import replace_values
from territory_stats.operators.aggregates import (
    group_aggregate,
    has_complete_key,
    last_per_key,
)
from territory_stats.operators.columns import fill_nulls, rename_columns, select_columns
from territory_stats.operators.ordering import (
    add_row_numbers,
    sort_departments,
    sort_rows,
)
from territory_stats.operators.reshape import unpivot_columns
from territory_stats.plans.indicators.crime import read_figures
from territory_stats.plans.keys import (
    CODE,
    CRIME_RECORD_KEY,
    DEPARTMENT_YEAR_KEY,
    REVISION_RECENCY,
)
from territory_stats.plans.silver.crime import REQUIRED_COLUMNS, crime_totals
from territory_stats.sources.metadata import attach_metadata, read_settings
from territory_stats.sources.tables import read_table, scan_parquet, table_path

ENGLISH_NAMES = {
    "code_departement": "department_code",
    "code_region": "region_code",
    "annee": "calendar_year",
    "indicateur": "offence",
    "unite_de_compte": "counting_unit",
    "nombre": "recorded_count",
    "taux_pour_mille": "rate_per_thousand",
    "insee_pop": "inhabitants",
    "insee_log": "dwellings",
}

# Until 1976 Corsica was the single department 20.
UNDIVIDED_CORSICA = {"2A": "20", "2B": "20"}


def raw_crime_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw crime records, validating that the crime job's required columns exist."""
    return scan_parquet(
        spark, table_path(data_dir, "crime_stats"), required=REQUIRED_COLUMNS
    )


def described_crime_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the revisions and attach column metadata from the crime data dictionary."""
    data_dictionary = read_settings(spark, data_dir, "crime_stats.json")
    return attach_metadata(
        read_table(spark, data_dir, "crime_revisions"), data_dictionary
    )


def latest_crime_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest revision of each crime record, including withdrawals."""
    revisions = read_table(spark, data_dir, "crime_revisions").filter(
        has_complete_key(CRIME_RECORD_KEY)
    )
    return last_per_key(revisions, CRIME_RECORD_KEY, REVISION_RECENCY)


def crime_figures_in_english(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the main crime columns and rename them to English."""
    crime_stats = select_columns(read_figures(spark, data_dir), list(ENGLISH_NAMES))
    return rename_columns(crime_stats, ENGLISH_NAMES)


def crime_figures_without_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing values in the crime records with 0, for tools that cannot read nulls."""
    return fill_nulls(read_figures(spark, data_dir))


def crime_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total count and unweighted mean rate per region, year and indicator."""
    key = ["code_region", "annee", "indicateur"]
    return group_aggregate(
        read_figures(spark, data_dir), key, ["nombre"], ["taux_pour_mille"]
    )


def crime_rate_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rate denominators (inhabitants, dwellings) per department-year in long format."""
    denominators = (
        read_figures(spark, data_dir)
        .filter(has_complete_key(DEPARTMENT_YEAR_KEY))
        .groupBy(*DEPARTMENT_YEAR_KEY)
        .agg(
            F.max("insee_pop").alias("inhabitants"),
            F.max("insee_log").alias("dwellings"),
        )
    )
    return unpivot_columns(denominators, DEPARTMENT_YEAR_KEY, "base", "base_size")


def crime_totals_in_text_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort crime totals lexicographically by department code, then by year, and add row numbers."""
    totals = crime_totals(read_figures(spark, data_dir))
    return add_row_numbers(sort_rows(totals, DEPARTMENT_YEAR_KEY), "line_no")


def crime_totals_in_numeric_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort crime totals numerically by department code, then by year, and add row numbers."""
    totals = crime_totals(read_figures(spark, data_dir))
    return add_row_numbers(sort_departments(totals, CODE, ["annee"]), "line_no")


def crime_totals_with_one_corsica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute crime totals with both Corsican departments merged under their former code."""
    crime_stats = read_figures(spark, data_dir)
    return crime_totals(
        crime_stats.withColumn(CODE, replace_values(CODE, UNDIVIDED_CORSICA))
    )


def crime_totals_with_next_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return crime totals with the following year's count as a forecasting target."""
    totals = crime_totals(read_figures(spark, data_dir))
    # Each department's window partition has only one row per year.
    window = Window.partitionBy(CODE).orderBy("annee")
    has_next_year = shift_year(coalesce(lead("annee").over(window), "annee")) == col(
        "annee"
    )
    next_count = when(has_next_year, lead("delinquance_nombre").over(window))
    return totals.withColumn("next_nombre", next_count)
