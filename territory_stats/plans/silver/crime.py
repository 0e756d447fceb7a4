"""Recorded crime per department and year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from territory_stats.operators.aggregates import group_aggregate
from territory_stats.operators.columns import rename_columns, require_columns
from territory_stats.operators.ordering import sort_rows
from territory_stats.plans.keys import DEPARTMENT_YEAR_KEY
from territory_stats.plans.silver.naming import sanitize_column_names
from territory_stats.sources.metadata import (
    DataDictionary,
    attach_metadata,
    read_settings,
)
from territory_stats.sources.tables import read_table
from territory_stats.storage.publishing import TablePlan, publish

NAME = "crime_by_department"
DICTIONARY_FILE = "crime_stats.json"
REQUIRED_COLUMNS = [*DEPARTMENT_YEAR_KEY, "nombre", "taux_pour_mille"]
STORED_COLUMNS = [
    "Code_departement",
    "annee",
    "[delinquance]nombre",
    "[delinquance]taux_pour_mille",
]


def crime_by_department(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dictionary: DataDictionary | str = DICTIONARY_FILE,
) -> DataFrame:
    """Publish the total count and mean rate of all offences per department and year.

    Every raw row with a department and a year is aggregated as is, including duplicates and
    negative counts. Run ``crime_row_check`` to find such rows. The data ``dictionary`` is a
    document name, a path or a mapping, which may be empty.
    """
    return sanitize_column_names(
        publish(draft(spark, data_dir, dictionary), output_dir).read()
    )


def draft(
    spark: SparkSession,
    data_dir: str,
    dictionary: DataDictionary | str = DICTIONARY_FILE,
) -> TablePlan:
    """Validate the inputs and build the table plan."""
    crime_df = read_table(spark, data_dir, "crime_stats", REQUIRED_COLUMNS)
    return TablePlan(
        NAME, clean_crime(crime_df, read_settings(spark, data_dir, dictionary))
    )


def clean_crime(
    crime_df: DataFrame, dictionary: DataDictionary | str | None = None
) -> DataFrame:
    """Build the silver table from raw crime statistics. ``dictionary`` is a mapping or a path."""
    require_columns(crime_df, REQUIRED_COLUMNS, "The table of crime figures")
    return to_silver(crime_totals(attach_metadata(crime_df, dictionary or {})))


def crime_totals(crime_df: DataFrame) -> DataFrame:
    """Sum the counts regardless of unit, and compute the unweighted mean of the rates."""
    totals = group_aggregate(
        crime_df, DEPARTMENT_YEAR_KEY, sums=["nombre"], means=["taux_pour_mille"]
    )
    return totals.toDF(
        *DEPARTMENT_YEAR_KEY, "delinquance_nombre", "delinquance_taux_pour_mille"
    )


def to_silver(totals: DataFrame) -> DataFrame:
    """Sort the totals and rename the columns to match the silver schema."""
    return rename_columns(sort_rows(totals, DEPARTMENT_YEAR_KEY), STORED_COLUMNS)
