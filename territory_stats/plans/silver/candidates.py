"""Presidential candidates per department and round, keyed by the year before the election."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from territory_stats.functions.numbers import shift_year
from territory_stats.operators.aggregates import distinct_rows
from territory_stats.operators.columns import (
    filter_regex,
    rename_columns,
    require_columns,
)
from territory_stats.operators.joins import Lookup, lookup_join
from territory_stats.operators.ordering import sort_rows
from territory_stats.plans.ballots import full_name, is_presidential, presidential_rows
from territory_stats.plans.keys import CODE, DEPARTMENT_YEAR_KEY
from territory_stats.plans.silver.naming import sanitize_column_names
from territory_stats.sources.metadata import (
    FAMILIES,
    DataDictionary,
    attach_metadata,
    load_lookup,
    scan_lookup,
)
from territory_stats.sources.tables import read_table
from territory_stats.storage.publishing import TablePlan, publish

NAME = "presidential_candidates"
PRESIDENTIAL_ROUND_PATTERN = "pres_t[12]"
REQUIRED_COLUMNS = ["id_election", CODE, "nom", "prenom"]
STORED_COLUMNS = [
    "code_departement",
    "annee",
    "[president_sortant]tour",
    "[president_sortant]candidat",
    "[president_sortant]famille_politique",
]


def presidential_candidates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
    families: str | None = None,
) -> DataFrame:
    """Publish presidential candidates and their political family per department, year and round.

    Each spelling of a name gets a separate row, and names missing from the lookup get a null
    family. Presidential rows whose election ID has no year are quarantined. ``families`` is the
    name or path of a lookup to use instead of families.json.
    """
    return sanitize_column_names(
        publish(draft(spark, data_dir, families), output_dir, strict).read()
    )


def draft(spark: SparkSession, data_dir: str, families: str | None = None) -> TablePlan:
    """Validate the inputs and build the table plan."""
    results = read_table(spark, data_dir, "election_results", REQUIRED_COLUMNS)
    silver_df = clean_candidates(
        results, scan_lookup(spark, data_dir, FAMILIES, families)
    )
    return TablePlan(NAME, silver_df, undated_rows(results))


def clean_candidates(
    results: DataFrame,
    families: Lookup | str,
    dictionary: DataDictionary | str | None = None,
) -> DataFrame:
    """Build the silver table from raw election results, given the family lookup or its file path."""
    require_columns(results, REQUIRED_COLUMNS, "The table of election results")
    annotated_df = attach_metadata(results, dictionary) if dictionary else results
    lookup = load_lookup(results.sparkSession, FAMILIES, families)
    return to_silver(
        label_candidacies(extract_distinct_candidacies(annotated_df), lookup)
    )


def extract_candidacies(results: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the department, year, round and raw candidate name of each presidential result row."""
    year = shift_year("election_year").alias("annee")
    return presidential_rows(results).select(CODE, year, "tour", "nom", "prenom", *keep)


def extract_distinct_candidacies(results: DataFrame) -> DataFrame:
    """Return distinct candidacies. Deduplicate across polling stations first to parse fewer IDs."""
    return distinct_rows(extract_candidacies(distinct_rows(results, REQUIRED_COLUMNS)))


def label_candidacies(
    rows: DataFrame, families: Lookup, keep: Sequence[str] = ()
) -> DataFrame:
    """Build each candidate's full name and look up their political family."""
    candidates = rows.select(
        *DEPARTMENT_YEAR_KEY,
        col("tour").alias("president_sortant_tour"),
        full_name().alias("president_sortant_candidat"),
        *keep,
    )
    return lookup_join(
        candidates,
        families,
        "president_sortant_candidat",
        "president_sortant_famille_politique",
    )


def to_silver(candidates: DataFrame) -> DataFrame:
    """Sort the candidates and rename the columns to match the silver schema."""
    return rename_columns(sort_rows(candidates, candidates.columns), STORED_COLUMNS)


def undated_rows(results: DataFrame) -> DataFrame:
    """Return the presidential rows whose election ID has no year."""
    undated_df = filter_regex(
        results, "id_election", PRESIDENTIAL_ROUND_PATTERN
    ).filter(~is_presidential())
    return undated_df.select(lit("no_year").alias("reason"), "*")
