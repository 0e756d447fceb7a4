"""Extracts of the polling-station results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from territory_stats.functions.folding import normalize_text
from territory_stats.functions.numbers import cast_strict
from territory_stats.functions.text import concat_text, extract_groups
from territory_stats.operators.aggregates import distinct_rows
from territory_stats.operators.columns import drop_columns, filter_regex, select_columns
from territory_stats.operators.joins import lookup_join
from territory_stats.plans.ballots import normalized_name, full_name
from territory_stats.plans.elections.archive import ELECTION_ID, NAME_COLUMNS
from territory_stats.plans.elections.stations import STATION_KEY
from territory_stats.plans.elections.votes import FAMILY, read_results
from territory_stats.plans.keys import CODE
from territory_stats.sources.metadata import FAMILIES, scan_lookup


def station_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the vote count and percentage for each ballot position at each station."""
    columns = [
        "id_election",
        "id_brut_miom",
        "no_panneau",
        "voix",
        "ratio_voix_exprimes",
    ]
    return select_columns(read_results(spark, data_dir), columns)


def results_without_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the person and list name columns from the results."""
    return drop_columns(read_results(spark, data_dir), NAME_COLUMNS)


def legislative_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of both rounds of every legislative election, including by-elections."""
    return filter_regex(read_results(spark, data_dir), "id_election", "legi_t[12]")


def station_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of station ID, department, commune and station number."""
    columns = ["id_brut_miom", CODE, "code_commune", "code_bv"]
    return distinct_rows(read_results(spark, data_dir), columns)


def candidate_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count result rows per election and raw candidate name (first name, then last name)."""
    display_name = concat_text("prenom", "nom").alias("display_name")
    by_name = read_results(spark, data_dir).groupBy("id_election", display_name)
    return by_name.agg(count("*").alias("result_rows"))


def contender_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count spellings and rows per election and list, pair or person, ignoring case and accents."""
    raw_name = coalesce("liste", "binome", full_name()).alias("written")
    return (
        read_results(spark, data_dir)
        .groupBy("id_election", raw_name)
        .count()
        .groupBy("id_election", normalize_text("written").alias("contender"))
        .agg(count("written").alias("spellings"), F.sum("count").alias("result_rows"))
    )


def families_by_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count result rows per raw candidate name and look up its political family, if any."""
    by_name = read_results(spark, data_dir).groupBy(full_name().alias("candidat"))
    name_counts = by_name.agg(count("*").alias("result_rows"))
    return lookup_join(
        name_counts, scan_lookup(spark, data_dir, FAMILIES), "candidat", FAMILY
    )


def rows_by_election_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count result rows per department, election type and round."""
    election_counts = read_results(spark, data_dir).groupBy(CODE, "id_election").count()
    id_parts = extract_groups(
        "id_election", ELECTION_ID, ["year", "election_kind", "tour"]
    )
    by_kind = election_counts.withColumns(id_parts).groupBy(
        CODE, "election_kind", "tour"
    )
    return by_kind.agg(F.sum("count").alias("result_rows"))


def station_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's first and last election year and count rows with no parsable year."""
    raw_year = extract_groups("id_election", ELECTION_ID, ["year"])["year"]
    year = when(raw_year.isNotNull(), cast_strict(raw_year))
    by_station = read_results(spark, data_dir).groupBy(*STATION_KEY)
    return by_station.agg(
        F.min(year).alias("first_year"),
        F.max(year).alias("last_year"),
        count_if(raw_year.isNull()).alias("undated_rows"),
    )


def family_entry_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each family lookup entry with its index and the number of matching result rows."""
    name_counts = read_results(spark, data_dir).groupBy("nom", "prenom").count()
    usage = name_counts.groupBy(normalized_name().alias("lookup_key")).agg(
        F.sum("count").alias("uses")
    )
    entries = scan_lookup(spark, data_dir, FAMILIES).folded()
    return entries.join(usage, "lookup_key", "left").select(
        "entry_idx",
        col("key").alias("nom"),
        col("label").alias("famille_politique"),
        coalesce("uses", lit(0)).alias("result_rows"),
    )
