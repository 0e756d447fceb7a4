"""Reports that profile the elections and names in the raw results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from territory_stats.functions.folding import normalize_text
from territory_stats.functions.text import extract_groups
from territory_stats.operators.joins import lookup_join, with_group_totals
from territory_stats.plans.ballots import normalized_name, full_name
from territory_stats.plans.elections.votes import FAMILY, read_results
from territory_stats.plans.keys import CODE
from territory_stats.sources.metadata import FAMILIES, scan_lookup
from territory_stats.storage.scratch import truncate_lineage

# Captures the year, kind and round of any election.
ELECTION_ID = r"([0-9]{4})_([a-z]+)_(t[12])"

NAME_COLUMNS = [
    "nom",
    "prenom",
    "liste",
    "libelle_abrege_liste",
    "libelle_etendu_liste",
    "nom_tete_liste",
    "binome",
]

# 2^14 buckets give a standard error below 1%.
SKETCH_LOG_BUCKETS = 14


def election_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the elections in the raw results, with year, kind, round, counts and reporting times.

    Returns one row per raw election id. Malformed ids have a null year, kind and round, which
    makes them easy to find.
    """
    elections = (
        read_results(spark, data_dir)
        .groupBy("id_election")
        .agg(
            count("*").alias("result_rows"),
            count_distinct("id_brut_miom").alias("stations"),
            count_distinct(CODE).alias("departments"),
            F.min("reported_at").alias("first_reported"),
            F.max("reported_at").alias("last_reported"),
        )
    )
    id_parts = extract_groups("id_election", ELECTION_ID, ["year", "kind", "tour"])
    year = id_parts["year"].cast("int")
    return elections.select(
        "id_election",
        year.alias("election_year"),
        id_parts["kind"].alias("election_kind"),
        id_parts["tour"].alias("tour"),
        (year - 1).alias("annee"),
        *elections.columns[1:],
    )


def approx_election_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct station, commune and candidate counts per election and overall.

    Overall counts merge the per-election HyperLogLog sketches to avoid a second scan.
    """
    source_columns = {
        "stations": "id_brut_miom",
        "communes": "code_commune",
        "candidates": "candidate",
    }
    sketches = (
        read_results(spark, data_dir)
        .filter(col("id_election").isNotNull())
        .withColumn("candidate", normalized_name())
        .groupBy(col("id_election").alias("election"))
        .agg(
            count("*").alias("result_rows"),
            *[
                hll_sketch_agg(column, SKETCH_LOG_BUCKETS).alias(name)
                for name, column in source_columns.items()
            ],
        )
    )
    scopes = create_map(lit("election"), col("election"), lit("all"), lit(""))
    return (
        sketches.select("*", explode(scopes).alias("scope", "id_election"))
        .groupBy("scope", "id_election")
        .agg(
            F.sum("result_rows").alias("result_rows"),
            *[
                hll_sketch_estimate(hll_union_agg(name, True)).alias(name)
                for name in source_columns
            ],
        )
    )


def fold_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize every name and label in the results to identify spelling variants.

    Returns one row per distinct string, with its occurrence count and the number of
    ``spellings`` that share its normalized form.
    """
    text_counts = (
        read_results(spark, data_dir)
        .groupBy(*NAME_COLUMNS)
        .count()
        .select(explode(array(*NAME_COLUMNS)).alias("original"), "count")
        .filter(col("original").isNotNull())
        .groupBy("original")
        .agg(F.sum("count").alias("occurrences"))
        .select("original", normalize_text("original").alias("folded"), "occurrences")
    )
    return with_group_totals(
        truncate_lineage(text_counts), ["folded"], spellings=count("*")
    )


def label_result_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach the political family to every result row, ignoring case and accents in names.

    Keeps rows from every kind of election, including duplicates. The family is null where the name
    is missing or not in the lookup.
    """
    results = read_results(spark, data_dir).select(
        "id_election", "id_brut_miom", CODE, "voix", full_name().alias("candidat")
    )
    return lookup_join(
        results, scan_lookup(spark, data_dir, FAMILIES), "candidat", FAMILY
    )
