"""Presidential vote filtering and aggregation shared by the other election reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, greatest, try_divide, when

from territory_stats.operators.aggregates import (
    distinct_rows,
    has_complete_key,
    top_n_per_key,
)
from territory_stats.operators.joins import Lookup, lookup_join, with_group_totals
from territory_stats.plans.ballots import (
    normalized_name,
    full_name,
    repartition_returns,
    may_be_presidential,
    presidential_rows,
)
from territory_stats.plans.keys import CODE, CONTEST_KEY
from territory_stats.sources.metadata import FAMILIES, scan_lookup
from territory_stats.sources.tables import read_table

FAMILY = "famille_politique"
MAIN_FAMILIES = ["gauche", "centre", "droite"]
SHARES = [f"share_{family}" for family in MAIN_FAMILIES]


def presidential_vote_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's vote total and share per department and round.

    Name variants are merged only if they differ in case or accents; use
    ``candidate_spelling_clusters`` to detect typos. Unlike the silver table, this uses the actual
    election year.
    """
    totals = candidate_votes(read_results(spark, data_dir))
    totals = with_group_totals(totals, CONTEST_KEY, all_votes=F.sum("votes"))
    labelled = lookup_join(
        totals, scan_lookup(spark, data_dir, FAMILIES), "candidate", FAMILY
    )
    share = try_divide("votes", "all_votes").alias("vote_share")
    return labelled.select(*CONTEST_KEY, "candidate", FAMILY, "votes", share)


def family_vote_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute left, centre and right vote shares and the leading family per department and round.

    ``share_other`` covers candidates outside those political families, so the four shares sum to 1.
    Ties for the lead are broken alphabetically.
    """
    return to_vote_shares(read_family_votes(spark, data_dir))


def to_vote_shares(totals: DataFrame) -> DataFrame:
    """Convert each contest's ``family_votes`` totals to shares and add ``leading_family``."""
    other_votes = col("votes") - sum(col(family) for family in MAIN_FAMILIES)
    max_votes = greatest(*MAIN_FAMILIES)
    leader = coalesce(
        *[when(col(name) == max_votes, name) for name in sorted(MAIN_FAMILIES)]
    )
    return totals.select(
        *CONTEST_KEY,
        "votes",
        *family_shares(),
        (other_votes / col("votes")).alias("share_other"),
        when(max_votes > 0, leader).alias("leading_family"),
    )


def read_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw results: one row per election round, polling station and candidate or list."""
    return read_table(spark, data_dir, "election_results")


def read_family_votes(
    spark: SparkSession, data_dir: str, tour: str | None = None
) -> DataFrame:
    """Return ``family_votes`` per department for one presidential round, or both by default."""
    spelling_totals = _sum_votes_by_spelling(read_results(spark, data_dir), tour)
    return family_votes(
        spelling_totals, scan_lookup(spark, data_dir, FAMILIES), CONTEST_KEY
    )


def is_countable() -> Column:
    """Match potentially presidential rows with a department, a full name and non-negative votes."""
    return (
        may_be_presidential()
        & has_complete_key([CODE, "nom", "prenom"])
        & (col("voix") >= 0)
    )


def with_ballot_and_candidate(df: DataFrame) -> DataFrame:
    """Keep presidential rows and add ``election_year``, ``tour`` and a normalized ``candidate``."""
    return presidential_rows(df).withColumn("candidate", normalized_name())


def counted_lines(results: DataFrame, tour: str | None = None) -> DataFrame:
    """Return the valid, deduplicated presidential rows for one round, or both by default."""
    return _filter_round(_deduplicate_results(results), tour)


def candidate_votes(results: DataFrame) -> DataFrame:
    """Return total ``votes`` per contest and candidate."""
    return sum_votes(
        _sum_votes_by_spelling(results), [*CONTEST_KEY, "candidate"], "voix"
    )


def sum_votes(df: DataFrame, key: Sequence[str], votes_col: str = "votes") -> DataFrame:
    """Sum ``votes_col`` per key into a ``votes`` column."""
    return df.groupBy(*key).agg(F.sum(votes_col).alias("votes"))


def family_votes(results: DataFrame, families: Lookup, key: Sequence[str]) -> DataFrame:
    """Sum overall ``votes`` and each main family's votes per key, dropping keys with no votes."""
    labelled = lookup_join(results, families, full_name(), FAMILY)
    totals = labelled.groupBy(*key).agg(
        F.sum("voix").alias("votes"),
        *[
            sum_votes_where(col(FAMILY) == name, "voix").alias(name)
            for name in MAIN_FAMILIES
        ],
    )
    return totals.filter(col("votes") > 0)


def family_shares() -> list[Column]:
    """Build a vote share expression for each main family from the ``family_votes`` columns."""
    return [(col(name) / col("votes")).alias(f"share_{name}") for name in MAIN_FAMILIES]


def sum_votes_where(condition: Column, votes_col: str = "votes") -> Column:
    """Sum the votes in rows matching ``condition``, returning 0 if none match."""
    return F.sum(when(condition, col(votes_col)).otherwise(0))


def get_top_candidates(totals: DataFrame, key: Sequence[str], n: int) -> DataFrame:
    """Return each key's top ``n`` candidates by votes with their ``place``. Break ties by name."""
    return top_n_per_key(totals, key, [desc("votes"), "candidate"], n, "place")


def runoff_leaders(df: DataFrame, n: int, votes_col: str = "votes") -> DataFrame:
    """Return the top ``n`` candidates nationally in each year's second round.

    Years have four digits, so the result is small enough to broadcast.
    """
    national = sum_votes(
        df.filter(col("tour") == "t2"), ["election_year", "candidate"], votes_col
    )
    return get_top_candidates(national, ["election_year"], n)


def _deduplicate_results(results: DataFrame) -> DataFrame:
    return distinct_rows(
        repartition_returns(results.filter(is_countable())), gathered=True
    )


def _sum_votes_by_spelling(results: DataFrame, tour: str | None = None) -> DataFrame:
    """Pre-aggregate valid votes by department, election and raw name to normalize fewer names."""
    deduped = _deduplicate_results(results)
    totals = deduped.groupBy(CODE, "id_election", "nom", "prenom").agg(
        F.sum("voix").alias("voix")
    )
    return _filter_round(totals, tour)


def _filter_round(df: DataFrame, tour: str | None) -> DataFrame:
    if tour is None:
        return with_ballot_and_candidate(df)
    prefiltered = df.filter(col("id_election").contains(f"_pres_{tour}"))
    return with_ballot_and_candidate(prefiltered).filter(col("tour") == tour)
