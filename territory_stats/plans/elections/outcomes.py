"""Outcomes of presidential rounds at department and national level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    last,
    lit,
    try_divide,
    when,
)

from territory_stats.operators.joins import lookup_join
from territory_stats.operators.scans import scan_groups
from territory_stats.plans.elections.votes import (
    FAMILY,
    sum_votes,
    get_top_candidates,
    candidate_votes,
    read_results,
    runoff_leaders,
    sum_votes_where,
)
from territory_stats.plans.keys import ELECTION_ROUND_KEY, CODE, CONTEST_KEY
from territory_stats.sources.metadata import FAMILIES, scan_lookup
from territory_stats.storage.scratch import truncate_lineage


def department_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the winner and winning margin for each department and presidential round.

    The margin is the lead over the runner-up as a share of all votes. Ties are broken
    alphabetically by name and have a margin of 0.
    """
    families = scan_lookup(spark, data_dir, FAMILIES)
    totals = truncate_lineage(candidate_votes(read_results(spark, data_dir)))
    is_winner = col("place") == 1
    is_runner_up = col("place") == 2
    top_two = (
        get_top_candidates(totals, CONTEST_KEY, 2)
        .groupBy(*CONTEST_KEY)
        .agg(
            F.max(when(is_winner, col("candidate"))).alias("winner"),
            F.max(when(is_runner_up, col("candidate"))).alias("runner_up"),
            sum_votes_where(is_winner).alias("winner_votes"),
            sum_votes_where(is_runner_up).alias("runner_up_votes"),
        )
    )
    contests = top_two.join(
        sum_votes(totals, CONTEST_KEY).filter(col("votes") > 0), CONTEST_KEY
    )
    margin = (col("winner_votes") - col("runner_up_votes")) / col("votes")
    return lookup_join(contests, families, "winner", "winner_family").select(
        *CONTEST_KEY,
        "winner",
        "winner_family",
        "winner_votes",
        "runner_up",
        margin.alias("margin"),
    )


def national_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the candidates in each presidential round and count the departments each won.

    Ranks are unique, with ties broken by name. A department with no votes does not count as a win
    for any candidate.
    """
    families = scan_lookup(spark, data_dir, FAMILIES)
    totals = truncate_lineage(candidate_votes(read_results(spark, data_dir)))
    candidate_key = [*ELECTION_ROUND_KEY, "candidate"]
    winners = get_top_candidates(totals.filter(col("votes") > 0), CONTEST_KEY, 1)
    win_counts = winners.groupBy(*candidate_key).agg(
        count("*").alias("departments_won")
    )
    national_totals = sum_votes(totals, candidate_key).join(
        win_counts, candidate_key, "left"
    )
    ranked = scan_groups(
        national_totals.withColumns({"shortfall": -col("votes"), "one": lit(1)}),
        ELECTION_ROUND_KEY,
        ["shortfall", "candidate"],
        sums=["one", "votes"],
    )
    return lookup_join(ranked, families, "candidate", FAMILY).select(
        *candidate_key,
        FAMILY,
        "votes",
        try_divide("votes", "total_votes").alias("vote_share"),
        col("running_one").cast("int").alias("place"),
        coalesce("departments_won", lit(0)).alias("departments_won"),
    )


def outgoing_president_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute first-round vote shares for each incumbent president and their political family.

    The incumbent is the national winner of the previous second round. Each department's row has
    their current share (null if they did not run) and their share in the runoff they won.
    """
    families = scan_lookup(spark, data_dir, FAMILIES)
    totals = candidate_votes(read_results(spark, data_dir))
    totals = truncate_lineage(lookup_join(totals, families, "candidate", FAMILY))
    winners = runoff_leaders(totals, 1).select(
        "election_year", col("candidate").alias("elected")
    )
    incumbents = _find_incumbents(totals.select("election_year").distinct(), winners)
    incumbents = lookup_join(incumbents, families, "outgoing", "outgoing_family")

    total_votes = F.sum("votes")
    incumbent_votes = F.sum(when(col("candidate") == col("outgoing"), col("votes")))
    family_share = try_divide(
        sum_votes_where(col(FAMILY) == col("outgoing_family")), total_votes
    )
    first_round_shares = (
        totals.filter(col("tour") == "t1")
        .join(broadcast(incumbents), "election_year")
        .groupBy(CODE, "election_year", "elected_in", "outgoing", "outgoing_family")
        .agg(
            total_votes.alias("all_votes"),
            try_divide(incumbent_votes, total_votes).alias("own_share"),
            when(col("outgoing_family").isNotNull(), family_share).alias(
                "family_share"
            ),
        )
        .filter(col("all_votes") > 0)
    )
    winner_votes = F.sum(when(col("candidate") == col("elected"), col("votes")))
    runoff_shares = (
        totals.filter(col("tour") == "t2")
        .join(broadcast(winners), "election_year")
        .groupBy(CODE, col("election_year").alias("elected_in"))
        .agg(try_divide(winner_votes, total_votes).alias("elected_share"))
    )
    return first_round_shares.join(runoff_shares, [CODE, "elected_in"], "left").drop(
        "elected_in", "all_votes"
    )


def _find_incumbents(years: DataFrame, winners: DataFrame) -> DataFrame:
    """Return the most recent winner before each year, at most one row per four-digit year."""
    preceding_window = Window.orderBy("election_year").rowsBetween(
        Window.unboundedPreceding, -1
    )
    elected_in = when(col("elected").isNotNull(), col("election_year"))
    incumbents = years.join(winners, "election_year", "left").select(
        "election_year",
        last("elected", ignorenulls=True).over(preceding_window).alias("outgoing"),
        F.max(elected_in).over(preceding_window).alias("elected_in"),
    )
    return incumbents.filter(col("outgoing").isNotNull())
