"""Reports that require data at polling-station level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    inline,
    isnan,
    max_by,
    min_by,
    percentile_approx,
    struct,
    try_divide,
)

from territory_stats.functions.numbers import nan_to_null
from territory_stats.operators.aggregates import distinct_rows, has_complete_key
from territory_stats.plans.ballots import repartition_returns
from territory_stats.plans.elections.votes import (
    counted_lines,
    read_results,
    runoff_leaders,
    sum_votes_where,
    with_ballot_and_candidate,
)
from territory_stats.plans.keys import ELECTION_ROUND_KEY, CODE
from territory_stats.storage.scratch import truncate_lineage

STATION_KEY = [CODE, "id_brut_miom"]

# A quantile's rank error is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 2000


def runoff_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each finalist's station results between rounds, aggregated by department.

    Only stations that reported in both rounds are included, so the totals are comparable.
    ``stations_turned`` counts those where the finalist trailed their opponent in the first round
    and led in the second.
    """
    results = counted_lines(read_results(spark, data_dir))
    results = truncate_lineage(
        results.select(*STATION_KEY, *ELECTION_ROUND_KEY, "candidate", "voix")
    )
    finalists = (
        runoff_leaders(results, 2, "voix")
        .groupBy("election_year")
        .agg(
            min_by("candidate", "place").alias("a"),
            max_by("candidate", "place").alias("b"),
        )
        .filter(col("a") != col("b"))
    )
    vote_conditions = {
        f"{finalist}_{round_id}": (col("candidate") == col(finalist))
        & (col("tour") == round_id)
        for finalist in ("a", "b")
        for round_id in ("t1", "t2")
    }
    stations = (
        results.filter(has_complete_key(STATION_KEY))
        .join(broadcast(finalists), "election_year")
        .groupBy(*STATION_KEY, "election_year", "a", "b")
        .agg(
            in_both_rounds().alias("paired"),
            *[
                sum_votes_where(condition, "voix").alias(name)
                for name, condition in vote_conditions.items()
            ],
        )
        .filter("paired")
    )
    departments = stations.groupBy(CODE, "election_year", "a", "b").agg(
        array(_aggregate_gains("a", "b"), _aggregate_gains("b", "a")).alias("gains")
    )
    return departments.select(CODE, "election_year", inline("gains"))


def in_both_rounds() -> Column:
    """Return an aggregate that checks whether a station-year group has rows for both rounds."""
    return bool_or(col("tour") == "t1") & bool_or(col("tour") == "t2")


def _aggregate_gains(finalist: str, opponent: str) -> Column:
    first_round_votes = col(f"{finalist}_t1")
    second_round_votes = col(f"{finalist}_t2")
    is_flipped = (first_round_votes < col(f"{opponent}_t1")) & (
        second_round_votes > col(f"{opponent}_t2")
    )
    return struct(
        col(finalist).alias("candidate"),
        count("*").alias("stations"),
        F.sum(first_round_votes).alias("first_votes"),
        F.sum(second_round_votes).alias("second_votes"),
        count_if(is_flipped).alias("stations_turned"),
    )


def turnout_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive registered voters and turnout per department from station-level percentages.

    The results have no registered voter count, only each row's votes as a percentage of it.
    Turnout counts valid votes only, and stations with no valid votes are excluded.
    """
    station_election_key = ["id_election", *STATION_KEY]
    is_valid = (col("voix") >= 0) & (nan_to_null("ratio_voix_inscrits") >= 0)
    results = read_results(spark, data_dir).filter(
        has_complete_key(station_election_key) & is_valid
    )
    deduplicated = distinct_rows(repartition_returns(results), gathered=True)
    stations = (
        deduplicated.groupBy(*station_election_key)
        .agg(
            F.sum("voix").alias("votes"), F.sum("ratio_voix_inscrits").alias("percent")
        )
        .filter((col("votes") > 0) & (col("percent") > 0))
    )
    departments = stations.groupBy("id_election", CODE).agg(
        count("*").alias("stations"),
        F.sum("votes").alias("votes"),
        F.sum(100.0 * col("votes") / col("percent")).alias("registered"),
    )
    return departments.withColumn("turnout", try_divide("votes", "registered"))


def approx_station_score_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of each candidate's vote share across stations.

    Each estimate is an observed value with a rank error of at most 0.05%.
    """
    vote_share = col("ratio_voix_exprimes")
    is_valid = has_complete_key(["nom", "prenom", "ratio_voix_exprimes"]) & ~isnan(
        vote_share
    )
    results = read_results(spark, data_dir).filter(is_valid)
    quantiles = percentile_approx(vote_share, [0.05, 0.5, 0.95], QUANTILE_ACCURACY)
    return (
        with_ballot_and_candidate(results)
        .groupBy(*ELECTION_ROUND_KEY, "candidate")
        .agg(
            count("*").alias("score_count"),
            *[
                quantiles[idx].alias(name)
                for idx, name in enumerate(["p05", "p50", "p95"])
            ],
        )
    )
