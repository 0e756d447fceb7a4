"""Presidential results per commune."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lag,
    lit,
    struct,
    try_divide,
    when,
)

from territory_stats.plans.elections.votes import (
    FAMILY,
    MAIN_FAMILIES,
    sum_votes,
    counted_lines,
    family_votes,
    read_results,
    sum_votes_where,
)
from territory_stats.plans.keys import CODE
from territory_stats.sources.metadata import FAMILIES, scan_lookup
from territory_stats.storage.scratch import truncate_lineage

COMMUNE_KEY = [CODE, "code_commune"]


def commune_family_swing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each political family's first-round swing per commune since the previous election.

    Shares are relative to the commune's total votes. The previous election is the latest earlier
    one with votes in that commune, so a swing spans a longer period if an election is missing.
    """
    results = counted_lines(read_results(spark, data_dir), "t1").filter(
        isnotnull("code_commune")
    )
    families = scan_lookup(spark, data_dir, FAMILIES)
    totals = family_votes(results, families, [*COMMUNE_KEY, "election_year"])

    commune_window = Window.partitionBy(*COMMUNE_KEY).orderBy("election_year")
    shares = {name: col(name) / col("votes") for name in MAIN_FAMILIES}
    swings = [
        struct(
            lit(name).alias(FAMILY),
            share.alias("vote_share"),
            lag("election_year").over(commune_window).alias("previous_year"),
            (share - lag(share).over(commune_window)).alias("swing"),
        )
        for name, share in shares.items()
    ]
    with_swings = totals.withColumn("swings", array(*swings))
    return with_swings.select(*COMMUNE_KEY, "election_year", inline("swings"))


def bellwether_communes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every commune by how closely its second-round vote follows the national result.

    ``matches`` counts the elections in which the national winner won the commune outright, and
    ``mean_gap`` is the mean absolute difference between their local and national vote shares.
    A bellwether is a commune that matched in every election.
    """
    results = counted_lines(read_results(spark, data_dir), "t2")
    totals = truncate_lineage(
        sum_votes(results, [*COMMUNE_KEY, "election_year", "candidate"], "voix")
    )

    is_elected = col("candidate") == col("elected")
    max_opponent_votes = F.max(when(~is_elected, col("votes")).otherwise(0))
    local_share = try_divide(sum_votes_where(is_elected), F.sum("votes"))
    runoffs = (
        totals.filter(col("code_commune").isNotNull())
        .join(broadcast(_national_outcomes(totals)), "election_year")
        .groupBy(*COMMUNE_KEY, "election_year", "national_runoffs")
        .agg(
            (sum_votes_where(is_elected) > max_opponent_votes).alias("followed"),
            F.abs(local_share - F.max("national_share")).alias("gap"),
        )
        .filter(col("gap").isNotNull())
    )
    return runoffs.groupBy(*COMMUNE_KEY).agg(
        count("*").cast("int").alias("elections"),
        count_if("followed").cast("int").alias("matches"),
        avg("gap").alias("mean_gap"),
        (count_if("followed") == F.max("national_runoffs")).alias("is_bellwether"),
    )


def _national_outcomes(totals: DataFrame) -> DataFrame:
    """Return the national winner of each second round, at most one row per four-digit year."""
    rank_key = struct((-col("votes")).alias("shortfall"), "candidate")
    outcomes = (
        sum_votes(totals, ["election_year", "candidate"])
        .filter(col("votes") > 0)
        .groupBy("election_year")
        .agg(
            F.min(rank_key)["candidate"].alias("elected"),
            (F.max("votes") / F.sum("votes")).alias("national_share"),
        )
    )
    return outcomes.withColumn(
        "national_runoffs", count("*").over(Window.partitionBy())
    )
