"""Data quality checks for polling station results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    try_divide,
    when,
)

from territory_stats.functions.numbers import nan_to_null
from territory_stats.operators.aggregates import has_complete_key
from territory_stats.operators.joins import with_group_totals
from territory_stats.plans.ballots import repartition_returns
from territory_stats.sources.tables import read_table

STATION_RESULT_KEY = ["id_election", "id_brut_miom"]

# Published percentages are rounded to two decimal places.
RATIO_TOLERANCE = 0.011


def election_station_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station results with duplicate rows, invalid vote counts or inconsistent percentages.

    Returns one row per station and round that fails a check. Percentages are checked against the
    sum of valid votes after exact duplicates are removed.
    """
    results = read_table(spark, data_dir, "election_results").filter(
        has_complete_key(STATION_RESULT_KEY)
    )
    deduplicated = (
        repartition_returns(results)
        .groupBy(*results.columns)
        .agg(count("*").alias("copies"))
    )
    deduplicated = deduplicated.select(
        *STATION_RESULT_KEY,
        "copies",
        when(col("voix") >= 0, col("voix")).alias("valid_votes"),
        nan_to_null("ratio_voix_exprimes").alias("ratio"),
    )
    deduplicated = with_group_totals(
        deduplicated, STATION_RESULT_KEY, votes=coalesce(F.sum("valid_votes"), lit(0))
    )
    ratio_error = F.abs(col("ratio") - try_divide(100.0 * col("valid_votes"), "votes"))
    station_stats = deduplicated.groupBy(*STATION_RESULT_KEY).agg(
        count("*").alias("line_count"),
        F.sum(col("copies") - 1).alias("repeated_rows"),
        count_if(col("valid_votes").isNull()).alias("bad_votes"),
        F.max("votes").alias("votes"),
        count_if(ratio_error > RATIO_TOLERANCE).alias("wrong_ratios"),
    )
    return station_stats.filter(
        greatest("repeated_rows", "bad_votes", "wrong_ratios") > 0
    )
