"""Quarterly unemployment trends and revision history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    inline,
    row_number,
    struct,
    when,
)

from territory_stats.functions.codes import quarter_label
from territory_stats.functions.text import extract_groups
from territory_stats.operators.aggregates import has_complete_key, get_latest_rows
from territory_stats.operators.joins import join_many_to_one
from territory_stats.operators.scans import scan_groups
from territory_stats.plans.elections.votes import read_results
from territory_stats.plans.keys import CODE, SHEET_RECENCY
from territory_stats.plans.silver.sheet_cells import (
    DEPARTMENT_QUARTER_KEY,
    calendar_quarter,
    read_quarter_cells,
    read_series,
    compute_sheet_rates,
)

# Rates that differ by no more than this tolerance are treated as equal.
RATE_TOLERANCE = 0.000001
MIN_SPELL_QUARTERS = 4


def unemployment_rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each department's four-quarter rolling mean and its prior-year rate.

    The window covers the calendar quarter and the three before it. A missing quarter lowers
    ``quarters_used`` rather than extending the window.
    """
    rolling_window = _department_quarter_window().rangeBetween(-3, 0)
    return read_series(spark, data_dir).select(
        CODE,
        *calendar_quarter(),
        "rate",
        count("rate").over(rolling_window).cast("int").alias("quarters_used"),
        avg("rate").over(rolling_window).alias("rolling_mean"),
        _prior_year_rate().alias("year_ago_rate"),
    )


def unemployment_rising_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spells of at least four consecutive quarters with a year-over-year rate increase.

    The year-over-year comparison removes seasonality. A missing current or prior-year quarter ends
    a spell.
    """
    changes_df = read_series(spark, data_dir).withColumn(
        "rise", col("rate") - _prior_year_rate()
    )
    increases_df = changes_df.filter(col("rise") > RATE_TOLERANCE)
    # Gaps and islands: quarter minus row number is constant across consecutive quarters.
    spell_id = col("quarter") - row_number().over(_department_quarter_window())
    return (
        increases_df.withColumn("spell", spell_id)
        .groupBy(CODE, "spell")
        .agg(
            quarter_label(F.min("quarter")).alias("first_quarter"),
            quarter_label(F.max("quarter")).alias("last_quarter"),
            count("*").cast("int").alias("quarters"),
            F.max("rate").alias("peak_rate"),
            F.max("rise").alias("largest_rise"),
        )
        .filter(col("quarters") >= MIN_SPELL_QUARTERS)
        .drop("spell")
    )


def _department_quarter_window() -> WindowSpec:
    """Return a per-department window; partitions hold at most four quarters per four-digit year."""
    return Window.partitionBy(CODE).orderBy("quarter")


def _prior_year_rate() -> Column:
    return F.max("rate").over(_department_quarter_window().rangeBetween(-4, -4))


def unemployment_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarterly rates that were revised between consecutive releases.

    Releases are ordered by publication time. A release with no numeric rate for the quarter is
    skipped.
    """
    rates_df = read_quarter_cells(spark, data_dir).filter(col("rate").isNotNull())
    releases_df = compute_sheet_rates(rates_df)
    history_df = scan_groups(
        releases_df, DEPARTMENT_QUARTER_KEY, SHEET_RECENCY, neighbours=["rate"]
    )
    rate = col("rate")
    is_revised = F.abs(rate - col("previous_rate")) > RATE_TOLERANCE
    summary_df = history_df.groupBy(*DEPARTMENT_QUARTER_KEY).agg(
        count("*").cast("int").alias("releases"),
        count_if(is_revised).cast("int").alias("changes"),
        F.max(when(col("previous_rate").isNull(), rate)).alias("first_rate"),
        F.max(when(col("next_rate").isNull(), rate)).alias("last_rate"),
        F.max(when(is_revised, col("published_at"))).alias("last_changed_at"),
    )
    metric_columns = summary_df.drop(*DEPARTMENT_QUARTER_KEY).columns
    return summary_df.filter(col("changes") > 0).select(
        CODE, *calendar_quarter(), *metric_columns
    )


def unemployment_known_at_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published rate as of each department's vote (a point-in-time lookup).

    Only sheets published before the department's first reported result are used, so later revisions
    cannot leak into an analysis of the vote.
    """
    vote_key = [CODE, "election_year"]
    year = extract_groups("id_election", "([0-9]{4})_pres_t1", ["year"])["year"].cast(
        "int"
    )
    results_df = read_results(spark, data_dir).filter(
        col("id_election").contains("_pres_t1")
    )
    vote_times_df = (
        results_df.groupBy(CODE, year.alias("election_year"))
        .agg(F.min("reported_at").alias("voted_at"))
        .filter(has_complete_key(vote_key))
    )
    department_elections_df = vote_times_df.groupBy(CODE).agg(
        collect_list(struct("election_year", "voted_at")).alias("votes")
    )

    # Only a sheet's last quarter with a non-null rate can be the latest as of a vote.
    rates_df = read_quarter_cells(spark, data_dir).filter(col("rate").isNotNull())
    latest_rates_df = compute_sheet_rates(
        get_latest_rows(rates_df, [CODE, "sheet_id"], ["quarter"])
    )
    as_of_rates_df = (
        join_many_to_one(latest_rates_df, department_elections_df, [CODE], "inner")
        .select("*", inline("votes"))
        .filter(col("published_at") < col("voted_at"))
        .groupBy(*vote_key)
        .agg(F.max(struct("quarter", *SHEET_RECENCY, "rate")).alias("latest"))
        .select(*vote_key, "latest.*")
    )
    return vote_times_df.join(as_of_rates_df, vote_key, "left").select(
        *vote_key, "voted_at", *calendar_quarter("rate_year"), "rate", "sheet_id"
    )
