"""First-round election results joined to each department's pre-election indicators."""

from __future__ import annotations

from functools import partial
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    covar_pop,
    expr,
    inline,
    isnotnull,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from territory_stats.concurrency import run_concurrently
from territory_stats.functions.numbers import shift_year
from territory_stats.operators.joins import as_of_join
from territory_stats.operators.scans import scan_groups
from territory_stats.plans.elections.votes import (
    MAIN_FAMILIES,
    SHARES,
    to_vote_shares,
    family_shares,
    read_family_votes,
)
from territory_stats.plans.indicators.panel import INDICATORS, build_panel
from territory_stats.plans.keys import CODE, DEPARTMENT_YEAR_KEY
from territory_stats.plans.silver.income import read_known_incomes
from territory_stats.storage.publishing import TablePlan, publish
from territory_stats.storage.table import Table

TABLE = "election_feature_table"
MIN_CORRELATION_ROWS = 3


def election_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each department's first-round result with its prior-year indicators.

    An indicator missing for that year is forward-filled from the department's latest earlier value.
    Later values are never used, which avoids leakage when training models.
    """
    return publish(TablePlan(TABLE, build_features(spark, data_dir)), output_dir).read()


def read_features(
    spark: SparkSession, data_dir: str, published: bool = False
) -> DataFrame:
    """Build the features from raw inputs or, if ``published``, read an earlier run's output."""
    if published:
        return Table(spark, f"{data_dir}/{TABLE}").read()
    return build_features(spark, data_dir)


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table from the raw inputs."""
    read_first_rounds = partial(read_family_votes, spark, data_dir, "t1")
    totals_df, panel_df = run_concurrently(
        spark, [read_first_rounds, partial(build_panel, spark, data_dir)]
    )
    shares_df = with_prior_year(to_vote_shares(totals_df))
    history_df = panel_df.select(*DEPARTMENT_YEAR_KEY, *INDICATORS)
    return as_of_join(shares_df, history_df, [CODE], "annee").select(
        CODE, "election_year", "annee", *INDICATORS, *SHARES, "leading_family"
    )


def with_prior_year(contests_df: DataFrame) -> DataFrame:
    """Add the year before the election as ``annee``."""
    return contests_df.withColumn("annee", shift_year("election_year"))


def indicator_vote_correlations(
    spark: SparkSession, data_dir: str, published: bool = False
) -> DataFrame:
    """Compute pairwise Pearson correlations of indicators and family vote shares per election.

    Each pair uses the departments where both measures are non-null. The correlation is null if
    there are fewer than three, or if either measure is constant.
    """
    pairs = [
        struct(
            lit(a).alias("measure_a"),
            lit(b).alias("measure_b"),
            when(isnotnull(b), col(a)).alias("x"),
            when(isnotnull(a), col(b)).alias("y"),
        )
        for a, b in combinations(sorted(INDICATORS + SHARES), 2)
    ]
    both_vary = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    has_min_rows = count("x") >= MIN_CORRELATION_ROWS
    pearson = try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    return (
        read_features(spark, data_dir, published)
        .select("election_year", inline(array(*pairs)))
        .groupBy("election_year", "measure_a", "measure_b")
        .agg(
            count("x").alias("departments"),
            when(both_vary & has_min_rows, pearson).alias("correlation"),
        )
    )


def vote_by_income_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute first-round family vote shares by department income decile, from lowest to highest.

    Departments are ranked by their income in the year before the election. Votes are summed within
    each decile, so larger departments carry more weight.
    """
    votes_df = with_prior_year(read_family_votes(spark, data_dir, "t1"))
    departments_df = votes_df.join(
        read_known_incomes(spark, data_dir), DEPARTMENT_YEAR_KEY
    )
    ranked_df = scan_groups(
        departments_df.withColumn("one", lit(1)),
        ["election_year"],
        ["income", CODE],
        sums=["one"],
    )
    decile = expr("1 + 10 * (running_one - 1) div total_one").cast("int")
    deciles_df = ranked_df.groupBy("election_year", decile.alias("decile")).agg(
        count("*").alias("departments"),
        F.min("income").alias("low_income"),
        F.max("income").alias("high_income"),
        *[F.sum(name).alias(name) for name in ["votes", *MAIN_FAMILIES]],
    )
    return deciles_df.select("*", *family_shares()).drop(*MAIN_FAMILIES)
