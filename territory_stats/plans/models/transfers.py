"""Ecological inference of voting behaviour from totals. Outputs are estimates, not observations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    col,
    collect_list,
    create_map,
    explode,
    get,
    isnotnull,
    lit,
    posexplode,
    size,
    sort_array,
    sqrt,
    transform,
    try_divide,
    when,
)

from territory_stats.operators.aggregates import has_complete_key
from territory_stats.operators.flows import fit_flows
from territory_stats.operators.joins import as_of_join, with_group_totals
from territory_stats.operators.reshape import pivot_unique, union_tables
from territory_stats.plans.elections.stations import STATION_KEY, in_both_rounds
from territory_stats.plans.elections.votes import (
    FAMILY,
    MAIN_FAMILIES,
    sum_votes,
    counted_lines,
    read_family_votes,
    read_results,
    runoff_leaders,
    sum_votes_where,
)
from territory_stats.plans.indicators.voting import with_prior_year
from territory_stats.plans.keys import ELECTION_ROUND_KEY, CODE, DEPARTMENT_YEAR_KEY
from territory_stats.plans.silver import age, labour
from territory_stats.storage.scratch import truncate_lineage

MIN_SOURCE_PERCENT = 1

# Population group codes for each demographic breakdown.
BREAKDOWNS = {
    "age": list(age.BANDS),
    "status": [labour.EMPLOYED, labour.UNEMPLOYED, *labour.INACTIVE],
}


def runoff_vote_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the vote transfer rate from each first-round candidate to each finalist.

    Rates are fitted to predict each polling station's second-round votes from its first-round
    votes. The share not covered by a candidate's two rates is treated as abstention. Candidates
    below 1% are excluded.
    """
    results = counted_lines(read_results(spark, data_dir))
    results = truncate_lineage(
        results.select(*STATION_KEY, *ELECTION_ROUND_KEY, "candidate", "voix")
    )
    main_candidates = broadcast(truncate_lineage(_select_main_candidates(results)))
    max_sources = main_candidates.agg(F.max(size("source_names"))).first()[0] or 1
    station_votes = (
        results.filter(has_complete_key(STATION_KEY))
        .join(main_candidates, "election_year")
        .groupBy(*STATION_KEY, "election_year")
        .agg(
            in_both_rounds().alias("paired"),
            _sum_candidate_votes("source_names", "t1", max_sources).alias("sources"),
            _sum_candidate_votes("finalists", "t2", 2).alias("targets"),
        )
        .filter("paired")
    )
    return (
        fit_flows(station_votes, ["election_year"], target_count=2)
        .join(main_candidates, "election_year")
        .select(
            "election_year",
            get("source_names", "source_idx").alias("source_candidate"),
            get("finalists", "target_idx").alias("finalist"),
            col("rate").alias("transfer_rate"),
        )
    )


def _sum_candidate_votes(
    names_col: str, round_code: str, max_candidates: int
) -> Column:
    """Aggregate a station's rows for one round into an array of votes per listed candidate."""
    position = when(
        col("tour") == round_code, array_position(names_col, col("candidate"))
    )
    totals = array(
        *[sum_votes_where(position == idx + 1, "voix") for idx in range(max_candidates)]
    )
    return F.slice(totals, 1, F.max(size(names_col)))


def _select_main_candidates(results: DataFrame) -> DataFrame:
    """Return each year's two finalists and its first-round candidates with 1% or more (max 100)."""
    national_votes = sum_votes(results, [*ELECTION_ROUND_KEY, "candidate"], "voix")
    names = sort_array(collect_list("candidate"))
    first_round = national_votes.filter((col("tour") == "t1") & (col("votes") > 0))
    source_candidates = (
        with_group_totals(first_round, ["election_year"], all_votes=F.sum("votes"))
        .filter(100 * col("votes") >= MIN_SOURCE_PERCENT * col("all_votes"))
        .groupBy("election_year")
        .agg(names.alias("source_names"))
    )
    finalists = (
        runoff_leaders(national_votes, 2)
        .groupBy("election_year")
        .agg(names.alias("finalists"))
    )
    return source_candidates.join(
        finalists.filter(size("finalists") == 2), "election_year"
    )


def vote_by_age_and_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate first-round support for each political family by age band and employment status.

    Support is not identifiable from aggregate data, so two estimates with opposite assumptions are
    returned. ``support`` assumes a group votes the same way in every department, and tends to
    overstate differences between groups. ``neighbourhood_support`` assumes all groups within a
    department vote the same way, and understates them.
    """
    request = labour.REQUEST.with_filters(
        EMPSTA_ENQ=BREAKDOWNS["status"], AGE=[labour.TOTAL_BAND]
    )
    status_cells = labour.shift_to_prior_year(
        labour.read_labour_cells(spark, data_dir, request)
    )
    group_shares = union_tables(
        [
            _compute_group_shares(age.read_age_cells(spark, data_dir), "AGE", "age"),
            _compute_group_shares(status_cells, labour.STATUS, "status"),
        ]
    )
    votes = with_prior_year(read_family_votes(spark, data_dir, "t1"))
    return estimate_group_support(as_of_join(votes, group_shares, [CODE], "annee"))


def estimate_group_support(departments: DataFrame) -> DataFrame:
    """Compute both support estimates from each department's family votes and population shares."""
    group_cols = ["election_year", "breakdown"]
    shares_by_breakdown = create_map(
        *[item for name in BREAKDOWNS for item in (lit(name), col(name))]
    )
    observations = departments.select(
        "election_year",
        "votes",
        array(*MAIN_FAMILIES).alias("won"),
        explode(shares_by_breakdown).alias("breakdown", "shares"),
    )
    observations = truncate_lineage(observations.filter(isnotnull("shares")))

    # Scale shares by sqrt(votes) so that least squares weights each department by its vote count.
    weighted = observations.select(
        *group_cols,
        transform("shares", lambda share: share * sqrt("votes")).alias("sources"),
        transform("won", lambda family_votes: family_votes / sqrt("votes")).alias(
            "targets"
        ),
    )
    group_voters = F.sum(col("share") * col("votes"))
    group_supporters = F.sum(col("share") * col("family_votes"))
    neighbourhood_estimates = (
        observations.select("*", posexplode("shares").alias("source_idx", "share"))
        .select("*", posexplode("won").alias("target_idx", "family_votes"))
        .groupBy(*group_cols, "source_idx", "target_idx")
        .agg(
            (group_voters / F.sum("votes")).alias("group_share"),
            try_divide(group_supporters, group_voters).alias("neighbourhood_support"),
        )
    )
    fitted = fit_flows(weighted, group_cols, len(MAIN_FAMILIES))
    group_codes = create_map(
        *[lit(item) for entry in BREAKDOWNS.items() for item in entry]
    )
    return fitted.join(
        neighbourhood_estimates, [*group_cols, "source_idx", "target_idx"]
    ).select(
        *group_cols,
        get(group_codes[col("breakdown")], "source_idx").alias("group_code"),
        get(lit(MAIN_FAMILIES), "target_idx").alias(FAMILY),
        "group_share",
        col("rate").alias("support"),
        "neighbourhood_support",
    )


def _compute_group_shares(
    cells: DataFrame, pivot_col: str, breakdown: str
) -> DataFrame:
    """Compute each group's population share per department, for censuses that report all groups."""
    columns = {code: f"group_{code}" for code in BREAKDOWNS[breakdown]}
    valid_cells = cells.filter(col("value") >= 0)
    counts = pivot_unique(valid_cells, DEPARTMENT_YEAR_KEY, pivot_col, "value", columns)
    population = sum(col(name) for name in columns.values())
    shares = array(*[col(name) / population for name in columns.values()])
    return counts.filter(population > 0).select(
        *DEPARTMENT_YEAR_KEY, shares.alias(breakdown)
    )
