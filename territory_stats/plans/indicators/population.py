"""Age, employment and income across departments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lead,
    lit,
    sequence,
    try_divide,
    when,
)

from territory_stats.operators.reshape import pivot_unique
from territory_stats.operators.scans import scan_groups
from territory_stats.plans.keys import CODE, DEPARTMENT_YEAR_KEY
from territory_stats.plans.silver import age, labour, unemployment
from territory_stats.plans.silver.income import read_known_incomes
from territory_stats.plans.silver.sheet_cells import read_quarter_cells
from territory_stats.sources.tables import read_table


def age_between_censuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearly interpolate age band populations between censuses, for joins to annual indicators.

    Values are not extrapolated before a band's first observed year or after its last.
    """
    cells_df = age.read_age_cells(spark, data_dir)
    observed_df = cells_df.filter(
        col("AGE").isin(*age.BANDS) & col("value").isNotNull()
    )
    window = Window.partitionBy(CODE, "AGE").orderBy("annee")
    intervals_df = observed_df.withColumns(
        {
            "years": coalesce(lead("annee").over(window) - col("annee"), lit(1)),
            "change": lead("value").over(window) - col("value"),
        }
    )
    step = col("step")
    delta = when(step > 0, col("change") * step / col("years")).otherwise(0.0)
    return intervals_df.withColumn(
        "step", explode(sequence(lit(0), col("years") - 1))
    ).select(
        CODE,
        col("AGE").alias("age_band"),
        (col("annee") + step).alias("annee"),
        (col("value") + delta).alias("population"),
        (step > 0).alias("interpolated"),
    )


def census_employment_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute census employment and unemployment rates, and join the rate from the report sheets.

    Rates are percentages for ages 15 to 64, keyed by the census year itself. A missing cell yields
    null, whereas the labour table fills it with 0.
    """
    status_columns = {
        labour.EMPLOYED: "employed",
        labour.UNEMPLOYED: "seeking",
        labour.TOTAL_STATUS: "everyone",
    }
    request = labour.REQUEST.with_filters(
        EMPSTA_ENQ=list(status_columns), AGE=[labour.TOTAL_BAND]
    )
    cells_df = labour.read_labour_cells(spark, data_dir, request)
    census_df = pivot_unique(
        cells_df, DEPARTMENT_YEAR_KEY, labour.STATUS, "value", status_columns
    )
    reported_df = unemployment.compute_annual_rates(read_quarter_cells(spark, data_dir))
    employed = col("employed")
    unemployed = col("seeking")
    return census_df.join(reported_df, DEPARTMENT_YEAR_KEY, "left").select(
        CODE,
        col("annee").alias("census_year"),
        try_divide(100 * employed, "everyone").alias("employment_rate"),
        try_divide(100 * unemployed, employed + unemployed).alias(
            "census_unemployment_rate"
        ),
        col("taux_chomage_taux_moyen").alias("reported_unemployment_rate"),
    )


def income_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each year's income inequality between departments, weighted by population.

    The Gini index is computed from population-weighted mid-ranks to avoid pairwise comparisons.
    """
    crime_df = read_table(spark, data_dir, "crime_stats")
    weights_df = crime_df.groupBy(*DEPARTMENT_YEAR_KEY).agg(
        F.max("insee_pop").alias("weight")
    )
    income, weight = col("income"), col("weight")
    departments_df = read_known_incomes(spark, data_dir).join(
        weights_df, DEPARTMENT_YEAR_KEY
    )
    ranked_df = scan_groups(
        departments_df.filter((income > 0) & (weight > 0)),
        ["annee"],
        ["income", CODE],
        sums=["weight"],
    )
    running_weight = col("running_weight")
    total_weight = col("total_weight")
    mid_rank = (2 * running_weight - weight - total_weight) / total_weight
    gini = F.sum(weight * income * mid_rank) / F.sum(weight * income)
    return ranked_df.groupBy("annee").agg(
        count("*").alias("departments"),
        F.sum(weight).alias("population"),
        (F.sum(weight * income) / F.sum(weight)).alias("mean_income"),
        F.min(when(2 * running_weight >= total_weight, income)).alias("median_income"),
        when(F.min(income) < F.max(income), gini).otherwise(0.0).alias("gini"),
    )
