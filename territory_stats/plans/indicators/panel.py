"""Panel table of all statistical indicators, with one row per department and year."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, try_divide, when

from territory_stats.concurrency import run_concurrently
from territory_stats.operators.joins import join_many_to_one
from territory_stats.operators.reshape import union_tables, unpivot_columns
from territory_stats.operators.scans import scan_groups
from territory_stats.plans.keys import DEPARTMENT_YEAR_KEY
from territory_stats.plans.silver import age, crime, income, labour, unemployment
from territory_stats.plans.silver.cube_cells import requested_observations
from territory_stats.plans.silver.sheet_cells import read_quarter_cells
from territory_stats.sources.cubes import read_pages
from territory_stats.sources.tables import read_table
from territory_stats.storage.publishing import TablePlan, publish
from territory_stats.storage.scratch import truncate_lineage
from territory_stats.storage.table import Table

TABLE = "department_year_panel"
INDICATORS = [
    "crime_rate",
    "unemployment_rate",
    "income",
    "senior_share",
    "employed_share",
]
AGE_COLUMNS = ["age_15_24", "age_25_54", "age_55_plus"]

# Round before ranking so that means differing only by floating-point summation order tie.
RANK_DECIMALS = 9


def department_year_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish crime, unemployment, age, income and employment indicators as one wide table.

    Every department-year present in any source gets a row, with nulls for missing indicators.
    ``senior_share`` is the share of adults aged 55 or over, and ``employed_share`` is
    employed / (employed + inactive).
    """
    return publish(TablePlan(TABLE, build_panel(spark, data_dir)), output_dir).read()


def read_panel(
    spark: SparkSession, data_dir: str, published: bool = False
) -> DataFrame:
    """Build the panel from raw inputs or, if ``published``, read an earlier run's output."""
    return (
        Table(spark, f"{data_dir}/{TABLE}").read()
        if published
        else build_panel(spark, data_dir)
    )


def build_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the panel from the raw inputs, listing and validating their files concurrently."""
    read_crime = partial(
        read_table, spark, data_dir, "crime_stats", crime.REQUIRED_COLUMNS
    )
    get_observations = partial(requested_observations, read_pages(spark, data_dir))
    loaders = [
        lambda: crime.crime_totals(read_crime()),
        lambda: unemployment.compute_annual_rates(read_quarter_cells(spark, data_dir)),
        lambda: age.pivot_age_bands(get_observations(age.REQUEST, ["AGE"])),
        lambda: income.get_latest_income_values(get_observations(income.REQUEST)),
        lambda: labour.pivot_labour_bands(
            get_observations(labour.REQUEST, labour.FIELDS)
        ),
    ]
    return combine_indicators(*run_concurrently(spark, loaders))


def combine_indicators(
    crime_df: DataFrame,
    unemployment_df: DataFrame,
    age_df: DataFrame,
    income_df: DataFrame,
    labour_df: DataFrame,
) -> DataFrame:
    """Union and aggregate the five tables, which takes one shuffle where joins would take four."""
    population = sum(col(band) for band in labour.BANDS.values())
    is_employed = col(labour.STATUS) == labour.EMPLOYED
    union_df = union_tables(
        [
            crime_df.toDF(*DEPARTMENT_YEAR_KEY, "crime_count", "crime_rate"),
            unemployment_df.toDF(*DEPARTMENT_YEAR_KEY, "unemployment_rate"),
            age_df.toDF(*DEPARTMENT_YEAR_KEY, *AGE_COLUMNS),
            income_df.toDF(*DEPARTMENT_YEAR_KEY, "income"),
            labour_df.select(
                *DEPARTMENT_YEAR_KEY,
                when(is_employed, population).alias("employed"),
                when(~is_employed, population).alias("inactive"),
            ),
        ]
    )
    single_value_columns = [
        "crime_count",
        "crime_rate",
        "unemployment_rate",
        *AGE_COLUMNS,
    ]
    adults = sum(F.max(band) for band in AGE_COLUMNS)
    employed = F.sum("employed")
    inactive = F.sum("inactive")
    return union_df.groupBy(*DEPARTMENT_YEAR_KEY).agg(
        *[F.max(name).alias(name) for name in single_value_columns],
        try_divide(F.max("age_55_plus"), adults).alias("senior_share"),
        avg("income").alias("income"),
        employed.alias("employed"),
        inactive.alias("inactive"),
        try_divide(employed, employed + inactive).alias("employed_share"),
    )


def unpivot_indicators(panel_df: DataFrame) -> DataFrame:
    """Unpivot to one nullable ``indicator_value`` per department, year and ``indicator``."""
    wide_df = panel_df.select(*DEPARTMENT_YEAR_KEY, *INDICATORS)
    return unpivot_columns(wide_df, DEPARTMENT_YEAR_KEY, "indicator", "indicator_value")


def indicator_ranks(
    spark: SparkSession, data_dir: str, published: bool = False
) -> DataFrame:
    """Rank the departments for each indicator and year. Ties share a rank.

    ``place`` is 1 for the highest value. ``peers`` and ``peer_mean`` are the count and mean over
    all departments with a non-null value that year.
    """
    value = col("indicator_value")
    group_key = ["annee", "indicator"]
    panel_df = truncate_lineage(read_panel(spark, data_dir, published))
    values_df = unpivot_indicators(panel_df).filter(value.isNotNull())
    values_df = values_df.withColumn("descending", -F.round(value, RANK_DECIMALS))
    ties_df = values_df.groupBy(*group_key, "descending").agg(
        count("*").alias("tied"), F.sum(value).alias("amount")
    )
    ranks_df = scan_groups(
        ties_df, group_key, ["descending"], sums=["tied", "amount"]
    ).select(
        *group_key,
        "descending",
        col("total_tied").alias("peers"),
        (col("total_amount") / col("total_tied")).alias("peer_mean"),
        (col("running_tied") - col("tied") + 1).alias("place"),
    )
    return join_many_to_one(values_df, ranks_df, [*group_key, "descending"]).drop(
        "descending"
    )
