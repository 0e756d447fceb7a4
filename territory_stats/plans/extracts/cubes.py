"""Extracts of the statistical cubes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, try_divide

from territory_stats.functions.numbers import cast_lenient
from territory_stats.functions.text import split_token
from territory_stats.operators.cubes import (
    MEASURE,
    cube_field,
    flatten_observations,
    slice_dimensions,
)
from territory_stats.operators.reshape import pivot_unique
from territory_stats.plans.keys import DEPARTMENT_YEAR_KEY
from territory_stats.plans.silver import age, income
from territory_stats.plans.silver.cube_cells import (
    deduplicate_cells,
    read_requested_observations,
)
from territory_stats.sources.cubes import scan_observations

INCOME_MEASURES = {
    "D1_SL": "first_decile",
    "MED_SL": "median_income",
    "D9_SL": "ninth_decile",
}


def downloads_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the observations and distinct pages downloaded per cube and day."""
    by_day = scan_observations(spark, data_dir).groupBy(
        "dataset", col("fetched_at").cast("date").alias("fetched_on")
    )
    return by_day.agg(
        count("*").alias("observations"), count_distinct("page_id").alias("pages")
    )


def flat_cubes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all observations, with one column for each field found in any cube."""
    flattened = flatten_observations(scan_observations(spark, data_dir))
    typed = flattened.withColumn(MEASURE, cast_lenient(MEASURE))
    return typed.toDF(*[name.lower() for name in flattened.columns])


def population_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return population observations by department and sex, for all social groups combined."""
    request = age.REQUEST.with_filters(SEX=["F", "M"])
    observations = scan_observations(spark, data_dir, [request.dataset])
    filtered = slice_dimensions(observations, request.filters)
    return _with_numeric_measure(
        flatten_observations(filtered, ["GEO", "TIME_PERIOD", "SEX", "AGE"])
    )


def income_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return median income, the first and ninth deciles and the D9/D1 ratio per department-year."""
    field = "FILOSOFI_MEASURE"
    request = income.REQUEST.with_filters(**{field: list(INCOME_MEASURES)})
    cells = deduplicate_cells(
        read_requested_observations(spark, data_dir, request, [field]), [field]
    )
    pivoted = pivot_unique(cells, DEPARTMENT_YEAR_KEY, field, "value", INCOME_MEASURES)
    return pivoted.withColumn(
        "decile_ratio", try_divide("ninth_decile", "first_decile")
    )


def geography_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations per cube, geography vintage and geographic level."""
    geo = cube_field("GEO")
    by_vintage = scan_observations(spark, data_dir).groupBy(
        "dataset",
        split_token(geo, "-", 0).alias("vintage"),
        split_token(geo, "-", 1).alias("geo_level"),
    )
    return by_vintage.agg(count("*").alias("observations"))


def cube_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observation count, numeric value count, min and max per cube and period."""
    return (
        scan_observations(spark, data_dir)
        .withColumn("value", cast_lenient(MEASURE))
        .groupBy("dataset", cube_field("TIME_PERIOD").alias("time_period"))
        .agg(
            count("*").alias("observations"),
            count("value").alias("numbers"),
            F.min("value").alias("low_value"),
            F.max("value").alias("high_value"),
        )
    )


def _with_numeric_measure(flattened: DataFrame) -> DataFrame:
    """Select the cube fields with lowercase names and cast the measure to numeric ``obs_value``."""
    fields = flattened.drop("dataset", "fetched_at", MEASURE).columns
    return flattened.select(
        *[col(name).alias(name.lower()) for name in fields],
        cast_lenient(MEASURE).alias("obs_value"),
    )
