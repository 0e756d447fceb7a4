"""Reconcile cube values against their published totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide, when

from territory_stats.functions.codes import geo_level
from territory_stats.operators.joins import join_many_to_one
from territory_stats.operators.reshape import union_tables
from territory_stats.plans.indicators.crime import department_regions
from territory_stats.plans.keys import CODE, DEPARTMENT_YEAR_KEY
from territory_stats.plans.silver import age, labour
from territory_stats.plans.silver.cube_cells import (
    deduplicate_cells,
    read_requested_observations,
)
from territory_stats.sources.tables import read_table
from territory_stats.storage.scratch import truncate_lineage

# Published cells are rounded estimates, so their sum may differ from the total by one person.
TOLERANCE = 1


def cube_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that age bands sum to the published totals dropped by the age and labour jobs.

    Returns one row per row of those tables. A sum outside the tolerance is flagged 'incomplete' if
    a band is missing, and 'mismatch' otherwise.
    """
    age_cells = age.read_age_cells(spark, data_dir).withColumn(
        "status_code", lit(labour.TOTAL_STATUS)
    )
    labour_cells = labour.shift_to_prior_year(labour.read_labour_cells(spark, data_dir))
    labour_cells = labour_cells.withColumnRenamed(labour.STATUS, "status_code")
    return union_tables(
        [
            _reconcile_band_totals("age", age_cells, list(age.BANDS), age.TOTAL_BAND),
            _reconcile_band_totals(
                "labour", labour_cells, list(labour.BANDS), labour.TOTAL_BAND
            ),
        ]
    )


def _reconcile_band_totals(
    cube_name: str, cells: DataFrame, bands: Sequence[str], total_band: str
) -> DataFrame:
    band_value = when(col("AGE").isin(*bands), col("value"))
    band_sums = cells.groupBy(*DEPARTMENT_YEAR_KEY, "status_code").agg(
        coalesce(F.sum(band_value), lit(0.0)).alias("bands_sum"),
        F.max(when(col("AGE") == total_band, col("value"))).alias("published_total"),
        (len(bands) - count(band_value)).cast("int").alias("missing_bands"),
    )
    difference = F.round(F.abs(col("bands_sum") - col("published_total")), 3)
    check_status = (
        when(col("published_total").isNull(), "no_total")
        .when(difference <= TOLERANCE, "ok")
        .when(col("missing_bands") > 0, "incomplete")
        .otherwise("mismatch")
    )
    return band_sums.select(
        lit(cube_name).alias("cube_name"), "*", check_status.alias("verdict")
    )


def region_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each region's published population with the sum of its departments.

    The cube has no department-to-region mapping, so it is derived from the crime statistics. A
    ``coverage`` below 1 is expected when only some of a region's departments are ``reporting``.
    """
    request = age.REQUEST.with_filters(GEO=["DEP", "REG"])
    observations = read_requested_observations(spark, data_dir, request, ["AGE"])
    cells = deduplicate_cells(
        observations.withColumn("level", geo_level("GEO")), ["level", "AGE"]
    )
    valid_cells = cells.filter(col("AGE").isin(*age.BANDS) & col("value").isNotNull())
    population_df = truncate_lineage(
        valid_cells.select(
            "level", *DEPARTMENT_YEAR_KEY, col("AGE").alias("age_band"), "value"
        )
    )
    region_lookup = department_regions(read_table(spark, data_dir, "crime_stats"))

    cell_key = ["code_region", "annee", "age_band"]
    published_df = (
        population_df.filter(col("level") == "REG")
        .drop("level")
        .toDF(*cell_key, "published_value")
    )
    department_counts = region_lookup.groupBy("code_region").agg(
        count("*").alias("departments")
    )
    department_sums = (
        population_df.filter(col("level") == "DEP")
        .join(region_lookup, CODE)
        .groupBy(*cell_key)
        .agg(count("*").alias("reporting"), F.sum("value").alias("departments_sum"))
    )
    return (
        join_many_to_one(published_df, department_counts, ["code_region"])
        .join(department_sums, cell_key, "left")
        .fillna(0, ["departments", "reporting"])
        .withColumn("coverage", try_divide("departments_sum", "published_value"))
    )
