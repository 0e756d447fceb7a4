"""Data quality checks for cube responses: failed downloads, invalid fields and duplicate cells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    explode,
    get_json_object,
    lit,
    schema_of_variant,
    sha2,
    struct,
    when,
)

from territory_stats.functions.codes import geo_code, period_year
from territory_stats.functions.numbers import cast_lenient, is_decimal
from territory_stats.operators.cubes import MEASURE, cube_field, flatten_observations
from territory_stats.operators.joins import with_group_totals
from territory_stats.plans.raw.cubes import CELL_FIELDS
from territory_stats.sources.cubes import parse_pages, read_pages, scan_observations
from territory_stats.storage.publishing import TablePlan, publish


def cube_page_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each page, quarantine failed downloads and flag duplicate pages.

    'empty', 'malformed' and 'no_observations' are failures; a page with 'no_heading' is still
    usable. ``copy_of`` is the ID of the first page in the dataset with an identical body.
    """
    pages = validate_pages(read_pages(spark, data_dir))
    pages_with_first_id = with_group_totals(
        pages, ["dataset", "digest"], first_page=F.min("page_id")
    )
    is_duplicate = col("digest").isNotNull() & (col("first_page") < col("page_id"))
    report = pages_with_first_id.select(
        "page_id",
        "dataset",
        "verdict",
        "observations",
        "without_value",
        when(is_duplicate, col("first_page")).alias("copy_of"),
    )
    failed_pages = pages.filter(col("observations").isNull())
    rejects = failed_pages.select("page_id", "dataset", "fetched_at", "verdict", "body")
    return publish(
        TablePlan("cube_page_check", report, rejects, pages), output_dir
    ).read()


def validate_pages(pages: DataFrame) -> DataFrame:
    """Return each page's verdict, counts and SHA-256 digest. Only failed pages keep their body."""
    observations = col("response.observations")
    page_error = col("page_problem")
    title = get_json_object("response.title", "$.fr")
    is_heading_missing = col("response.identifier").isNull() | title.isNull()
    missing_values = F.filter(
        observations,
        lambda obs: obs["measures"][MEASURE]["value"].cast("string").isNull(),
    )
    return parse_pages(pages).select(
        "page_id",
        "dataset",
        "fetched_at",
        coalesce(
            page_error, when(is_heading_missing, "no_heading").otherwise("ok")
        ).alias("verdict"),
        array_size(observations).cast("bigint").alias("observations"),
        array_size(missing_values).cast("bigint").alias("without_value"),
        sha2("body", 256).alias("digest"),
        when(page_error.isNotNull(), col("body")).alias("body"),
    )


def cube_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields that would fail a strict cast or become null under a lenient cast.

    These are periods that are not a year, area IDs without three tokens, and non-numeric string
    values. Missing values are not reported as failures.
    """
    period = cube_field("TIME_PERIOD")
    geo = cube_field("GEO")
    value = col(MEASURE).cast("string")
    is_string = schema_of_variant(MEASURE) == "STRING"
    failures = array(
        _field_error("TIME_PERIOD", period, period_year(period).isNull()),
        _field_error("GEO", geo, geo_code(geo).isNull()),
        _field_error(MEASURE, value, ~is_decimal(value) & is_string),
    )
    return (
        scan_observations(spark, data_dir)
        .withColumn("failure", explode(failures))
        .filter(col("failure").isNotNull())
        .select(
            "page_id", "obs_idx", "failure.field_name", "dataset", "failure.raw_text"
        )
    )


def _field_error(field: str, text: Column, is_invalid: Column) -> Column:
    return when(
        is_invalid, struct(lit(field).alias("field_name"), text.alias("raw_text"))
    )


def cube_repeated_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate cells within a page, whether or not their values match.

    Duplicates make a pivot ambiguous. The same cell in two different pages is just a newer
    download and is not reported.
    """
    observations = flatten_observations(scan_observations(spark, data_dir), CELL_FIELDS)
    cell_stats = (
        observations.withColumn("value", cast_lenient(MEASURE))
        .groupBy("page_id", "dataset", *CELL_FIELDS)
        .agg(
            F.min("obs_idx").alias("first_idx"),
            count("*").alias("copies"),
            F.min("value").alias("low_value"),
            F.max("value").alias("high_value"),
        )
    )
    return cell_stats.filter(col("copies") > 1).select(
        "page_id",
        "first_idx",
        "dataset",
        col("GEO").alias("geo"),
        col("TIME_PERIOD").alias("time_period"),
        "copies",
        "low_value",
        "high_value",
    )
