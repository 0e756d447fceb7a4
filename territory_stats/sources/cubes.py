"""Readers for JSON responses downloaded from a statistics API, each one a page of observations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    isnotnull,
    posexplode_outer,
    transform,
    when,
)

from territory_stats.functions.json_text import (
    STANDARD_JSON,
    enveloped_value,
    is_json_object,
    parse_enveloped,
)
from territory_stats.operators.columns import evaluate_once
from territory_stats.operators.cubes import MEASURE
from territory_stats.sources import tables

PAGE_COLUMNS = ["page_id", "dataset", "fetched_at", "body"]

RESPONSE_SCHEMA = "struct<identifier: string, title: string, observations: array<{}>>"


def read_pages(
    spark: SparkSession, data_dir: str, datasets: Sequence[str] | None = None
) -> DataFrame:
    """Read the response pages for the given datasets (all by default).

    The source is the ``cube_pages`` table or the files at ``cube_pages/dataset=<name>/<file>``.
    """
    if tables.should_read_table(spark, data_dir, "cube_pages"):
        pages_df = tables.read_table(spark, data_dir, "cube_pages", PAGE_COLUMNS)
    else:
        pages_df = tables.read_landed_texts(
            spark, f"{data_dir}/cube_pages", "dataset"
        ).select(
            tables.landed_file_id().alias("page_id"),
            "dataset",
            tables.landed_file_mtime().alias("fetched_at"),
            tables.landed_text().alias("body"),
        )
    if datasets is not None:
        pages_df = pages_df.filter(col("dataset").isin(list(datasets)))
    return tables.spread(pages_df.select(*PAGE_COLUMNS), "page_id")


def observation_schema(fields: Sequence[str] | None = None) -> str:
    """Return the observation DDL schema. With ``fields``, dimensions use a faster struct type.

    The value is a variant because the API returns both numbers and strings in that field.
    """
    map_type = "map<string, string>"
    struct_type = f"struct<{', '.join(f'`{name}`: string' for name in fields or ())}>"
    return f"""struct<
        dimensions: {struct_type if fields else map_type},
        attributes: {map_type},
        measures: struct<{MEASURE}: struct<value: variant>>
    >"""


def parse_pages(pages_df: DataFrame, fields: Sequence[str] | None = None) -> DataFrame:
    """Parse each page into ``response`` and flag unusable pages in ``page_problem``.

    The error codes are 'empty', 'malformed' (not one complete JSON object) and 'no_observations'.
    """
    body = col("body")
    schema = observation_schema(fields)
    parsed = parse_enveloped(body, RESPONSE_SCHEMA.format(schema))
    response = coalesce(
        enveloped_value(col("_parsed")), _parse_per_observation(body, schema)
    )
    error_code = (
        when(col("response.observations").isNotNull(), None)
        .when(col("response").isNotNull(), "no_observations")
        .when(body.rlike(r"(?U)\S"), "malformed")
        .otherwise("empty")
    )
    return (
        evaluate_once(pages_df, "_parsed", parsed)
        .withColumn("response", response)
        .withColumn("page_problem", error_code)
        .drop("_parsed")
    )


def explode_observations(
    pages_df: DataFrame,
    fields: Sequence[str] | None = None,
    keep_unreadable: bool = False,
) -> DataFrame:
    """Explode pages into one row per observation, with its index, dimensions, attributes and value.

    If ``keep_unreadable`` is set, each unusable page produces one row with its ``page_problem``
    and ``body``.
    """
    exploded_df = parse_pages(pages_df, fields).select(
        "page_id",
        "dataset",
        "fetched_at",
        "page_problem",
        when(isnotnull("page_problem"), col("body")).alias("body"),
        posexplode_outer("response.observations").alias("obs_idx", "observation"),
    )
    flat_df = exploded_df.select(
        "*",
        "observation.dimensions",
        "observation.attributes",
        col(f"observation.measures.{MEASURE}.value").alias(MEASURE),
    ).drop("observation")
    if keep_unreadable:
        return flat_df.filter(
            col("obs_idx").isNotNull() | col("page_problem").isNotNull()
        )
    return flat_df.filter(col("obs_idx").isNotNull()).drop("page_problem", "body")


def scan_observations(
    spark: SparkSession, data_dir: str, datasets: Sequence[str] | None = None
) -> DataFrame:
    """Read the observations for the given datasets (all by default), skipping unreadable pages."""
    return explode_observations(read_pages(spark, data_dir, datasets))


def _parse_per_observation(body: Column, schema: str) -> Column:
    """Parse observations individually so one schema mismatch doesn't invalidate the whole page."""
    response = from_json(body, RESPONSE_SCHEMA.format("string"), STANDARD_JSON)
    observations = transform(
        response["observations"], lambda text: from_json(text, schema, STANDARD_JSON)
    )
    return when(is_json_object(body), response.withField("observations", observations))
