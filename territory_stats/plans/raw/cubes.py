"""Flatten cube responses into tables, slice them by request and catalogue their codes."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    map_contains_key,
    map_entries,
    md5,
    posexplode,
    size,
    when,
)

from territory_stats.concurrency import run_concurrently
from territory_stats.functions.numbers import cast_lenient
from territory_stats.operators.cubes import (
    MEASURE,
    CubeRequest,
    cube_field,
    field_names,
    flatten_observations,
    matches_filters,
)
from territory_stats.operators.partitioning import repartition_by_file_size
from territory_stats.operators.reshape import check_column_count
from territory_stats.sources.cubes import (
    explode_observations,
    read_pages,
    scan_observations,
)
from territory_stats.sources.metadata import read_settings
from territory_stats.storage.publishing import get_quarantine_table
from territory_stats.storage.scratch import cached, resolve_output_dir
from territory_stats.storage.table import Table

# The fields that identify a cell in the population, labour and income cubes.
CELL_FIELDS = [
    "GEO",
    "TIME_PERIOD",
    "AGE",
    "SEX",
    "PCS",
    "EDUC",
    "EMPSTA_ENQ",
    "FREQ",
    "RP_MEASURE",
    "FILOSOFI_MEASURE",
    "TPH_FISCAL",
    "UNIT_MEASURE",
]
DEFAULT_FIELDS = [*CELL_FIELDS, "OBS_STATUS"]


def raw_cube_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one flat table per dataset with all its fields; return the default fields of all datasets.

    Every observation is kept, identified by its page and its index in that page. An unreadable page
    is quarantined in full and never partially loaded.
    """
    output_root = resolve_output_dir(spark, output_dir)
    # Each task sorts all its observations for the partitioned write, so limit the pages per task.
    pages = repartition_by_file_size(read_pages(spark, data_dir), ["page_id"])
    parsed_df = explode_observations(pages, keep_unreadable=True)
    parsed_df = parsed_df.withColumn(MEASURE, col(MEASURE).cast("string"))
    page_error = col("page_problem")

    # Parse the pages once and stage them by dataset. Hashing makes any dataset name path-safe.
    staging_path = f"{resolve_output_dir(spark, None)}/observations"
    partition_key = when(page_error.isNull(), md5("dataset")).otherwise("unreadable")
    parsed_df = parsed_df.withColumn("part", partition_key)
    parsed_df.write.partitionBy("part").parquet(staging_path)
    staged_df = spark.read.schema(parsed_df.schema).parquet(staging_path)
    observations = staged_df.filter(col("part") != "unreadable").drop(
        "page_problem", "body"
    )
    unreadable_df = staged_df.filter(col("part") == "unreadable")
    rejects = unreadable_df.select(
        page_error.alias("reason"), "page_id", "dataset", "body"
    )

    def write_dataset(partition: str, dataset: str, fields: list[str]) -> None:
        flat_df = flatten_observations(
            observations.filter(col("part") == partition).drop("part"), fields
        )
        raw_cube_table(spark, output_root, dataset).replace(flat_df)

    write_tasks = [
        partial(write_dataset, *row) for row in _fields_by_dataset(observations)
    ]
    quarantine_task = partial(
        get_quarantine_table(spark, output_root, "raw/cubes").replace, rejects
    )
    run_concurrently(spark, [*write_tasks, quarantine_task])
    return observations.select(
        "page_id",
        "obs_idx",
        "dataset",
        *[cube_field(field).alias(field.lower()) for field in DEFAULT_FIELDS],
        cast_lenient(MEASURE).alias(MEASURE.lower()),
    )


def raw_cube_table(spark: SparkSession, output_dir: str, dataset: str) -> Table:
    """Return a dataset's raw table. The name is URL-encoded to keep it a single path segment."""
    return Table(spark, f"{output_dir}/raw/cube_{quote(dataset, safe='')}")


def _fields_by_dataset(observations: DataFrame) -> list[Row]:
    """Collect each dataset's partition, name and sorted fields. Fails only on too many columns."""
    # Append the measure so that explode keeps datasets whose observations have no fields.
    field_name = explode(array_append(field_names(), MEASURE)).alias("name")
    with cached(
        observations.select("part", "dataset", field_name).distinct()
    ) as fields_df:
        by_dataset = fields_df.groupBy("part", "dataset")
        check_column_count(by_dataset.count().agg(F.max("count")).first()[0] or 0)
        return by_dataset.agg(array_sort(collect_list("name"))).collect()


def cube_slices(
    spark: SparkSession, data_dir: str, requests: Mapping[str, str] | None = None
) -> DataFrame:
    """Evaluate named cube requests (from slices.json by default) in one pass over the pages."""
    if requests is None:
        requests = read_settings(spark, data_dir, "slices.json")
    slices = {name: CubeRequest.parse(query) for name, query in requests.items()}
    match_exprs = [
        when(
            (col("dataset") == request.dataset) & matches_filters(request.filters), name
        )
        for name, request in slices.items()
    ]
    datasets = sorted({request.dataset for request in slices.values()})
    return (
        scan_observations(spark, data_dir, datasets)
        .withColumn("slice_name", explode(array(*match_exprs).cast("array<string>")))
        .filter(col("slice_name").isNotNull())
        .select(
            "slice_name",
            "page_id",
            "obs_idx",
            cube_field("GEO").alias("geo"),
            cube_field("TIME_PERIOD").alias("time_period"),
            cast_lenient(MEASURE).alias("obs_value"),
        )
    )


def cube_field_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and codes of each cube, with their counts and first-seen timestamps.

    Returns one row per dataset, field and code. Dimensions overridden by an attribute are not
    counted, and ``from_attributes`` counts how often the code came from an attribute.
    """
    attributes = coalesce(map_entries("attributes"), array())
    dimensions = coalesce(map_entries("dimensions"), array())
    entries = scan_observations(spark, data_dir).select(
        "*", posexplode(concat(attributes, dimensions)).alias("position", "entry")
    )
    name = col("entry.key")
    value = col("entry.value")
    is_attribute = col("position") < size("attributes")
    is_overridden = map_contains_key("attributes", name).eqNullSafe(True)
    return (
        entries.filter(value.isNotNull() & (is_attribute | ~is_overridden))
        .groupBy("dataset", name.alias("field_name"), value.alias("field_value"))
        .agg(
            count("*").alias("observations"),
            count_if(is_attribute).alias("from_attributes"),
            count_distinct("page_id").alias("page_count"),
            F.min("fetched_at").alias("first_seen"),
        )
    )
