"""Shared helpers for the cube jobs: filter observations and deduplicate them across downloads.

A cell is one combination of area, year and fields. Its value comes from the latest page that
contains it. If the cell is duplicated within that page, its value is ambiguous and it is rejected.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from territory_stats.functions.codes import geo_code, period_year
from territory_stats.functions.numbers import cast_lenient
from territory_stats.operators.columns import require_columns, with_defaults
from territory_stats.operators.cubes import (
    MEASURE,
    CubeRequest,
    flatten_observations,
    matches_filters,
)
from territory_stats.operators.reshape import union_tables
from territory_stats.plans.keys import CODE, DEPARTMENT_YEAR_KEY, PAGE_RECENCY
from territory_stats.sources.cubes import explode_observations, read_pages


def read_requested_observations(
    spark: SparkSession, data_dir: str, request: CubeRequest, fields: Sequence[str] = ()
) -> DataFrame:
    """Read all landed pages and apply ``requested_observations``."""
    return requested_observations(read_pages(spark, data_dir), request, fields)


def requested_observations(
    pages: DataFrame, request: CubeRequest, fields: Sequence[str] = ()
) -> DataFrame:
    """Return the typed observations that match a request, with the given ``fields``.

    Observations with an invalid period, and one row per unreadable page, are included with a reject
    ``reason``, so that a single pass over the JSON feeds both a table and its quarantine.
    """
    pages = pages.filter(col("dataset") == request.dataset)
    columns = ["GEO", "TIME_PERIOD", *fields]
    required_fields = sorted({*columns, *request.filters})
    observations = explode_observations(pages, required_fields, keep_unreadable=True)
    filtered_df = observations.filter(
        col("page_problem").isNotNull() | matches_filters(request.filters)
    )
    return _cast_observations(flatten_observations(filtered_df, columns), columns)


def matches_request(flat_df: DataFrame, request: CubeRequest) -> Column:
    """Return a predicate for the rows of a flat cube table that match a request.

    Filters on columns missing from the table, including ``dataset``, are treated as already applied.
    """
    available_columns = {name.lower() for name in flat_df.columns}
    filters = {"dataset": [request.dataset], **request.filters}
    applicable_filters = {
        name: values
        for name, values in filters.items()
        if name.lower() in available_columns
    }
    return matches_filters(
        applicable_filters, lambda name: col(name).cast("string")
    ).eqNullSafe(True)


def select_flat_observations(
    flat_df: DataFrame, request: CubeRequest, fields: Sequence[str]
) -> DataFrame:
    """Like ``requested_observations``, for a table with a column per field, such as a raw cube table.

    A table without page columns is treated as a single response.
    """
    columns = ["GEO", "TIME_PERIOD", *fields]
    require_columns(flat_df, [*columns, MEASURE], f"The table of {request.dataset}")
    page_defaults = {
        "page_id": lit(0).cast("long"),
        "fetched_at": lit(None).cast("timestamp_ntz"),
        "obs_idx": monotonically_increasing_id(),
    }
    string_casts = {name: col(name).cast("string") for name in columns}
    null_error_columns = dict.fromkeys(
        ["page_problem", "body"], lit(None).cast("string")
    )
    filtered_df = with_defaults(
        flat_df.filter(matches_request(flat_df, request)), page_defaults
    )
    return _cast_observations(
        filtered_df.withColumns(string_casts | null_error_columns), columns
    )


def _cast_observations(flat_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    year = period_year("TIME_PERIOD")
    return flat_df.select(
        coalesce("page_problem", when(year.isNull(), "bad_period")).alias("reason"),
        *PAGE_RECENCY,
        "obs_idx",
        geo_code("GEO").alias(CODE),
        year.alias("annee"),
        *columns,
        cast_lenient(MEASURE).alias("value"),
        "body",
    )


def filter_valid_observations(observations: DataFrame) -> DataFrame:
    """Keep the observations with a non-null year, which are those with no reject ``reason``."""
    return observations.filter(col("annee").isNotNull())


def latest_observation(cell_filter: Column) -> Column:
    """Aggregate a cell's observations into its latest ``page_id``, ``repeated`` flag and ``value``.

    The cell is duplicated if its first and last positions in the latest page differ. Both are
    computed with ``max``, which allows partial aggregation before the shuffle and use as streaming state.
    """
    position = col("obs_idx")
    last_obs = F.max(when(cell_filter, struct(*PAGE_RECENCY, position, "value")))
    first_obs = F.max(
        when(cell_filter, struct(*PAGE_RECENCY, (-position).alias("negated_idx")))
    )
    is_duplicate = last_obs["obs_idx"] != -first_obs["negated_idx"]
    return struct(
        last_obs["page_id"].alias("page_id"),
        is_duplicate.alias("repeated"),
        when(~is_duplicate, last_obs["value"]).alias("value"),
    )


def deduplicate_cells(observations: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return one row per cell, with a null ``value`` if the cell is rejected or non-numeric."""
    cell_key = [*DEPARTMENT_YEAR_KEY, *fields]
    latest_df = (
        filter_valid_observations(observations)
        .groupBy(*cell_key)
        .agg(latest_observation(lit(True)).alias("newest"))
    )
    return latest_df.select(*cell_key, "newest.*")


def pivot_latest_values(field: str, columns: Mapping[str, str]) -> list[Column]:
    """Return aggregates that deduplicate and pivot in one step; ``columns`` maps codes to names."""
    return [
        latest_observation(col(field) == code)["value"].alias(name)
        for code, name in columns.items()
    ]


def get_cube_rejects(observations: DataFrame) -> DataFrame:
    """Return unreadable pages and observations with an invalid period."""
    return observations.filter(col("reason").isNotNull()).drop("fetched_at")


def deduplicate_with_rejects(
    observations: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Deduplicate cells, keeping each ``get_cube_rejects`` row as a separate ``reject`` struct.

    This single aggregation feeds both ``pivot_deduplicated_cells`` and ``get_dedup_rejects``.
    """
    reject = when(isnotnull("reason"), struct(*get_cube_rejects(observations).columns))
    by_cell = observations.groupBy(
        *DEPARTMENT_YEAR_KEY, *fields, reject.alias("reject")
    )
    latest_df = by_cell.agg(latest_observation(lit(True)).alias("newest"))
    return latest_df.select(*DEPARTMENT_YEAR_KEY, *fields, "reject", "newest.*")


def pivot_deduplicated_cells(
    deduplicated_df: DataFrame,
    key: Sequence[str],
    field: str,
    columns: Mapping[str, str],
) -> DataFrame:
    """Pivot to one row per ``key``; ``columns`` maps each code of ``field`` to a column name."""
    pivot_exprs = [
        F.max(when(col(field) == code, col("value"))).alias(name)
        for code, name in columns.items()
    ]
    return deduplicated_df.filter(isnull("reject")).groupBy(*key).agg(*pivot_exprs)


def get_dedup_rejects(deduplicated_df: DataFrame) -> DataFrame:
    """Return the ``get_cube_rejects`` rows and the cells duplicated within their latest page."""
    duplicates = deduplicated_df.filter(isnull("reject") & col("repeated")).drop(
        "reject", "repeated"
    )
    rejects = deduplicated_df.filter(isnotnull("reject")).select("reject.*")
    return union_tables(
        [rejects, duplicates.withColumn("reason", lit("repeated_cell"))]
    )
