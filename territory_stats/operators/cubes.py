"""Flatten and slice the observations of a statistical cube."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from urllib.parse import parse_qs

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    lit,
    map_contains_key,
    map_keys,
    when,
)

from territory_stats.functions.codes import geo_level
from territory_stats.functions.names import deduplicate_column_names
from territory_stats.operators.reshape import discover_columns

MEASURE = "OBS_VALUE_NIVEAU"

Filters = Mapping[str, Sequence[str]]


@dataclass(frozen=True)
class CubeRequest:
    """A dataset name and the allowed values per filtered field. GEO takes geographic levels."""

    dataset: str
    filters: Filters

    @classmethod
    def parse(cls, request: str) -> CubeRequest:
        """Parse ``DATASET?FIELD=value&FIELD=value``, on its own or at the end of a URL."""
        path, _, query = request.partition("?")
        return cls(path.rsplit("/", 1)[-1], parse_qs(query, keep_blank_values=True))

    def with_filters(self, **filters: Sequence[str]) -> CubeRequest:
        """Return a copy of the request with the given filters added or overridden."""
        return replace(self, filters={**self.filters, **filters})


def cube_field(name: str) -> Column:
    """Look up a field in ``attributes``, falling back to ``dimensions`` if the key is missing."""
    attributes = col("attributes")
    return when(map_contains_key(attributes, name), attributes[name]).otherwise(
        col("dimensions")[name]
    )


def field_names() -> Column:
    """Return an array of an observation's dimension and attribute names."""
    return concat(
        *[
            coalesce(map_keys(map_col), array())
            for map_col in ("dimensions", "attributes")
        ]
    )


def matches_filters(
    filters: Filters, read_field: Callable[[str], Column] = cube_field
) -> Column:
    """Build a predicate checking that every filtered field has one of its allowed values."""
    condition = lit(True)
    for name, values in filters.items():
        field = geo_level(read_field(name)) if name == "GEO" else read_field(name)
        condition &= field.isin(list(values))
    return condition


def slice_dimensions(observations: DataFrame, filters: Filters) -> DataFrame:
    """Filter observations by value, value list and geographic level."""
    return observations.filter(matches_filters(filters))


def flatten_observations(
    observations: DataFrame, fields: Sequence[str] | None = None
) -> DataFrame:
    """Flatten dimensions and attributes into one string column per field (default: all found).

    The measure is cast to string and overrides any field with the same name. Names that differ
    only in case get a suffix, so each column stores its original field name in its metadata.
    """
    if fields is None:
        field_rows = discover_columns(observations.select(explode(field_names())))
        fields = [row[0] for row in field_rows]
    fields = [name for name in fields if name != MEASURE]
    passthrough_cols = observations.drop("dimensions", "attributes", MEASURE).columns
    field_cols = [
        cube_field(field).alias(name, metadata={"field": field})
        for field, name in zip(
            fields, deduplicate_column_names(fields, [*passthrough_cols, MEASURE])
        )
    ]
    return observations.select(
        *passthrough_cols, *field_cols, col(MEASURE).cast("string")
    )
