"""Reshaping between long and wide tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    assert_true,
    col,
    concat,
    count_if,
    lit,
    struct,
    to_json,
    when,
)

from territory_stats.errors import InputError
from territory_stats.functions.names import as_column, deduplicate_column_names

MAX_DISCOVERED_COLUMNS = 10_000


def check_column_count(columns: int) -> None:
    """Raise ``InputError`` if a table would have too many columns for Spark to plan."""
    if columns > MAX_DISCOVERED_COLUMNS:
        raise InputError(
            f"The data would make more than {MAX_DISCOVERED_COLUMNS} columns"
        )


def discover_columns(names_df: DataFrame) -> list[Row]:
    """Collect the sorted distinct rows of ``names_df`` for use as column names."""
    distinct_names = names_df.distinct().limit(MAX_DISCOVERED_COLUMNS + 1).collect()
    check_column_count(len(distinct_names))
    return sorted(distinct_names)


def unpivot_columns(
    rows: DataFrame, ids: Sequence[str], name: str, value: str
) -> DataFrame:
    """Unpivot all columns except ``ids`` to long format, keeping null values."""
    return rows.unpivot([as_column(column) for column in ids], None, name, value)


def pivot_unique(
    rows: DataFrame,
    key: Sequence[str],
    pivot_column: str,
    value: str,
    columns: Mapping[str, str] | None = None,
    **extra_aggs: Column,
) -> DataFrame:
    """Pivot to one row per key and one column per label, without combining values.

    ``columns`` maps labels in ``pivot_column`` to output names; by default every label in the data
    gets a column. Missing cells are null. A duplicate (key, label) pair fails the query even if
    its values are equal. ``extra_aggs`` adds aggregates over all rows for each key.
    """
    label_expr = as_column(pivot_column)
    if columns is None:
        labels = [row[0] for row in discover_columns(rows.select(label_expr).dropna())]
        columns = dict(zip(labels, deduplicate_column_names(map(str, labels), key)))
    pivot_exprs = [
        F.max(when(label_expr == label, as_column(value))).alias(name)
        for label, name in columns.items()
    ]
    max_occurrences = array_max(
        array(lit(0), *[count_if(label_expr == label) for label in columns])
    )
    agg_exprs = [expr.alias(name) for name, expr in extra_aggs.items()]
    pivoted_df = rows.groupBy(*key).agg(
        max_occurrences.alias("_copies"), *pivot_exprs, *agg_exprs
    )
    error_message = concat(lit("Repeated cell in "), to_json(struct(*key)))
    # Assert in a filter so the check runs even if the caller selects none of the pivoted columns.
    return pivoted_df.filter(
        assert_true(col("_copies") <= 1, error_message).isNull()
    ).drop("_copies")


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)
