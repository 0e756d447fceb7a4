"""Aggregation and deduplication. Every operator reduces hot keys map-side, before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    lit,
    rank,
    row_number,
    xxhash64,
)

from territory_stats.functions.codes import quarter_year
from territory_stats.functions.names import ColumnOrName, as_column
from territory_stats.functions.numbers import nan_to_null
from territory_stats.operators.columns import select_columns

_RANK = "_place"
_ROW_HASH = "_row_hash"


def has_complete_key(key: Sequence[str]) -> Column:
    """Check that no key column is null. Unlike ``dropna``, this is pushed down to the scan."""
    condition = lit(True)
    for name in key:
        condition &= as_column(name).isNotNull()
    return condition


def group_aggregate(
    rows: DataFrame,
    key: Sequence[str],
    sums: Sequence[str] = (),
    means: Sequence[str] = (),
) -> DataFrame:
    """Compute sums and unweighted means per key, ignoring null and NaN values.

    Rows with a null in any key column are dropped. With no values, a sum is 0 and a mean is null.
    """
    return (
        rows.filter(has_complete_key(key))
        .groupBy(*map(as_column, key))
        .agg(
            *[coalesce(F.sum(nan_to_null(name)), lit(0)).alias(name) for name in sums],
            *[avg(nan_to_null(name)).alias(name) for name in means],
        )
    )


def annual_mean(
    rows: DataFrame, key: Sequence[str], quarter_col: str, value_col: str
) -> DataFrame:
    """Average quarterly values by key and year (``annee``). Partial years use available values."""
    with_year_df = rows.withColumn("annee", quarter_year(quarter_col))
    return group_aggregate(with_year_df, [*key, "annee"], means=[value_col])


def distinct_rows(
    rows: DataFrame, columns: Sequence[str] | None = None, gathered: bool = False
) -> DataFrame:
    """Select ``columns`` (default: all) and deduplicate. Nulls compare equal, as do NaNs.

    Spark builds a hash table of distinct rows on each side of a shuffle. If duplicates are already
    colocated (``gathered``), one task would hold both tables, so a sort is used instead.
    """
    rows = rows if columns is None else select_columns(rows, columns)
    if not gathered:
        return rows.distinct()
    # The hash only speeds up the sort: rows with equal hashes are still compared on every column.
    value_cols = [as_column(name) for name in rows.columns]
    hashed_df = rows.withColumn(_ROW_HASH, xxhash64(*value_cols))
    deduplicated_df = top_n_per_key(
        hashed_df, [_ROW_HASH, *value_cols], [lit(0)], 1, _RANK
    )
    return deduplicated_df.drop(_ROW_HASH, _RANK)


def top_n_per_key(
    rows: DataFrame,
    key: Sequence[ColumnOrName],
    order: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in ``rank_col``.

    Spark also applies the limit within each input partition, so few rows per key are shuffled.
    """
    window = Window.partitionBy(*key).orderBy(*order)
    return rows.withColumn(rank_col, row_number().over(window)).filter(
        col(rank_col) <= n
    )


def last_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order``. Nulls rank lowest."""
    return top_n_per_key(rows, key, [desc(name) for name in order], 1, _RANK).drop(
        _RANK
    )


def get_latest_rows(
    rows: DataFrame, key: Sequence[str], recency_cols: Sequence[str]
) -> DataFrame:
    """Return the latest rows per key by ``recency_cols``, including ties. Nulls rank lowest."""
    window = Window.partitionBy(*key).orderBy(*[desc(name) for name in recency_cols])
    return (
        rows.withColumn(_RANK, rank().over(window)).filter(col(_RANK) == 1).drop(_RANK)
    )
