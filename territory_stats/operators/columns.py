"""Select, rename and fill columns, and filter rows by regex."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode

from territory_stats.errors import InputError
from territory_stats.functions.names import ColumnOrName, as_column


def require_columns(
    df: DataFrame, names: Iterable[str], source: str = "The input"
) -> DataFrame:
    """Fail fast with an ``InputError`` listing any missing columns (case-insensitive)."""
    existing = {name.lower() for name in df.columns}
    missing = [name for name in names if name.lower() not in existing]
    if missing:
        raise InputError(f"{source} lacks the columns {', '.join(missing)}")
    return df


def with_defaults(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add each column in ``defaults`` that doesn't already exist (case-insensitive)."""
    existing = {name.lower() for name in df.columns}
    return df.withColumns(
        {
            name: value
            for name, value in defaults.items()
            if name.lower() not in existing
        }
    )


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the given columns in order."""
    return require_columns(df, names).select(*map(as_column, names))


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop the given columns, ignoring any that don't exist."""
    return df.drop(*names)


def rename_columns(
    df: DataFrame, names: Mapping[str, str] | Sequence[str]
) -> DataFrame:
    """Rename columns simultaneously, by name or position. Raise on duplicate output names."""
    if isinstance(names, Mapping):
        rename_map = {old.lower(): new for old, new in names.items()}
        names = [rename_map.get(old.lower(), old) for old in df.columns]
    duplicates = [
        name for name, count in Counter(map(str.lower, names)).items() if count > 1
    ]
    if duplicates:
        raise ValueError(f"Several columns would be named {', '.join(duplicates)}")
    return df.toDF(*names)


def filter_regex(df: DataFrame, text_col: ColumnOrName, pattern: str) -> DataFrame:
    """Keep rows where ``text_col`` contains a case-sensitive regex match. Nulls never match."""
    return df.filter(as_column(text_col).rlike(pattern))


def fill_nulls(df: DataFrame, value: float = 0) -> DataFrame:
    """Fill numeric nulls and NaNs with ``value``, and string nulls with ``str(value)``."""
    return df.fillna(value).fillna(str(value))


def evaluate_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column for an expensive expression so that downstream filters don't recompute it.

    Predicate pushdown inlines the expression into each filter, but Spark never pushes a filter on
    a generator's output below the generator.
    """
    return df.withColumn(name, explode(array(expr)))
