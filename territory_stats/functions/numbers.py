"""Numeric parsing and casting helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, isnan, lit, raise_error, when

from territory_stats.functions.names import ColumnOrName, as_column

_DECIMAL = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"


def is_decimal(text: ColumnOrName) -> Column:
    """Check for a number with optional sign, decimal point, exponent and surrounding spaces."""
    return as_column(text).rlike(_DECIMAL)


def cast_lenient(text: ColumnOrName) -> Column:
    """Cast decimal text to double; null if invalid. Unlike a plain cast, rejects '1d' and 'NaN'."""
    text = as_column(text).cast("string")
    return when(is_decimal(text), text.cast("double"))


def cast_strict(value: ColumnOrName, data_type: str = "int") -> Column:
    """Cast to ``data_type``, failing the query on a null or malformed value."""
    value = as_column(value)
    display_value = coalesce(value.cast("string"), lit("a missing value"))
    return coalesce(
        value.try_cast(data_type),
        raise_error(concat(lit(f"Cannot cast to {data_type}: "), display_value)),
    )


def shift_year(year: ColumnOrName, offset: int = -1) -> Column:
    """Shift a year by ``offset``, defaulting to the previous year."""
    return cast_strict(year) + offset


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null so that aggregates skip it."""
    value = as_column(value)
    return when(~isnan(value), value)
