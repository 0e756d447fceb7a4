"""Helpers for department, area, year and quarter codes in French public statistics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    floor,
    format_string,
    length,
    lit,
    ltrim,
    size,
    split,
    when,
)

from territory_stats.functions.names import ColumnOrName, as_column
from territory_stats.functions.text import replace_values, split_token

# Numeric sort keys for the two Corsican departments.
CORSICA_SORT_NUMBERS = {"2A": "1000", "2B": "1001"}


def department_sort_key(code: ColumnOrName) -> list[Column]:
    """Return columns that sort department codes numerically; null if a code has no numeric key.

    Codes are compared by length and then by digits, so long codes cannot overflow.
    """
    numeric_code = replace_values(code, CORSICA_SORT_NUMBERS)
    digits = when(numeric_code.rlike(r"\A[0-9]+\z"), ltrim(numeric_code, lit("0")))
    return [length(digits), digits]


def geo_level(geo_id: ColumnOrName) -> Column:
    """Extract the level ('DEP' in '2025-DEP-01'); null unless the id has exactly three tokens."""
    return _geo_token(geo_id, 1)


def geo_code(geo_id: ColumnOrName) -> Column:
    """Extract the code ('01' in '2025-DEP-01'); null unless the id has exactly three tokens."""
    return _geo_token(geo_id, 2)


def _geo_token(geo_id: ColumnOrName, index: int) -> Column:
    return when(
        size(split(as_column(geo_id), "-")) == 3, split_token(geo_id, "-", index)
    )


def period_year(period: ColumnOrName) -> Column:
    """Parse a period as a year; null unless it is exactly four digits."""
    period = as_column(period)
    return when(period.rlike(r"\A[0-9]{4}\z"), period.cast("int"))


def parse_quarter(heading: ColumnOrName) -> Column:
    """Parse a header such as 'T3_2019' into a quarter index; null if it is malformed."""
    heading = as_column(heading)
    return when(
        heading.rlike(r"\AT[1-4]_[0-9]{4}\z"),
        quarter_index(
            split_token(heading, "_", 1).cast("int"), heading.substr(2, 1).cast("int")
        ),
    )


def quarter_index(
    year: ColumnOrName = "annee", quarter: ColumnOrName = "quarter_no"
) -> Column:
    """Return a quarter index that is consecutive across year boundaries."""
    return as_column(year) * 4 + as_column(quarter) - 1


def quarter_year(index: ColumnOrName) -> Column:
    """Return the year for a quarter index."""
    return floor(as_column(index) / 4).cast("int")


def quarter_number(index: ColumnOrName) -> Column:
    """Return the quarter of the year (1 to 4) for a quarter index."""
    return as_column(index) % 4 + 1


def quarter_label(index: ColumnOrName) -> Column:
    """Format a quarter index as a label such as 'T3_2019'."""
    return format_string("T%d_%04d", quarter_number(index), quarter_year(index))
