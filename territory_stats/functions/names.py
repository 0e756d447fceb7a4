"""Helpers for quoting and deduplicating column names."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Return a Column, quoting string names so that dots and backticks are treated literally."""
    if isinstance(value, str):
        return col("`" + value.replace("`", "``") + "`")
    return value


def deduplicate_column_names(
    names: Iterable[str], taken: Iterable[str] = ()
) -> list[str]:
    """Add numeric suffixes to empty, duplicate or ``taken`` names, comparing case-insensitively."""
    seen = {name.lower() for name in taken}
    unique_names = []
    for name in names:
        candidate, suffix = name, 1
        while not candidate or candidate.lower() in seen:
            suffix += 1
            candidate = f"{name}_{suffix}"
        seen.add(candidate.lower())
        unique_names.append(candidate)
    return unique_names
