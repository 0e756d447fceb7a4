"""Helpers to split, pad, concatenate and recode strings. Missing matches are null, never ''."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    lpad,
    regexp_extract,
    split,
    trim,
    try_element_at,
    when,
)

from territory_stats.functions.names import ColumnOrName, as_column


def split_token(text: ColumnOrName, separator: str, index: int) -> Column:
    """Return the token at the zero-based ``index``; negative indices count from the end."""
    tokens = split(as_column(text), re.escape(separator))
    return try_element_at(tokens, lit(index + 1 if index >= 0 else index))


def zero_pad(code: ColumnOrName, width: int = 2) -> Column:
    """Left-pad a code with zeros. Unlike ``lpad``, this never truncates a longer code."""
    code = as_column(code)
    return when(length(code) < width, lpad(code, width, "0")).otherwise(code)


def extract_groups(
    text: ColumnOrName, pattern: str, names: Sequence[str]
) -> dict[str, Column]:
    """Map ``names`` to the capture groups of the first match, for use with ``withColumns``."""
    text = as_column(text)
    return {
        name: when(text.rlike(pattern), regexp_extract(text, pattern, group))
        for group, name in enumerate(names, start=1)
    }


def concat_text(
    first: ColumnOrName, *others: ColumnOrName, separator: str = " "
) -> Column:
    """Concatenate with a separator. Unlike ``concat_ws``, any null input makes the result null."""
    columns = [as_column(first)]
    for column in others:
        columns += [lit(separator), as_column(column)]
    return concat(*columns)


def replace_values(
    value: ColumnOrName, replacements: Mapping[object, object]
) -> Column:
    """Replace exact matches in a single pass, leaving other values unchanged."""
    value = result = as_column(value)
    for old, new in replacements.items():
        result = when(value.eqNullSafe(old), lit(new)).otherwise(result)
    return result


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is null, empty or only spaces."""
    return coalesce(trim(as_column(text)) == "", lit(True))
