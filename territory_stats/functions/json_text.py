"""Strict JSON validation.

``from_json`` stops after the first value and ignores trailing content. Wrapping the text in an
envelope detects this: the envelope only parses as expected around a single complete value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    json_array_length,
    lit,
    size,
    when,
)

STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_enveloped(text: Column, schema: str) -> Column:
    """Parse JSON text with the given schema; use ``enveloped_value`` to extract the result."""
    return from_json(
        _wrap_in_envelope(text),
        f"items array<{schema}>, closed boolean, mismatch string",
        {**STANDARD_JSON, "columnNameOfCorruptRecord": "mismatch"},
    )


def enveloped_value(parsed: Column) -> Column:
    """Extract the parsed value; null unless the text was one complete value matching the schema."""
    is_valid = (
        parsed["closed"] & parsed["mismatch"].isNull() & (size(parsed["items"]) == 1)
    )
    return when(is_valid, get(parsed["items"], 0))


def is_json_object(text: Column) -> Column:
    """Check whether the text is a single complete JSON object, regardless of schema."""
    return _is_single_json_value(text, r"\A\s*\{")


def is_json_array(text: Column) -> Column:
    """Check whether the text is a single complete JSON array, regardless of schema."""
    return _is_single_json_value(text, r"\A\s*\[")


def _is_single_json_value(text: Column, start_pattern: str) -> Column:
    is_well_formed = from_json(
        _wrap_in_envelope(text), "closed boolean", STANDARD_JSON
    )["closed"]
    is_single_value = json_array_length(concat(lit("["), text, lit(",0]"))) == 2
    return coalesce(
        text.rlike(start_pattern) & is_well_formed & is_single_value, lit(False)
    )


def _wrap_in_envelope(text: Column) -> Column:
    return concat(lit('{"items":['), text, lit('],"closed":true}'))
