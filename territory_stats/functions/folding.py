"""Text folding for case- and accent-insensitive matching.

Spark has no Unicode decomposition, and its accent-insensitive collations are too broad: they also
equate œ with oe and ø with o. The decompositions are therefore taken from Python's Unicode
database when the expression is built, and applied with built-in string functions.
"""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    str_to_map,
    substring,
    transform,
    translate,
    when,
)

from territory_stats.functions.names import ColumnOrName, as_column

# Code point ranges: Latin letters plus combining accents, and all blocks with decompositions.
_LATIN = range(0x41, 0x370)
_DECOMPOSABLE = range(0xC0, 0x30000)
_ONLY_LATIN_AND_PUNCTUATION = r"\A[\x00-\u036f\u2010-\u2027]*+\z"

# Hangul syllables decompose algorithmically: leading consonant, vowel, optional trailing consonant.
_SYLLABLES = range(0xAC00, 0xD7A4)
_LEADING_CONSONANTS = "".join(map(chr, range(0x1100, 0x1113)))
_VOWELS = "".join(map(chr, range(0x1161, 0x1176)))
_TRAILING_CONSONANTS = "".join(map(chr, range(0x11A8, 0x11C3)))


def normalize_text(text: ColumnOrName) -> Column:
    """Lowercase, decompose (NFD) and drop non-spacing marks. Preserves spaces, hyphens, œ, ø, ß."""
    text = as_column(text).cast("string")
    # Fast path: Latin text folds per character in one pass; only other scripts need the full rules.
    return (
        when(octet_length(text) == length(text), lower(text))
        .when(
            text.rlike(_ONLY_LATIN_AND_PUNCTUATION),
            _translate(text, _build_folding_map(_LATIN)),
        )
        .otherwise(_fold_unicode(text))
    )


def _fold_unicode(text: Column) -> Column:
    single_map, compound_map = {}, {}
    for char, folded in _build_folding_map(_DECOMPOSABLE).items():
        if folded and char == char.lower():
            (single_map if len(folded) == 1 else compound_map)[char] = folded
    unaccented = regexp_replace(_translate(lower(text), single_map), r"\p{Mn}", "")
    compound_pattern = (
        f"[{chr(_SYLLABLES[0])}-{chr(_SYLLABLES[-1])}{''.join(compound_map)}]"
    )
    return when(
        text.rlike(compound_pattern), _expand_compound_chars(unaccented, compound_map)
    ).otherwise(unaccented)


@cache
def _build_folding_map(code_points: range) -> dict[str, str]:
    """Map each character changed by folding to its zero, one or (rarely) several replacements."""
    mapping = {}
    for char in (
        chr(code_point) for code_point in code_points if code_point not in _SYLLABLES
    ):
        decomposed = unicodedata.normalize("NFD", char.lower())
        if decomposed != char or unicodedata.category(char) == "Mn":
            mapping[char] = "".join(
                c for c in decomposed if unicodedata.category(c) != "Mn"
            )
    return mapping


def _translate(text: Column, mapping: dict[str, str]) -> Column:
    """Apply a character mapping. Characters to delete go last, as ``translate`` requires."""
    chars = sorted(mapping, key=lambda char: not mapping[char])
    return translate(text, "".join(chars), "".join(mapping[char] for char in chars))


def _expand_compound_chars(text: Column, compound_map: dict[str, str]) -> Column:
    """Apply one-to-many character mappings, which ``translate`` does not support."""
    lookup = str_to_map(
        lit(",".join(f"{key}:{value}" for key, value in compound_map.items()))
    )
    chars = regexp_extract_all(text, lit("(?s)."), 0)
    return array_join(
        transform(
            chars, lambda char: coalesce(lookup[char], _decompose_hangul(char), char)
        ),
        "",
    )


def _decompose_hangul(char: Column) -> Column:
    index = F.ascii(char) - _SYLLABLES.start
    t_count = len(_TRAILING_CONSONANTS) + 1
    lv_index = (index / t_count).cast("int")
    t_index = index % t_count
    return when(
        index.between(0, len(_SYLLABLES) - 1),
        concat(
            substring(
                lit(_LEADING_CONSONANTS), (lv_index / len(_VOWELS)).cast("int") + 1, 1
            ),
            substring(lit(_VOWELS), lv_index % len(_VOWELS) + 1, 1),
            when(
                t_index > 0, substring(lit(_TRAILING_CONSONANTS), t_index, 1)
            ).otherwise(""),
        ),
    )
