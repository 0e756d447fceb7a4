"""Tests for column expression helpers."""

from __future__ import annotations

import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from territory_stats.functions import codes, numbers, text
from territory_stats.functions.folding import normalize_text
from territory_stats.functions.names import deduplicate_column_names
from tests.comparing import fold


@pytest.fixture(scope="module")
def evaluate(spark):
    """Return a helper that evaluates an expression on each value, passed as string column ``x``."""

    def evaluate_expression(expression, values):
        df = spark.createDataFrame([(value,) for value in values], "x string")
        return [row[0] for row in df.select(expression).collect()]

    return evaluate_expression


@pytest.fixture(scope="module")
def check(evaluate):
    def assert_cases(expression, cases: dict):
        assert dict(zip(cases, evaluate(expression, cases))) == cases

    return assert_cases


def test_normalize_text_only_lowercases_and_strips_accents(check):
    check(
        normalize_text("x"),
        {
            "LÉGER Zoé": "leger zoe",
            "LE\N{COMBINING ACUTE ACCENT}GER ": "leger ",
            "CŒUR-d’Ørsted Straße": "cœur-d’ørsted straße",
            "İSTANBUL": "istanbul",
            "ΟΔΌΣ": "οδος",
            "": "",
            None: None,
        },
    )


def test_normalize_text_matches_reference_for_stable_unicode_characters(evaluate):
    # Python and the JVM use different Unicode versions, so newer characters may differ.
    chars = [
        char
        for char in map(chr, range(1, 0x30000))
        if unicodedata.ucd_3_2_0.category(char) == unicodedata.category(char)
        and unicodedata.category(char) not in ("Cn", "Cs", "Co")
    ]
    actual = evaluate(normalize_text("x"), chars)
    assert [
        char for char, normalized in zip(chars, actual) if normalized != fold(char)
    ] == []


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text("aE zÉçÑœØßİΣάЙệ한ো-'̧́"), min_size=40, max_size=40))
def test_normalize_text_is_correct_and_idempotent_on_mixed_text(evaluate, texts):
    normalized = evaluate(normalize_text("x"), texts)
    assert normalized == list(map(fold, texts))
    assert evaluate(normalize_text("x"), normalized) == normalized


def test_split_token_returns_null_when_out_of_range(check):
    third_token = text.split_token("x", "-", 2)
    check(third_token, {"2025-DEP-01": "01", "DEP-01": None, "a-b-": "", None: None})
    check(text.split_token("x", ".", -1), {"a.b.c": "c", "abc": "abc"})


def test_zero_pad_does_not_truncate(check):
    check(text.zero_pad("x"), {"1": "01", "2A": "2A", "971": "971", None: None})


def test_extract_groups_returns_first_match_or_null(check):
    groups = text.extract_groups("x", r"(\d{4})_(t\d)", ["year", "tour"])
    check(groups["year"], {"a2017_t1_2022_t2": "2017", "t1": None})
    check(groups["tour"], {"a2017_t1_2022_t2": "t1", "t1": None})


def test_concat_text_propagates_nulls(check):
    check(text.concat_text("x", "x"), {"a": "a a", None: None})


def test_replace_values_replaces_exact_matches_in_single_pass(check):
    swapped = text.replace_values("x", {"a": "b", "b": "a"})
    check(swapped, {"a": "b", "b": "a", "ab": "ab", None: None})


def test_lenient_cast_accepts_decimal_numbers_only(check):
    valid_cases = {" 12.5 ": 12.5, "1.2e+04": 12000.0, "-.5": -0.5, "+7.": 7.0}
    invalid_values = [
        "1,5",
        "1d",
        "NaN",
        "Infinity",
        "0x1p3",
        "",
        ".",
        "1\n",
        "\t1",
        "1e",
        "٣",
        None,
    ]
    check(numbers.cast_lenient("x"), {**valid_cases, **dict.fromkeys(invalid_values)})


@pytest.mark.parametrize("value", ["n.d.", None])
def test_strict_cast_fails_on_malformed_and_missing_values(evaluate, value):
    with pytest.raises(PySparkException, match="Cannot cast to int"):
        evaluate(numbers.cast_strict("x"), ["2020", value])


def test_shift_year(check):
    check(numbers.shift_year("x"), {"2022": 2021})
    check(numbers.shift_year("x", 5), {"2022": 2027})


def test_geo_ids_require_exactly_three_tokens(check):
    check(
        codes.geo_code("x"),
        {"2025-DEP-2A": "2A", "--": "", "DEP-01": None, "1-DEP-01-M": None},
    )
    check(codes.geo_level("x"), {"2025-REG-11": "REG", "2025-DEP": None, None: None})


def test_years_require_exactly_four_digits(check):
    invalid_values = ["2021\n", "+202", "21", "2021-S1"]
    check(codes.period_year("x"), {"2021": 2021, **dict.fromkeys(invalid_values)})


def test_quarter_indexes_are_consecutive_across_years_and_round_trip(check, evaluate):
    q4_2019, q1_2020 = evaluate(codes.parse_quarter("x"), ["T4_2019", "T1_2020"])
    assert q1_2020 == q4_2019 + 1
    check(
        codes.parse_quarter("x"),
        dict.fromkeys(["T5_2020", "t1_2020", "T1_2020 ", "T1_20"]),
    )
    check(codes.quarter_label(codes.parse_quarter("x")), {"T3_2019": "T3_2019"})


def test_deduplicate_column_names_resolves_collisions():
    assert deduplicate_column_names(["GEO", "geo", "id", ""], taken=["ID"]) == [
        "GEO",
        "geo_2",
        "id_2",
        "_2",
    ]
