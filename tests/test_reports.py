"""Tests for election and indicator reports against hand-computed results, covering ties, nulls and zeros."""

from __future__ import annotations

import pytest

from territory_stats.plans import elections, indicators, quality
from tests.comparing import assert_rows_equal
from tests.inputs import (
    INCOME,
    crime_record,
    minute,
    observation,
    page,
    result,
    sheet,
    write_inputs,
)

# Fictional candidates: right-wing, centrist and missing from the political family lookup.
ROUX = "roux jean"
LEGER = "leger zoe"
NOIR = "noir paul"


def result_row(
    election: str,
    code: str | None,
    name: str,
    votes: int | None,
    station: str | None = "S1",
):
    return result(
        election, code, name, votes, station, code_commune=station and f"C{station[1]}"
    )


RESULTS = [
    result_row("2017_pres_t2", "01", "ROUX Jean", 6),
    result_row("2017_pres_t2", "01", "LÉGER Zoé", 4),
    # Duplicate rows count once, and candidate names are matched ignoring case and accents.
    *[result_row("2022_pres_t1", "01", "ROUX Jean", 4)] * 2,
    result_row("2022_pres_t1", "01", "LÉGER Zoé", 1),
    result_row("2022_pres_t1", "01", "Leger ZOE", 3, "S2"),
    result_row("2022_pres_t1", "01", "NOIR Paul", 2),
    result_row("2022_pres_t1", "02", "NOIR Paul", 0),
    result_row("2022_pres_t1", "03", "NOIR Paul", 10),
    result_row("2022_pres_t2", "01", "ROUX Jean", 2),
    result_row("2022_pres_t2", "01", "LÉGER Zoé", 6),
    result_row("2022_pres_t2", "01", "ROUX Jean", 1, "S2"),
    result_row("2022_pres_t2", "01", "LÉGER Zoé", 1, "S2"),
    result_row("2022_pres_t2", "01", "LÉGER Zoé", 10, None),
    # Invalid or non-presidential rows, all excluded from the reports.
    result_row("2022_pres_t1", "01", "ROUX Jean", -1, "S2"),
    result_row("2022_pres_t1", "01", "ROUX Jean", None, "S2"),
    result_row("2022_pres_t1", None, "ROUX Jean", 50),
    result_row("2022_PRES_T1", "01", "ROUX Jean", 50),
    result_row("2022_legi_t1", "01", "ROUX Jean", 50),
]
EXPECTED = {
    "presidential_vote_totals": (
        "code_departement election_year tour candidate famille_politique votes vote_share",
        ("01", 2017, "t2", ROUX, "droite", 6, 0.6),
        ("01", 2017, "t2", LEGER, "centre", 4, 0.4),
        ("01", 2022, "t1", ROUX, "droite", 4, 0.4),
        ("01", 2022, "t1", LEGER, "centre", 4, 0.4),
        ("01", 2022, "t1", NOIR, None, 2, 0.2),
        ("02", 2022, "t1", NOIR, None, 0, None),
        ("03", 2022, "t1", NOIR, None, 10, 1.0),
        ("01", 2022, "t2", ROUX, "droite", 3, 0.15),
        ("01", 2022, "t2", LEGER, "centre", 17, 0.85),
    ),
    "department_winners": (
        "code_departement election_year tour winner winner_family winner_votes runner_up margin",
        ("01", 2017, "t2", ROUX, "droite", 6, LEGER, 0.2),
        ("01", 2022, "t1", LEGER, "centre", 4, ROUX, 0.0),
        ("03", 2022, "t1", NOIR, None, 10, None, 1.0),
        ("01", 2022, "t2", LEGER, "centre", 17, ROUX, 0.7),
    ),
    "national_results": (
        "election_year tour candidate votes vote_share place departments_won",
        (2017, "t2", ROUX, 6, 0.6, 1, 1),
        (2017, "t2", LEGER, 4, 0.4, 2, 0),
        (2022, "t1", NOIR, 12, 0.6, 1, 1),
        (2022, "t1", LEGER, 4, 0.2, 2, 1),
        (2022, "t1", ROUX, 4, 0.2, 3, 0),
        (2022, "t2", LEGER, 17, 0.85, 1, 1),
        (2022, "t2", ROUX, 3, 0.15, 2, 0),
    ),
    "family_vote_shares": (
        "code_departement election_year tour share_gauche share_centre share_other leading_family",
        ("01", 2017, "t2", 0.0, 0.4, 0.0, "droite"),
        ("01", 2022, "t1", 0.0, 0.4, 0.2, "centre"),
        ("03", 2022, "t1", 0.0, 0.0, 1.0, None),
        ("01", 2022, "t2", 0.0, 0.85, 0.0, "centre"),
    ),
    "outgoing_president_score": (
        "code_departement election_year outgoing own_share family_share elected_share",
        ("01", 2022, ROUX, 0.4, 0.4, 0.6),
        ("03", 2022, ROUX, None, 0.0, None),
    ),
    "bellwether_communes": (
        "code_departement code_commune elections matches mean_gap is_bellwether",
        ("01", "C1", 2, 2, 0.05, True),
        ("01", "C2", 1, 0, 0.35, False),
    ),
    "runoff_gains": (
        "election_year candidate stations first_votes second_votes stations_turned",
        (2022, LEGER, 2, 4, 7, 1),
        (2022, ROUX, 2, 4, 3, 0),
    ),
}


@pytest.fixture(scope="module")
def results_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("results"), election_results=RESULTS)


@pytest.mark.parametrize("name", EXPECTED)
def test_election_report(spark, results_dir, name):
    columns, *expected_rows = EXPECTED[name]
    assert_rows_equal(
        getattr(elections, name)(spark, results_dir).select(*columns.split()),
        expected_rows,
    )


def test_income_inequality_weights_departments_by_population(spark, inputs):
    incomes = [
        ("01", "2020", 10),
        ("02", "2020", 30),
        ("03", "2020", 0),
        ("01", "2021", 20),
    ]
    populations = [
        ("01", 2020, 100),
        ("01", 2020, 50),
        ("02", 2020, 100),
        ("03", 2020, 900),
    ]
    data_dir = inputs(
        cube_pages=[page(1, INCOME, [observation(*income) for income in incomes])],
        crime_stats=[
            crime_record(code, year, 1, insee_pop=pop)
            for code, year, pop in [*populations, ("01", 2021, 7)]
        ],
    )
    columns = [
        "annee",
        "departments",
        "population",
        "mean_income",
        "median_income",
        "gini",
    ]
    assert_rows_equal(
        indicators.income_inequality(spark, data_dir).select(*columns),
        [(2020, 2, 200, 20.0, 10.0, 0.25), (2021, 1, 7, 20.0, 20.0, 0.0)],
    )


def test_crime_outliers_require_five_years_and_nonzero_spread(spark, inputs):
    series = {"01": [1, 2, 3, 4, 5, 50], "02": [1, 2, 3, 50], "03": [2, 2, 2, 2, 50]}
    crime_records = [
        crime_record(code, 2010 + year_offset, count)
        for code, counts in series.items()
        for year_offset, count in enumerate(counts)
    ]
    outliers_df = indicators.crime_outliers(spark, inputs(crime_stats=crime_records))
    assert_rows_equal(
        outliers_df.select(
            "code_departement", "annee", "rate", "median_rate", "spread", "score"
        ),
        [("01", 2015, 50.0, 3.5, 1.5, 46.5 / (1.4826 * 1.5))],
    )


def test_tied_values_share_rank_and_skip_next_rank(spark, inputs):
    rates = {"01": 4.0, "02": 4.0 + 1e-12, "03": 1.0, "04": None}
    data_dir = inputs(
        crime_stats=[crime_record(code, 2020, 1, rate) for code, rate in rates.items()]
    )
    ranks_df = indicators.indicator_ranks(spark, data_dir)
    assert_rows_equal(
        ranks_df.select("code_departement", "peers", "peer_mean", "place"),
        [("01", 3, 3.0, 1), ("02", 3, 3.0, 1), ("03", 3, 3.0, 3)],
    )


def test_point_in_time_unemployment_uses_only_rates_published_before_vote(
    spark, inputs
):
    data_dir = inputs(
        election_results=[result("2022_pres_t1", code, "A a") for code in ("01", "02")],
        report_sheets=[
            sheet(1, "Code,T3_2021,T4_2021", "1,5,6", "01,5,7", published=1),
            sheet(2, "Code,T3_2021,T4_2021", "1,9,nd", published=2),
            {**sheet(3, "Code,T1_2022", "1,9", "2,9"), "published_at": minute(0)},
        ],
    )
    as_of_df = indicators.unemployment_known_at_vote(spark, data_dir)
    assert_rows_equal(
        as_of_df.select(
            "code_departement",
            "voted_at",
            "rate_year",
            "quarter_no",
            "rate",
            "sheet_id",
        ),
        [("01", minute(0), 2021, 4, 6.5, 1), ("02", minute(0), None, None, None, None)],
    )


def test_sheet_layout_check_classifies_invalid_layouts(spark, inputs):
    sheets = [
        sheet(1, "Code,T1_2020,T2_2020", '1,4,"7,5"', "2,,nd"),
        sheet(2, "Extra title", "Code,T1_2020", "1,4"),
        {**sheet(3), "csv_text": "a\nb\n\nCode,T1_2020\n1,4\n2,5\n\nNote\nSource"},
        {**sheet(4), "csv_text": None},
    ]
    columns = (
        "sheet_id record_count header_idx quarter_columns data_rows lost_rows bad_cells"
    )
    report_df = quality.sheet_layout_check(spark, inputs(report_sheets=sheets))
    assert_rows_equal(
        report_df.select(*columns.split(), "verdict"),
        [
            (1, 10, 3, 2, 1, 0, 1, "ok"),
            (2, 10, 4, 1, 1, 0, 0, "header_moved"),
            (3, 9, 3, 1, 2, 1, 0, "rows_lost"),
            (4, 0, None, 0, 0, 0, 0, "no_header"),
        ],
    )
