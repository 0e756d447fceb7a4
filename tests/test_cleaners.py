"""Tests for silver-layer cleaning with custom tables, lookups, data dictionaries and sheet names."""

from __future__ import annotations

import json

import pytest

from territory_stats.errors import InputError
from territory_stats.plans import indicators, silver
from territory_stats.plans.silver.build import JOBS
from territory_stats.plans.silver.naming import sanitize_column_names
from territory_stats.storage.table import Table
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.inputs import (
    AGE,
    INCOME,
    LABOUR,
    crime_record,
    observation,
    page,
    result,
    sheet,
)

FAMILIES = [{"nom": "Noël Éva", "famille_politique": "verte"}]
STATUSES = [{"EMPSTA_ENQ": "1", "Statut_emploi": "Au travail"}]


@pytest.fixture
def document(tmp_path):
    def write_json(filename: str, value: object) -> str:
        (tmp_path / filename).write_text(json.dumps(value))
        return str(tmp_path / filename)

    return write_json


def test_clean_crime_accepts_data_dictionary_as_value_or_file(spark, document):
    schema = "Code_departement string, annee int, nombre long, taux_pour_mille double"
    crime_df = spark.createDataFrame(
        [("01", 2020, 3, 1.0), ("01", 2020, 4, 2.0)], schema
    )
    for dictionary in (None, {}, document("any.json", {"nombre": {"type": "int"}})):
        assert_rows_equal(
            silver.clean_crime(crime_df, dictionary), [("01", 2020, 7, 1.5)]
        )
    with pytest.raises(InputError, match="nombre"):
        silver.clean_crime(crime_df.drop("nombre"))


def test_clean_candidates_accepts_custom_lookup_filename(spark, document):
    schema = "id_election string, code_departement string, nom string, prenom string"
    results_df = spark.createDataFrame(
        [("2022_pres_t1", "01", "NOEL", "Eva")] * 2, schema
    )
    cleaned_df = silver.clean_candidates(results_df, document("sides.json", FAMILIES))
    assert_rows_equal(cleaned_df, [("01", 2021, "t1", "NOEL Eva", "verte")])


def test_clean_unemployment_accepts_csv_text_or_cell_grid(spark):
    csv_text = sheet(1, "Code,T1_2020,T2_2020", "1,4,5")["csv_text"]
    sheets_df = spark.createDataFrame(
        [("Zones", csv_text), ("Other", csv_text)], ["sheet_name", "csv_text"]
    )
    records = [(idx, line.split(",")) for idx, line in enumerate(csv_text.splitlines())]
    grid_df = spark.createDataFrame(records[::-1], ["row_idx", "cells"])
    assert_rows_equal(
        silver.clean_unemployment(sheets_df, "Zones"), [("01", 2020, 4.5)]
    )
    assert_rows_equal(silver.clean_unemployment(sheets_df), [])
    assert_rows_equal(silver.clean_unemployment(grid_df), [("01", 2020, 4.5)])


def test_flat_cube_without_page_columns_is_treated_as_single_response(spark, document):
    cells = [
        ("Y15T24", 1.0),
        ("Y25T54", 2.0),
        ("Y25T54", 3.0),
        ("Y_GE55", float("nan")),
    ]
    cube_df = spark.createDataFrame(
        [("2025-DEP-01", 2020, 1, *cell) for cell in cells]
        + [("2025-REG-11", 2020, 1, *cells[0])],
        "GEO string, TIME_PERIOD int, EMPSTA_ENQ int, AGE string, OBS_VALUE_NIVEAU double",
    )
    assert_rows_equal(
        silver.clean_age_structure(cube_df), [("01", 2020, 1.0, None, None)]
    )
    assert_rows_equal(
        silver.clean_income(cube_df),
        [("01", 2020, value) for value in (1.0, 2.0, 3.0, None)],
    )
    labour_df = silver.clean_labour_status(cube_df, document("codes.json", STATUSES))
    assert_rows_equal(labour_df, [("01", 2019, "Au travail", 1.0, 0.0, 0.0)])


def test_build_accepts_custom_lookups_dictionary_and_sheet_name(
    spark, inputs, document, output_dir
):
    omitted_defaults = dict.fromkeys(
        ["families.json", "statuses.json", "crime_stats.json"]
    )
    data_dir = inputs(
        documents={**omitted_defaults, "sides.json": FAMILIES},
        report_sheets=[sheet(1, "Code,T1_2020", "1,4", name="Zones")],
        election_results=[result("2022_pres_t1", "01", "NOËL Eva")],
        cube_pages=[
            page(
                1, LABOUR, [observation("01", "2022", 5, EMPSTA_ENQ="1", AGE="Y15T24")]
            )
        ],
    )
    custom_lookups = {
        "families": "sides.json",
        "statuses": document("codes.json", STATUSES),
    }
    silver.silver_build_all(
        spark, data_dir, output_dir, dictionary={}, sheet_name="Zones", **custom_lookups
    )
    stored_dfs = {name: Table(spark, f"{output_dir}/{name}").read() for name in JOBS}
    assert_rows_equal(stored_dfs["unemployment_by_department"], [("01", 2020, 4.0)])
    assert_rows_equal(
        stored_dfs["presidential_candidates"], [("01", 2021, "t1", "NOËL Eva", "verte")]
    )
    assert_rows_equal(
        stored_dfs["labour_status"], [("01", 2021, "Au travail", 5.0, 0.0, 0.0)]
    )


def test_audit_publishes_same_tables_as_jobs(spark, awkward_dir, output_dir):
    silver.raw_to_silver_audit(spark, awkward_dir, output_dir)
    for name in JOBS:
        stored_df = Table(spark, f"{output_dir}/{name}").read()
        assert_matches_sql(sanitize_column_names(stored_df), awkward_dir, name)


def test_audit_assigns_first_matching_outcome_to_each_row(spark, inputs):
    young, senior = (
        observation("01", "2020", 1, AGE=band) for band in ("Y15T24", "Y_GE55")
    )
    total, invalid_year = (
        observation("01", "20", 1, AGE=band) for band in ("Y_GE15", "Y15T24")
    )
    data_dir = inputs(
        crime_stats=[crime_record("01", 2020, None), crime_record("01", None, 1)],
        election_results=[
            result(election, "01", "A a")
            for election in (None, "pres_t1", "2022_pres_t2")
        ],
        report_sheets=[
            sheet(1, "Code,T1_2020,T2_2020", "1,4,4", "2,4,4", " ,4,4"),
            sheet(2, "Code,T1_2020", "1,", "2,5"),
            sheet(3, "Code,T2_2020", "1,nd"),
        ],
        cube_pages=[
            page(1, AGE, [young, senior, total, invalid_year]),
            page(2, AGE, [young, young]),
            page(3, INCOME, [young, young]),
        ],
    )
    expected_counts = {
        "crime_by_department": {"invalid": 1, "used": 1},
        "presidential_candidates": {"filtered": 1, "invalid": 1, "used": 1},
        "unemployment_by_department": {
            "filtered": 24,
            "invalid": 1,
            "superseded": 1,
            "used": 4,
        },
        "age_structure": {
            "filtered": 1,
            "invalid": 1,
            "superseded": 1,
            "repeated": 2,
            "used": 1,
        },
        "income_by_department": {"used": 2},
    }
    expected_rows = [
        (job, *count)
        for job, counts in expected_counts.items()
        for count in counts.items()
    ]
    assert_rows_equal(silver.raw_to_silver_audit(spark, data_dir), expected_rows)


def test_department_directory_uses_latest_non_blank_label(spark, inputs):
    data_dir = inputs(
        crime_stats=[
            crime_record("01", 2020, 1, code_region=region) for region in ("07", "05")
        ],
        report_sheets=[
            sheet(1, "Code,Libellé,T1_2020", "1,Old,4", "01,Last,4", "2,,4"),
            sheet(2, "Code,Libellé,T1_2020", "1, ,4", published=1),
            sheet(3, "Code,Libellé", "5,South", name="Région"),
        ],
    )
    missing_tables = [
        "age_structure",
        "income_by_department",
        "labour_status",
        "presidential_candidates",
    ]
    assert_rows_equal(
        indicators.department_directory(spark, data_dir),
        [
            ("01", "Last", "05", "South", missing_tables),
            ("02", None, None, None, sorted([*missing_tables, "crime_by_department"])),
        ],
    )
