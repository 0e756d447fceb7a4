"""Tests for the six silver jobs on hand-computed cases: rows, order, column names, quarantine and reruns."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from territory_stats.errors import InputError, RejectedRowsError
from territory_stats.plans import silver
from territory_stats.plans.silver.build import JOBS
from territory_stats.plans.silver.naming import sanitize_column_names
from territory_stats.storage.publishing import get_quarantine_table
from territory_stats.storage.table import Table
from tests.comparing import assert_matches_sql, assert_rows_equal, read_in_file_order
from tests.inputs import (
    AGE,
    INCOME,
    LABOUR,
    crime_record,
    observation,
    page,
    result,
    sheet,
    write_inputs,
)

CRIME_RECORDS = [
    crime_record("30", 2020, 1, float("nan")),
    crime_record("01", 2020, 10, 1.0),
    crime_record("01", 2020, 30, 4.0),
    crime_record("01", 2020, 5),
    crime_record("2A", 2020, None),
    crime_record(None, 2020, 99, 9.0),
]
SHEETS = [
    sheet(
        1,
        "Code,Libellé,T1_2020,T2_2020,T1_2021",
        '1,"North, upper",6.0,7.0,8.0',
        "2A,Island,9.0",
        "971,Overseas,18.0,nd,17.5",
        " ,Nowhere,1,1,1",
        published=5,
    ),
    sheet(2, "T1_2021,Code", ",971", published=5),
    sheet(3, "Code,T1_2020,T3_2020", "01,99,8", "01,99,9", published=4),
    sheet(4, "Zone,T1_2020", "01,99", published=9),
    sheet(5, "Code,T1_2020", "01,99", published=9, name="Région"),
]
PAGES = [
    page(
        1,
        AGE,
        [
            observation("30", "2021", 10, AGE="Y15T24"),
            observation("30", "2021", None, AGE="Y25T54"),
            observation("30", "2021", " 30 ", AGE="Y_GE55"),
            observation("30", "2021", 80, AGE="Y_GE15"),
            observation("2A", "2021", 5, AGE="Y15T24"),
            observation("2A", "2021", 5, AGE="Y15T24"),
            observation("2A", "n.d.", 5, AGE="Y15T24"),
        ],
        fetched=2,
    ),
    page(
        2, AGE, [observation("2A", 2021, 7, AGE=band) for band in ("Y15T24", "Y_GE55")]
    ),
    page(3, AGE, "<html>"),
    page(
        4,
        INCOME,
        [
            observation(code, "2021", value)
            for code, value in [
                ("ZZ", 1),
                ("2B", "secret"),
                ("2A", 2),
                ("971", 3),
                ("971", 4),
            ]
        ],
    ),
    page(5, INCOME, None),
    page(
        6,
        LABOUR,
        [
            observation("01", "2022", value, EMPSTA_ENQ=status, AGE=band)
            for status, band, value in [
                ("36", "Y15T24", 2),
                ("35", "Y15T64", 3),
                ("31", "Y55T64", 8),
                ("2", "Y15T24", 9),
                ("1", "Y15T24", 10),
                ("1", "Y25T54", 50),
            ]
        ],
    ),
    page(7, LABOUR, '{"code": 500}'),
]
RESULTS = [
    result("2017_pres_t1", "2A", "INCONNU Paul"),
    result("2022_pres_t2_bis", "01", "LÉGER Zoé"),
    result("2022_pres_t2", "01", "LÉGER Zoé"),
    result("2022_pres_t1", "01", "LÉGER Zoé"),
    result("2022_pres_t1", "01", "LEGER ZOE"),
    result("2022_pres_t1", None, "ROUX Jean"),
    result("2022_legi_t1", "01", "AUTRE Anne"),
    result("partielle_pres_t1", "01", "AUTRE Anne"),
]

EXPECTED_TABLES = {
    "crime_by_department": [
        (
            "Code_departement",
            "annee",
            "[delinquance]nombre",
            "[delinquance]taux_pour_mille",
        ),
        ("01", 2020, 45, 2.5),
        ("2A", 2020, 0, None),
        ("30", 2020, 1, None),
    ],
    "unemployment_by_department": [
        ("Code_departement", "annee", "[taux_chomage]Taux_moyen"),
        ("01", 2020, 7.5),
        ("01", 2021, 8.0),
        ("2A", 2020, 9.0),
        ("2A", 2021, None),
        ("971", 2020, 18.0),
        ("971", 2021, None),
    ],
    "age_structure": [
        (
            "Code_departement",
            "annee",
            "[age_moyen]entre15et24",
            "[age_moyen]entre25et54",
            "[age_moyen]plus55",
        ),
        ("2A", 2021, None, None, 7.0),
        ("30", 2021, 10.0, None, 30.0),
    ],
    "income_by_department": [
        ("Code_departement", "annee", "[revenu]moyen"),
        ("971", 2021, 3.0),
        ("971", 2021, 4.0),
        ("2A", 2021, 2.0),
        ("2B", 2021, None),
        ("ZZ", 2021, 1.0),
    ],
    "presidential_candidates": [
        (
            "code_departement",
            "annee",
            "[president_sortant]tour",
            "[president_sortant]candidat",
            "[president_sortant]famille_politique",
        ),
        ("01", 2021, "t1", "LEGER ZOE", "centre"),
        ("01", 2021, "t1", "LÉGER Zoé", "centre"),
        ("01", 2021, "t2", "LÉGER Zoé", "centre"),
        ("2A", 2016, "t1", "INCONNU Paul", None),
        (None, 2021, "t1", "ROUX Jean", "droite"),
    ],
    "labour_status": [
        (
            "Code_departement",
            "annee",
            "Statut_emploi",
            "[population_active]entre15et24",
            "[population_active]entre25et54",
            "[population_active]entre55et64",
        ),
        ("01", 2021, "En emploi", 10.0, 50.0, 0.0),
        ("01", 2021, "À la retraite", 0.0, 0.0, 8.0),
        ("01", 2021, "0", 0.0, 0.0, 0.0),
        ("01", 2021, "0", 2.0, 0.0, 0.0),
    ],
}
EXPECTED_REJECTS = {
    "unemployment_by_department": (
        "sheet_id",
        [("no_code_column", 4), ("not_a_number", 1)],
    ),
    "age_structure": (
        "page_id",
        [("repeated_cell", 1), ("bad_period", 1), ("malformed", 3)],
    ),
    "income_by_department": ("page_id", [("empty", 5)]),
    "presidential_candidates": ("id_election", [("no_year", "partielle_pres_t1")]),
    "labour_status": ("page_id", [("no_observations", 7)]),
}


@pytest.fixture
def data_dir(tmp_path):
    return write_inputs(
        tmp_path,
        crime_stats=CRIME_RECORDS,
        report_sheets=SHEETS,
        cube_pages=PAGES,
        election_results=RESULTS,
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("name", EXPECTED_TABLES)
def test_job_writes_sorted_rows_and_quarantines_rejects(
    spark, data_dir, output_dir, name
):
    header, *expected_rows = EXPECTED_TABLES[name]
    assert_rows_equal(getattr(silver, name)(spark, data_dir, output_dir), expected_rows)
    stored_table = read_in_file_order(Table(spark, f"{output_dir}/{name}"))
    assert tuple(stored_table.column_names) == header
    assert [tuple(row.values()) for row in stored_table.to_pylist()] == expected_rows
    if name in EXPECTED_REJECTS:
        column, rejects = EXPECTED_REJECTS[name]
        assert_rows_equal(
            get_quarantine_table(spark, output_dir, name)
            .read()
            .select("reason", column),
            rejects,
        )


@pytest.mark.parametrize("name", EXPECTED_REJECTS)
def test_strict_run_fails_on_rejects_before_writing(spark, data_dir, output_dir, name):
    with pytest.raises(RejectedRowsError):
        getattr(silver, name)(spark, data_dir, output_dir, strict=True)
    assert not Path(output_dir).exists()


def test_strict_rerun_on_clean_input_overwrites_table_and_quarantine(
    spark, data_dir, inputs, output_dir
):
    silver.unemployment_by_department(spark, data_dir, output_dir)
    clean_dir = inputs(report_sheets=[sheet(1, "Code,T1_2020", "5,4.5")])
    rerun_df = silver.unemployment_by_department(
        spark, clean_dir, output_dir, strict=True
    )
    assert_rows_equal(rerun_df, [("05", 2020, 4.5)])
    assert (
        get_quarantine_table(spark, output_dir, "unemployment_by_department")
        .read()
        .isEmpty()
    )


@pytest.mark.parametrize(
    "body", [None, "", '{"nom": "A"}', '[{"nom": "A"}', "[1]", "[] []"]
)
def test_job_fails_on_invalid_lookup(spark, inputs, body):
    with pytest.raises(InputError, match="families.json"):
        silver.presidential_candidates(spark, inputs(documents={"families.json": body}))


def test_build_validates_all_input_schemas_before_writing(spark, data_dir, output_dir):
    path = Path(data_dir, "election_results.parquet")
    pq.write_table(pq.read_table(path).drop_columns("prenom"), path)
    with pytest.raises(InputError, match="prenom"):
        silver.silver_build_all(spark, data_dir, output_dir)
    assert not Path(output_dir).exists()


def test_resumed_build_reruns_only_incomplete_job(
    spark, data_dir, output_dir, interrupt
):
    def load_tables() -> dict[str, Table]:
        return {name: Table(spark, f"{output_dir}/{name}") for name in JOBS}

    with interrupt(f"{output_dir}/age_structure"):
        silver.silver_build_all(spark, data_dir, output_dir)
    committed_dirs = {
        name: table.folders() for name, table in load_tables().items() if table.exists
    }
    assert set(JOBS) - set(committed_dirs) == {"age_structure"}

    manifest_df = silver.silver_build_all(spark, data_dir, output_dir)
    assert_matches_sql(manifest_df, data_dir, "silver_build_all")
    for name, table in load_tables().items():
        assert_matches_sql(sanitize_column_names(table.read()), data_dir, name)
    assert {
        name: load_tables()[name].folders() for name in committed_dirs
    } == committed_dirs


def test_build_starts_new_run_after_previous_run_completes(
    spark, data_dir, inputs, output_dir
):
    jobs = ["crime_by_department"]
    new_data_dir = inputs(crime_stats=[crime_record("01", 2024, 1)])
    silver.silver_build_all(spark, data_dir, output_dir, jobs)
    manifest_df = silver.silver_build_all(spark, new_data_dir, output_dir, jobs)
    assert_rows_equal(manifest_df, [("crime_by_department", 1, 1, 2024, 2024)])


def test_strict_build_writes_nothing_if_any_job_has_rejects(spark, inputs, output_dir):
    data_dir = inputs(
        crime_stats=CRIME_RECORDS, report_sheets=[sheet(1, "Code,T1_2020", "01,nd")]
    )
    with pytest.raises(RejectedRowsError):
        silver.silver_build_all(spark, data_dir, output_dir, strict=True)
    assert not Path(output_dir).exists()


def test_unexpected_input_directory_does_not_truncate_published_table(
    spark, inputs, output_dir
):
    data_dir = inputs(report_sheets=[sheet(1, "Code,T1_2020", "5,4.5")])
    for dir_name in ("report_workbooks", "report_sheets"):
        Path(data_dir, dir_name).mkdir()
    expected = [("05", 2020, 4.5)]
    assert_rows_equal(
        silver.unemployment_by_department(spark, data_dir, output_dir, strict=True),
        expected,
    )

    Path(data_dir, "report_sheets", "sheet=Other").mkdir()
    with pytest.raises(InputError, match="both as a table and as files"):
        silver.unemployment_by_department(spark, data_dir, output_dir)
    assert_rows_equal(
        Table(spark, f"{output_dir}/unemployment_by_department").read(), expected
    )
