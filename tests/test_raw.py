"""Test ingestion of landed files into the raw layer. The malformed inputs are synthetic."""

from __future__ import annotations

import csv
import io
import json
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from territory_stats.errors import InputError
from territory_stats.operators import reshape
from territory_stats.operators.cubes import flatten_observations
from territory_stats.plans import extracts, raw, silver
from territory_stats.plans.raw.cubes import raw_cube_table
from territory_stats.sources.cubes import parse_pages, read_pages, scan_observations
from territory_stats.sources.sheets import parse_sheets
from territory_stats.storage.publishing import get_quarantine_table
from territory_stats.storage.table import Table
from tests.comparing import assert_matches_sql, assert_rows_equal, run_reference_sql
from tests.inputs import DOCUMENTS, LABOUR, observation, page, sheet

CELLS = st.text('a é,"\n\r\\', max_size=5)
SHEETS = st.lists(st.lists(CELLS, min_size=1, max_size=4), max_size=5)


def parse_records(spark, texts: list[str | None]) -> list:
    parsed_df = parse_sheets(
        spark.createDataFrame([(text,) for text in texts], "csv_text string")
    )
    return [row.records for row in parsed_df.collect()]


def write_landed_file(path: Path, text: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8-sig")


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(SHEETS, min_size=10, max_size=10))
def test_csv_round_trip_preserves_cells(spark, sheets):
    buffers = [io.StringIO() for _ in sheets]
    for buffer, records in zip(buffers, sheets):
        csv.writer(buffer).writerows(records)
    expected = [
        [[cell or None for cell in cells] for cells in records] for records in sheets
    ]
    assert parse_records(spark, [buffer.getvalue() for buffer in buffers]) == expected


def test_csv_parser_handles_line_endings_blank_lines_and_unescaped_quotes(spark):
    cases = {
        None: [],
        "": [],
        "\n": [[None]],
        "a": [["a"]],
        "a\r\n\r\n,\n": [["a"], [None], [None, None]],
        "a\rb\n": [["a\rb"]],
        '5" pipe,b\nc"\n': [['5" pipe', "b"], ['c"']],
    }
    assert parse_records(spark, list(cases)) == list(cases.values())


def test_long_csv_record_is_not_truncated(spark):
    cells = ['a,"b"\n' * 50_000, *["c,d"] * 50_000]
    buffer = io.StringIO()
    csv.writer(buffer).writerow(cells)
    assert parse_records(spark, [buffer.getvalue()]) == [[cells]]


def test_page_body_must_be_a_single_valid_json_object(spark, inputs):
    valid_body = '{"observations": [{"measures": {"OBS_VALUE_NIVEAU": {"value": 1}}}]}'
    cases = {
        None: [valid_body, f" {valid_body}\n", '{"title": 5, "observations": []}'],
        "empty": [None, "", " \t\n"],
        "no_observations": ["{}", '{"observations": null}', '{"observations": "[]"}'],
        "malformed": [
            *(valid_body[:end] for end in range(1, len(valid_body))),
            *(
                valid_body + suffix
                for suffix in ("}", "]", " x", valid_body, f",{valid_body}", ',"a":1')
            ),
            valid_body.replace("1", "NaN"),
            valid_body.replace("]}", "],}"),
            f"[{valid_body}]",
            "null",
        ],
    }
    expected = [(body, problem) for problem, bodies in cases.items() for body in bodies]
    data_dir = inputs(
        cube_pages=[page(idx, "A", body) for idx, (body, _) in enumerate(expected)]
    )
    assert_rows_equal(
        parse_pages(read_pages(spark, data_dir)).select("body", "page_problem"),
        expected,
    )


def test_flatten_discovers_fields_without_leaking_values_between_rows(spark, inputs):
    observations = [
        observation("01", "2021", 100),
        {**observation("2A", 2021, None), "attributes": {"OBS_STATUS": "M"}},
        {
            **observation("03", "2021", 7.5),
            "attributes": {"GEO": None, "OBS_VALUE_NIVEAU": "9"},
        },
        "not an observation",
        {**observation("04", "2021", "x"), "attributes": ["wrong shape"]},
    ]
    data_dir = inputs(
        cube_pages=[page(1, "A", json.dumps({"observations": observations}))]
    )
    flat_df = flatten_observations(scan_observations(spark, data_dir))
    flat_df = flat_df.drop("page_id", "dataset", "fetched_at")
    assert flat_df.columns == [
        "obs_idx",
        "GEO",
        "OBS_STATUS",
        "TIME_PERIOD",
        "OBS_VALUE_NIVEAU",
    ]
    assert_rows_equal(
        flat_df,
        [
            (0, "2025-DEP-01", None, "2021", "100"),
            (1, "2025-DEP-2A", "M", "2021", None),
            (2, None, None, "2021", "7.5"),
            (3, None, None, None, None),
            (4, "2025-DEP-04", None, "2021", "x"),
        ],
    )


def test_ingest_writes_one_table_per_dataset_with_all_fields(spark, inputs, output_dir):
    pages = [
        page(1, "../odd name", [observation("01", "2021", 1, geo="a", page_id="b")]),
        page(2, "B", '{"observations": [{}]}'),
        page(3, "C", "<html>"),
    ]
    result_df = raw.raw_cube_ingest(spark, inputs(cube_pages=pages), output_dir)
    assert_rows_equal(
        result_df.select("page_id", "geo"), [(1, "2025-DEP-01"), (2, None)]
    )
    stored_df = raw_cube_table(spark, output_dir, "../odd name").read()
    assert stored_df.columns[4:] == [
        "GEO",
        "TIME_PERIOD",
        "geo_2",
        "page_id_2",
        "OBS_VALUE_NIVEAU",
    ]
    rejected_df = get_quarantine_table(spark, output_dir, "raw/cubes").read()
    assert_rows_equal(rejected_df, [("malformed", 3, "C", "<html>")])


def test_jobs_read_from_landing_directories(spark, tmp_path):
    report = sheet(1, "Code,T1_2020", "1,6.5")["csv_text"]
    response = page(
        1, LABOUR, [observation("01", "2022", 4, EMPSTA_ENQ="1", AGE="Y15T24")]
    )["body"]
    write_landed_file(tmp_path / "report_sheets/sheet=Département/report.csv", report)
    write_landed_file(tmp_path / "report_sheets/sheet=007/report.csv", "a,b")
    write_landed_file(tmp_path / f"cube_pages/dataset={LABOUR}/page.json", response)
    write_landed_file(
        tmp_path / "metadata_files/statuses.json",
        json.dumps(DOCUMENTS["statuses.json"]),
    )
    data_dir = str(tmp_path)

    assert_rows_equal(
        silver.unemployment_by_department(spark, data_dir), [("01", 2020, 6.5)]
    )
    assert_rows_equal(
        silver.labour_status(spark, data_dir),
        [("01", 2021, "En emploi", 4.0, 0.0, 0.0)],
    )
    assert_rows_equal(
        raw.raw_cube_ingest(spark, data_dir).select("dataset", "age"),
        [(LABOUR, "Y15T24")],
    )
    selected_df = raw.raw_sheet_ingest(spark, data_dir, sheets=["007"]).drop("sheet_id")
    assert_rows_equal(selected_df, [(0, "report.csv", "007", ["a", "b"])])
    with pytest.raises(InputError, match="crime_stats"):
        silver.crime_by_department(spark, data_dir)


def test_landed_files_must_be_in_partition_directories(spark, tmp_path):
    write_landed_file(tmp_path / "report_sheets/report.csv", "a,b")
    with pytest.raises(InputError, match="sheet=<name>"):
        raw.raw_sheet_ingest(spark, str(tmp_path))


def test_data_dictionaries_persist_as_column_metadata_without_changing_rows(
    spark, awkward_dir, tmp_path, output_dir
):
    entry = {"nom": "Voix", "type": "int", "description": "Suffrages exprimés"}
    (tmp_path / "results.json").write_text(json.dumps({"voix": entry}))
    dictionaries = {
        "election_results": str(tmp_path / "results.json"),
        "crime_stats": {"nombre": entry},
    }
    raw.raw_parquet_ingest(spark, awkward_dir, output_dir, dictionaries)

    elections_df, crime_df = (
        spark.read.parquet(*Table(spark, f"{output_dir}/raw/{name}").folders())
        for name in dictionaries
    )
    assert (
        elections_df.schema["voix"].metadata
        == crime_df.schema["nombre"].metadata
        == entry
    )
    assert elections_df.schema["nom"].metadata == {}
    assert_matches_sql(crime_df, awkward_dir, "raw_crime_figures")


def test_ingest_enforces_column_limit_per_dataset(
    spark, inputs, output_dir, monkeypatch
):
    def make_narrow_page(idx: int) -> dict:
        return page(
            idx, f"DS {idx}", [observation("01", "2020", 1, **{f"F{idx}": "x"})]
        )

    monkeypatch.setattr(reshape, "MAX_DISCOVERED_COLUMNS", 4)
    pages = list(map(make_narrow_page, range(6)))
    assert raw.raw_cube_ingest(spark, inputs(cube_pages=pages), output_dir).count() == 6
    stored_df = raw_cube_table(spark, output_dir, "DS 5").read()
    assert [name for name in stored_df.columns if name.startswith("F")] == ["F5"]
    wide_dataset_pages = [{**narrow_page, "dataset": "DS"} for narrow_page in pages]
    with pytest.raises(InputError, match="more than 4 columns"):
        raw.raw_cube_ingest(spark, inputs(cube_pages=wide_dataset_pages))


def test_flat_cubes_preserve_undeclared_fields(spark, inputs):
    annotated_obs = {
        **observation("01", "2020", " 2.5", **{"NEW.FIELD": "x"}),
        "attributes": {"NOTE": "n"},
    }
    pages = [
        page(1, "DS_A", [annotated_obs]),
        page(2, "DS_B", [observation("02", "2021", "secret")]),
    ]
    flat_df = extracts.flat_cubes(spark, inputs(cube_pages=pages)).drop(
        "fetched_at", "obs_idx"
    )
    assert flat_df.columns[2:] == [
        "geo",
        "new.field",
        "note",
        "time_period",
        "obs_value_niveau",
    ]
    assert_rows_equal(
        flat_df,
        [
            (1, "DS_A", "2025-DEP-01", "x", "n", "2020", 2.5),
            (2, "DS_B", "2025-DEP-02", None, None, "2021", None),
        ],
    )


def test_flat_cubes_non_null_counts_match_field_catalogue(spark, sample_dir):
    catalogue = (
        run_reference_sql(sample_dir, "cube_field_catalog")
        .groupby("field_name")["observations"]
        .sum()
    )
    non_null_counts = extracts.flat_cubes(spark, sample_dir).toPandas().count()
    expected = catalogue.drop("OBS_VALUE_NIVEAU", errors="ignore").rename(str.lower)
    assert non_null_counts[expected.index].to_dict() == expected.to_dict()
