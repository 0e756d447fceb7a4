"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from territory_stats.catalog import JOBS
from territory_stats.cli import main
from territory_stats.storage.table import Table
from tests.comparing import assert_rows_equal
from tests.inputs import crime_record, sheet


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_job_writes_tables_and_prints_result(spark, inputs, output_dir, capsys):
    data_dir = inputs(crime_stats=[crime_record("01", 2020, 3, 1.5)])
    options = ["--output-dir", output_dir, "--jobs", "crime_by_department"]
    main(["silver_build_all", data_dir, *options])
    assert "crime_by_department" in capsys.readouterr().out
    assert_rows_equal(
        Table(spark, f"{output_dir}/crime_by_department").read(), [("01", 2020, 3, 1.5)]
    )


def test_save_option_writes_report_to_parquet(spark, inputs, output_dir):
    data_dir = inputs(
        crime_stats=[crime_record("01", 2020, 3), crime_record("02", 2020, 4)]
    )
    main(["crime_top_departments", data_dir, "--count", "1", "--save", output_dir])
    assert_rows_equal(spark.read.parquet(output_dir), [(2020, "Vols", 1, "02", 4, 4.0)])


@pytest.mark.usefixtures("spark")
def test_strict_mode_exits_with_error_on_invalid_input(inputs):
    data_dir = inputs(report_sheets=[sheet(1, "Code,T1_2020", "01,nd")])
    with pytest.raises(SystemExit, match="not_a_number"):
        main(["unemployment_by_department", data_dir, "--strict"])
