"""Tests for streaming jobs: exactly-once recovery and ordering by event time rather than arrival time."""

from __future__ import annotations

import os
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from territory_stats import streaming
from territory_stats.errors import InputError
from territory_stats.operators import scans
from territory_stats.sources.metadata import STATUSES, scan_lookup
from territory_stats.storage.publishing import get_quarantine_table
from territory_stats.storage.table import Table
from territory_stats.streaming.crime import (
    follow_crime_income_panel,
    follow_crime_totals,
)
from territory_stats.streaming.elections import (
    follow_election_night,
    follow_lead_changes,
)
from territory_stats.streaming.feeds import FileStreamSource
from territory_stats.streaming.labour import follow_labour_status
from territory_stats.streaming.unemployment import follow_unemployment_releases
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.inputs import (
    INCOME,
    LABOUR,
    SCHEMAS,
    day,
    crime_record,
    minute,
    observation,
    page,
    result,
    sheet,
    write_table,
)


@pytest.fixture
def deliver(tmp_path):
    """Return a helper that adds a file to a stream source, with an mtime one year before the previous file's."""
    file_counter = count()

    def write_source_file(name: str, *rows: dict) -> FileStreamSource:
        file_index = next(file_counter)
        path = tmp_path / name / f"{file_index}.parquet"
        mtime = day(-365 * file_index).timestamp()
        write_table(path, name, rows)
        os.utime(path, (mtime, mtime))
        return FileStreamSource(str(tmp_path / name))

    return write_source_file


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_crime_totals", "crime_totals"),
        ("stream_crime_income_panel", "crime_income_panel"),
        ("stream_labour_status", "labour_status"),
        ("stream_unemployment_releases", "unemployment"),
        ("stream_new_candidates", "candidates"),
        ("stream_election_night", "election_night"),
        ("stream_lead_changes", "leaders"),
    ],
)
def test_exactly_once_recovery_from_failures_before_and_after_commit(
    spark, awkward_dir, output_dir, interrupt, name, table
):
    job = getattr(streaming, name)
    commits_dir = f"{output_dir}/live/{table}/commits"
    with interrupt(commits_dir, at=2):
        job(spark, awkward_dir, output_dir)
    with interrupt(commits_dir, once_recorded=True):
        job(spark, awkward_dir, output_dir)
    assert_matches_sql(job(spark, awkward_dir, output_dir), awkward_dir, name)


@pytest.mark.parametrize("name", streaming.__all__)
def test_resumed_stream_processes_all_files_added_between_runs(
    spark, awkward_dir, tmp_path, output_dir, name
):
    for file_index in range(5):
        for table in SCHEMAS:
            rows = pq.read_table(f"{awkward_dir}/{table}.parquet").to_pylist()
            file_rows = (
                rows[file_index::5]
                if table != "metadata_files"
                else rows if file_index == 0 else []
            )
            write_table(
                tmp_path / f"{table}.parquet" / f"{file_index}.parquet",
                table,
                file_rows,
            )
        resumed_df = getattr(streaming, name)(spark, str(tmp_path), output_dir)
    assert_matches_sql(resumed_df, awkward_dir, name)


def test_resume_fails_if_single_file_source_was_overwritten(spark, inputs, output_dir):
    data_dir = inputs(crime_stats=[crime_record("01", 2020, 1)])
    streaming.stream_crime_totals(spark, data_dir, output_dir)
    write_table(
        Path(data_dir, "crime_stats.parquet"),
        "crime_stats",
        [crime_record("01", 2020, 2)] * 2,
    )
    with pytest.raises(InputError, match="not the table that this stream began"):
        streaming.stream_crime_totals(spark, data_dir, output_dir)


def test_running_job_processes_new_files(spark, deliver, output_dir):
    source = deliver("crime_stats", crime_record("01", 2020, 1, 1.0))
    job = follow_crime_totals(spark, source, output_dir, interval="200 milliseconds")
    try:
        job.query.processAllAvailable()
        assert_rows_equal(job.table.read(), [("01", 2020, 1, 1.0, 1)])
        deliver("crime_stats", crime_record("01", 2020, None, 2.0))
        job.query.processAllAvailable()
        assert_rows_equal(job.table.read(), [("01", 2020, 1, 1.5, 2)])
    finally:
        job.query.stop()


def test_resume_fails_if_table_has_no_checkpoint(spark, deliver, output_dir):
    Table(spark, f"{output_dir}/live/crime_totals").replace(spark.range(1), mark=5)
    with pytest.raises(InputError, match="no checkpoint"):
        follow_crime_totals(spark, deliver("crime_stats"), output_dir)


def test_panel_update_from_either_source_preserves_other_source_columns(
    spark, deliver, output_dir
):
    def run_batch(crime_records: list[dict], pages: list[dict]):
        sources = deliver("crime_stats", *crime_records), deliver("cube_pages", *pages)
        panel_df = follow_crime_income_panel(spark, *sources, output_dir).result()
        return panel_df.select("crime_count", "crime_rate", "income")

    def income_page(page_id: int, fetched: int, *values: float) -> dict:
        observations = [observation("01", "2020", value) for value in values]
        return page(page_id, INCOME, observations, fetched)

    assert_rows_equal(run_batch([], [income_page(1, 5, 10, 20)]), [(None, None, 15.0)])
    assert_rows_equal(
        run_batch([crime_record("01", 2020, 3, 1.0)], [income_page(2, 4, 99)]),
        [(3, 1.0, 15.0)],
    )
    assert_rows_equal(run_batch([], [income_page(3, 5, 30)]), [(3, 1.0, 30.0)])


def test_partial_update_preserves_other_age_bands(
    spark, deliver, empty_dir, output_dir
):
    def run_batch(page_id: int, fetched: int, **values: object):
        observations = [
            observation("01", "2022", values[age], EMPSTA_ENQ="1", AGE=age)
            for age in values
        ]
        pages = page(page_id, LABOUR, observations, fetched), page(
            -page_id, LABOUR, "<html>"
        )
        statuses = scan_lookup(spark, empty_dir, STATUSES)
        source = deliver("cube_pages", *pages)
        labour_df = follow_labour_status(spark, source, statuses, output_dir).result()
        return labour_df.select(labour_df.columns[-3:])

    assert_rows_equal(run_batch(1, 5, Y15T24=1, Y55T64=3), [(1.0, 0.0, 3.0)])
    assert_rows_equal(run_batch(2, 4, Y15T24=9, Y25T54=2), [(1.0, 2.0, 3.0)])
    assert_rows_equal(run_batch(3, 6, Y55T64="secret"), [(1.0, 2.0, 0.0)])
    rejects_df = get_quarantine_table(spark, output_dir, "live/labour_status").read()
    assert_rows_equal(rejects_df.select("page_id"), [(-1,), (-2,), (-3,)])


def test_superseded_quarter_is_excluded_from_annual_mean(spark, deliver, output_dir):
    def run_batch(*sheets: dict):
        job = follow_unemployment_releases(
            spark, deliver("report_sheets", *sheets), output_dir
        )
        return job.result().drop("code_departement", "annee")

    initial_sheet = sheet(1, "Code,T1_2020,T2_2020", "1,4,8", published=5)
    assert_rows_equal(
        run_batch(initial_sheet, sheet(2, "Zone,T1_2020", "1,9")), [(6.0, 2, day(5))]
    )
    blank_sheet = sheet(3, "Code,T2_2020", "1,", published=6)
    late_sheet = sheet(4, "Code,T1_2020", "1,99")
    assert_rows_equal(run_batch(blank_sheet, late_sheet), [(4.0, 1, day(6))])
    rejects_df = get_quarantine_table(spark, output_dir, "live/unemployment").read()
    assert_rows_equal(rejects_df.select("reason", "sheet_id"), [("no_code_column", 2)])


def test_late_rows_use_event_time_window_and_duplicates_are_dropped(
    spark, deliver, output_dir
):
    initial_row = result("2022_pres_t1", "01", "ROUX Jean", 10, at=15)
    follow_election_night(
        spark, deliver("election_results", initial_row), output_dir
    ).result()
    late_row = result("2022_pres_t1", "01", "NOIR Paul", 3, at=14.99)
    same_station_row = result("2022_pres_t1", "01", "NOIR Paul", 1, at=29)
    source = deliver("election_results", initial_row, late_row, same_station_row)
    windows_df = follow_election_night(spark, source, output_dir).result()
    counts_df = windows_df.drop("id_election", "code_departement")
    assert_rows_equal(counts_df, [(minute(0), 1, 3, 3), (minute(15), 1, 11, 14)])


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("limit", [2, 1000], ids=["sliced", "whole"])
def test_lead_changes_are_recomputed_for_late_rows(
    spark, deliver, output_dir, monkeypatch, limit
):
    def run_batch(*vote_events: tuple[str, int, int]):
        rows = [
            result("2022_pres_t1", "01", name, votes, at=at)
            for name, votes, at in vote_events
        ]
        source = deliver("election_results", *rows)
        leaders_df = follow_lead_changes(spark, source, output_dir).result()
        return leaders_df.select(leaders_df.columns[3:])

    monkeypatch.setattr(scans, "MAX_WINDOW_ROWS", limit)
    assert_rows_equal(
        run_batch(("B b", 5, 1), ("B b", 1, 3)), [("b b", 6, 0, minute(1))]
    )
    assert_rows_equal(
        run_batch(("A a", 5, 2), ("À A", 0, 4)), [("b b", 6, 2, minute(3))]
    )
