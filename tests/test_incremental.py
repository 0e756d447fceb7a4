"""Test that incremental loads produce the same tables regardless of batching, replays or interruptions."""

from __future__ import annotations

import pytest

from territory_stats.errors import InputError
from territory_stats.operators import scans
from territory_stats.plans import incremental, silver
from territory_stats.plans.incremental.candidates import election_table, read_backfilled
from territory_stats.plans.incremental.crime import merge_revisions
from territory_stats.plans.incremental.income import IncomeHistory
from territory_stats.plans.silver.naming import sanitize_column_names
from territory_stats.sources.tables import read_table
from territory_stats.storage.publishing import get_quarantine_table
from territory_stats.storage.table import BUCKETS_SETTING, Table
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.inputs import (
    INCOME,
    day,
    crime_record,
    observation,
    page,
    result,
    revision,
    sheet,
)


@pytest.mark.parametrize(
    ("name", "table_name"),
    [
        ("crime_revision_upsert", "crime_figures"),
        ("unemployment_release_merge", "unemployment_quarters"),
        ("income_history", "income_history"),
    ],
)
def test_interrupted_merge_resumes_without_reprocessing_batches(
    spark, awkward_dir, output_dir, interrupt, name, table_name
):
    job = getattr(incremental, name)
    path = f"{output_dir}/{table_name}"
    with interrupt(f"{path}/absorbed", at=3):
        job(spark, awkward_dir, output_dir, batches=4)
    processed_folders = Table(spark, f"{path}/absorbed").folders()
    assert len(processed_folders) == 2
    with interrupt(f"{path}/commits"):
        job(spark, awkward_dir, output_dir)

    assert_matches_sql(
        job(spark, awkward_dir, output_dir, batches=2), awkward_dir, name
    )
    processed_ids = Table(spark, f"{path}/absorbed")
    assert processed_ids.folders()[:2] == processed_folders
    assert processed_ids.read().count() == processed_ids.read().distinct().count()
    final_folders = Table(spark, path).folders()
    job(spark, awkward_dir, output_dir)
    assert Table(spark, path).folders() == final_folders


def test_stale_revision_does_not_overwrite_newer_rows_or_undo_deletes(
    spark, inputs, output_dir
):
    data_dir = inputs(
        crime_stats=[
            crime_record("01", 2020, 1),
            crime_record("02", 2020, 1),
            crime_record(None, 2020, 8),
        ],
        crime_revisions=[
            revision(1, 9, crime_record("01", 2020, None), withdrawn=True),
            revision(2, 9, crime_record("02", 2020, None)),
            revision(3, 1, crime_record("01", 2020, 5)),
            revision(4, 1, crime_record("02", 2020, 5)),
            revision(5, 1, crime_record("02", None, 9)),
        ],
    )
    crime_df = incremental.crime_revision_upsert(spark, data_dir, output_dir)
    assert_rows_equal(crime_df, [("02", 2020, "Vols", None, None, 2)])
    quarantined_df = get_quarantine_table(spark, output_dir, "crime_figures").read()
    assert_rows_equal(
        quarantined_df.select("nombre", "revision_id"), [(8, None), (9, 5)]
    )

    table = Table(spark, f"{output_dir}/crime_figures")
    rows_before_replay = table.read().collect()
    merge_revisions(table, read_table(spark, data_dir, "crime_revisions"))
    assert_rows_equal(table.read(), rows_before_replay)


def test_refresh_rewrites_only_affected_rows_and_is_idempotent(
    spark, inputs, output_dir, configure
):
    configure({BUCKETS_SETTING: 1000})
    untouched_folders = set()
    data_dir = inputs(
        crime_stats=[
            crime_record(code, 2020, 1, 1.0) for code in ("01", "02", "02", "03")
        ],
        crime_revisions=[
            revision(1, 0, crime_record("02", 2020, 7, 7.0)),
            revision(2, 0, crime_record("03", 2020, None), withdrawn=True),
            revision(3, 0, crime_record("04", 2020, None)),
            revision(4, 0, crime_record("05", 2020, None), withdrawn=True),
        ],
    )
    for _ in range(2):
        assert_rows_equal(
            incremental.crime_silver_refresh(spark, data_dir, output_dir).drop("annee"),
            [
                ("01", 1, 1, 1.0, "untouched"),
                ("02", 2, 7, 7.0, "recomputed"),
                ("03", 1, None, None, "deleted"),
                ("04", None, 0, None, "inserted"),
            ],
        )
        table = Table(spark, f"{output_dir}/crime_by_department")
        assert_rows_equal(
            table.read().drop("annee"),
            [("01", 1, 1.0), ("02", 7, 7.0), ("04", 0, None)],
        )
        assert_rows_equal(
            spark.read.parquet(table.folders()[0]).select("Code_departement"), [("01",)]
        )
        untouched_folders.add(table.folders()[0])
    assert len(untouched_folders) == 1
    assert Table(spark, f"{output_dir}/crime_changes").read().count() == 3


def test_refresh_matches_full_rebuild_when_revisions_are_added_or_removed(
    spark, inputs, output_dir
):
    def refresh_and_verify(*revisions: dict):
        data_dir = inputs(crime_stats=crime_records, crime_revisions=revisions)
        report_df = incremental.crime_silver_refresh(spark, data_dir, output_dir)
        assert_matches_sql(report_df, data_dir, "crime_silver_refresh")
        folders = Table(spark, f"{output_dir}/crime_by_department").folders()
        return spark.read.parquet(*folders).select("annee", "[delinquance]nombre")

    crime_records = [crime_record("01", 2020, 1)]
    silver.crime_by_department(spark, inputs(crime_stats=crime_records), output_dir)
    insertion = revision(1, 0, crime_record("01", 2025, 7))
    correction = revision(2, 0, crime_records[0])
    withdrawal = revision(3, 1, crime_record("01", 2025, None), withdrawn=True)
    assert_rows_equal(
        refresh_and_verify(insertion, {**correction, "nombre": 5}),
        [(2020, 5), (2025, 7)],
    )
    assert_rows_equal(refresh_and_verify(insertion, withdrawal), [(2020, 1)])


OUT_OF_ORDER_INPUTS = {
    "unemployment_release_merge": {
        "report_sheets": [
            sheet(5, "Code,T1_2020", "1,4"),
            sheet(3, "Code,T1_2020,T2_2020", "1,9,8", published=1),
        ]
    },
    "crime_revision_upsert": {
        "crime_revisions": [
            revision(5, 0, crime_record("01", 2020, 4)),
            revision(3, 1, crime_record("01", 2020, 9)),
        ]
    },
    "income_history": {
        "cube_pages": [
            page(5, INCOME, [observation("01", "2020", 4)]),
            page(3, INCOME, [observation("01", "2020", 9)], fetched=1),
        ]
    },
}


@pytest.mark.parametrize("name", OUT_OF_ORDER_INPUTS)
def test_late_arriving_record_with_lower_id_is_merged(spark, inputs, output_dir, name):
    job, [(table_name, rows)] = (
        getattr(incremental, name),
        OUT_OF_ORDER_INPUTS[name].items(),
    )
    job(spark, inputs(**{table_name: rows[:1]}), output_dir)
    data_dir = inputs(**{table_name: rows})
    merged_df = job(spark, data_dir, output_dir)
    assert_matches_sql(merged_df, data_dir, name)
    assert any(9 in tuple(row) for row in merged_df.collect())


def test_late_page_splits_history_version_and_replay_is_idempotent(
    spark, inputs, output_dir
):
    daily_values = [(1, 10), (3, 10), (4, None), (5, "secret"), (2, 20)]
    pages = [
        page(idx, INCOME, [observation("01", "2020", value)], fetch_day)
        for idx, (fetch_day, value) in enumerate(daily_values)
    ]
    pages = read_table(spark, inputs(cube_pages=pages), "cube_pages")
    history = IncomeHistory(spark, output_dir)
    for batch_filter in ("page_id < 4", "page_id = 4", "page_id < 4"):
        history.merge(pages.filter(batch_filter))
    assert_rows_equal(
        history.versions.read().drop("code_departement", "annee"),
        [
            (1, 10.0, day(1), day(2)),
            (2, 20.0, day(2), day(3)),
            (3, 10.0, day(3), day(4)),
            (4, None, day(4), None),
        ],
    )


@pytest.mark.usefixtures("many_partitions")
def test_history_exceeding_window_row_limit_matches_reference_sql(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(scans, "MAX_WINDOW_ROWS", 1)
    history_df = incremental.income_history(spark, awkward_dir, batches=1)
    assert_matches_sql(history_df, awkward_dir, "income_history")


def test_backfill_resumes_and_reloads_single_election(
    spark, inputs, output_dir, interrupt
):
    elections = {
        "2017_pres_t1": (2016, "t1"),
        "2022_pres_t1": (2021, "t1"),
        "2022_pres_t2": (2021, "t2"),
    }
    rows = [result(election, "01", "ROUX Jean") for election in elections]

    def get_election_folders() -> list[list[str] | None]:
        tables = [
            election_table(spark, output_dir, *election_key)
            for election_key in elections.values()
        ]
        return [table.folders() if table.exists else None for table in tables]

    with interrupt("/2021/t1/"):
        incremental.candidates_backfill(
            spark, inputs(election_results=rows), output_dir
        )
    first_folders, interrupted_folders, last_folders = get_election_folders()
    assert interrupted_folders is None

    incremental.candidates_backfill(spark, inputs(election_results=rows), output_dir)
    resumed_folders = get_election_folders()
    assert resumed_folders[::2] == [first_folders, last_folders]

    corrected_dir = inputs(
        election_results=[*rows, result("2022_pres_t2", "02", "NOIR Paul")]
    )
    summary_df = incremental.candidates_backfill(
        spark, corrected_dir, output_dir, reload=["2022_pres_t2"]
    )
    assert get_election_folders()[:2] == resumed_folders[:2]
    assert_matches_sql(summary_df, corrected_dir, "candidates_backfill")
    stored_df = sanitize_column_names(read_backfilled(spark, output_dir))
    assert_matches_sql(stored_df, corrected_dir, "presidential_candidates")


def test_reload_removes_election_missing_from_source(spark, inputs, output_dir):
    rows = [
        result(election, "01", "ROUX Jean")
        for election in ("2017_pres_t1", "2022_pres_t1")
    ]
    incremental.candidates_backfill(spark, inputs(election_results=rows), output_dir)
    subset_dir = inputs(election_results=rows[1:])
    summary_df = incremental.candidates_backfill(
        spark, subset_dir, output_dir, reload=["2017_pres_t1"]
    )
    assert_rows_equal(summary_df, [(2021, "t1", 1, 1, 1, 0)])
    assert_rows_equal(
        read_backfilled(spark, output_dir), [("01", 2021, "t1", "ROUX Jean", "droite")]
    )
    with pytest.raises(InputError, match="1999_pres_t1"):
        incremental.candidates_backfill(
            spark, subset_dir, output_dir, reload=["1999_pres_t1"]
        )
