"""Test the tables that data quality checks write, beyond the reports covered by reference SQL."""

from __future__ import annotations

from pathlib import Path

import pytest

from territory_stats.errors import RejectedRowsError
from territory_stats.plans import indicators, quality
from territory_stats.plans.quality import lookups
from territory_stats.plans.quality.crime import CLEAN_TABLE
from territory_stats.storage.publishing import get_quarantine_table
from territory_stats.storage.table import Table
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.inputs import crime_record, page, result


def test_each_crime_row_is_either_clean_or_quarantined(spark, awkward_dir, output_dir):
    quality.crime_row_check(spark, awkward_dir, output_dir)
    clean_df = Table(spark, f"{output_dir}/{CLEAN_TABLE}").read()
    rejected_df = get_quarantine_table(spark, output_dir, CLEAN_TABLE).read()
    assert not clean_df.isEmpty()
    assert rejected_df.filter("size(rule_names) = 0").isEmpty()
    combined_df = clean_df.unionByName(rejected_df.drop("rule_names"))
    assert_matches_sql(combined_df, awkward_dir, "raw_crime_figures")


def test_failed_downloads_are_quarantined_with_their_body(spark, inputs, output_dir):
    bodies = [None, None, "<html>", "<html>", "{}", '{"observations": [{}]}', []]
    data_dir = inputs(
        cube_pages=[page(idx, "A", body) for idx, body in enumerate(bodies)]
    )
    assert_rows_equal(
        quality.cube_page_check(spark, data_dir, output_dir).drop("dataset"),
        [
            (0, "empty", None, None, None),
            (1, "empty", None, None, None),
            (2, "malformed", None, None, None),
            (3, "malformed", None, None, 2),
            (4, "no_observations", None, None, None),
            (5, "no_heading", 1, 1, None),
            (6, "ok", 0, 0, None),
        ],
    )
    rejected_df = get_quarantine_table(spark, output_dir, "cube_page_check").read()
    assert_rows_equal(rejected_df.select("page_id", "body"), enumerate(bodies[:5]))


def test_nearest_lookup_key_is_found_across_blocks(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(lookups, "KEYS_PER_BLOCK", 1)
    report_df = quality.unmatched_candidates(spark, awkward_dir)
    assert_matches_sql(report_df, awkward_dir, "unmatched_candidates")


def test_empty_lookup_leaves_all_names_unmatched(spark, inputs):
    rows = [result("2022_pres_t1", "01", "ROUX Jean")]
    data_dir = inputs(election_results=rows, documents={"families.json": []})
    assert_rows_equal(
        quality.unmatched_candidates(spark, data_dir), [("roux jean", 1, 1, None, None)]
    )


def test_crime_pivot_rejects_duplicate_cells(spark, inputs, output_dir):
    duplicate = crime_record("01", 2020, 1, 3.0, "Vols")
    unique_records = [
        crime_record("01", 2020, 1, 2.0, "vols"),
        crime_record("02", 2020, 1, 1.0, "É."),
    ]
    data_dir = inputs(crime_stats=[duplicate, duplicate, *unique_records])
    with pytest.raises(RejectedRowsError):
        indicators.crime_indicator_pivot(spark, data_dir, output_dir, strict=True)
    assert not Path(output_dir).exists()

    result_df = indicators.crime_indicator_pivot(spark, data_dir, output_dir)
    assert_rows_equal(
        result_df,
        [("01", 2020, [None, 2.0, None], 1), ("02", 2020, [None, None, 1.0], 0)],
    )
    columns = Table(spark, f"{output_dir}/crime_rates_wide").read().columns
    assert columns[2:5] == [
        f"[taux_pour_mille]{name}" for name in ("Vols", "vols_2", "É.")
    ]
    rejected_df = get_quarantine_table(spark, output_dir, "crime_rates_wide").read()
    assert_rows_equal(
        rejected_df.select("indicateur", "taux_pour_mille"), [("Vols", 3.0)] * 2
    )
