"""Test that wide rows are shuffled once and that partition counts scale with input size."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import DataFrameWriter

from territory_stats.operators import aggregates, joins, partitioning
from territory_stats.plans import elections, incremental, models, quality, raw
from territory_stats.storage.merging import upsert_latest
from territory_stats.storage.table import Table
from territory_stats.streaming.elections import (
    follow_election_night,
    follow_lead_changes,
)
from territory_stats.streaming.feeds import FileStreamSource
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.inputs import minute, result, write_table
from tests.test_plans import explain_plan


@pytest.fixture
def plans(spark, monkeypatch, configure) -> list[str]:
    """Record write and checkpoint query plans, with auto-broadcast disabled to simulate large tables."""
    recorded_plans = []
    dataframe_cls = type(spark.range(0))
    original_write = DataFrameWriter.parquet
    original_checkpoint = dataframe_cls.checkpoint

    def recording_write(writer, *args, **kwargs):
        recorded_plans.append(explain_plan(writer._df, "formatted"))
        return original_write(writer, *args, **kwargs)

    def recording_checkpoint(df):
        recorded_plans.append(explain_plan(df, "formatted"))
        return original_checkpoint(df)

    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(DataFrameWriter, "parquet", recording_write)
    monkeypatch.setattr(dataframe_cls, "checkpoint", recording_checkpoint)
    return recorded_plans


def get_shuffle_partition_counts(column: str, plans: list[str]) -> list[int]:
    """Return the partition count of each shuffle whose input includes ``column``."""
    exchange_pattern = (
        rf"\) Exchange\nInput .*\b{column}#.*\nArguments: .* (\d+)\), [A-Z_]+,"
    )
    return [
        int(count) for plan in plans for count in re.findall(exchange_pattern, plan)
    ]


def write_stream_batch(
    base_dir, batch_id: int, records: list[dict]
) -> FileStreamSource:
    write_table(base_dir / "feed" / f"{batch_id}.parquet", "election_results", records)
    return FileStreamSource(str(base_dir / "feed"))


def test_task_count_caps_rows_per_task_at_four_times_target(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 10)
    task_counts = [
        partitioning.estimate_task_count(spark.range(size))
        for size in (0, 500, 5000, 50_000)
    ]
    assert task_counts == [2, 50, 200, 1250]


@pytest.mark.parametrize(
    ("limit", "shuffles"), [(1000, 1), (0, 2)], ids=["few", "many"]
)
def test_election_night_shuffles_stored_rows_only_above_broadcast_limit(
    spark, tmp_path, output_dir, plans, monkeypatch, limit, shuffles
):
    def make_result(name: str, votes: int, station: str | None) -> dict:
        return result("2022_pres_t1", "01", name, votes, station)

    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    first_batch = [
        make_result("A a", 1, "S1"),
        make_result("A a", 2, None),
        make_result("A a", 4, "S2"),
    ]
    follow_election_night(
        spark, write_stream_batch(tmp_path, 0, first_batch), output_dir
    ).result()
    plans.clear()
    second_batch = [
        *first_batch[:2],
        make_result("B b", 8, "S1"),
        make_result("B b", 16, None),
        *[make_result("A a", 32, "S3")] * 2,
    ]
    windows_df = follow_election_night(
        spark, write_stream_batch(tmp_path, 1, second_batch), output_dir
    ).result()
    assert_rows_equal(windows_df, [("2022_pres_t1", "01", minute(0), 3, 63, 63)])
    assert len(get_shuffle_partition_counts("binome", plans)) == shuffles


def test_rows_with_null_station_are_distributed_across_tasks(
    spark, tmp_path, output_dir, monkeypatch
):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 40)
    records = [result("2022_pres_t1", "01", f"A {i}", station=None) for i in range(100)]
    job = follow_election_night(
        spark, write_stream_batch(tmp_path, 0, records * 2), output_dir
    )
    assert_rows_equal(job.result().select("stations", "votes"), [(0, 100)])
    assert len(Table(spark, f"{job.table.path}/lines").read().inputFiles()) == 5


def test_lead_changes_shuffle_result_rows_and_votes_once_each(
    spark, tmp_path, output_dir, plans
):
    first_batch = [
        result("2022_pres_t1", code, "B b", 5, at=1) for code in ("01", "02")
    ]
    follow_lead_changes(
        spark, write_stream_batch(tmp_path, 0, first_batch), output_dir
    ).result()
    plans.clear()
    second_batch = [
        first_batch[0],
        *[result("2022_pres_t1", "01", name, 3, at=2) for name in ("A a", "À A")],
    ]
    leaders_df = follow_lead_changes(
        spark, write_stream_batch(tmp_path, 1, second_batch), output_dir
    ).result()
    expected = [("01", "a a", 6, 1, minute(2)), ("02", "b b", 5, 0, minute(1))]
    assert_rows_equal(leaders_df.drop("election_year", "tour"), expected)
    result_rows_plan, reports_plan, _ = plans
    assert len(get_shuffle_partition_counts("reported_at", [result_rows_plan])) == 1
    assert len(get_shuffle_partition_counts("reported_at", [reports_plan])) == 1


def force_task_count(
    num_tasks: int, table_name: str, data_dir: str, monkeypatch
) -> None:
    """Lower ``FILE_BYTES_PER_TASK`` so that a small table is split across ``num_tasks`` tasks."""
    file_size = os.path.getsize(f"{data_dir}/{table_name}.parquet")
    monkeypatch.setattr(partitioning, "FILE_BYTES_PER_TASK", file_size // num_tasks + 1)


@pytest.mark.parametrize(
    "job",
    [
        models.runoff_vote_transfers,
        elections.commune_family_swing,
        elections.turnout_by_department,
        quality.election_station_check,
        elections.bellwether_communes,
        elections.national_results,
        elections.family_vote_shares,
        elections.outgoing_president_score,
        elections.runoff_gains,
        elections.department_winners,
        elections.presidential_vote_totals,
    ],
)
def test_result_rows_are_deduplicated_after_shuffle_sized_by_input(
    spark, awkward_dir, plans, monkeypatch, job
):
    force_task_count(9, "election_results", awkward_dir, monkeypatch)
    plans.append(explain_plan(job(spark, awkward_dir), "formatted"))
    assert set(get_shuffle_partition_counts("binome", plans)) == {9}
    operators = re.findall(
        r"\) (Exchange|\w+Aggregate)\nInput .*\bbinome#", "".join(plans)
    )
    assert operators[0] == "Exchange"


@pytest.mark.parametrize(
    "job",
    [
        models.runoff_vote_transfers,
        elections.national_results,
        elections.turnout_by_department,
        elections.commune_family_swing,
        elections.bellwether_communes,
        elections.family_vote_shares,
        elections.outgoing_president_score,
        elections.runoff_gains,
        elections.department_winners,
        elections.presidential_vote_totals,
    ],
)
def test_result_rows_are_sorted_once_per_shuffle(spark, awkward_dir, plans, job):
    plans.append(explain_plan(job(spark, awkward_dir), "formatted"))
    operators = re.findall(
        r"\) (Exchange|Sort|\w+Aggregate)\nInput .*\bbinome#", "".join(plans)
    )
    assert operators
    assert operators == ["Exchange", "Sort"] * operators.count("Exchange")


def test_distinct_rows_compares_all_columns_of_prepartitioned_input(spark):
    nan = float("nan")
    # Spark's hash functions skip nulls, so the first two rows have the same hash.
    unique_rows = [
        (1, "x", None, 1.0),
        (1, None, "x", 1.0),
        (1, "x", "x", nan),
        (None, None, None, 0.0),
    ]
    duplicated_rows = [*unique_rows * 3, (None, None, None, -0.0)]
    df = spark.createDataFrame(
        duplicated_rows, "k int, a string, `b.c` string, v double"
    )
    distinct_df = aggregates.distinct_rows(df.repartition(3, "k"), gathered=True)
    assert_rows_equal(
        distinct_df.fillna(-1.0, "v"),
        [*unique_rows[:2], (1, "x", "x", -1.0), unique_rows[3]],
    )


def test_crime_upsert_shuffles_once_per_write(spark, awkward_dir, plans):
    crime_df = incremental.crime_revision_upsert(spark, awkward_dir)
    assert_matches_sql(crime_df, awkward_dir, "crime_revision_upsert")
    initial_load_plan, *merge_plans = [plan for plan in plans if "_bucket" in plan]
    assert len(get_shuffle_partition_counts("insee_pop", [initial_load_plan])) == 1
    assert (
        len(merge_plans)
        == len(get_shuffle_partition_counts("_stored", merge_plans))
        == 3
    )
    assert "Join" not in "".join(merge_plans)


def test_upsert_splits_skewed_bucket_and_keeps_existing_row_on_tie(
    spark, output_dir, monkeypatch
):
    def make_skewed_df(version_expr: str, origin: str):
        return spark.range(100).selectExpr(
            "'hot' as k", "id", f"{version_expr} as age", f"'{origin}' as o"
        )

    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 40)
    table = Table(spark, output_dir, ["k", "id"]).replace(
        make_skewed_df("1L", "stored")
    )
    merged_df = upsert_latest(
        table, make_skewed_df("id % 3", "incoming"), ["age"]
    ).read()
    expected = [
        (row_id, "incoming" if row_id % 3 == 2 else "stored") for row_id in range(100)
    ]
    assert_rows_equal(merged_df.select("id", "o"), expected)
    assert len(merged_df.inputFiles()) == 5


def test_pages_are_parsed_after_shuffle_sized_by_input(
    spark, awkward_dir, plans, monkeypatch
):
    force_task_count(9, "cube_pages", awkward_dir, monkeypatch)
    assert_matches_sql(
        raw.raw_cube_ingest(spark, awkward_dir), awkward_dir, "raw_cube_ingest"
    )
    assert get_shuffle_partition_counts("body", plans) == [9]
    assert get_shuffle_partition_counts("obs_idx", plans) == []
