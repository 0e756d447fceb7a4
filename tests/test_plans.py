"""Test that physical plans have the properties needed to scale to large inputs."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when

from territory_stats.operators import joins
from territory_stats.plans import (
    elections,
    extracts,
    incremental,
    indicators,
    quality,
    raw,
)
from territory_stats.plans.silver.build import JOBS
from territory_stats.sources import tables


def explain_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode=mode)
    return buffer.getvalue()


@pytest.mark.parametrize("name", JOBS)
def test_silver_jobs_avoid_python_udfs_cross_joins_and_single_partitions(
    spark, sample_dir, name
):
    plan = explain_plan(JOBS[name](spark, sample_dir).rows)
    assert not re.search(
        "Python|Pandas|Arrow|CartesianProduct|NestedLoop|SinglePartition", plan
    )


def test_candidates_scan_uses_column_pruning_and_predicate_pushdown(spark, sample_dir):
    plan = explain_plan(
        JOBS["presidential_candidates"](spark, sample_dir).rows, "formatted"
    )
    assert (
        "struct<id_election:string,code_departement:string,nom:string,prenom:string>"
        in plan
    )
    assert "StringContains(id_election,_pres_t)" in plan


@pytest.mark.parametrize(
    "name", ["age_structure", "income_by_department", "labour_status"]
)
def test_cube_job_pushes_down_dataset_filter_and_parses_json_once(
    spark, sample_dir, name
):
    df = JOBS[name](spark, sample_dir).rows
    assert "EqualTo(dataset,DS_" in explain_plan(df, "formatted")
    assert explain_plan(df).count("from_json(StructField(items") == 1


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (elections.runoff_gains, "election_results"),
        (elections.fold_text, "election_results"),
        (incremental.candidates_backfill, "election_results"),
        (quality.unmatched_candidates, "election_results"),
        (extracts.crime_totals_with_next_year, "crime_stats"),
        (raw.raw_cube_ingest, "cube_pages"),
    ],
)
def test_job_scans_source_once(spark, awkward_dir, monkeypatch, job, table):
    rows_read = spark.sparkContext.accumulator(0)
    original_scan = tables.scan_parquet

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def scan_and_count(*args, **kwargs) -> DataFrame:
        df = original_scan(*args, **kwargs)
        return df.mapInArrow(count_rows, df.schema)

    monkeypatch.setattr(tables, "scan_parquet", scan_and_count)
    assert job(spark, awkward_dir).collect()
    assert (
        rows_read.value
        == original_scan(spark, tables.table_path(awkward_dir, table)).count()
    )


def test_levenshtein_is_computed_only_for_unmatched_names(spark, sample_dir):
    plan = explain_plan(quality.unmatched_candidates(spark, sample_dir))
    assert plan.rindex("levenshtein") < plan.index("LeftAnti")


def test_sheets_are_unpivoted_without_joins_or_windows(spark, sample_dir):
    assert not re.search(
        "Join|Window", explain_plan(raw.sheet_unpivot(spark, sample_dir))
    )


def test_top_n_limit_is_applied_before_each_shuffle(spark, sample_dir):
    plan = explain_plan(indicators.crime_top_departments(spark, sample_dir))
    assert (
        len(re.findall("WindowGroupLimit.*Partial", plan))
        == plan.count("Exchange")
        == 2
    )


def test_lookup_is_broadcast_only_within_size_threshold(
    spark, sample_dir, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    assert "BroadcastHashJoin" in explain_plan(
        elections.label_result_rows(spark, sample_dir)
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10)
    assert "Broadcast" not in explain_plan(
        elections.label_result_rows(spark, sample_dir)
    )


def test_broadcast_if_small_respects_size_threshold(spark, configure, monkeypatch):
    def explain_join(num_rows: int) -> str:
        return explain_plan(
            spark.range(9).join(joins.broadcast_if_small(spark.range(num_rows)), "id")
        )

    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    assert "BroadcastHashJoin" in explain_join(10)
    assert "Broadcast" not in explain_join(1000)


def test_only_small_inputs_are_repartitioned_before_parsing(
    spark, sample_dir, monkeypatch
):
    assert "Exchange" in explain_plan(raw.sheet_unpivot(spark, sample_dir))
    monkeypatch.setattr(tables, "SMALL_BYTES_PER_CORE", 1000)
    assert "Exchange" not in explain_plan(raw.sheet_unpivot(spark, sample_dir))


def test_group_totals_use_aqe_skew_join_for_hot_key(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    skewed_key = when(col("id") % 3 != 0, col("id")).alias("k")
    totals_df = joins.with_group_totals(
        spark.range(60_000).select("id", skewed_key), ["k"], n=count("*")
    )
    assert {row.n for row in totals_df.collect()} == {1, 20_000}
    assert "skew=true" in explain_plan(totals_df)
