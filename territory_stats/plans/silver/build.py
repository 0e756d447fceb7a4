"""Build all the silver tables in a single resumable run."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from territory_stats.concurrency import run_concurrently
from territory_stats.plans.keys import CODE
from territory_stats.plans.silver import (
    age,
    candidates,
    crime,
    income,
    labour,
    unemployment,
)
from territory_stats.plans.silver.sheet_cells import DEPARTMENT_SHEET
from territory_stats.sources.metadata import DataDictionary
from territory_stats.storage.ledger import CommitLog
from territory_stats.storage.publishing import TablePlan, publish
from territory_stats.storage.scratch import resolve_output_dir

log = logging.getLogger(__name__)

JOBS = {
    job.NAME: job.draft
    for job in (crime, unemployment, age, income, candidates, labour)
}
MANIFEST_SCHEMA = "job_name string, row_count bigint, departments bigint, first_year int, last_year int"


def silver_build_all(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    jobs: Sequence[str] = tuple(JOBS),
    strict: bool = False,
    families: str | None = None,
    statuses: str | None = None,
    dictionary: DataDictionary | str = crime.DICTIONARY_FILE,
    sheet_name: str = DEPARTMENT_SHEET,
) -> DataFrame:
    """Publish the silver tables (all six by default) and return their manifest.

    If the last run in ``output_dir`` was interrupted, resume it and skip the jobs that the manifest
    marks as completed. Otherwise, start a new run and rebuild every table. In strict mode, nothing
    is written if any job has rejected rows. The remaining arguments are passed to the jobs.
    """
    unknown_jobs = sorted(set(jobs) - set(JOBS))
    if unknown_jobs or not jobs:
        raise ValueError(f"Choose jobs among {', '.join(JOBS)}, not {unknown_jobs}")
    output_root = resolve_output_dir(spark, output_dir)
    manifest = CommitLog(spark, f"{output_root}/manifest")
    run_log = CommitLog(spark, f"{output_root}/finished_runs")
    run_no = (run_log.last() or {"run_no": 0})["run_no"] + 1
    completed_jobs = {
        entry["job_name"] for entry in manifest.entries() if entry["run_no"] == run_no
    }
    pending_jobs = [
        name for name in JOBS if name in jobs and name not in completed_jobs
    ]

    def publish_table(plan: TablePlan) -> None:
        summary = _summarize_table(publish(plan, output_root).read())
        manifest.record({"job_name": plan.name, "run_no": run_no, **summary})
        log.info("Published %s: %s", plan.name, summary)

    job_args = {
        crime.NAME: [dictionary],
        unemployment.NAME: [sheet_name],
        candidates.NAME: [families],
        labour.NAME: [statuses],
    }
    # Building a plan validates the job's inputs, so nothing is written unless all inputs are valid.
    plans = run_concurrently(
        spark,
        [
            partial(JOBS[name], spark, data_dir, *job_args.get(name, []))
            for name in pending_jobs
        ],
    )
    if strict:
        run_concurrently(spark, [plan.refuse_rejects for plan in plans])
    run_concurrently(spark, [partial(publish_table, plan) for plan in plans])
    run_log.record({"run_no": run_no})
    return manifest.read(MANIFEST_SCHEMA, ["job_name"]).filter(
        col("job_name").isin(list(jobs))
    )


def _summarize_table(df: DataFrame) -> dict[str, int | None]:
    summary = df.agg(
        count("*").alias("row_count"),
        count_distinct(CODE).alias("departments"),
        F.min("annee").alias("first_year"),
        F.max("annee").alias("last_year"),
    )
    return summary.first().asDict()
