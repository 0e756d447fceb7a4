"""Streaming job that builds the wide labour table from cube pages."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull, struct, when

from territory_stats.concurrency import run_concurrently
from territory_stats.operators.joins import Lookup
from territory_stats.plans.keys import DEPARTMENT_YEAR_KEY
from territory_stats.plans.silver import labour
from territory_stats.plans.silver.cube_cells import (
    pivot_latest_values,
    requested_observations,
)
from territory_stats.sources import schemas
from territory_stats.sources.metadata import STATUSES, scan_lookup
from territory_stats.storage.publishing import get_quarantine_table
from territory_stats.storage.scratch import resolve_output_dir
from territory_stats.storage.table import Table
from territory_stats.streaming.feeds import FileStreamSource, create_replay_source
from territory_stats.streaming.runner import (
    StreamJob,
    with_materialized_batch,
    start_job,
)

TABLE = "live/labour_status"


def stream_labour_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the cube pages and maintain the labour table.

    A row's age bands may come from different pages. Each band takes its value from the most
    recently fetched page, regardless of arrival order.
    """
    resolved_dir = resolve_output_dir(spark, output_dir)
    statuses = scan_lookup(spark, data_dir, STATUSES)
    source = create_replay_source(spark, data_dir, "cube_pages", resolved_dir)
    return follow_labour_status(spark, source, statuses, resolved_dir).result()


def follow_labour_status(
    spark: SparkSession,
    source: FileStreamSource,
    statuses: Lookup,
    output_dir: str,
    interval: str | None = None,
) -> StreamJob:
    """Keep each age band's latest value in Spark's state store and upsert the changed rows.

    Each rejected record gets its own group, so a single JSON parse also feeds the quarantine table.
    """
    observations = requested_observations(
        source.read(spark, schemas.CUBE_PAGES), labour.REQUEST, labour.FIELDS
    )
    reject_key = when(
        isnotnull("reason"), struct("reason", "page_id", "obs_idx", "TIME_PERIOD")
    )
    updates = observations.groupBy(*labour.ROW_KEY, reject_key.alias("reject")).agg(
        *pivot_latest_values("AGE", labour.BANDS)
    )
    table = Table(spark, f"{output_dir}/{TABLE}", [*DEPARTMENT_YEAR_KEY, "status_code"])
    quarantine = get_quarantine_table(spark, output_dir, TABLE)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rejects = batch.filter(isnotnull("reject")).select("reject.*")
        bands = labour.shift_to_prior_year(batch.filter(isnull("reject")))
        labelled = labour.label_statuses(bands, statuses)
        labelled = labelled.withColumnRenamed(labour.STATUS, "status_code")
        run_concurrently(
            spark,
            [
                partial(quarantine.append, rejects, batch_id),
                partial(table.upsert, labelled, batch_id),
            ],
        )

    return start_job(updates, table, with_materialized_batch(write_batch), interval)
