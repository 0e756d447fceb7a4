"""Streaming job that computes annual mean unemployment rates from new and revised report sheets."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from territory_stats.concurrency import run_concurrently
from territory_stats.plans.incremental.unemployment import SERIES_KEY, get_latest_rates
from territory_stats.plans.keys import DEPARTMENT_YEAR_KEY, SHEET_RECENCY
from territory_stats.plans.silver.sheet_cells import DEPARTMENT_SHEET, get_sheet_rejects
from territory_stats.sources import schemas
from territory_stats.sources.sheets import parse_sheets
from territory_stats.storage.merging import upsert_latest
from territory_stats.storage.publishing import get_quarantine_table
from territory_stats.storage.scratch import cached, resolve_output_dir
from territory_stats.storage.table import Table
from territory_stats.streaming.feeds import FileStreamSource, create_replay_source
from territory_stats.streaming.runner import (
    StreamJob,
    with_materialized_batch,
    start_job,
)

TABLE = "live/unemployment"


def stream_unemployment_releases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the report sheets and maintain annual mean unemployment rates.

    ``quarters_known`` is the number of quarters in each mean, and ``last_published`` is the latest
    publication time. Rejected records are quarantined without failing the stream.
    """
    resolved_dir = resolve_output_dir(spark, output_dir)
    source = create_replay_source(spark, data_dir, "report_sheets", resolved_dir)
    return follow_unemployment_releases(spark, source, resolved_dir).result()


def follow_unemployment_releases(
    spark: SparkSession,
    source: FileStreamSource,
    output_dir: str,
    interval: str | None = None,
) -> StreamJob:
    """Upsert each batch into the quarterly table, then recompute the affected department-years."""
    sheets = source.read(spark, schemas.REPORT_SHEETS).filter(
        col("sheet_name") == DEPARTMENT_SHEET
    )
    table = Table(spark, f"{output_dir}/{TABLE}", DEPARTMENT_YEAR_KEY)
    quarterly_table = Table(spark, f"{table.path}/quarters", SERIES_KEY)
    quarantine = get_quarantine_table(spark, output_dir, TABLE)

    def upsert_rates(batch: DataFrame, batch_id: int) -> None:
        with cached(get_latest_rates(batch)) as rates:
            upsert_latest(quarterly_table, rates, SHEET_RECENCY, batch_id)
            table.upsert(
                _summarize_by_year(
                    quarterly_table.rows_for(rates, on=DEPARTMENT_YEAR_KEY)
                ),
                batch_id,
            )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_rejects = partial(quarantine.append, get_sheet_rejects(batch), batch_id)
        run_concurrently(spark, [partial(upsert_rates, batch, batch_id), write_rejects])

    return start_job(
        parse_sheets(sheets), table, with_materialized_batch(write_batch), interval
    )


def _summarize_by_year(quarterly_rates: DataFrame) -> DataFrame:
    weighted_mean = try_divide(F.sum(col("rate") * col("numbers")), F.sum("numbers"))
    return quarterly_rates.groupBy(*DEPARTMENT_YEAR_KEY).agg(
        weighted_mean.alias("taux_chomage_taux_moyen"),
        count("rate").cast("int").alias("quarters_known"),
        F.max("published_at").alias("last_published"),
    )
