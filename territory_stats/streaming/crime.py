"""Streaming jobs for crime totals and the combined crime and income panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, count, lit, struct, try_divide

from territory_stats.functions.numbers import nan_to_null
from territory_stats.operators.aggregates import has_complete_key
from territory_stats.operators.reshape import union_tables
from territory_stats.plans.keys import DEPARTMENT_YEAR_KEY, PAGE_RECENCY
from territory_stats.plans.silver import income
from territory_stats.plans.silver.cube_cells import (
    filter_valid_observations,
    requested_observations,
)
from territory_stats.sources import schemas
from territory_stats.storage.scratch import cached, resolve_output_dir
from territory_stats.storage.table import Table
from territory_stats.streaming.feeds import FileStreamSource, create_replay_source
from territory_stats.streaming.runner import (
    StreamJob,
    with_materialized_batch,
    start_job,
)


def stream_crime_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the crime records and maintain totals per department and year.

    The final table matches ``crime_by_department``, plus the source row count for each total.
    """
    resolved_dir = resolve_output_dir(spark, output_dir)
    crime_source = create_replay_source(spark, data_dir, "crime_stats", resolved_dir)
    return follow_crime_totals(spark, crime_source, resolved_dir).result()


def follow_crime_totals(
    spark: SparkSession,
    crime_source: FileStreamSource,
    output_dir: str,
    interval: str | None = None,
) -> StreamJob:
    """Aggregate in Spark's state store and upsert the department-years changed by each batch."""
    totals = (
        _select_crime_measures(crime_source.read(spark, schemas.CRIME_STATS))
        .groupBy(*DEPARTMENT_YEAR_KEY)
        .agg(
            F.sum("offences").alias("delinquance_nombre"),
            avg("rate").alias("delinquance_taux_pour_mille"),
            count("*").alias("source_rows"),
        )
    )
    table = Table(spark, f"{output_dir}/live/crime_totals", DEPARTMENT_YEAR_KEY)
    return start_job(totals, table, with_materialized_batch(table.upsert), interval)


def stream_crime_income_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the crime and income sources and maintain a combined panel.

    A row is emitted as soon as either source has its key. Crime measures accumulate across
    batches, while income is taken from the latest page.
    """
    resolved_dir = resolve_output_dir(spark, output_dir)
    crime_source = create_replay_source(spark, data_dir, "crime_stats", resolved_dir)
    page_source = create_replay_source(spark, data_dir, "cube_pages", resolved_dir)
    panel = follow_crime_income_panel(
        spark, crime_source, page_source, resolved_dir
    ).result()
    return panel.select(*DEPARTMENT_YEAR_KEY, "crime_count", "crime_rate", "income")


def follow_crime_income_panel(
    spark: SparkSession,
    crime_source: FileStreamSource,
    page_source: FileStreamSource,
    output_dir: str,
    interval: str | None = None,
) -> StreamJob:
    """Merge updates from either source into the panel table.

    A stream-stream outer join would delay unmatched rows until the watermark passed. A union needs
    no watermark: each row stores the partial sums and page recency needed to merge either source.
    """
    observations = requested_observations(
        page_source.read(spark, schemas.CUBE_PAGES), income.REQUEST
    )
    updates = union_tables(
        [
            _select_crime_measures(crime_source.read(spark, schemas.CRIME_STATS)),
            filter_valid_observations(observations).select(
                *DEPARTMENT_YEAR_KEY, *PAGE_RECENCY, "value"
            ),
        ]
    )
    table = Table(spark, f"{output_dir}/live/crime_income_panel", DEPARTMENT_YEAR_KEY)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        partials = batch.groupBy(*DEPARTMENT_YEAR_KEY, *PAGE_RECENCY).agg(
            F.sum("offences").alias("crime_count"),
            F.sum("rate").alias("rate_sum"),
            count("rate").alias("rate_count"),
            avg("value").alias("income"),
        )
        with cached(partials):
            existing = [table.rows_for(partials)] if table.exists else []
            table.upsert(
                _merge_partial_aggregates(union_tables([partials, *existing])), batch_id
            )

    return start_job(updates, table, write_batch, interval)


def _select_crime_measures(crime_stats: DataFrame) -> DataFrame:
    return crime_stats.filter(has_complete_key(DEPARTMENT_YEAR_KEY)).select(
        *DEPARTMENT_YEAR_KEY,
        coalesce("nombre", lit(0)).alias("offences"),
        nan_to_null("taux_pour_mille").alias("rate"),
    )


def _merge_partial_aggregates(partials: DataFrame) -> DataFrame:
    merged = partials.groupBy(*DEPARTMENT_YEAR_KEY).agg(
        *[
            F.sum(name).alias(name)
            for name in ("crime_count", "rate_sum", "rate_count")
        ],
        F.max(struct(*PAGE_RECENCY, "income")).alias("newest"),
    )
    rate = try_divide("rate_sum", "rate_count").alias("crime_rate")
    return merged.select("*", rate, "newest.*").drop("newest")
