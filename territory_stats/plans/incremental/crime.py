"""Apply corrections, additions and withdrawals to the crime statistics."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, isnotnull, isnull, lit, when

from territory_stats.concurrency import run_concurrently
from territory_stats.functions.numbers import nan_to_null
from territory_stats.operators.aggregates import has_complete_key, last_per_key
from territory_stats.operators.columns import rename_columns
from territory_stats.operators.joins import join_many_to_one
from territory_stats.operators.reshape import union_tables
from territory_stats.plans.keys import (
    CRIME_RECORD_KEY,
    DEPARTMENT_YEAR_KEY,
    REVISION_RECENCY,
)
from territory_stats.plans.silver import crime
from territory_stats.plans.silver.naming import sanitize_column_names
from territory_stats.sources.tables import read_table
from territory_stats.storage.merging import (
    DEFAULT_BATCHES,
    merge_in_batches,
    upsert_latest,
)
from territory_stats.storage.publishing import get_quarantine_table
from territory_stats.storage.scratch import cached, resolve_output_dir
from territory_stats.storage.table import Table

FIGURES_TABLE = "crime_figures"
CHANGES_TABLE = "crime_changes"
TOTALS = ["delinquance_nombre", "delinquance_taux_pour_mille"]


def crime_revision_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Upsert revisions into the stored crime table and return the active records.

    The most recently published revision takes precedence, regardless of arrival order.
    ``revision_id`` is null for records that were never revised. Rows with an incomplete key are
    quarantined.
    """
    output_path = resolve_output_dir(spark, output_dir)
    table = Table(spark, f"{output_path}/{FIGURES_TABLE}", CRIME_RECORD_KEY)
    crime_stats = read_table(spark, data_dir, "crime_stats")
    revisions = read_table(spark, data_dir, "crime_revisions")

    def merge_all_revisions() -> None:
        if not table.exists:
            _write_initial_figures(table, crime_stats)
        merge_in_batches(
            table, revisions, "revision_id", partial(merge_revisions, table), batches
        )

    invalid_rows = union_tables([crime_stats, revisions]).filter(
        ~has_complete_key(CRIME_RECORD_KEY)
    )
    quarantine = get_quarantine_table(spark, output_path, FIGURES_TABLE)
    run_concurrently(
        spark, [merge_all_revisions, partial(quarantine.replace, invalid_rows)]
    )
    active_rows = table.read().filter(~col("withdrawn"))
    return active_rows.select(
        *CRIME_RECORD_KEY, "nombre", "taux_pour_mille", "revision_id"
    )


def merge_revisions(table: Table, revisions: DataFrame) -> None:
    """Upsert one batch, keeping withdrawals as tombstones so older revisions cannot undo them."""
    latest = last_per_key(
        _prepare_keyed_figures(revisions), CRIME_RECORD_KEY, REVISION_RECENCY
    )
    upsert_latest(table, latest, REVISION_RECENCY)


def _prepare_keyed_figures(df: DataFrame) -> DataFrame:
    valid_rows = df.filter(has_complete_key(CRIME_RECORD_KEY))
    return valid_rows.withColumn("taux_pour_mille", nan_to_null("taux_pour_mille"))


def _write_initial_figures(table: Table, crime_stats: DataFrame) -> None:
    measure_cols = ["nombre", "taux_pour_mille"]
    other_cols = crime_stats.drop(*CRIME_RECORD_KEY, *measure_cols).columns
    unrevised = _prepare_keyed_figures(crime_stats).withColumns(
        {
            "revision_id": lit(None).cast("bigint"),
            "published_at": lit(None).cast("timestamp_ntz"),
            "withdrawn": lit(False),
        }
    )
    table.replace(
        unrevised, settle=partial(last_per_key, order=[*measure_cols, *other_cols])
    )


def crime_silver_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute only the revised department-years of the silver crime table and report the changes.

    The resulting table matches a full rebuild. Each department-year is reported as
    'inserted', 'deleted', 'recomputed' or 'untouched', with its count before and after.
    """
    output_path = resolve_output_dir(spark, output_dir)
    crime_stats = read_table(spark, data_dir, "crime_stats", crime.REQUIRED_COLUMNS)
    revisions = read_table(spark, data_dir, "crime_revisions")
    silver = Table(spark, f"{output_path}/{crime.NAME}", crime.STORED_COLUMNS[:2])
    changes_table = Table(spark, f"{output_path}/{CHANGES_TABLE}")

    if not silver.exists:
        silver.replace(
            rename_columns(crime.crime_totals(crime_stats), crime.STORED_COLUMNS)
        )
    prior_changes = changes_table.read() if changes_table.exists else None
    with cached(
        compute_revised_totals(crime_stats, revisions, prior_changes)
    ) as totals:
        updates = rename_columns(
            totals.select(*DEPARTMENT_YEAR_KEY, *TOTALS), crime.STORED_COLUMNS
        )
        silver.upsert(updates, delete_where=col("[delinquance]nombre").isNull())
        changes = changes_table.replace(totals.filter(isnotnull("change_kind"))).read()

    untouched = sanitize_column_names(silver.read()).join(
        changes, DEPARTMENT_YEAR_KEY, "left_anti"
    )
    untouched_cols = {
        "previous_nombre": col("delinquance_nombre"),
        "change_kind": lit("untouched"),
    }
    return union_tables([changes, untouched.withColumns(untouched_cols)])


def compute_revised_totals(
    crime_stats: DataFrame, revisions: DataFrame, prior_changes: DataFrame | None = None
) -> DataFrame:
    """Compute the totals before and after the revisions for each affected department-year.

    Keys with no rows before or after are retained with a null ``change_kind``, since an earlier
    refresh may have stored them. The same applies to keys in ``prior_changes`` that no longer have
    any revisions.
    """
    latest = last_per_key(
        revisions.filter(has_complete_key(CRIME_RECORD_KEY)),
        CRIME_RECORD_KEY,
        REVISION_RECENCY,
    )
    prior_keys = (
        [] if prior_changes is None else [prior_changes.select(*DEPARTMENT_YEAR_KEY)]
    )
    affected_keys = union_tables(
        [latest.select(*DEPARTMENT_YEAR_KEY), *prior_keys]
    ).distinct()
    originals = join_many_to_one(
        join_many_to_one(crime_stats, affected_keys, DEPARTMENT_YEAR_KEY, "left_semi"),
        latest.select(*CRIME_RECORD_KEY, "revision_id"),
        CRIME_RECORD_KEY,
    )
    combined = union_tables(
        [
            originals.withColumns(
                {"before": lit(True), "after": isnull("revision_id")}
            ),
            latest.withColumn("after", ~col("withdrawn")),
            *prior_keys,
        ]
    )
    count = coalesce("nombre", lit(0))
    totals = combined.groupBy(*DEPARTMENT_YEAR_KEY).agg(
        F.sum(when(col("before"), count)).alias("previous_nombre"),
        F.sum(when(col("after"), count)).alias("delinquance_nombre"),
        avg(when(col("after"), nan_to_null("taux_pour_mille"))).alias(TOTALS[1]),
        (F.count("revision_id") > 0).alias("named"),
    )
    had_rows = isnotnull("previous_nombre")
    has_rows = isnotnull("delinquance_nombre")
    change_kind = (
        when(had_rows & has_rows, "recomputed")
        .when(has_rows, "inserted")
        .when(had_rows, "deleted")
    )
    return totals.withColumn("change_kind", when(col("named"), change_kind)).drop(
        "named"
    )
