"""Streaming jobs over polling station election results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    isnull,
    lit,
    max_by,
    struct,
    when,
    window,
    xxhash64,
)

from territory_stats.operators.aggregates import has_complete_key
from territory_stats.operators.joins import Lookup, join_many_to_one, sieved_by_key
from territory_stats.operators.partitioning import estimate_task_count
from territory_stats.operators.reshape import union_tables
from territory_stats.operators.scans import fits_in_windows, scan_groups
from territory_stats.plans.ballots import (
    normalized_name,
    may_be_presidential,
    presidential_rows,
)
from territory_stats.plans.elections.votes import sum_votes, is_countable
from territory_stats.plans.keys import CODE, CONTEST_KEY, DEPARTMENT_YEAR_KEY
from territory_stats.plans.silver.candidates import (
    REQUIRED_COLUMNS,
    extract_distinct_candidacies,
    label_candidacies,
)
from territory_stats.sources import schemas
from territory_stats.sources.metadata import FAMILIES, scan_lookup
from territory_stats.storage.scratch import cached, resolve_output_dir
from territory_stats.storage.table import Table
from territory_stats.streaming.feeds import FileStreamSource, create_replay_source
from territory_stats.streaming.runner import StreamJob, start_job

ELECTION_DEPARTMENT_KEY = ["id_election", CODE]
WINDOW_LENGTH = "15 minutes"


def stream_new_candidates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the election results and append each presidential candidate when first seen.

    The final table has the same rows as ``presidential_candidates``.
    """
    resolved_dir = resolve_output_dir(spark, output_dir)
    families = scan_lookup(spark, data_dir, FAMILIES)
    source = create_replay_source(spark, data_dir, "election_results", resolved_dir)
    return (
        follow_new_candidates(spark, source, families, resolved_dir)
        .result()
        .drop("nom", "prenom")
    )


def follow_new_candidates(
    spark: SparkSession,
    source: FileStreamSource,
    families: Lookup,
    output_dir: str,
    interval: str | None = None,
) -> StreamJob:
    """Append new candidacies. The table stores first and last names for deduplication."""
    results = source.read(spark, schemas.ELECTION_RESULTS).select(*REQUIRED_COLUMNS)
    key = [*DEPARTMENT_YEAR_KEY, "president_sortant_tour", "nom", "prenom"]
    table = Table(spark, f"{output_dir}/live/candidates", key)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        incoming = label_candidacies(
            extract_distinct_candidacies(batch), families, keep=["nom", "prenom"]
        )
        with cached(incoming):
            existing_keys = (
                table.rows_for(incoming).select(*key)
                if table.exists
                else incoming.select(*key).limit(0)
            )
            table.append(
                join_many_to_one(incoming, existing_keys, key, "left_anti"), batch_id
            )

    return start_job(
        results.filter(may_be_presidential()), table, write_batch, interval
    )


def stream_election_night(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the election results and count stations and votes per department and 15-minute window.

    Rows are assigned to windows by event time (``reported_at``), regardless of when they arrive.
    Duplicate rows are counted once.
    """
    resolved_dir = resolve_output_dir(spark, output_dir)
    source = create_replay_source(spark, data_dir, "election_results", resolved_dir)
    return follow_election_night(spark, source, resolved_dir).result()


def follow_election_night(
    spark: SparkSession,
    source: FileStreamSource,
    output_dir: str,
    interval: str | None = None,
) -> StreamJob:
    """Deduplicate each batch and add its new rows to the stored window totals."""
    is_valid = has_complete_key(ELECTION_DEPARTMENT_KEY) & (col("voix") >= 0)
    results = source.read(spark, schemas.ELECTION_RESULTS).filter(is_valid)
    results = results.withColumn(
        "window_start", window("reported_at", WINDOW_LENGTH)["start"]
    )
    table = Table(
        spark,
        f"{output_dir}/live/election_night",
        ELECTION_DEPARTMENT_KEY,
        ELECTION_DEPARTMENT_KEY,
    )
    dedup_log = _DedupLog(table, "window_start", marks_counted=True)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        new_rows = dedup_log.add(batch, batch_id)
        new_station_id = when(isnull("counted"), col("id_brut_miom"))
        increments = new_rows.groupBy(*dedup_log.moment).agg(
            count_distinct(new_station_id).alias("stations"),
            F.sum("voix").alias("votes"),
        )
        existing = [table.rows_for(new_rows)] if table.exists else []
        table.upsert(
            aggregate_count_progress(union_tables([increments, *existing])), batch_id
        )

    return start_job(results, table, write_batch, interval)


def aggregate_count_progress(partials: DataFrame) -> DataFrame:
    """Sum partial station and vote counts per window and add a running vote total."""
    window_totals = partials.groupBy(*ELECTION_DEPARTMENT_KEY, "window_start").agg(
        F.sum("stations").alias("stations"), F.sum("votes").alias("votes")
    )
    # Window partitions stay small: one row per 15 minutes, regardless of the number of stations.
    running_window = Window.partitionBy(*ELECTION_DEPARTMENT_KEY).orderBy(
        "window_start"
    )
    return window_totals.withColumn("votes_so_far", F.sum("votes").over(running_window))


def stream_lead_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the election results and track each department's leader and when they took the lead.

    The leader is evaluated at every reporting time, in event-time order rather than arrival order.
    Ties are broken alphabetically by candidate name.
    """
    resolved_dir = resolve_output_dir(spark, output_dir)
    source = create_replay_source(spark, data_dir, "election_results", resolved_dir)
    return follow_lead_changes(spark, source, resolved_dir).result()


def follow_lead_changes(
    spark: SparkSession,
    source: FileStreamSource,
    output_dir: str,
    interval: str | None = None,
) -> StreamJob:
    """Store votes per candidate and reporting time, and recompute the contests with new rows.

    A late row can change the leader at every later time, so affected contests are fully recomputed.
    """
    results = source.read(spark, schemas.ELECTION_RESULTS).filter(is_countable())
    table = Table(spark, f"{output_dir}/live/leaders", CONTEST_KEY, CONTEST_KEY)
    dedup_log = _DedupLog(table, "reported_at")
    reports = Table(spark, f"{table.path}/reports", dedup_log.moment, CONTEST_KEY)

    def sum_by_candidate(df: DataFrame, group_key: Sequence[str]) -> DataFrame:
        with_candidate = df.withColumn("candidate", normalized_name())
        return sum_votes(with_candidate, [*group_key, "candidate"], "voix")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        new_rows = dedup_log.add(batch, batch_id)
        reports.append(
            new_rows.select(*dedup_log.moment, "nom", "prenom", "voix"),
            batch_id,
            sum_by_candidate,
        )
        bucket_rows = reports.buckets_for(new_rows)
        with sieved_by_key(bucket_rows, new_rows, CONTEST_KEY) as affected, cached(
            affected
        ):
            table.upsert(summarize_lead_changes(affected), batch_id)

    return start_job(presidential_rows(results), table, write_batch, interval)


def summarize_lead_changes(reports: DataFrame) -> DataFrame:
    """Return each contest's latest leader, when they took the lead and the number of lead changes.

    Running totals never decrease, so the leader at any time has the highest total seen so far.
    This avoids a cross join of reporting times and candidates.
    """
    fits = fits_in_windows(reports, CONTEST_KEY)
    if fits:
        reports = reports.repartition(estimate_task_count(reports), *CONTEST_KEY)

    def scan_by_time(
        df: DataFrame, group_key: Sequence[str], **measures: list[str]
    ) -> DataFrame:
        return scan_groups(df, group_key, ["reported_at"], fits=fits, **measures)

    reports = sum_votes(reports, [*CONTEST_KEY, "candidate", "reported_at"], "votes")
    rank_key = struct((-col("running_votes")).alias("shortfall"), "candidate")
    best_per_timestamp = (
        scan_by_time(reports, [*CONTEST_KEY, "candidate"], sums=["votes"])
        .groupBy(*CONTEST_KEY, "reported_at")
        .agg(F.min(rank_key).alias("standing"))
    )
    leaders = scan_by_time(best_per_timestamp, CONTEST_KEY, minima=["standing"])
    leaders = leaders.select(*CONTEST_KEY, "reported_at", "least_standing.*")
    lead_changed = col("candidate") != col("previous_candidate")
    last_changed_at = F.max(when(lead_changed, col("reported_at")))
    return (
        scan_by_time(leaders, CONTEST_KEY, neighbours=["candidate"])
        .groupBy(*CONTEST_KEY)
        .agg(
            max_by("candidate", "reported_at").alias("leader"),
            (-F.min("shortfall")).alias("leader_votes"),
            count_if(lead_changed).cast("int").alias("lead_changes"),
            coalesce(last_changed_at, F.min("reported_at")).alias("leading_since"),
        )
    )


class _DedupLog:
    """A log of processed rows for cross-batch deduplication, bucketed like the target table.

    The log grows with the input, so it is kept in Parquet rather than the state store. Duplicates
    share the same key, ``time_column`` value and station. Each batch therefore reads only its own
    buckets, skips files outside its time range using Parquet statistics, and is compared only with
    logged rows from the same stations.

    With ``marks_counted``, the ``counted`` column is true if an earlier batch contained the row's
    station for the same key and time, and null otherwise.
    """

    def __init__(
        self, table: Table, time_column: str, marks_counted: bool = False
    ) -> None:
        self.moment = [*table.key, time_column]
        self._time = time_column
        self._marks_counted = marks_counted
        station_key = [*self.moment, "id_brut_miom", "spread"]
        self._lines = Table(table.spark, f"{table.path}/lines", station_key, table.key)

    def add(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Log and return the batch's new rows. A retry after a failure returns the same rows."""
        incoming = self._marked(batch, logged=False)
        if not self._lines.exists:
            return self._lines.append(incoming, batch_id, self._unseen).last_written()
        bounds = batch.agg(
            *[agg(self._time).cast("string") for agg in (F.min, F.max)]
        ).first()
        in_time_range = col(self._time).between(
            *[lit(bound).cast("timestamp_ntz") for bound in bounds]
        )
        bucket_rows = self._lines.buckets_for(batch).filter(in_time_range)[
            batch.columns
        ]
        with sieved_by_key(
            self._marked(bucket_rows, logged=True), incoming, self._lines.key
        ) as existing:
            combined = incoming.unionByName(existing)
            return self._lines.append(combined, batch_id, self._unseen).last_written()

    @staticmethod
    def _marked(df: DataFrame, logged: bool) -> DataFrame:
        """Add the ``logged`` flag and a ``spread`` salt that avoids skew on null station ids."""
        salt = when(isnull("id_brut_miom"), xxhash64(*df.columns))
        return df.withColumns({"spread": salt, "logged": lit(logged)})

    def _unseen(self, df: DataFrame, station_key: Sequence[str]) -> DataFrame:
        """Deduplicate on all data columns and drop rows that have a ``logged`` copy."""
        df = df.groupBy(*df.drop("logged").columns).agg(F.max("logged").alias("logged"))
        if self._marks_counted:
            is_known_station = F.max("logged").over(Window.partitionBy(*station_key))
            df = df.withColumn("counted", when(is_known_station, True))
        return df.filter(~col("logged")).drop("logged")
