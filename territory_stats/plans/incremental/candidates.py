"""Backfill the candidates table by election."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    format_string,
    isnull,
)

from territory_stats.concurrency import run_concurrently
from territory_stats.errors import InputError
from territory_stats.functions.numbers import shift_year
from territory_stats.plans.keys import CODE
from territory_stats.plans.silver import candidates
from territory_stats.sources.metadata import FAMILIES, scan_lookup
from territory_stats.sources.tables import read_table
from territory_stats.storage.ledger import CommitLog
from territory_stats.storage.scratch import cached, resolve_output_dir
from territory_stats.storage.table import Table

TABLE = "candidates_by_election"
LEDGER_SCHEMA = (
    "annee int, tour string, source_rows bigint, stored_rows bigint, departments bigint, "
    "without_family bigint"
)


def candidates_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reload: Sequence[str] = (),
) -> DataFrame:
    """Load elections missing from the commit log, one directory each, and return the log.

    ``reload`` lists completed elections to reprocess, such as '2022_pres_t1'. Reloading an election
    that is no longer in the source removes it from the table and the returned log. The source is
    scanned only once.
    """
    output_path = resolve_output_dir(spark, output_dir)
    results = read_table(
        spark, data_dir, "election_results", candidates.REQUIRED_COLUMNS
    )
    families = scan_lookup(spark, data_dir, FAMILIES)
    commit_log = _get_ledger(spark, output_path)
    log_entries = {entry["election"]: entry for entry in commit_log.entries()}
    completed = {
        name for name, entry in log_entries.items() if entry["source_rows"]
    } - set(reload)
    candidacy_counts = _count_candidacies(results)

    def load_election(election: str, annee: int, tour: str, source_rows: int) -> None:
        candidacies = candidacy_counts.filter(
            (col("annee") == annee) & (col("tour") == tour)
        )
        table = election_table(spark, output_path, annee, tour)
        table.replace(
            candidates.to_silver(candidates.label_candidacies(candidacies, families))
        )
        entry = {
            "election": election,
            "annee": annee,
            "tour": tour,
            "source_rows": source_rows,
        }
        commit_log.record({**entry, **_collect_summary_stats(table.read())})

    with cached(candidacy_counts):
        tasks = {
            row["election"]: tuple(row) for row in _list_elections(candidacy_counts)
        }
        for name in set(reload) - set(tasks):
            if name not in log_entries:
                raise InputError(f"There is no election {name} to reload")
            tasks[name] = name, log_entries[name]["annee"], log_entries[name]["tour"], 0
        run_concurrently(
            spark,
            [
                partial(load_election, *tasks[name])
                for name in tasks
                if name not in completed
            ],
        )
    return commit_log.read(LEDGER_SCHEMA, ["annee", "tour"]).filter(
        col("source_rows") > 0
    )


def election_table(
    spark: SparkSession, output_dir: str, annee: int, tour: str
) -> Table:
    """Return the candidates table for one year and round."""
    return Table(spark, f"{output_dir}/{TABLE}/{annee}/{tour}")


def read_backfilled(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the stored candidates for every backfilled election."""
    loaded = {
        (entry["annee"], entry["tour"])
        for entry in _get_ledger(spark, output_dir).entries()
    }
    tables = [
        election_table(spark, output_dir, *election) for election in sorted(loaded)
    ]
    return spark.read.parquet(*[path for table in tables for path in table.folders()])


def _get_ledger(spark: SparkSession, output_dir: str) -> CommitLog:
    return CommitLog(spark, f"{output_dir}/{TABLE}/ledger")


def _count_candidacies(results: DataFrame) -> DataFrame:
    name_counts = results.groupBy(*candidates.REQUIRED_COLUMNS).count()
    candidacies = candidates.extract_candidacies(name_counts, keep=["count"])
    return candidacies.groupBy(*candidacies.drop("count").columns).agg(
        F.sum("count").alias("count")
    )


def _list_elections(candidacy_counts: DataFrame) -> list[Row]:
    """Collect source row counts per election, bounded by two rounds per four-digit year."""
    name = format_string("%04d_pres_%s", shift_year("annee", 1), "tour").alias(
        "election"
    )
    return sorted(
        candidacy_counts.groupBy(name, "annee", "tour").agg(F.sum("count")).collect()
    )


def _collect_summary_stats(df: DataFrame) -> dict[str, int]:
    summary = df.agg(
        count("*").alias("stored_rows"),
        count_distinct(CODE).alias("departments"),
        count_if(isnull("[president_sortant]famille_politique")).alias(
            "without_family"
        ),
    )
    return summary.first().asDict()
