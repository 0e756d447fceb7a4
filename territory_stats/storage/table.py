"""Parquet tables with atomic commits and snapshot isolation.

Each write goes to a new directory and becomes visible once it is recorded in the commit log. A
failure before the commit leaves the previous snapshot intact. Files are never overwritten or
deleted, so active readers keep their snapshot. Keyed tables are partitioned into buckets, and an
update rewrites only the affected ones. The current snapshot's directories always contain exactly
the table's rows, as plain Parquet.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from territory_stats.errors import InputError
from territory_stats.operators.joins import join_many_to_one
from territory_stats.operators.partitioning import estimate_task_count
from territory_stats.storage import files
from territory_stats.storage.ledger import Entry, CommitLog
from territory_stats.storage.scratch import cached

BUCKETS_SETTING = "spark.territory_stats.buckets"
STORED = "_stored"

_BUCKET = "_bucket"

MergeFunction = Callable[[DataFrame, Sequence[str]], DataFrame]


class Table:
    """A single-writer table stored at ``path``.

    Rows are bucketed by ``bucket_by``, which defaults to the first column of ``key``. A new table's
    bucket count comes from ``BUCKETS_SETTING`` and defaults to one per cluster core.

    Writes accept an optional ``mark``: an increasing high-water mark, such as a streaming batch id,
    that is committed with the rows. An append or upsert at or below the committed mark is skipped,
    which makes batch replays idempotent.

    Writes may also take a ``settle`` function to merge the rows of each key. It receives the rows
    and the grouping columns, which it must preserve, and returns the rows to write. Grouping and
    bucketing share one shuffle. The input is counted and sampled first, so it should be cheap to
    read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        bucket_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self._commits = CommitLog(spark, f"{path}/commits")
        self._last = self._commits.last()
        stored_layout = (
            self._last["layout"] if self._last else {"key": (), "bucket_by": ()}
        )
        self.key = list(key or stored_layout["key"])
        self._bucket_by = list(stored_layout["bucket_by"] or bucket_by or self.key[:1])
        self._parts = self._current_parts() if self._last else []

    @property
    def exists(self) -> bool:
        return self._last is not None

    @property
    def mark(self) -> int | None:
        return self._last["mark"] if self._last else None

    def folders(self, buckets: Iterable[int] | None = None) -> list[str]:
        """Return the current snapshot's Parquet directories for ``buckets`` (default: all)."""
        selected = set(range(self._layout["buckets"]) if buckets is None else buckets)
        return [
            f"{self.path}/data/{name}"
            for bucket, name in self._parts
            if bucket in selected
        ]

    def unused_folders(self) -> list[str]:
        """List directories from old snapshots and uncommitted writes, for retention cleanup."""
        write_ids = files.list_names(self.spark, f"{self.path}/data")
        parts = [
            part
            for name in write_ids
            for part in self._bucket_parts(name) or [[0, name]]
        ]
        return sorted(
            {f"{self.path}/data/{name}" for _, name in parts} - set(self.folders())
        )

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self._scan(self.folders())

    def last_written(self) -> DataFrame:
        """Read the rows written by the last commit, so that an interrupted batch can resume."""
        return self._scan(
            [f"{self.path}/data/{name}" for _, name in self._last["parts"]]
        )

    def buckets_for(self, lookup_df: DataFrame) -> DataFrame:
        """Read all current rows in the buckets that ``lookup_df`` hashes to."""
        return self._scan(self.folders(self._buckets_of(lookup_df)))

    def rows_for(self, lookup_df: DataFrame, on: Sequence[str] = ()) -> DataFrame:
        """Read the current rows that match ``lookup_df`` on the table key, or the ``on`` columns.

        Only the matching buckets are scanned. ``lookup_df`` should be cached.
        """
        keys = lookup_df.select(*(on or self.key))
        return join_many_to_one(
            self.buckets_for(keys), keys.distinct(), keys.columns, "left_semi"
        )

    def replace(
        self,
        df: DataFrame,
        mark: int | None = None,
        settle: MergeFunction | None = None,
    ) -> Table:
        """Replace the table's contents with ``df``."""
        cores = str(self.spark.sparkContext.defaultParallelism)
        num_buckets = (
            int(self.spark.conf.get(BUCKETS_SETTING, cores)) if self._bucket_by else 1
        )
        layout = {"key": self.key, "bucket_by": self._bucket_by, "buckets": num_buckets}
        return self._write(df, layout, None, mark, settle)

    def append(
        self,
        df: DataFrame,
        mark: int | None = None,
        settle: MergeFunction | None = None,
    ) -> Table:
        """Append ``df`` without reading or rewriting existing rows."""
        if not self.exists:
            return self.replace(df, mark, settle)
        return (
            self
            if self._reached(mark)
            else self._write(df, self._layout, [], mark, settle)
        )

    def upsert(
        self, df: DataFrame, mark: int | None = None, delete_where: Column | None = None
    ) -> Table:
        """Upsert ``df`` by key, treating rows that match ``delete_where`` as deletes."""
        if not self.key:
            raise ValueError(f"The table {self.path} has no key to upsert on")
        upserts = (
            df if delete_where is None else df.filter(~delete_where.eqNullSafe(True))
        )
        if not self.exists:
            return self.replace(upserts, mark)
        if self._reached(mark):
            return self
        with cached(df):
            keys = df.select(*self.key)
            affected_buckets = self._buckets_of(keys)
            existing = self._scan(self.folders(affected_buckets))
            merged = join_many_to_one(
                existing, keys.distinct(), self.key, "left_anti"
            ).unionByName(upserts)
            if not self._layout["bucket_by"]:
                return self.replace(merged, mark)
            return self._write(merged, self._layout, affected_buckets, mark)

    def merge(
        self, df: DataFrame, settle: MergeFunction, mark: int | None = None
    ) -> Table:
        """Merge ``df`` with the existing rows of its buckets using ``settle``, in one shuffle.

        The boolean ``STORED`` column lets ``settle`` distinguish existing rows from incoming ones.
        """

        def merge_and_drop_flag(combined: DataFrame, key: Sequence[str]) -> DataFrame:
            return settle(combined, key).drop(STORED)

        if self._reached(mark):
            return self
        with cached(df):
            incoming = df.withColumn(STORED, lit(False))
            if not self.exists:
                return self.replace(incoming, mark, merge_and_drop_flag)
            affected_buckets = self._buckets_of(df)
            existing = self._scan(self.folders(affected_buckets)).withColumn(
                STORED, lit(True)
            )
            combined = existing.unionByName(incoming)
            if not self._layout["bucket_by"]:
                return self.replace(combined, mark, merge_and_drop_flag)
            return self._write(
                combined, self._layout, affected_buckets, mark, merge_and_drop_flag
            )

    @property
    def _layout(self) -> Entry:
        if self._last is None:
            raise InputError(f"No table has been published at {self.path}")
        return self._last["layout"]

    def _reached(self, mark: int | None) -> bool:
        return mark is not None and self.mark is not None and mark <= self.mark

    def _current_parts(self) -> list[list]:
        """Return the [bucket, directory] pairs committed since each bucket was last replaced."""
        parts, pending = [], set(range(self._layout["buckets"]))
        for commit in self._commits.newest_first():
            parts[:0] = [part for part in commit["parts"] if part[0] in pending]
            pending -= set(
                pending if commit["replaced"] is None else commit["replaced"]
            )
            if not pending:
                break
        return parts

    def _bucket_parts(self, write_id: str) -> list[list]:
        names = files.list_names(self.spark, f"{self.path}/data/{write_id}")
        bucket_dirs = [name for name in names if name.startswith(_BUCKET)]
        return [
            [int(name.partition("=")[2]), f"{write_id}/{name}"] for name in bucket_dirs
        ]

    def _buckets_of(self, df: DataFrame) -> list[int]:
        if not self._layout["bucket_by"]:
            return [0]
        return [row[0] for row in df.select(_bucket(self._layout)).distinct().collect()]

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(
            StructType.fromJson(self._layout["schema"])
        ).parquet(*paths)

    def _write(
        self,
        df: DataFrame,
        layout: Entry,
        replaced: list[int] | None,
        mark: int | None,
        settle: MergeFunction | None = None,
    ) -> Table:
        """Write and commit ``df``, superseding the ``replaced`` buckets (all of them if None)."""
        if settle and not layout["bucket_by"]:
            raise ValueError(f"The table {self.path} has no key to settle rows by")
        write_id = uuid.uuid4().hex
        write_dir = f"{self.path}/data/{write_id}"
        parts = [[0, write_id]]
        if layout["bucket_by"]:
            bucketed = _partition_by_bucket(df, layout, self.key, settle)
            bucketed.write.partitionBy(_BUCKET).parquet(write_dir)
            df = bucketed.drop(_BUCKET)
            parts = self._bucket_parts(write_id)
        else:
            df.write.parquet(write_dir)
        layout = {"schema": df.schema.jsonValue(), **layout}
        mark = self.mark if mark is None else mark
        commit = {"layout": layout, "parts": parts, "replaced": replaced, "mark": mark}
        self._commits.record(commit)
        retained = (
            []
            if replaced is None
            else [part for part in self._parts if part[0] not in replaced]
        )
        self._last, self._parts = commit, retained + parts
        return self


def _partition_by_bucket(
    df: DataFrame, layout: Entry, key: Sequence[str], settle: MergeFunction | None
) -> DataFrame:
    """Partition and sort by bucket. Small buckets yield few files; skewed ones span many tasks."""
    df = df.withColumn(_BUCKET, _bucket(layout))
    key = [_BUCKET, *key]
    if settle is None:
        return df.hint("rebalance", _BUCKET).sortWithinPartitions(*key)
    range_partitioned = df.repartitionByRange(estimate_task_count(df), *key)
    return settle(range_partitioned, key).sortWithinPartitions(*key)


def _bucket(layout: Entry) -> Column:
    """Compute the bucket id, hashing values as strings so that integer width doesn't affect it."""
    string_columns = [col(name).cast("string") for name in layout["bucket_by"]]
    return pmod(xxhash64(*string_columns), lit(layout["buckets"]))
