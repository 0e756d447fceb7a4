"""An append-only log of small records that track commits, builds and loads."""

from __future__ import annotations

import json
from collections.abc import Iterator
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from territory_stats.operators.aggregates import last_per_key
from territory_stats.storage import files

Entry = dict[str, Any]


class CommitLog:
    """A log stored as a directory of numbered single-line JSON files, snapshotted when opened.

    Uses optimistic concurrency to prevent lost updates: an append fails if another writer has
    appended since the log was opened.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._count = sum(
            name.endswith(".json") for name in files.list_names(spark, folder)
        )
        self._lock = Lock()

    def record(self, entry: Entry) -> None:
        """Append an entry atomically."""
        with self._lock:
            entry_no = self._count + 1
            payload = json.dumps({**entry, "entry_no": entry_no})
            files.create_text(self._spark, self._path(entry_no), payload)
            self._count = entry_no

    def entries(self) -> list[Entry]:
        """Return all entries, oldest first."""
        return [self._load(path) for path in self._paths()]

    def newest_first(self) -> Iterator[Entry]:
        """Iterate lazily over the entries, newest first."""
        return (
            self._load(self._path(entry_no)) for entry_no in range(self._count, 0, -1)
        )

    def last(self) -> Entry | None:
        """Return the latest entry, or None if the log is empty."""
        return next(self.newest_first(), None)

    def read(self, schema: str, key_columns: list[str]) -> DataFrame:
        """Read the latest entry for each key into a DataFrame."""
        entries_df = self._spark.read.schema(f"{schema}, entry_no bigint").json(
            self._paths()
        )
        return last_per_key(entries_df, key_columns, ["entry_no"]).drop("entry_no")

    def _paths(self) -> list[str]:
        return [self._path(entry_no) for entry_no in range(1, self._count + 1)]

    def _path(self, entry_no: int) -> str:
        return f"{self._folder}/{entry_no:010d}.json"

    def _load(self, path: str) -> Entry:
        return json.loads(files.read_text(self._spark, path))
