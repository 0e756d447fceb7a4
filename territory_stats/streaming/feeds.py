"""File sources for Structured Streaming."""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from territory_stats.errors import InputError
from territory_stats.sources.tables import read_table, table_path
from territory_stats.storage import files
from territory_stats.storage.ledger import CommitLog
from territory_stats.storage.merging import DEFAULT_BATCHES


@dataclass(frozen=True)
class FileStreamSource:
    """A directory of incoming Parquet files, with a limit on files per micro-batch."""

    folder: str
    files_per_batch: int = 1000

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the files as a stream, raising ``maxFileAge`` so week-old files aren't skipped."""
        options = {"maxFilesPerTrigger": self.files_per_batch, "maxFileAge": "36500d"}
        return spark.readStream.schema(schema).options(**options).parquet(self.folder)


def create_replay_source(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    output_dir: str,
    num_batches: int = DEFAULT_BATCHES,
) -> FileStreamSource:
    """Create a source that replays an archived table in several micro-batches.

    A directory is read in place, regardless of its file count, so a resumed run picks up new files.
    A single-file table cannot grow: it is split into a multi-file copy, and a resumed run fails if
    the original file has changed.
    """
    df = read_table(spark, data_dir, table_name)
    path = table_path(data_dir, table_name)
    commit_log = CommitLog(spark, f"{output_dir}/replay/{table_name}")
    version = files.file_version(spark, path)
    source = commit_log.last()
    if source is None:
        source = {"path": path, "version": version, "folder": path}
        if version is not None:
            source["folder"] = f"{output_dir}/replay/{table_name}/{uuid.uuid4().hex}"
            rows_per_file = math.ceil(
                df.count() / (num_batches * spark.sparkContext.defaultParallelism)
            )
            df.write.option("maxRecordsPerFile", rows_per_file).parquet(
                source["folder"]
            )
        commit_log.record(source)
    elif (source["path"], source["version"]) != (path, version):
        raise InputError(
            f"{path} is not the table that this stream began; use a new output folder"
        )
    file_count = len(
        spark.read.schema(df.schema).parquet(source["folder"]).inputFiles()
    )
    return FileStreamSource(source["folder"], math.ceil(file_count / num_batches))
