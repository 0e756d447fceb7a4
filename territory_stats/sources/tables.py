"""Readers for Parquet tables and directories of landed files."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import accumulate
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, ltrim, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from territory_stats.errors import InputError
from territory_stats.operators.columns import require_columns
from territory_stats.storage import files

SMALL_BYTES_PER_CORE = 8 * 1024 * 1024


def scan_parquet(
    spark: SparkSession, *paths: str, required: Sequence[str] = ()
) -> DataFrame:
    """Read Parquet paths with their stored schema and check that the ``required`` columns exist."""
    return require_columns(spark.read.parquet(*paths), required, ", ".join(paths))


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the input exists as a Parquet table."""
    return files.exists(spark, table_path(data_dir, name))


def should_read_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether to read an input from its table, not landed files. Raise if both exist."""
    table_exists = has_table(spark, data_dir, name)
    if table_exists and files.list_names(spark, f"{data_dir}/{name}"):
        raise InputError(
            f"{data_dir} has {name} both as a table and as files; keep one of them"
        )
    return table_exists


def read_table(
    spark: SparkSession, data_dir: str, name: str, required: Sequence[str] = ()
) -> DataFrame:
    """Read a table from the data directory."""
    if not has_table(spark, data_dir, name):
        raise InputError(f"There is no table {name} in {data_dir}")
    return scan_parquet(spark, table_path(data_dir, name), required=required)


def read_landed_texts(
    spark: SparkSession, folder: str, partition: str | None = None
) -> DataFrame:
    """Read each UTF-8 file as one row, with its text in ``value`` and any partition column."""
    if not files.exists(spark, folder):
        raise InputError(f"There is neither a table nor a folder of files at {folder}")
    if partition is None:
        return spark.read.text(folder, wholetext=True)
    if not any(
        name.startswith(f"{partition}=") for name in files.list_names(spark, folder)
    ):
        raise InputError(
            f"The files in {folder} must lie in subfolders {partition}=<name>"
        )
    return spark.read.schema(f"value string, {partition} string").text(
        folder, wholetext=True
    )


def landed_text() -> Column:
    """Return a landed file's text, stripping the byte order mark that spreadsheet exports add."""
    return ltrim("value", lit("\N{BYTE ORDER MARK}"))


def landed_file_id() -> Column:
    """Return a stable ID for a landed file by hashing its path."""
    return xxhash64("_metadata.file_path")


def landed_file_mtime() -> Column:
    """Return a landed file's modification time."""
    return col("_metadata.file_modification_time").cast("timestamp_ntz")


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of fitted model values, via Arrow to avoid Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    )


def spread(documents: DataFrame, id_column: str) -> DataFrame:
    """Repartition a small but expensive-to-parse input so that parsing uses all cores.

    Larger inputs are never shuffled, since Spark already splits them into enough partitions.
    """
    spark = documents.sparkSession
    paths = documents.inputFiles()
    num_cores = spark.sparkContext.defaultParallelism
    cumulative_bytes = accumulate(files.size(spark, unquote(path)) for path in paths)
    if len(paths) >= num_cores or any(
        total > num_cores * SMALL_BYTES_PER_CORE for total in cumulative_bytes
    ):
        return documents
    return documents.repartition(num_cores, id_column)
