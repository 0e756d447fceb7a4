"""Ingest the Parquet sources with their data dictionaries."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, lit, struct
from pyspark.sql.types import DataType, DoubleType, FloatType, IntegralType, StringType

from territory_stats.concurrency import run_concurrently
from territory_stats.functions.names import as_column
from territory_stats.operators.reshape import union_tables
from territory_stats.sources.metadata import (
    DataDictionary,
    attach_metadata,
    load_dictionary,
    read_settings,
)
from territory_stats.sources.tables import read_table
from territory_stats.storage.publishing import TablePlan, publish

SOURCES = ["crime_stats", "election_results"]

# The Spark types allowed for each data dictionary type.
DECLARED_TYPES = {
    "int": IntegralType,
    "year": IntegralType,
    "float": (FloatType, DoubleType),
    "string": StringType,
}


def raw_parquet_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dictionaries: Mapping[str, DataDictionary | str] | None = None,
) -> DataFrame:
    """Write the Parquet sources with column metadata, and compare each schema with its dictionary.

    ``dictionaries`` maps a source name to its data dictionary or to the path of a JSON file. The
    default is the metadata document named after the source.
    """

    def ingest_source(name: str) -> DataFrame:
        if dictionaries and name in dictionaries:
            dictionary = load_dictionary(spark, dictionaries[name])
        else:
            dictionary = read_settings(spark, data_dir, f"{name}.json")
        annotated_df = attach_metadata(read_table(spark, data_dir, name), dictionary)
        published_df = publish(
            TablePlan(f"raw/{name}", annotated_df), output_dir
        ).read()
        return compare_columns(published_df, dictionary).select(
            lit(name).alias("table_name"), "*"
        )

    return union_tables(
        run_concurrently(spark, [partial(ingest_source, name) for name in SOURCES])
    )


def compare_columns(df: DataFrame, dictionary: DataDictionary) -> DataFrame:
    """Return one report row per column in the schema or the dictionary, scanning the table once."""
    column_types = {field.name: field.dataType for field in df.schema}
    reports = [
        _column_report(name, column_types.get(name), dictionary.get(name))
        for name in {**column_types, **dictionary}
    ]
    return df.agg(array(*reports).alias("reports")).select(inline("reports"))


def _column_report(
    name: str, stored_type: DataType | None, entry: Mapping | None
) -> Column:
    is_stored = stored_type is not None
    metadata = entry or {}
    type_matches = None
    if is_stored and entry is not None:
        type_matches = isinstance(
            stored_type, DECLARED_TYPES.get(metadata.get("type"), ())
        )
    non_null_count = count(as_column(name)) if is_stored else lit(None)
    return struct(
        lit(name).alias("column_name"),
        lit(is_stored).alias("is_stored"),
        lit(metadata.get("nom")).cast("string").alias("declared_name"),
        lit(metadata.get("type")).cast("string").alias("declared_type"),
        lit(metadata.get("description")).cast("string").alias("description"),
        non_null_count.cast("bigint").alias("filled_rows"),
        lit(type_matches).cast("boolean").alias("type_fits"),
    )
