"""Readers for manually maintained JSON documents: lookups, data dictionaries and named requests."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, octet_length, posexplode, size

from territory_stats.errors import InputError
from territory_stats.functions.json_text import STANDARD_JSON, is_json_array
from territory_stats.functions.names import as_column
from territory_stats.operators.joins import Lookup
from territory_stats.sources import schemas, tables
from territory_stats.storage import files

DataDictionary = Mapping[str, Mapping[str, Any]]


@dataclass(frozen=True)
class LookupFile:
    """File name, key field and label field of a lookup stored as a JSON array of records."""

    file_name: str
    key_field: str
    label_field: str


FAMILIES = LookupFile("families.json", "nom", "famille_politique")
STATUSES = LookupFile("statuses.json", "EMPSTA_ENQ", "Statut_emploi")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each document's ``file_name`` and ``body`` from the metadata table or directory."""
    if tables.should_read_table(spark, data_dir, "metadata_files"):
        reader = spark.read.schema(schemas.METADATA_FILES)
        return reader.parquet(tables.table_path(data_dir, "metadata_files"))
    return tables.read_landed_texts(spark, f"{data_dir}/metadata_files").select(
        col("_metadata.file_name").alias("file_name"),
        tables.landed_text().alias("body"),
    )


def read_document(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Read a document's ``body``. ``source`` is a document name in ``data_dir`` or a file path."""
    if "/" not in source:
        return (
            read_documents(spark, data_dir)
            .filter(col("file_name") == source)
            .select("body")
        )
    if not files.exists(spark, source):
        raise InputError(f"There is no file {source}")
    return tables.read_landed_texts(spark, source).select(
        tables.landed_text().alias("body")
    )


def scan_lookup(
    spark: SparkSession,
    data_dir: str,
    lookup_file: LookupFile,
    source: str | None = None,
) -> Lookup:
    """Load a lookup's entries in order, raising ``InputError`` if it is missing or unreadable.

    ``source`` overrides the default file with another name or path (see ``read_document``).
    """
    source = source or lookup_file.file_name
    document_df = read_document(spark, data_dir, source)
    records = from_json("body", "array<map<string, string>>", STANDARD_JSON)
    valid_df = document_df.filter(is_json_array(col("body")) & records.isNotNull())
    size_stats = valid_df.select(size(records), octet_length("body")).first()
    if size_stats is None:
        raise InputError(f"{source} is missing or is not a JSON array of records")
    entries_df = document_df.select(
        posexplode(records).alias("entry_idx", "record")
    ).select(
        "entry_idx",
        col("record")[lookup_file.key_field].alias("key"),
        col("record")[lookup_file.label_field].alias("label"),
    )
    return Lookup(entries_df, *size_stats)


def load_lookup(
    spark: SparkSession, lookup_file: LookupFile, source: Lookup | str
) -> Lookup:
    """Load a lookup from a JSON file path, or return an existing ``Lookup`` unchanged."""
    if isinstance(source, Lookup):
        return source
    return scan_lookup(
        spark, "", lookup_file, source if "/" in source else f"./{source}"
    )


def read_settings(
    spark: SparkSession, data_dir: str, source: Mapping | str
) -> Mapping[str, Any]:
    """Load plan settings, such as a data dictionary, from a mapping, JSON document name or path."""
    if not isinstance(source, str):
        return source
    row = read_document(spark, data_dir, source).first()
    if row is None:
        raise InputError(f"{source} is missing")
    return _parse_json_object(row["body"], source)


def load_dictionary(
    spark: SparkSession, dictionary: DataDictionary | str
) -> DataDictionary:
    """Load a data dictionary from a JSON file path, or return an existing mapping unchanged."""
    if isinstance(dictionary, str):
        return _parse_json_object(files.read_text(spark, dictionary), dictionary)
    return dictionary


def attach_metadata(df: DataFrame, dictionary: DataDictionary | str) -> DataFrame:
    """Attach a data dictionary (a mapping or JSON file path) as column metadata.

    Entries are matched by exact column name and are preserved when written to Parquet. No columns
    are renamed, cast or dropped.
    """
    dictionary = load_dictionary(df.sparkSession, dictionary)
    return df.select(
        *[
            as_column(field.name).alias(
                field.name,
                metadata={**field.metadata, **(dictionary.get(field.name) or {})},
            )
            for field in df.schema
        ]
    )


def _parse_json_object(text: str, source: str) -> dict[str, Any]:
    try:
        value = json.loads(text)
    except json.JSONDecodeError as error:
        raise InputError(f"{source} is not valid JSON: {error}") from error
    if not isinstance(value, dict):
        raise InputError(f"{source} is not a JSON object")
    return value
