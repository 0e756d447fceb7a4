"""Helpers for keying documents and joining filter decisions back to the corpus.

The operators shuffle narrow rows that identify a document by ``KEY``. Texts are shuffled at most
once, and only if the decisions are too large to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from territory_stats.operators import joins
from territory_stats.operators.columns import require_columns
from territory_stats.storage.scratch import resolve_output_dir

# The hash distinguishes different texts with the same id, so ids may be duplicated or null.
KEY = ("doc_id", "text_hash")
NARROW_ROW_BYTES = 64


def select_keyed_texts(docs: DataFrame, **extra_cols: Column) -> DataFrame:
    """Select ``KEY``, ``text`` (with nulls replaced by empty strings) and ``extra_cols``."""
    require_columns(docs, ["doc_id", "text"], "documents")
    aliased_cols = [column.alias(name) for name, column in extra_cols.items()]
    return docs.select(
        *_key_columns(docs), _text_column(docs).alias("text"), *aliased_cols
    )


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint to Parquet in shared storage, so rows are computed once and survive executor loss."""
    spark = df.sparkSession
    path = f"{resolve_output_dir(spark, None)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def apply_join_hint(df: DataFrame, extra_bytes: Column | int = 0) -> DataFrame:
    """Materialize a narrow DataFrame and hint a broadcast join if small, else a shuffle hash join.

    Both strategies stream the text side of the join without sorting it.
    """
    df = materialize(df)
    estimated_bytes = df.agg(F.sum(lit(NARROW_ROW_BYTES) + extra_bytes)).first()[0] or 0
    return df.hint(
        "broadcast" if estimated_bytes <= joins.MAX_BROADCAST_BYTES else "shuffle_hash"
    )


def exclude_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``keys`` on ``KEY``, preserving all columns."""
    return _filter_by_keys(docs, keys, "left_anti")


def filter_by_verdicts(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter ``docs`` by ``decisions`` (``KEY``, ``kept``), keeping one copy of duplicate rows."""
    dropped_keys = decisions.filter(~col("kept")).select(*KEY).distinct()
    duplicate_keys = materialize(
        decisions.filter("kept").select(*KEY).intersect(dropped_keys)
    )
    if duplicate_keys.isEmpty():
        return exclude_keys(docs, dropped_keys)
    duplicates = _filter_by_keys(docs, duplicate_keys, "left_semi")
    keyed_df = duplicates.select(
        struct(*_key_columns(duplicates)).alias("key"), struct("*").alias("row")
    )
    return exclude_keys(docs, dropped_keys).union(
        keyed_df.dropDuplicates(["key"]).select("row.*")
    )


def row_precedence() -> Column:
    """Return a sort key on id, nulls last. ``serial`` only breaks ties between identical rows."""
    return struct(col("doc_id").isNull().alias("unnamed"), *KEY, "serial")


def source_partition() -> Column:
    """Return the input partition id, used as a salt to split up groups of identical rows."""
    return spark_partition_id().alias("source_partition")


def range_partition_and_sort(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Sort globally, salting with ``source_partition`` to avoid skew from identical rows."""
    partitioned_df = df.repartitionByRange(*order, "source_partition").drop(
        "source_partition"
    )
    return partitioned_df.sortWithinPartitions(*order)


def sample_by_hash(
    df: DataFrame, max_rows: int, tiebreakers: Sequence[str] = ()
) -> DataFrame:
    """Sample up to ``max_rows`` rows by lowest hash from a materialized table of distinct texts."""
    fraction = 1.2 * max_rows / max(df.count(), 1)
    normalized_hash = col("text_hash") / 2.0**64 + 0.5
    return (
        df.filter(normalized_hash <= fraction)
        .orderBy("text_hash", *tiebreakers)
        .limit(max_rows)
    )


def _filter_by_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    join_keys = apply_join_hint(keys.select(struct(*KEY).alias("key")))
    return docs.join(join_keys, struct(*_key_columns(docs)) == join_keys["key"], how)


def _text_column(docs: DataFrame) -> Column:
    return coalesce(docs["text"].cast("string"), lit(""))


def _key_columns(docs: DataFrame) -> list[Column]:
    return [
        docs["doc_id"].cast("long").alias("doc_id"),
        xxhash64(_text_column(docs)).alias("text_hash"),
    ]
