"""Exact deduplication by skew-resistant salted aggregation, using only built-in functions.

Duplicates are aggregated within each partition, then by digest and salt, and finally across salts.
The full content is part of the grouping key at every stage, so a digest only partitions rows and
never establishes equality. A unique digest does imply a unique text, so those texts aren't shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    spark_partition_id,
    struct,
    unhex,
    when,
)

from territory_stats.llm.corpus import (
    KEY,
    apply_join_hint,
    filter_by_verdicts,
    select_keyed_texts,
    row_precedence,
    materialize,
)
from territory_stats.operators.joins import join_many_to_one


def collapse_spaces(text: Column) -> Column:
    """Replace each run of ASCII whitespace with one space. Single spaces are left unchanged."""
    return regexp_replace(text, r"\s(?:\s+|(?<! ))", " ")


def sha256(content: Column) -> Column:
    """Return the binary SHA-256 digest of a text's UTF-8 bytes."""
    return unhex(sha2(content, 256))


def find_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = collapse_spaces,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Return each row's ``KEY`` and ``digest``, with its group's ``keep_id`` and ``group_size``.

    Rows with equal normalised text form a group. Exactly one row per group is marked ``kept``: the
    one with the smallest id, with ties broken arbitrarily. Null and empty texts form one group.
    """
    content_column = {"content": normalise(col("text"))}
    digest_column = {"digest": digest(col("content"))}
    rows = (
        select_keyed_texts(docs).withColumns(content_column).withColumns(digest_column)
    )
    rows = materialize(
        rows.select(*KEY, "digest", monotonically_increasing_id().alias("serial"))
    )

    candidates = join_many_to_one(
        select_keyed_texts(docs),
        apply_join_hint(_find_rows_with_shared_digest(rows)),
        KEY,
        "inner",
    )
    candidates = candidates.withColumns(content_column).withColumns(digest_column)
    groups = materialize(_aggregate_by_content(candidates))

    result_columns = ["winner", "group_size"]
    results = join_many_to_one(
        rows, groups.filter("content IS NULL").drop("content"), ["digest"]
    )
    collisions = groups.filter("content IS NOT NULL")
    if not collisions.isEmpty():
        colliding_rows = candidates.join(collisions, ["digest", "content"])
        resolved_collisions = colliding_rows.select(
            *KEY, struct(*result_columns).alias("own")
        ).distinct()
        results = join_many_to_one(results, resolved_collisions, KEY).withColumns(
            {name: coalesce(f"own.{name}", name) for name in result_columns}
        )
    canonical_row = coalesce("winner", row_precedence())
    return results.select(
        *KEY,
        "digest",
        canonical_row["doc_id"].alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (canonical_row["serial"] == col("serial")).alias("kept"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep only the row in each group that ``find_exact_duplicates`` marks as ``kept``."""
    return filter_by_verdicts(
        docs,
        materialize(
            find_exact_duplicates(docs).filter("group_size > 1").drop("digest")
        ),
    )


def _find_rows_with_shared_digest(rows: DataFrame) -> DataFrame:
    shared_digests = rows.groupBy("digest").count().filter("count > 1")
    candidates = join_many_to_one(rows, shared_digests, ["digest"], "inner")
    return candidates.groupBy(*KEY).agg(F.min("serial").alias("serial"))


def _aggregate_by_content(rows: DataFrame) -> DataFrame:
    """Return one row per distinct content, with ``content`` null unless its digest collides.

    Rows in a partition share a salt, so the partial aggregation before the first shuffle emits one
    row per content and partition, and the final stage receives one per content and salt.
    """
    n_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = rows.withColumn("salt", spark_partition_id() % n_salts)
    salted_groups = salted.groupBy("digest", "salt", "content").agg(
        F.min(row_precedence()).alias("winner"), count("*").alias("copies")
    )
    groups = (
        salted_groups.repartition("digest")
        .groupBy("digest", "content")
        .agg(F.min("winner").alias("winner"), F.sum("copies").alias("group_size"))
    )
    has_collision = count("*").over(Window.partitionBy("digest")) > 1
    return groups.withColumn("content", when(has_collision, col("content")))
