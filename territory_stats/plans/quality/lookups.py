"""Data quality reports for the manually maintained lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    floor,
    isnotnull,
    levenshtein,
    lit,
    max_by,
    sequence,
    struct,
    transform,
)

from territory_stats.operators.joins import Lookup, join_many_to_one
from territory_stats.operators.reshape import union_tables
from territory_stats.plans.ballots import normalized_name, is_presidential
from territory_stats.plans.keys import CODE
from territory_stats.sources.metadata import FAMILIES, STATUSES, scan_lookup
from territory_stats.sources.tables import read_table

KEYS_PER_BLOCK = 1000


def lookup_last_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the label that each lookup key resolves to and flag keys with conflicting entries.

    Keys are case- and accent-insensitive and the last entry takes precedence, so a later spelling
    can silently override an earlier one.
    """
    entries = union_tables(
        scan_lookup(spark, data_dir, file)
        .folded()
        .withColumn("file_name", lit(file.file_name))
        for file in (FAMILIES, STATUSES)
    )
    return entries.groupBy("file_name", "lookup_key").agg(
        max_by("label", "entry_idx").alias("label"),
        F.max("entry_idx").alias("entry_idx"),
        count("*").cast("int").alias("entries"),
        (~F.min("label").eqNullSafe(F.max("label"))).alias("conflicting"),
    )


def unmatched_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List presidential candidates missing from the family lookup, with their closest match.

    A small ``edit_distance`` suggests a typo in the results; a large one suggests a candidate who
    should be added to the lookup.
    """
    families = scan_lookup(spark, data_dir, FAMILIES)
    results = read_table(spark, data_dir, "election_results")
    presidential_results = results.filter(
        is_presidential() & isnotnull("nom") & isnotnull("prenom")
    )
    spelling_counts = (
        presidential_results.groupBy("nom", "prenom", CODE)
        .count()
        .withColumn("candidate", normalized_name())
    )
    candidates = spelling_counts.groupBy("candidate").agg(
        F.sum("count").alias("result_rows"), count_distinct(CODE).alias("departments")
    )
    lookup_keys = families.folded().select(col("lookup_key").alias("candidate"))
    unmatched = candidates.join(
        families.as_join_side(lookup_keys), "candidate", "left_anti"
    )
    return with_nearest_key(unmatched, "candidate", families)


def with_nearest_key(df: DataFrame, name: str, lookup: Lookup) -> DataFrame:
    """Add the lookup's ``nearest_key`` and its ``edit_distance`` to distinct normalised names.

    Lookup keys are batched into arrays of bounded size. Each name is joined to every block, which
    is then searched within the row using array functions.
    """
    key_blocks = (
        lookup.folded()
        .groupBy(floor(col("entry_idx") / KEYS_PER_BLOCK).cast("int").alias("block"))
        .agg(collect_set("lookup_key").alias("keys"))
    )
    block_ids = sequence(lit(0), lit(lookup.entry_count // KEYS_PER_BLOCK))
    distances = transform(
        "keys",
        lambda key: struct(
            levenshtein(name, key).alias("edit_distance"), key.alias("nearest_key")
        ),
    )
    name_block_pairs = df.withColumn("block", explode(block_ids))
    return (
        join_many_to_one(name_block_pairs, lookup.as_join_side(key_blocks), ["block"])
        .groupBy(*df.columns)
        .agg(F.min(array_min(distances)).alias("best"))
        .select(*df.columns, "best.nearest_key", "best.edit_distance")
    )
