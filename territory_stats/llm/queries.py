"""Queries that apply each corpus operator to the full ``documents`` table in a data directory."""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    concat,
    crc32,
    lit,
    lower,
    sha2,
    size,
    when,
)

from territory_stats.llm.decontamination import find_contamination
from territory_stats.llm.exact_dedup import find_exact_duplicates
from territory_stats.llm.licenses import scan_licenses
from territory_stats.llm.line_dedup import apply_keep_bitmaps, build_keep_bitmaps
from territory_stats.llm.near_dedup import find_near_duplicates
from territory_stats.llm.packing import pack_sequences
from territory_stats.llm.quality import score_quality
from territory_stats.llm.sharding import assign_shards
from territory_stats.llm.token_files import read_token_files, write_token_files
from territory_stats.llm.tokenizing import count_tokens, vocabulary_path
from territory_stats.llm.toxicity import fit_toxicity, score_toxicity
from territory_stats.sources.tables import read_table, spread
from territory_stats.storage.scratch import resolve_output_dir

VOCABULARY, END_ID = "word_bpe_49k.json", 1
# Prioritise balancing bytes when bytes, tokens and rows cannot all be balanced.
SHARDS, SHARD_IMPORTANCE = 24, (16, 1, 1)


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences that each document mentions or quotes.

    ``base_labels`` come from phrase matches only. ``score`` is the containment of the best matching
    template, 0.5 if only a phrase matches, and 0 otherwise.
    """

    def format_labels(labels: Column) -> Column:
        return array_join(array_sort(array_distinct(labels)), ",")

    phrase_score = when(size("phrases") > 0, 0.5).otherwise(0.0)
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size("phrases").cast("long").alias("n_base"),
        array_min("phrases.word").alias("first_word"),
        array_max("phrases.word").alias("last_word"),
        format_labels(col("phrases.label")).alias("base_labels"),
        format_labels(concat("phrases.label", "notices.label")).alias("labels"),
        coalesce(array_max("notices.containment"), phrase_score).alias("score"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards of roughly equal size, co-locating identical texts."""
    docs = _read_documents(spark, data_dir)
    checksum = crc32(coalesce("text", lit("")))
    assignments = assign_shards(
        docs, SHARDS, importance=SHARD_IMPORTANCE, text_crc32=checksum
    )
    balance_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id",
        "size",
        "text_crc32",
        balance_metric,
        "shard",
        "slot",
        grown_shard,
        "n_tokens",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a lexicon fitted with a fifth of the labels held out."""
    docs = _read_documents(spark, data_dir)
    is_held_out = _in_fold(0, of=5)
    labels = read_table(spark, data_dir, "labels", ["doc_id", "toxic"]).filter(
        ~is_held_out
    )
    return _select_predictions(
        score_toxicity(docs, fit_toxicity(docs, labels)), is_held_out
    )


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's boilerplate line count and a digest of the remaining text."""
    docs = _read_documents(spark, data_dir)
    return apply_keep_bitmaps(docs, build_keep_bitmaps(docs)).select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is kept."""
    clusters = find_near_duplicates(_read_documents(spark, data_dir))
    return clusters.select("doc_id", "n_shingles", "component_id", "kept")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a model fitted with a third of the labels held out."""
    scores = score_quality(
        _read_documents(spark, data_dir), read_trusted_documents(spark, data_dir)
    )
    return _select_predictions(scores, _in_fold(1, of=3))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing benchmark items, with the matched ids and minimum edit distance."""
    contamination = find_contamination(
        _read_documents(spark, data_dir), read_benchmark_items(spark, data_dir)
    )
    item_ids = array_sort(array_distinct("matches.item_id")).cast("array<string>")
    return contamination.select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        size("matches").cast("long").alias("n_matches"),
        array_join(item_ids, ",").alias("item_ids"),
        array_min("matches.edits").alias("min_edits"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document's tokens to training sequences of 256 to 8,192 tokens."""
    return pack_sequences(
        count_tokens(_read_documents(spark, data_dir), vocabulary_path(VOCABULARY))
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace differences, and flag the document to keep."""
    digest = lower(F.hex("digest")).alias("text_sha256")
    groups = find_exact_duplicates(_read_documents(spark, data_dir))
    return groups.select("doc_id", "keep_id", "group_size", "kept", digest)


def token_file_contents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files, then read back each document's location and checksum."""
    token_dir = f"{resolve_output_dir(spark, output_dir)}/tokens"
    write_token_files(
        _read_documents(spark, data_dir), token_dir, vocabulary_path(VOCABULARY), END_ID
    )
    return read_token_files(spark, token_dir, zlib.crc32, "ids_crc32 long")


def read_trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ids labelled as high quality, excluding the third held out for evaluation."""
    labels = read_table(spark, data_dir, "labels", ["doc_id", "quality"])
    return labels.filter((col("quality") == 1) & ~_in_fold(1, of=3)).select("doc_id")


def read_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark texts that must be excluded from training data."""
    return read_table(spark, data_dir, "benchmark", ["item_id", "text"])


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(
        read_table(spark, data_dir, "documents", ["doc_id", "text"]), "doc_id"
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _select_predictions(scores: DataFrame, is_held_out: Column) -> DataFrame:
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out.alias("held_out"), "score", predicted)
