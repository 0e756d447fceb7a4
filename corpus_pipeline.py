"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the data directory, which also
contains the labels and the benchmark. The first four stages filter rows and leave all columns
unchanged. See ``territory_stats.llm`` for how nulls, duplicate rows and empty tables are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from territory_stats.llm.decontamination import drop_contaminated
from territory_stats.llm.exact_dedup import drop_exact_duplicates
from territory_stats.llm.near_dedup import drop_near_duplicates
from territory_stats.llm.packing import pack_sequences
from territory_stats.llm.quality import drop_low_quality
from territory_stats.llm.queries import (
    VOCABULARY,
    read_benchmark_items,
    read_trusted_documents,
)
from territory_stats.llm.tokenizing import count_tokens, vocabulary_path
from territory_stats.sources.tables import read_table
from territory_stats.storage.scratch import resolve_output_dir


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality. No-op if there are too few trusted documents."""
    return drop_low_quality(docs, read_trusted_documents(spark, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace differences; keep one row with the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id from each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_benchmark_items(spark, sf_dir))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack tokens into training sequences. An empty document contributes only its end token."""
    return pack_sequences(count_tokens(docs, vocabulary_path(VOCABULARY)))


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on ``documents``, writing each stage to a new directory named after it."""
    base_dir = resolve_output_dir(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents", ["doc_id", "text"])
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs
