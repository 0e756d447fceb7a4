"""Tests for line-level deduplication across documents."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col, spark_partition_id

from territory_stats.llm import queries
from territory_stats.llm.corpus import range_partition_and_sort, source_partition
from territory_stats.llm.line_dedup import apply_keep_bitmaps, build_keep_bitmaps
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, generate_text


def brute_force(rows: list[tuple], min_length: int, min_documents: int) -> list[tuple]:
    def normalize_line(line: str) -> str:
        return line.encode().strip().lower().decode()

    def should_keep(doc_id: int | None, line: str) -> bool:
        doc_ids = doc_ids_by_line[normalize_line(line)]
        is_common = (
            len(normalize_line(line)) >= min_length and len(doc_ids) >= min_documents
        )
        return not is_common or doc_id == max(doc_ids - {None}, default=None)

    doc_ids_by_line = {}
    doc_lines = [(doc_id, (text or "").split("\n")) for doc_id, text in rows]
    for doc_id, lines in doc_lines:
        for line in lines:
            doc_ids_by_line.setdefault(normalize_line(line), set()).add(doc_id)
    deduped = [
        [line for line in lines if should_keep(doc_id, line)]
        for doc_id, lines in doc_lines
    ]
    return [
        (
            doc_id,
            "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        )
        for (doc_id, lines), retained_lines in zip(doc_lines, deduped)
    ]


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.common_line_removal(spark, sample_dir)
    assert assert_matches_sql(result_df, sample_dir, "common_line_removal")


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize(("min_documents", "partitions"), [(1, 3), (5, 40)])
def test_deduplicates_lines_across_partition_and_batch_boundaries(
    spark, configure, min_documents, partitions
):
    configure({"spark.sql.shuffle.partitions": partitions})
    rng = random.Random(0)
    line_pool = (
        [generate_text(12, i) for i in range(60)] + ["é" * 39, "é" * 40] * 2 + [""]
    )

    def make_random_text() -> str:
        lines = [
            *rng.choices(line_pool, k=5),
            *[generate_text(12, "hot")] * rng.randrange(3),
        ]
        return "\n".join(
            rng.choice([line, f" {line}\r", line.upper()]) for line in lines
        )

    rows = [
        *EDGE_CASE_ROWS,
        *[(doc_id, make_random_text()) for doc_id in [*range(90), 89, None, None]],
    ]
    rows.append(rows[-9])
    docs_df = make_documents(spark, rows)
    result_df = apply_keep_bitmaps(
        docs_df, build_keep_bitmaps(docs_df, min_documents=min_documents)
    )
    assert_rows_equal(result_df, brute_force(rows, 40, min_documents))


@pytest.mark.usefixtures("at_scale")
def test_repeated_doc_id_counts_as_one_document(spark):
    common_line = generate_text(12, "common")
    rare_line = generate_text(12, "rare")
    rows = [(None, f"{common_line}\n{rare_line}\n{i}") for i in range(100)]
    rows += [(9, f"{rare_line}\n{common_line}")] * 100 + [
        (doc_id, common_line) for doc_id in range(3)
    ]
    docs_df = make_documents(spark, rows)
    assert_rows_equal(
        apply_keep_bitmaps(docs_df, build_keep_bitmaps(docs_df)),
        brute_force(rows, 40, 5),
    )


@pytest.mark.usefixtures("at_scale")
def test_range_partitioning_spreads_identical_rows_across_partitions(spark):
    skewed_df = spark.range(0, 700, numPartitions=14).selectExpr(
        "least(id, 100) AS value"
    )
    sorted_df = range_partition_and_sort(
        skewed_df.select("value", source_partition()), [col("value")]
    )
    result_pdf = sorted_df.select(
        "value", spark_partition_id().alias("range")
    ).toPandas()
    assert result_pdf["value"].is_monotonic_increasing
    assert result_pdf["range"].value_counts().max() <= 200


def test_sparse_bitmap_stores_only_words_with_removed_lines(spark):
    common_line = generate_text(12, "common")
    lines = [common_line if i in (63, 130) else "" for i in range(1000)]
    docs_df = make_documents(
        spark, [(1, "\n".join(lines)), (2, f"{common_line}\n{common_line}")]
    )
    bitmaps_df = build_keep_bitmaps(docs_df, min_documents=2).select(
        "doc_id", "keep_bitmap"
    )
    assert_rows_equal(bitmaps_df, [(1, {0: 2**63 - 1, 2: ~0b100})])
