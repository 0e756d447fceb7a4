"""End-to-end tests for the five-stage pipeline, and empty-corpus tests for every query."""

from __future__ import annotations

import pandas as pd
import pytest

import corpus_pipeline
from territory_stats.llm import queries
from tests.comparing import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, generate_text, table

QUERIES = [
    queries.license_findings,
    queries.balanced_shards,
    queries.toxicity_scores,
    queries.common_line_removal,
    queries.near_duplicate_classes,
    queries.quality_scores,
    queries.benchmark_contamination,
    queries.packed_sequences,
    queries.exact_duplicate_groups,
    queries.token_file_contents,
    corpus_pipeline.run,
]


@pytest.fixture
def data_folder(spark, tmp_path):
    def write_tables(rows=(), trusted_ids=(), benchmark_items=()) -> str:
        labels = [(doc_id, 1, 0) for doc_id in trusted_ids]
        tables = {
            "documents": make_documents(spark, rows),
            "labels": spark.createDataFrame(
                labels, "doc_id long, quality int, toxic int"
            ),
            "benchmark": table(spark, enumerate(benchmark_items), "item_id"),
        }
        for name, df in tables.items():
            df.write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write_tables


@pytest.mark.parametrize("query", QUERIES)
def test_empty_corpus_returns_empty_result(spark, data_folder, query):
    result_df = query(spark, data_folder())
    assert result_df.columns[0] == "doc_id"
    assert result_df.collect() == []


def test_each_stage_drops_only_expected_documents(spark, data_folder, output_dir):
    benchmark_item = generate_text(30, "item")
    clean_texts = [generate_text(60 + i % 50, i) for i in range(600)]
    # Synthetic low-quality, duplicate and contaminated texts, keyed by the stage that drops them.
    expected_drops = {
        "quality": [text.replace(" ", "$$$ ") for text in clean_texts[:80]],
        "exact_dedup": [clean_texts[0], clean_texts[1].replace(" ", "  ")],
        "near_dedup": [f"{clean_texts[2]} ba", f"do {clean_texts[3]}"],
        "decontamination": [f"{generate_text(50, 'before')} {benchmark_item}"],
    }
    texts = clean_texts + [
        text for cases in reversed(expected_drops.values()) for text in cases
    ]
    data_dir = data_folder(enumerate(texts), range(450), [benchmark_item])
    packed_df = corpus_pipeline.run(spark, data_dir, output_dir)

    expected_pdf = pd.read_parquet(f"{data_dir}/documents.parquet")
    for stage, cases in expected_drops.items():
        expected_pdf = expected_pdf[: -len(cases)]
        actual_pdf = pd.read_parquet(f"{output_dir}/{stage}").sort_values(
            "doc_id", ignore_index=True
        )
        pd.testing.assert_frame_equal(actual_pdf, expected_pdf)
    assert_rows_equal(packed_df.select("doc_id"), zip(range(len(clean_texts))))


@pytest.mark.usefixtures("at_scale")
def test_pipeline_handles_edge_case_rows(spark, data_folder):
    packed_df = corpus_pipeline.run(
        spark, data_folder(EDGE_CASE_ROWS, [None], [None, generate_text(20, "item")])
    )
    expected_ids = [1, 3, 4, 5, 5, None, -(2**63), 2**63 - 1]
    assert_rows_equal(packed_df.where("piece = 0").select("doc_id"), zip(expected_ids))
