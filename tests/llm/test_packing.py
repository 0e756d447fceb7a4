"""Tests for variable-length sequence packing."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from territory_stats.llm.packing import (
    pack_best_fit,
    pack_sequences,
    compute_training_costs,
)
from tests.comparing import assert_rows_equal

COSTS = {4: 6.0, 8: 9.0, 16: 24.0}


def make_documents_with_counts(spark, rows):
    docs_df = spark.createDataFrame(rows, "doc_id long, n_tokens long")
    return docs_df.withColumn("text_hash", lit(0))


def test_best_fit_uses_tightest_bin_or_opens_cheapest():
    placements, bin_totals = pack_best_fit([12, 6, 5, 3, 2], COSTS)
    assert placements == [(0, 0), (1, 0), (2, 0), (2, 5), (1, 6)]
    assert bin_totals == [12, 8, 8]


def test_bin_uses_smallest_sequence_length_that_fits(spark):
    packed_df = pack_sequences(
        make_documents_with_counts(spark, [(1, 5), (2, 5), (3, 5)]), {5: 7.0, 8: 8.0}
    )
    assert_rows_equal(
        packed_df.select("sequence_id", "sequence_length"), [(0, 5), (1, 5), (2, 5)]
    )


def test_edge_case_rows_are_split_only_above_max_sequence_length(spark):
    rows = [(None, 16), (1, 35), (2, 1), (2, 1), (3, 0), (4, None)]
    packed_df = pack_sequences(make_documents_with_counts(spark, rows), COSTS).select(
        "doc_id", "token_start", "n_tokens"
    )
    assert_rows_equal(
        packed_df,
        [(None, 0, 16), (1, 0, 16), (1, 16, 16), (1, 32, 3), (2, 0, 1), (2, 0, 1)],
    )


@pytest.mark.usefixtures("at_scale")
def test_parallel_packing_assigns_each_token_once_and_costs_less_than_fixed_length(
    spark,
):
    token_counts = (
        np.random.default_rng(0).lognormal(6.3, 1.1, 3000).astype(int) + 1
    ).tolist()
    docs_df = make_documents_with_counts(spark, list(enumerate(token_counts)))
    costs = compute_training_costs()
    packed_df = pack_sequences(docs_df, lane_pieces=500)
    packed_pdf = packed_df.toPandas().sort_values("sequence_offset")
    assert packed_pdf.groupby("doc_id")["n_tokens"].sum().tolist() == token_counts

    by_sequence = packed_pdf.groupby("sequence_id")["n_tokens"]
    assert (
        by_sequence.cumsum() - packed_pdf["n_tokens"] == packed_pdf["sequence_offset"]
    ).all()
    assert (by_sequence.transform("sum") == packed_pdf["sequence_tokens"]).all()
    sequences_pdf = packed_pdf.drop_duplicates("sequence_id")
    min_lengths = sequences_pdf["sequence_tokens"].map(
        lambda n: min(size for size in costs if size >= n)
    )
    assert (sequences_pdf["sequence_length"] == min_lengths).all()
    assert sum(token_counts) / min_lengths.sum() > 0.99
    assert min_lengths.map(costs).sum() < sum(token_counts) / 8192 * costs[8192]
    assert_rows_equal(
        pack_sequences(docs_df.repartition(5), lane_pieces=500), packed_df.collect()
    )
