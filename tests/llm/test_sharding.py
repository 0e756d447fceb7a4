"""Tests for shard balancing by byte size, token count and row count."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, length

from territory_stats.llm import queries
from territory_stats.llm.sharding import assign_shards, place_by_dot_product
from tests.comparing import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents


def imbalance(assignments: pd.DataFrame) -> float:
    loads = (
        assignments.assign(rows=1).groupby("shard")[["size", "n_tokens", "rows"]].sum()
    )
    return (loads / loads.mean() - 1).abs().to_numpy().max()


def slots_are_contiguous(assignments: pd.DataFrame) -> bool:
    return (
        assignments.groupby("shard")["slot"].rank(method="first") - 1
        == assignments["slot"]
    ).all()


def test_dot_product_placement_matches_loads_to_free_capacity():
    loads = np.array([[0.1, 0.5], [0.8, 0.1]])
    capacity = np.array([[0.2, 1.0], [1.0, 0.3]])
    shard_ids, remaining_capacity = place_by_dot_product(loads, capacity, np.ones(2))
    assert shard_ids.tolist() == [0, 1]
    assert np.allclose(remaining_capacity, [[0.1, 0.5], [0.2, 0.2]])


def test_query_balances_shards_and_colocates_duplicates(spark, sample_dir):
    assignments = queries.balanced_shards(spark, sample_dir).toPandas()
    assignments = assignments.merge(
        pd.read_parquet(f"{sample_dir}/documents.parquet"), how="outer"
    )
    encoded = assignments["text"].str.encode("utf-8")
    assert (assignments["size"] == encoded.map(len) + 8).all()
    assert (assignments["text_crc32"] == encoded.map(zlib.crc32)).all()
    assert set(assignments["shard"]) == set(range(24))
    assert imbalance(assignments) < 0.05 and slots_are_contiguous(assignments)
    assert assignments.groupby("text")["shard"].nunique().max() == 1


@pytest.mark.usefixtures("at_scale")
def test_balances_bytes_tokens_and_rows_with_skewed_group(spark):
    rng = random.Random(0)
    texts = [
        rng.choice(["a ", "gapless"]) * rng.randrange(200) + str(n) for n in range(1200)
    ]
    rows = [*enumerate(texts), *[(7, "one row, delivered very often " * 9)] * 600]
    assignments = assign_shards(
        make_documents(spark, rows), 6, lane_groups=300
    ).toPandas()
    assert len(assignments) == len(rows)
    assert imbalance(assignments) < 0.05 and slots_are_contiguous(assignments)


def test_edge_case_assignments_are_independent_of_partitioning(spark):
    docs = make_documents(spark, EDGE_CASE_ROWS)
    options = {"group": col("lang"), "tokens": length("text")}
    assignments = assign_shards(docs, 24, **options)
    expected_sizes = [
        (doc_id, len((text or "").encode()) + 8) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows_equal(assignments.select("doc_id", "size"), expected_sizes)
    assert slots_are_contiguous(assignments.toPandas())
    assert_rows_equal(
        assign_shards(docs.repartition(5), 24, **options), assignments.collect()
    )
