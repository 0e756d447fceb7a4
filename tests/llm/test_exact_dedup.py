"""Tests for exact deduplication."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import length

from territory_stats.llm import queries
from territory_stats.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    sha256,
)
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import EDGE_CASE_ROWS, by_id, make_documents

ROWS = [
    *EDGE_CASE_ROWS,
    *enumerate(
        ["a b", "a\t\x0b\r\n b", "a\x0cb", " a b", "A b", "a b", "a c"], start=10
    ),
    *[(doc_id, "a third of all rows") for doc_id in range(100, 110)],
]


def expected_groups(rows: list[tuple]) -> list[tuple]:
    groups = {}
    for doc_id, text in sorted(rows, key=by_id):
        groups.setdefault(re.sub(r"[ \t-\r]+", " ", text or ""), []).append(
            (doc_id, text)
        )
    return [
        (doc_id, group[0][0], len(group), rank == 0, text)
        for group in groups.values()
        for rank, (doc_id, text) in enumerate(group)
    ]


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.exact_duplicate_groups(spark, sample_dir)
    assert assert_matches_sql(result_df, sample_dir, "exact_duplicate_groups")


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize("digest", [sha256, length], ids=["sound", "colliding"])
def test_groups_by_content_despite_hash_collisions(spark, digest):
    groups_df = find_exact_duplicates(make_documents(spark, ROWS), digest=digest)
    expected = [row[:4] for row in expected_groups(ROWS)]
    assert_rows_equal(
        groups_df.select("doc_id", "keep_id", "group_size", "kept"), expected
    )


def test_keeps_one_unmodified_row_per_group(spark):
    docs_df = make_documents(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = [(row[0], row[4], "extra") for row in expected_groups(ROWS) if row[3]]
    assert_rows_equal(deduped_df.select("doc_id", "text", "key"), expected)
