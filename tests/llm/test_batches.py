"""Tests for executor-side batch processing and task serialization."""

from __future__ import annotations

import subprocess
import sys

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark import cloudpickle

from territory_stats.llm import (
    batches,
    decontamination,
    lexicon,
    licenses,
    minmax,
    tokenizing,
)


@given(st.lists(st.binary(max_size=12) | st.text("aB \t\né").map(str.encode)))
def test_batch_word_split_matches_per_text_split(texts):
    values, offsets = batches.split_lowercase_words(texts)
    actual = [values[start:end].to_pylist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [text.lower().split() for text in texts]


def test_chunks_cover_batch_and_exceed_size_limit_by_at_most_one_text(monkeypatch):
    monkeypatch.setattr(batches, "CHUNK_BYTES", 10)
    texts = [b"x" * size for size in (0, 4, 5, 35, 0, 9, 9, 1)]
    chunks = [
        c["text"].to_pylist()
        for c in batches.iter_chunks([pa.record_batch({"text": texts})])
    ]
    assert sum(chunks, []) == texts
    assert max(sum(map(len, chunk[:-1])) for chunk in chunks) < 10


def test_arrow_batch_size_is_bounded(spark):
    def get_batch_sizes(batch_iter):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batch_iter)

    df = spark.range(200, numPartitions=1).selectExpr("repeat('x', 100000) AS text")
    max_bytes = (
        batches.cast_text_to_binary(df)
        .mapInArrow(get_batch_sizes, "size long")
        .agg({"size": "max"})
        .first()[0]
    )
    assert max_bytes < 1.1 * batches.BATCH_BYTES


def test_task_code_unpickles_without_package_installed():
    executor_classes = [
        decontamination._BenchmarkMatcher,
        lexicon.Lexicon,
        licenses._LicenseTextParser,
        minmax.MinMaxBands,
        tokenizing.SharedEncoder,
    ]
    block_import = "import pickle, sys; sys.modules['territory_stats'] = None"
    script = f"{block_import}; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(executor_classes),
        check=True,
    )
