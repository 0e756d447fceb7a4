"""Builders for small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ba ché do fü ga hi jo ku la me ni po ra sé ti vo wu xa yo zi".split()
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "text_hash key row serial digest content salt kept score shard slot group part size lines "
    "node bucket matches n_tokens rank toxic trusted keep_bitmap _packed_key"
).split()


def words(num_words: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(num_words: int, seed: object) -> str:
    return " ".join(words(num_words, seed))


LONG_TEXT = "\n".join(generate_text(100, ("long", line)) for line in range(2000))
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    *[(4, generate_text(30, "repeated"))] * 2,
    (5, generate_text(30, "one id")),
    (5, generate_text(30, "two texts")),
    (None, generate_text(30, "repeated")),
    (None, generate_text(30, "no id")),
    (None, None),
    (-(2**63), "\x00 😀 İß 漢字 <|endoftext|>"),
    (2**63 - 1, LONG_TEXT),
]


def table(
    spark: SparkSession, rows: Iterable[Sequence], id_column: str = "doc_id"
) -> DataFrame:
    ids, texts = list(zip(*rows)) or ((), ())
    columns = {
        id_column: pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    return spark.createDataFrame(pa.table(columns))


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame with extra columns that are null or clash with internal names."""
    extra_cols = {name: lit("extra") for name in [*CONFLICTING_COLUMNS, "with.dot"]}
    return table(spark, rows).withColumns(
        {**extra_cols, "lang": lit(None).cast("string")}
    )


def by_id(row: Sequence) -> tuple:
    """Return a sort key that orders rows by ID, with nulls last."""
    return row[0] is None, row[0] or 0
