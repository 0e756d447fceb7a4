"""Vectorized text processing on executors, in size-limited batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from territory_stats.operators.columns import require_columns

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
CHUNK_BYTES = 1 << 20
WHITESPACE_BYTES = b" \t\n\x0b\x0c\r"


def map_texts(
    docs: DataFrame, func: Callable[[list[bytes]], Sequence], columns: str
) -> DataFrame:
    """Replace ``text`` with the ``columns`` that ``func`` returns for each batch of UTF-8 texts."""
    added_schema = StructType.fromDDL(columns)
    arrow_schema = to_arrow_schema(added_schema)

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            result = chunk.drop_columns("text")
            for field, values in zip(
                arrow_schema, func(chunk["text"].to_pylist()), strict=True
            ):
                result = result.append_column(field, pa.array(values, field.type))
            yield result

    return cast_text_to_binary(docs).mapInArrow(
        map_batches, StructType([*docs.drop("text").schema, *added_schema])
    )


def filter_texts(
    docs: DataFrame, predicate: Callable[[list[bytes]], Iterable[bool]]
) -> DataFrame:
    """Filter rows by a batch predicate on UTF-8 texts, keeping all columns, without a shuffle."""

    def compute_mask(texts: pa.Array) -> pa.Array:
        chunks = iter_chunks([pa.record_batch({"text": texts.fill_null(b"")})])
        mask = [
            bool(keep)
            for chunk in chunks
            for keep in predicate(chunk["text"].to_pylist())
        ]
        return pa.array(mask, pa.bool_())

    text = (
        require_columns(docs, ["text"], "documents")["text"]
        .cast("string")
        .cast("binary")
    )
    return docs.where(arrow_udf(compute_mask, "boolean")(text))


def cast_text_to_binary(docs: DataFrame) -> DataFrame:
    """Cast ``text`` to binary to avoid decoding overhead and errors on malformed UTF-8.

    Also sets an Arrow batch size limit if the session has none, because Spark's default would use
    over 100 MB of off-heap memory per task.
    """
    conf = docs.sparkSession.conf
    if conf.get(BATCH_SETTING, None) is None:
        conf.set(BATCH_SETTING, BATCH_BYTES)
    return docs.withColumn("text", col("text").cast("binary"))


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with at most ``CHUNK_BYTES`` of ``text``, plus one document."""
    for batch in batches:
        chunk_ids = (
            lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
            // CHUNK_BYTES
        )
        starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


class WordBatch(NamedTuple):
    """Flattened words of a batch of texts; text ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    values: pa.LargeBinaryArray
    bounds: np.ndarray


def split_lowercase_words(
    texts: Sequence[bytes], separators: bytes = WHITESPACE_BYTES
) -> WordBatch:
    """Lowercase ASCII letters, then apply ``split_words``."""
    return split_words([text.lower() for text in texts], separators)


def split_words(
    texts: Sequence[bytes], separators: bytes = WHITESPACE_BYTES
) -> WordBatch:
    """Split texts into words on ``separators``. A space is always a separator."""
    table = bytes.maketrans(separators, b" " * len(separators))
    joined = b" ".join([b"", *texts, b""]).translate(table)
    in_word = np.frombuffer(joined, np.uint8) != ord(" ")
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts, ends = boundaries[::2], boundaries[1::2]
    buffers = [
        None,
        *map(
            pa.py_buffer,
            (lengths_to_offsets(ends - starts), joined.translate(None, b" ")),
        ),
    ]
    values = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
    return WordBatch(
        values,
        np.searchsorted(starts, lengths_to_offsets([len(text) + 1 for text in texts])),
    )
