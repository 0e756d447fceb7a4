"""Read and write a corpus as files of Simple-8b encoded token ids, sorted by ascending ``doc_id``.

A file is a sequence of segments, each holding whole documents. A segment consists of these
little-endian arrays, each padded to a multiple of eight bytes:

1. the magic bytes ``S8BTOK01``
2. a header of five 64-bit counts: documents, ids, words, exceptions and bytes per exception
3. three 64-bit values per document: its id, a validity flag (1 if non-null) and its token count
4. the block offsets, words and exceptions of ``simple8b.PackedIds``

The Parquet table ``index`` lists each segment with the corpus offset of its first token. It is
written last and only references files from successful tasks, so task retries are safe.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, broadcast, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from territory_stats.errors import InputError
from territory_stats.llm import simple8b
from territory_stats.llm.batches import (
    cast_text_to_binary,
    lengths_to_offsets,
    iter_chunks,
)
from territory_stats.llm.corpus import (
    range_partition_and_sort,
    select_keyed_texts,
    source_partition,
    materialize,
)
from territory_stats.llm.tokenizing import SharedEncoder
from territory_stats.storage import files

MAGIC_BYTES = b"S8BTOK01"
SEGMENT_SCHEMA = (
    "part int, file string, offset long, size long, n_docs long, n_ids long"
)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int
) -> DataFrame:
    """Write each document's token ids followed by ``end_id`` to a new folder and return the index.

    The folder must be accessible to both Spark and ``pyarrow.fs`` from every executor. An empty
    text is stored as just ``end_id``. Null document ids sort last; ties are broken by text hash.
    """
    spark = docs.sparkSession
    folder = files.qualify_path(spark, folder)
    if files.exists(spark, f"{folder}/index"):
        raise InputError(f"{folder} already holds token files")
    sort_keys = [asc_nulls_last("doc_id"), col("text_hash")]
    sorted_docs = range_partition_and_sort(
        cast_text_to_binary(select_keyed_texts(docs)).select("*", source_partition()),
        sort_keys,
    )
    write_partition = partial(
        _write_part, folder, SharedEncoder(spark, tokenizer_path), end_id
    )
    segments = materialize(sorted_docs.mapInArrow(write_partition, SEGMENT_SCHEMA))

    # One row per partition keeps both the unpartitioned window and the broadcast small.
    partition_totals = segments.groupBy("part").agg(F.sum("n_ids").alias("total"))
    preceding_tokens = F.sum("total").over(Window.orderBy("part")) - col("total")
    partition_starts = broadcast(
        partition_totals.select("part", preceding_tokens.alias("start"))
    )
    local_offset = F.sum("n_ids").over(
        Window.partitionBy("part").orderBy("offset")
    ) - col("n_ids")
    index_df = segments.join(partition_starts, "part").withColumn(
        "start", col("start") + local_offset
    )
    index_df.drop("part").write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def read_token_files(
    spark: SparkSession,
    folder: str,
    view: Callable[[np.ndarray], object] = np.asarray,
    view_column: str = "ids array<long>",
) -> DataFrame:
    """Read each document's ``doc_id``, corpus offset (``start``), ``n_tokens`` and token ids.

    ``view`` runs on each document's token ids inside the task and can reduce the output size.
    """
    schema = StructType.fromDDL(
        f"doc_id long, start long, n_tokens long, {view_column}"
    )
    folder = files.qualify_path(spark, folder)
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    index_df = spark.read.parquet(f"{folder}/index").repartitionByRange(
        n_partitions, "start"
    )
    return index_df.mapInArrow(
        partial(_read_segments, folder, view, to_arrow_schema(schema)), schema
    )


def _write_part(
    folder: str, encoder: SharedEncoder, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = iter_chunks(batches)
    first_chunk = next(chunks, None)
    if first_chunk is None:
        return
    partition_id = TaskContext.get().partitionId()
    end_token = np.array([end_id], np.uint32)
    filename = f"tokens-{partition_id:06d}-{uuid.uuid4().hex}.s8b"
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    segments = []
    with filesystem.open_output_stream(f"{path}/{filename}") as stream:
        for chunk in chain([first_chunk], chunks):
            doc_tokens = [
                np.append(ids, end_token)
                for ids in encoder.encode(chunk["text"].to_pylist())
            ]
            segment = _pack_segment(chunk["doc_id"], doc_tokens)
            segments.append(
                {
                    "part": np.int32(partition_id),
                    "file": filename,
                    "offset": stream.tell(),
                    "size": len(segment),
                    "n_docs": len(doc_tokens),
                    "n_ids": sum(map(len, doc_tokens)),
                }
            )
            stream.write(segment)
    yield pa.RecordBatch.from_pylist(segments)


def _read_segments(
    folder: str, view: Callable, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, path = _resolve_filesystem(folder)
    for segment in chain.from_iterable(batch.to_pylist() for batch in batches):
        with filesystem.open_input_file(f"{path}/{segment['file']}") as stream:
            doc_ids, lengths, packed = _unpack_segment(
                stream.read_at(segment["size"], segment["offset"])
            )
        offsets = lengths_to_offsets(lengths)
        views = list(map(view, np.split(simple8b.decode(packed), offsets[1:-1])))
        yield pa.record_batch(
            [doc_ids, segment["start"] + offsets[:-1], lengths, views], schema
        )


def _pack_segment(doc_ids: pa.Array, doc_tokens: list[np.ndarray]) -> bytes:
    n_ids, words, exceptions, offsets = simple8b.encode(np.concatenate(doc_tokens))
    header = [len(doc_tokens), n_ids, len(words), len(exceptions), exceptions.itemsize]
    doc_table = np.column_stack(
        [doc_ids.fill_null(0), doc_ids.is_valid(), list(map(len, doc_tokens))]
    )
    arrays = [
        np.array(header, "<i8"),
        doc_table.astype("<i8"),
        offsets,
        words,
        exceptions,
    ]
    return MAGIC_BYTES + b"".join(
        values.tobytes() + bytes(-values.nbytes % 8) for values in arrays
    )


def _unpack_segment(segment: bytes) -> tuple[pa.Array, np.ndarray, simple8b.PackedIds]:
    if not segment.startswith(MAGIC_BYTES):
        raise InputError(
            "The index points to something that is not a segment of token ids"
        )
    byte_offset = len(MAGIC_BYTES)

    def read_array(dtype: str, count: int) -> np.ndarray:
        nonlocal byte_offset
        values = np.frombuffer(segment, dtype, count, byte_offset)
        byte_offset += values.nbytes + -values.nbytes % 8
        return values

    n_docs, n_ids, n_words, n_exceptions, exception_bytes = read_array(
        "<i8", 5
    ).tolist()
    doc_ids, has_id, lengths = read_array("<i8", 3 * n_docs).reshape(-1, 3).T
    n_blocks = -(-n_ids // simple8b.BLOCK_IDS)
    offsets = read_array("<u4", 2 * (n_blocks + 1)).reshape(-1, 2)
    words, exceptions = read_array("<u8", n_words), read_array(
        f"<u{exception_bytes}", n_exceptions
    )
    packed = simple8b.PackedIds(n_ids, words, exceptions, offsets)
    return pa.array(doc_ids, mask=has_id == 0), lengths, packed


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), folder.removeprefix("file:")
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
