"""Deduplicate lines shared by many documents, without shuffling the line text.

Line hashes are range-partitioned and sorted by hash, document and position, so a very common line
can span multiple partitions without causing skew. One streaming pass finds each line's first
document. A compressed bitmap of the lines to keep is then joined back to each document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    collect_list,
    count,
    desc_nulls_last,
    expr,
    inline,
    map_from_entries,
    row_number,
    size,
    split,
    struct,
)

from territory_stats.llm.batches import map_texts
from territory_stats.llm.corpus import (
    KEY,
    apply_join_hint,
    range_partition_and_sort,
    select_keyed_texts,
    source_partition,
    materialize,
)
from territory_stats.operators.joins import join_many_to_one

WORD_BITS = 64
BITMAP_ENTRY_BYTES = 12
KEEP, DROP, AT_EDGE = range(3)


def build_keep_bitmaps(
    docs: DataFrame, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """Return the ``KEY`` and ``keep_bitmap`` of each document that has a line to drop.

    Lines are trimmed, ASCII lower-cased and compared by a 128-bit hash. A line of at least
    ``min_length`` code points that occurs under at least ``min_documents`` ids is kept only under
    the largest id, with all its occurrences there. Rows with the same id, including null, count as
    one document.

    The bitmap maps ``i`` to the keep bits of lines ``64 i`` to ``64 i + 63``, least significant
    bit first. Words with all bits set are omitted.
    """
    hashes = map_texts(
        select_keyed_texts(docs),
        partial(_hash_lines, min_length),
        "lines array<struct<line binary, pos int>>",
    )
    # Range partitioning samples its input in an extra pass, so materialize it first.
    occurrences = materialize(hashes.select(*KEY, inline("lines"), source_partition()))
    sort_keys = [col("line"), desc_nulls_last("doc_id"), col("text_hash"), col("pos")]
    partitioned = range_partition_and_sort(occurrences, sort_keys)
    output_schema = f"{partitioned.schema.toDDL()}, verdict tinyint"
    classified = materialize(
        partitioned.mapInArrow(
            partial(_scan_sorted_partition, min_documents), output_schema
        )
    )
    dropped = classified.filter(col("verdict") == DROP).unionByName(
        _resolve_boundary_lines(
            classified.filter(col("verdict") == AT_EDGE), min_documents
        )
    )
    bitmap_words = (
        dropped.groupBy(*KEY, expr(f"int(pos div {WORD_BITS})").alias("word"))
        .agg(expr(f"~bit_or(shiftleft(1L, pos % {WORD_BITS}))").alias("bits"))
        .groupBy(*KEY)
    )
    entries = array_sort(collect_list(struct("word", "bits")))
    return bitmap_words.agg(map_from_entries(entries).alias("keep_bitmap"))


def apply_keep_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, filtered ``text``, original ``n_lines`` and ``n_dropped``.

    A null or empty text counts as one empty line.
    """
    bitmaps = apply_join_hint(bitmaps, size("keep_bitmap") * BITMAP_ENTRY_BYTES)
    bits_sql = f"coalesce(try_element_at(keep_bitmap, int(pos div {WORD_BITS})), -1L)"
    retained_lines = expr(
        f"filter(lines, (line, pos) -> getbit({bits_sql}, pos % {WORD_BITS}) = 1)"
    )
    return (
        join_many_to_one(select_keyed_texts(docs), bitmaps, KEY)
        .withColumn("lines", split("text", "\n"))
        .withColumn("staying", retained_lines)
        .select(
            "doc_id",
            array_join("staying", "\n").alias("text"),
            size("lines").cast("long").alias("n_lines"),
            (size("lines") - size("staying")).cast("long").alias("n_dropped"),
        )
    )


def _hash_lines(min_length: int, texts: list[bytes]) -> list[list]:
    def hash_text_lines(text: bytes) -> list[tuple[bytes, int]]:
        keys = enumerate(line.strip() for line in text.lower().split(b"\n"))
        return [
            (xxhash.xxh3_128_digest(key), pos)
            for pos, key in keys
            if len(key) >= 4 * min_length
            or len(key.decode(errors="replace")) >= min_length
        ]

    return [[hash_text_lines(text) for text in texts]]


def _scan_sorted_partition(
    min_documents: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Classify a sorted partition's rows without buffering, however many of them share an id.

    An occurrence ranked after ``min_documents`` other ids is dropped regardless of other batches.
    Earlier occurrences of a batch's first and last line do depend on other batches, and are marked
    ``AT_EDGE``.
    """
    for batch in batches:
        line_hashes = batch["line"].to_numpy(zero_copy_only=False)
        rank, doc_counts = _rank_documents(line_hashes, batch["doc_id"])
        verdict = np.where((rank > 1) & (doc_counts >= min_documents), DROP, KEEP)
        verdict[
            (rank <= min_documents)
            & ((line_hashes == line_hashes[:1]) | (line_hashes == line_hashes[-1:]))
        ] = AT_EDGE
        yield batch.append_column("verdict", pa.array(verdict, pa.int8())).filter(
            verdict != KEEP
        )


def _rank_documents(
    line_hashes: np.ndarray, doc_ids: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sorted occurrence's dense rank by id within its line, and the line's id count."""
    is_new_line = np.concatenate([[True], line_hashes[1:] != line_hashes[:-1]])
    is_new_doc = is_new_line.copy()
    for key_part in (
        doc_ids.fill_null(0).to_numpy(),
        doc_ids.is_null().to_numpy(zero_copy_only=False),
    ):
        is_new_doc[1:] |= key_part[1:] != key_part[:-1]
    running_count = np.cumsum(is_new_doc)
    line_starts = np.flatnonzero(is_new_line)
    line_indices = np.cumsum(is_new_line) - 1
    rank = running_count - running_count[line_starts][line_indices] + 1
    return rank, np.maximum.reduceat(rank, line_starts)[line_indices]


def _resolve_boundary_lines(boundary_rows: DataFrame, min_documents: int) -> DataFrame:
    """Return the occurrences at batch boundaries that should be dropped.

    Each task shuffles only its first ``min_documents`` ids per line to the window.
    """
    line_window = Window.partitionBy("line").orderBy(desc_nulls_last("doc_id"))
    frequent_lines = (
        boundary_rows.select("line", "doc_id")
        .distinct()
        .withColumn("rank", row_number().over(line_window))
        .filter(col("rank") <= min_documents)
        .groupBy("line")
        .agg(F.max("doc_id").alias("keeper"), count("*").alias("documents"))
        .filter(col("documents") >= min_documents)
    )
    joined = join_many_to_one(boundary_rows, frequent_lines, ["line"], "inner")
    return joined.filter(~col("doc_id").eqNullSafe(col("keeper"))).select(
        *boundary_rows.columns
    )
