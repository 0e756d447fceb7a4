"""Detect corpus passages that match benchmark items, exactly or within a few edits.

Texts are normalised to lower-case letters and digits, so spacing and punctuation are ignored.
Item-sized windows start at every word. A CGK index generates candidate items for them, which are
verified by exact edit distance. The corpus is never shuffled: the index is sent to the tasks, one
benchmark block at a time.

A long item is indexed as consecutive windows that cover it. However its edits are distributed, at
least one window has no more than its proportional share and triggers verification of the full item.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
)

from territory_stats.llm.batches import (
    lengths_to_offsets,
    to_code_points,
    filter_texts,
    map_texts,
)
from territory_stats.llm.cgk import LONGEST_WINDOW, CgkIndex
from territory_stats.llm.corpus import (
    KEY,
    select_keyed_texts,
    materialize,
    exclude_keys,
)
from territory_stats.llm.edit_distance import find_approximate_matches
from territory_stats.operators.joins import join_many_to_one
from territory_stats.operators.reshape import union_tables

EDIT_RATIO = 0.06
RECALL = 0.95
BLOCK_LETTERS = 2_000_000
MATCHES = "array<struct<start long, end long, item_id long, edits int>>"
# Scripts from the Thai block onwards may not use spaces, so any letter can start a word.
UNSPACED_SCRIPTS = 0x0E00
ITEM_OVERHEAD = 100
# Maximum distance a window boundary in a long item moves back to align with a word start.
MAX_WORD_BOUNDARY_DISTANCE = 32


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_ratio: float = EDIT_RATIO,
    recall: float = RECALL,
    block_letters: int = BLOCK_LETTERS,
) -> DataFrame:
    """Return each row's ``KEY`` and its ``matches`` against the benchmark (``item_id``, ``text``).

    A match has ``start`` and ``end`` code point offsets, an ``item_id`` and a number of ``edits``,
    at most ``edit_ratio`` times the item's letter count. Exact matches are always found; matches
    at the edit limit are found with probability ``recall``. Items without letters match nothing,
    and duplicate items count once. Each pass over the corpus covers ``block_letters`` of the
    benchmark, which limits how much is collected and sent to the tasks at a time.
    """
    matchers = _build_matchers(benchmark, edit_ratio, recall, block_letters)
    first_matcher = next(matchers, None)
    if first_matcher is None:
        return select_keyed_texts(docs).select(
            *KEY, array().cast(MATCHES).alias("matches")
        )
    first_matches = first_matcher.match(docs)
    other_matches = _find_matched_rows(docs, matchers)
    if other_matches is None:
        return first_matches
    other_by_key = other_matches.groupBy(*KEY).agg(
        flatten(collect_list("matches")).alias("more")
    )
    matches = array_sort(concat("matches", coalesce("more", array())))
    return join_many_to_one(first_matches, other_by_key, KEY).select(
        *KEY, matches.alias("matches")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_ratio: float = EDIT_RATIO,
    recall: float = RECALL,
    block_letters: int = BLOCK_LETTERS,
) -> DataFrame:
    """Keep the rows in which ``find_contamination`` finds no match."""
    matchers = _build_matchers(benchmark, edit_ratio, recall, block_letters)
    first_matcher = next(matchers, None)
    if first_matcher is None:
        return docs
    clean_docs = filter_texts(
        docs, lambda texts: [not matches for matches in first_matcher.find(texts)]
    )
    other_matches = _find_matched_rows(docs, matchers)
    return (
        clean_docs if other_matches is None else exclude_keys(clean_docs, other_matches)
    )


def _build_matchers(
    benchmark: DataFrame, edit_ratio: float, recall: float, block_letters: int
) -> Iterator[_BenchmarkMatcher]:
    if not 0 <= edit_ratio < 1 or not 0 < recall <= 1:
        raise ValueError("edit_ratio must be in [0, 1) and recall in (0, 1]")
    return (
        _BenchmarkMatcher(items, edit_ratio, recall)
        for items in _blocks(benchmark, block_letters)
    )


def _find_matched_rows(
    docs: DataFrame, matchers: Iterator[_BenchmarkMatcher]
) -> DataFrame | None:
    """Union the matched rows, materializing each block's matches before indexing the next."""
    block_matches = [
        materialize(matcher.match(docs).filter("size(matches) > 0").distinct())
        for matcher in matchers
    ]
    return union_tables(block_matches) if block_matches else None


def _build_letter_table() -> np.ndarray:
    """Build a lookup table from code point to lower case, or to 0 if it is not alphanumeric."""
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    table[:0x20000] = [
        ord(c.lower()[0]) if c.isalnum() else 0 for c in map(chr, range(0x20000))
    ]
    return table


LETTER_TABLE = _build_letter_table()


def _decode_code_points(code_points: np.ndarray) -> str:
    return code_points.tobytes().decode("utf-32-le")


def _find_word_starts(
    normalised: np.ndarray, positions: np.ndarray, letters: np.ndarray
) -> np.ndarray:
    """Return the indices of the ``letters`` that may start a word.

    ``positions`` are their offsets in ``normalised``, which must begin with a separator.
    """
    return np.flatnonzero(
        (normalised.take(positions - 1) == 0) | (letters >= UNSPACED_SCRIPTS)
    )


def _window_bounds(length: int, word_starts: np.ndarray) -> list[int]:
    """Return offsets that split an item into near-equal windows, aligned to nearby word starts."""
    n_windows = -(-length // (LONGEST_WINDOW - MAX_WORD_BOUNDARY_DISTANCE))
    even_starts = np.arange(n_windows) * length // n_windows
    aligned_starts = word_starts[
        np.searchsorted(word_starts, even_starts, side="right") - 1
    ]
    return [
        *np.where(
            even_starts - aligned_starts <= MAX_WORD_BOUNDARY_DISTANCE,
            aligned_starts,
            even_starts,
        ).tolist(),
        length,
    ]


def _blocks(
    benchmark: DataFrame, block_letters: int
) -> Iterator[list[tuple[int, np.ndarray]]]:
    items = (
        benchmark.select(col("item_id").cast("long"), "text")
        .dropna(subset="text")
        .distinct()
    )
    block, size = [], 0
    for item_id, text in items.orderBy(
        F.length("text"), "text", "item_id"
    ).toLocalIterator():
        normalised = LETTER_TABLE[to_code_points(f" {text}")]
        if normalised.any():
            block.append((item_id, normalised))
            size += len(text) + ITEM_OVERHEAD
        if size >= block_letters:
            yield block
            block, size = [], 0
    if block:
        yield block


class _BenchmarkMatcher:
    """Matches texts against one block of benchmark items."""

    def __init__(
        self, items: Sequence[tuple[int, np.ndarray]], edit_ratio: float, recall: float
    ):
        self._edit_ratio = edit_ratio
        self._items, windows, window_sources = [], [], []
        for item_idx, (item_id, normalised) in enumerate(items):
            positions = np.flatnonzero(normalised)
            letters = normalised.take(positions)
            self._items.append((item_id, _decode_code_points(letters)))
            bounds = _window_bounds(
                len(letters), _find_word_starts(normalised, positions, letters)
            )
            windows += [letters[start:end] for start, end in pairwise(bounds)]
            window_sources += [(item_idx, start) for start in bounds[:-1]]
        self._item_of, self._offset_of = np.array(window_sources).T
        self._index = CgkIndex(windows, edit_ratio, recall)

    def match(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``KEY`` and ``matches``."""
        return map_texts(
            select_keyed_texts(docs),
            lambda texts: [self.find(texts)],
            f"matches {MATCHES}",
        )

    def find(self, texts: list[bytes]) -> list[list]:
        """Return each text's matches, sorted by position."""
        decoded = [f" {text.decode(errors='replace')}" for text in texts]
        text_offsets = lengths_to_offsets(list(map(len, decoded)))
        normalised = LETTER_TABLE.take(to_code_points("".join(decoded)))
        positions = np.flatnonzero(normalised > 0)
        letters = normalised.take(positions)
        bounds = np.searchsorted(positions, text_offsets)

        window_indices, starts = self._index.candidates(
            letters, _find_word_starts(normalised, positions, letters)
        ).T
        text_indices = np.searchsorted(bounds, starts, side="right") - 1
        item_indices = self._item_of[window_indices]
        starts = starts - self._offset_of[window_indices]
        candidates = sorted(
            zip(item_indices.tolist(), text_indices.tolist(), starts.tolist())
        )
        matches = [[] for _ in texts]
        for (item_idx, text_idx), group in groupby(
            candidates, lambda candidate: candidate[:2]
        ):
            item_id, item = self._items[item_idx]
            low, high = bounds[text_idx : text_idx + 2]
            relative_starts = [start - low for _, _, start in group]
            for start, end, edits in self._verify(
                item, letters[low:high], relative_starts
            ):
                first, last = positions[[low + start, low + end - 1]] - (
                    text_offsets[text_idx] + 1
                )
                matches[text_idx].append((first, last + 1, item_id, edits))
        return [
            sorted(text_matches, key=lambda match: match[:2])
            for text_matches in matches
        ]

    def _verify(
        self, item: str, letters: np.ndarray, starts: Sequence[int]
    ) -> Iterator[tuple[int, int, int]]:
        """Verify candidate starts by exact edit distance, merging overlapping search regions."""
        max_edits = int(self._edit_ratio * len(item))
        regions = []
        for start in starts:
            low = max(0, start - 2 * max_edits)
            high = start + len(item) + 2 * max_edits
            if regions and low < regions[-1][1]:
                low = regions.pop()[0]
            regions.append((low, high))
        for low, high in regions:
            for start, end, edits in find_approximate_matches(
                item, _decode_code_points(letters[low:high]), max_edits
            ):
                yield low + start, low + end, edits
