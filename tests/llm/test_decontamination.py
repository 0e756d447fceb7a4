"""Tests for edit-distance decontamination. Benchmark items and their corruptions are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from territory_stats.llm.cgk import RandomWalks
from territory_stats.llm.decontamination import drop_contaminated, find_contamination
from territory_stats.llm.edit_distance import (
    find_approximate_matches,
    find_closest_substring,
)
from tests.comparing import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, generate_text, table, words

ITEMS = [
    generate_text(length, ("item", length)) for length in (15, 18, 25, 40, 41, 70, 150)
]


def edit_distances(pattern: str, text: str, anywhere: bool = True) -> np.ndarray:
    """Return the edit distance at each end offset in the text (the last row of the DP table)."""
    chars = np.array(list(text), "U1")
    offsets = np.arange(len(text) + 1)
    row = offsets * (not anywhere)
    for i, char in enumerate(pattern, 1):
        row = np.concatenate([[i], np.minimum(row[1:] + 1, row[:-1] + (chars != char))])
        row = np.minimum.accumulate(row - offsets) + offsets
    return row


def normalize_text(text: str) -> str:
    return "".join(filter(str.isalnum, text.lower()))


def corrupt_text(text: str, edit_rate: float, rng: random.Random) -> str:
    chars = list(text)
    positions = [pos for pos, char in enumerate(text) if char != " "]
    for pos in rng.sample(positions, int(edit_rate * len(positions))):
        chars[pos] = rng.choice(["", "q", chars[pos] + "a"])
    return "".join(chars)


@given(st.text("abc", min_size=3, max_size=70), st.text("abc", max_size=90))
def test_bit_parallel_search_matches_dynamic_programming(pattern, text):
    distances = edit_distances(pattern, text)
    assert find_closest_substring(pattern, text) == (
        distances.min(),
        distances.argmin(),
    )
    matches = find_approximate_matches(pattern, text, 2)
    assert bool(matches) == (distances.min() <= 2)
    for start, end, edits in matches:
        assert edit_distances(pattern, text[start:end], anywhere=False)[-1] == edits


def test_cgk_walks_realign_after_insertion():
    rng = np.random.default_rng(0)
    text = rng.integers(97, 123, 300, dtype=np.uint8)
    concatenated = np.concatenate([text, np.insert(text, 20, 35)])
    embeddings = RandomWalks(rng).embed(
        concatenated, np.array([0, 300]), 500, slice(200)
    )
    assert np.median((embeddings[..., 0] != embeddings[..., 1]).sum(axis=0)) < 10


def test_meets_recall_target_without_false_positives(spark):
    rng = random.Random(0)
    injected = [(i % len(ITEMS), (0, 0.06, 0.06, 0.2)[i % 4]) for i in range(560)]
    texts = [
        f"{generate_text(30, i)} {corrupt_text(ITEMS[item_id], edit_rate, rng)} {generate_text(9, -i)}"
        for i, (item_id, edit_rate) in enumerate(injected)
    ]
    docs_df = make_documents(spark, enumerate(texts))
    benchmark_df = table(spark, enumerate(ITEMS), "item_id")
    detected_by_rate = {0: [], 0.06: [], 0.2: []}
    for doc_id, _, matches in find_contamination(docs_df, benchmark_df).collect():
        item_id, edit_rate = injected[doc_id]
        detected_by_rate[edit_rate].append(bool(matches))
        min_distance = edit_distances(
            normalize_text(ITEMS[item_id]), normalize_text(texts[doc_id])
        ).min()
        assert [(match.item_id, match.edits) for match in matches] in (
            [],
            [(item_id, min_distance)],
        )
    assert all(detected_by_rate[0]) and not any(detected_by_rate[0.2])
    assert np.mean(detected_by_rate[0.06]) >= 0.92


def test_detects_long_item_with_clustered_edits_at_any_position(spark):
    item = words(400, "long item")
    variants = [
        [*item[:pos], *words(14, pos), *item[pos + 14 :]] for pos in (0, 20, 190, 386)
    ]
    texts = [" ".join(tokens) for tokens in (*variants, item, item[:300], item[100:])]
    texts.append(f"{generate_text(50, 0)} {texts[0]} {generate_text(50, 1)}")
    normalized_item = normalize_text(" ".join(item))
    unspaced_item = normalize_text(generate_text(400, "unspaced"))
    benchmark_df = table(spark, [(0, " ".join(item)), (1, unspaced_item)], "item_id")
    result_df = find_contamination(
        make_documents(spark, enumerate([*texts, unspaced_item])), benchmark_df
    )
    min_distances = [
        int(edit_distances(normalized_item, normalize_text(text)).min())
        for text in texts
    ]
    expected = [
        [edits] if edits <= 0.06 * len(normalized_item) else []
        for edits in min_distances
    ]
    assert list(map(len, expected)) == [1, 1, 1, 1, 1, 0, 0, 1]
    assert_rows_equal(
        result_df.select("doc_id", "matches.edits"), enumerate([*expected, [0]])
    )


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize("block_letters", [200, 10_000])
def test_match_spans_use_original_text_offsets_across_blocks(spark, block_letters):
    reformatted = ITEMS[0].upper().replace(" ", "!!\n")
    midpoint = len(ITEMS[2]) // 2
    texts = [
        f"😀 {reformatted}",
        f"{ITEMS[2]}. {ITEMS[2]}",
        ITEMS[2][:midpoint],
        ITEMS[2][midpoint:],
        "读天地玄黄文",
    ]
    items = [
        (0, ITEMS[0]),
        (0, ITEMS[0]),
        (None, ITEMS[2]),
        (3, None),
        (4, "?!"),
        (5, "天地玄黄"),
    ]
    docs_df = make_documents(
        spark, [*EDGE_CASE_ROWS, *enumerate(texts, start=10), (14, texts[-1])]
    )
    result_df = find_contamination(
        docs_df, table(spark, items, "item_id"), block_letters=block_letters
    )
    item_length = len(ITEMS[2])
    assert_rows_equal(
        result_df.select("doc_id", "matches"),
        [
            *[(doc_id, []) for doc_id, _ in [*EDGE_CASE_ROWS, (12, ""), (13, "")]],
            (10, [(2, 2 + len(reformatted), 0, 0)]),
            (
                11,
                [
                    (0, item_length, None, 0),
                    (item_length + 2, 2 * item_length + 2, None, 0),
                ],
            ),
            *[(14, [(1, 5, 5, 0)])] * 2,
        ],
    )


@pytest.mark.parametrize("block_letters", [400, 10_000])
def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark, block_letters):
    docs_df = make_documents(spark, [*EDGE_CASE_ROWS, (5, ITEMS[1]), (None, ITEMS[3])])
    benchmark_df = table(spark, enumerate(ITEMS[:4]), "item_id")
    clean_df = drop_contaminated(docs_df, benchmark_df, block_letters=block_letters)
    assert_rows_equal(clean_df, make_documents(spark, EDGE_CASE_ROWS).collect())
    assert (
        drop_contaminated(docs_df, table(spark, [], "item_id")).count()
        == docs_df.count()
    )
