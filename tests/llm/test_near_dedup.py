"""Tests for near-duplicate detection and min-max hash signatures."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from territory_stats.llm import near_dedup, salting
from territory_stats.llm.minmax import MinMaxBands, build_shingle_sets
from territory_stats.llm.near_dedup import find_near_duplicates
from tests.comparing import assert_rows_equal, connected_components
from tests.llm.corpus import EDGE_CASE_ROWS, by_id, make_documents, generate_text, words

COLUMNS = ["doc_id", "n_shingles", "component_id", "component_size", "kept"]


def shingles(text: str | None) -> set[tuple]:
    tokens = (text or "").encode().lower().split()
    return {tuple(tokens[i : i + 5]) for i in range(max(1, len(tokens) - 4)) if tokens}


def brute_force(rows: list[tuple]) -> list[tuple]:
    rows = sorted(rows, key=by_id)
    shingle_sets = [shingles(text) for _, text in rows]
    edges = [
        (src, dst)
        for (src, left), (dst, right) in combinations(enumerate(shingle_sets), 2)
        if left and 7 * len(left & right) >= 3 * (len(left) + len(right))
    ]
    return [
        (
            rows[i][0],
            len(shingle_sets[i]),
            rows[min(component)][0],
            len(component),
            i == min(component),
        )
        for component in connected_components(range(len(rows)), edges)
        for i in component
    ]


def apply_random_edits(
    tokens: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    replacements = dict(
        zip(rng.sample(range(len(tokens)), num_edits), words(num_edits, rng.random()))
    )
    return [replacements.get(i, token) for i, token in enumerate(tokens)]


@pytest.fixture
def compared_pairs(monkeypatch) -> list[int]:
    """Record how many candidate pairs each pass verifies against their full shingle sets."""
    pair_counts = []
    original_confirm = near_dedup._confirm

    def count_and_confirm(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_confirm(pairs_df, *args)

    monkeypatch.setattr(near_dedup, "_confirm", count_and_confirm)
    return pair_counts


def test_sets_have_one_hash_per_distinct_shingle():
    texts = [
        "",
        "a",
        " ",
        "A b c d",
        "a b c d e",
        "a a a a a a a",
        "É é x",
        generate_text(99, 0),
        "",
    ]
    shingle_sets = build_shingle_sets([text.encode() for text in texts], 5)
    assert list(map(len, shingle_sets)) == [len(shingles(text)) for text in texts]
    assert len(np.unique(np.concatenate(shingle_sets))) == sum(map(len, shingle_sets))


def test_signatures_give_unbiased_jaccard_estimate_with_half_the_permutations():
    bands = MinMaxBands(0.75, 5, 3e-6)
    rng = np.random.default_rng(0)
    matches = []
    for _ in range(2000):
        hashes = rng.integers(2**63, size=8)
        matches.append(bands.signature(hashes[:7]) == bands.signature(hashes[1:]))
        assert (bands.keys(hashes[:7]) == bands.keys(hashes[1:])).any()
    minmax_estimates = np.mean(matches, axis=1)
    minhash_estimates = np.array(matches)[:, :120].mean(axis=1)
    assert minmax_estimates.mean() == pytest.approx(0.75, abs=0.003)
    assert minmax_estimates.var() < 0.55 * minhash_estimates.var()


def test_components_match_brute_force(spark, monkeypatch, compared_pairs):
    monkeypatch.setattr(near_dedup, "FIRST_PIVOTS", 1)
    monkeypatch.setattr(salting, "ROWS_PER_SALT", 4)
    rng = random.Random(1)
    chain_tokens = words(400, "chain")
    texts = [" ".join(chain_tokens[start : start + 74]) for start in range(0, 200, 10)]
    texts += [
        " ".join(apply_random_edits(words(90, 0), rng.randrange(6), rng))
        for _ in range(80)
    ]
    texts += [" ".join(words(60, 1)[: rng.randrange(1, 60)]) for _ in range(30)]
    texts += [
        " ".join(generate_text(20, seed) for seed in seeds)
        for seeds in combinations("abcdefgh", 6)
    ]
    rng.shuffle(texts)
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, start=10), (1, None)]
    assert_rows_equal(
        find_near_duplicates(make_documents(spark, rows)).select(*COLUMNS),
        brute_force(rows),
    )
    assert len(compared_pairs) > 2


@pytest.mark.usefixtures("at_scale")
def test_large_clusters_and_shared_passages_need_few_comparisons(spark, compared_pairs):
    texts = [
        f"{generate_text(100, 'family')} {generate_text(3, i)}" for i in range(200)
    ]
    texts += [
        f"{generate_text(100, 'passage')} {generate_text(22, -i)}" for i in range(200)
    ]
    rows = list(enumerate(texts + texts[:1] * 200))
    assert_rows_equal(
        find_near_duplicates(make_documents(spark, rows)).select(*COLUMNS),
        brute_force(rows),
    )
    assert sum(compared_pairs) < 2 * len(texts)
