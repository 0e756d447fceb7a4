"""Word shingles and their min-max hash signatures (Ji et al., 2013)."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import xxhash

from territory_stats.llm.batches import split_lowercase_words

SHINGLE_BATCH_SIZE = 2048
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def build_shingle_sets(texts: Sequence[bytes], width: int) -> list[np.ndarray]:
    """Return sorted 64-bit hashes of each text's distinct shingles of ``width`` lower-cased words.

    A shorter text produces one shingle, and a text without words produces none.
    """
    words, offsets = split_lowercase_words(texts)
    encoded = words.dictionary_encode()
    vocabulary_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_pylist()), np.uint64
    )
    word_hashes = vocabulary_hashes[encoded.indices.to_numpy()]
    ngram_hashes = [word_hashes]
    for length in range(1, width):
        mixed = ngram_hashes[-1][:-1] * GOLDEN_RATIO_64
        ngram_hashes.append((mixed ^ (mixed >> np.uint64(29))) + word_hashes[length:])

    def get_distinct_shingles(start: int, end: int) -> np.ndarray:
        length = max(1, min(width, end - start))
        sorted_hashes = np.sort(
            ngram_hashes[length - 1][start : end - length + 1].view(np.int64)
        )
        return np.concatenate(
            [
                sorted_hashes[:1],
                sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
            ]
        )

    return list(map(get_distinct_shingles, offsets[:-1], offsets[1:]))


class MinMaxBands:
    """Generates LSH band keys with a false negative rate of ``miss_rate`` at the ``threshold``.

    Each permutation gives two signature values, its minimum and maximum, so half as many are
    evaluated as for plain MinHash. Each value matches between two sets with probability equal to
    their Jaccard similarity. The two go to different bands to keep a band's values independent.
    """

    def __init__(self, threshold: float, rows: int, miss_rate: float, seed: int = 0):
        band_miss_rate = max(1 - threshold**rows, miss_rate)
        self.rows = rows
        self.bands = 2 * math.ceil(math.log(miss_rate) / math.log(band_miss_rate) / 2)
        rng = np.random.default_rng(seed)
        shape = (self.bands * rows // 2, 1)
        self._factors = rng.integers(2**32, size=shape, dtype=np.uint32) | np.uint32(1)
        self._masks = rng.integers(2**32, size=shape, dtype=np.uint32)
        self._weights = rng.integers(2**64, size=(self.bands, rows), dtype=np.uint64)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the per-permutation minima followed by the maxima. The set must be non-empty."""
        minima, maxima = [], []
        for start in range(0, len(shingles), SHINGLE_BATCH_SIZE):
            permuted = (
                shingles[start : start + SHINGLE_BATCH_SIZE].astype(np.uint32)
                ^ self._masks
            )
            permuted *= self._factors
            minima.append(permuted.min(axis=1))
            maxima.append(permuted.max(axis=1))
        return np.concatenate([np.min(minima, axis=0), np.max(maxima, axis=0)])

    def keys(self, shingles: np.ndarray) -> np.ndarray:
        """Return one bucket key per band, or no keys for an empty set."""
        if not len(shingles):
            return np.empty(0, np.int64)
        band_values = self.signature(shingles).reshape(self.bands, self.rows)
        return (band_values * self._weights).sum(axis=1).view(np.int64)
