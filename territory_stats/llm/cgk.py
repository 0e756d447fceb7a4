"""Locality-sensitive hashing (LSH) index for edit distance, based on sampled CGK embeddings.

The embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a text. Each step
emits the current character, and a random bit keyed by step and character decides whether to
advance. Walks over similar texts resynchronize after an edit, so their outputs have a small Hamming
distance. Each walk has several hash tables, each keyed by the output at a few random steps.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np

from territory_stats.llm.batches import lengths_to_offsets

TABLES_PER_WALK = 8
MAX_WALKS = 512
RECALL_TRIALS = 400
# Items are bucketed by length; lengths in a bucket are within this factor and share a window size.
SIZE_RATIO = 1.15
LONGEST_WINDOW = 384
EMBEDDING_BYTES = 16 << 20
WALKS_AT_ONCE = 16
HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class RandomWalks:
    """Hash parameters that generate the random bits for ``MAX_WALKS`` walks."""

    def __init__(self, rng: np.random.Generator):
        shape = (2 * LONGEST_WINDOW, MAX_WALKS, 1)
        self._factors = rng.integers(256, size=shape, dtype=np.uint8) | np.uint8(1)
        self._shifts = rng.integers(256, size=shape, dtype=np.uint8)

    def embed(
        self, symbols: np.ndarray, starts: np.ndarray, num_steps: int, walk_slice: slice
    ) -> np.ndarray:
        """Return CGK embeddings indexed by (step, walk, start)."""
        factors = self._factors[:, walk_slice]
        shifts = self._shifts[:, walk_slice]
        positions = np.tile(starts, (factors.shape[1], 1))
        embeddings = np.empty((num_steps, *positions.shape), np.uint8)
        for step_symbols, factor, shift in zip(embeddings, factors, shifts):
            symbols.take(positions, out=step_symbols, mode="clip")
            positions += (step_symbols * factor + shift) >> 7
        return embeddings


class _BitFilter:
    """Single-hash Bloom filter over 32-bit hashes, with a false positive rate of at most 1/64."""

    def __init__(self, hashes: np.ndarray):
        self._shift = np.uint32(max(0, 32 - len(hashes).bit_length() - 6))
        bitmap = np.zeros(2**32 >> int(self._shift), bool)
        bitmap[hashes >> self._shift] = True
        self._bits = np.packbits(bitmap, bitorder="little")

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Return a mask of the hashes that may be in the filter, with no false negatives."""
        indices = hashes >> self._shift
        return (
            (self._bits.take(indices >> 3) >> (indices.astype(np.uint8) & 7)) & 1
        ).view(bool)


class _LengthBucket:
    """Hash tables for items of similar length, with enough walks to reach the target recall."""

    def __init__(
        self,
        items: dict[int, np.ndarray],
        edit_ratio: float,
        recall: float,
        walks: RandomWalks,
        rng: np.random.Generator,
    ):
        # A walk averages two steps per character; limit the steps to stay inside the window.
        expected_steps = 2 * min(map(len, items.values()))
        self.steps = max(
            expected_steps // 2, int(expected_steps - 3 * math.sqrt(expected_steps))
        )
        num_samples = math.ceil(4.5 + math.log10(len(items)))
        strata = np.arange(num_samples) + rng.random(
            (MAX_WALKS, TABLES_PER_WALK, num_samples)
        )
        self._sampled_steps = (strata * self.steps / num_samples).astype(int)
        self.walks = self._walks_needed(
            list(items.values()), edit_ratio, recall, walks, rng
        )

        windows = list(items.values())
        keys = [
            self._keys_of(windows, walks, batch) for batch in _batch_walks(self.walks)
        ]
        keys = np.concatenate(keys).ravel()
        order = np.argsort(keys, kind="stable")
        self._keys = keys[order]
        self._items = np.array(list(items))[order % len(items)]
        self._present = _BitFilter(keys)

    def probe(self, embeddings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of the window indices and item ids that share a hash key."""
        keys = self._sample(embeddings, range(self.walks)).ravel()
        hits = np.flatnonzero(self._present.may_hold(keys))
        low, high = (
            np.searchsorted(self._keys, keys[hits], side) for side in ("left", "right")
        )
        offsets = lengths_to_offsets(high - low)
        entries = np.arange(offsets[-1]) + np.repeat(low - offsets[:-1], high - low)
        return np.repeat(hits % embeddings.shape[2], high - low), self._items[entries]

    def _sample(self, embeddings: np.ndarray, walk_ids: range) -> np.ndarray:
        """Hash the sampled steps into keys indexed by (walk, table, window)."""
        table_ids = np.arange(
            walk_ids.start * TABLES_PER_WALK, walk_ids.stop * TABLES_PER_WALK
        )
        keys = table_ids.astype(np.uint32).reshape(len(walk_ids), -1, 1) << np.uint32(8)
        keys = np.repeat(keys, embeddings.shape[2], axis=2)
        for steps in self._sampled_steps[walk_ids].transpose(2, 0, 1):
            keys += embeddings[steps, np.arange(len(walk_ids))[:, None]]
            keys *= HASH_MULTIPLIER
        return keys

    def _keys_of(
        self, texts: Sequence[np.ndarray], walks: RandomWalks, walk_ids: range
    ) -> np.ndarray:
        symbols = np.concatenate(texts)
        starts = lengths_to_offsets(list(map(len, texts)))[:-1]
        embeddings = walks.embed(
            symbols, starts, self.steps, slice(walk_ids.start, walk_ids.stop)
        )
        return self._sample(embeddings, walk_ids)

    def _walks_needed(
        self,
        items: Sequence[np.ndarray],
        edit_ratio: float,
        recall: float,
        walks: RandomWalks,
        rng: np.random.Generator,
    ) -> int:
        """Return the number of walks needed to reach ``recall`` on maximally edited copies."""
        originals = [
            items[index] for index in rng.integers(len(items), size=RECALL_TRIALS)
        ]
        edited = [
            _apply_random_edits(item, int(edit_ratio * len(item)), rng)
            for item in originals
        ]
        found = np.zeros(RECALL_TRIALS, bool)
        for batch in _batch_walks(MAX_WALKS):
            matches = self._keys_of(originals, walks, batch) == self._keys_of(
                edited, walks, batch
            )
            for walk_id, collided in zip(batch, matches.any(axis=1)):
                found |= collided
                if found.mean() >= recall:
                    return walk_id + 1
        raise ValueError(
            f"{MAX_WALKS} walks cannot reach a recall of {recall}; allow fewer edits"
        )


class CgkIndex:
    """Finds candidate matches in a text for items of up to ``LONGEST_WINDOW`` characters.

    An item with ``edit_ratio`` times its length in scattered edits is found with probability
    ``recall``. Recall is higher with fewer edits, and exact matches are always found.

    A q-gram count filter prunes most windows before embedding. An edit changes at most q of an
    item's q-grams, so a window with too few indexed q-grams cannot match any item (Ukkonen, 1992).
    """

    def __init__(self, items: Sequence[np.ndarray], edit_ratio: float, recall: float):
        rng = np.random.default_rng(0)
        self._walks = RandomWalks(rng)
        self._gram = int(np.clip(0.65 / max(edit_ratio, 0.01), 2, 16))
        items = [_to_byte_symbols(item) for item in items]
        self._known_grams = _BitFilter(self._grams(np.concatenate(items)))

        def get_bucket_id(item_id: int) -> int:
            return int(math.log(len(items[item_id]), SIZE_RATIO))

        self._sizes, self._screens = [], []
        for _, item_ids in groupby(
            sorted(range(len(items)), key=get_bucket_id), get_bucket_id
        ):
            bucket_items = {item_id: items[item_id] for item_id in item_ids}
            self._sizes.append(
                _LengthBucket(bucket_items, edit_ratio, recall, self._walks, rng)
            )
            lengths = np.array([len(items[item_id]) for item_id in bucket_items])
            num_grams = lengths - self._gram + 1
            max_edits = (edit_ratio * lengths).astype(int)
            self._screens.append(
                (
                    max(0, max(num_grams + max_edits)),
                    min(num_grams - max_edits * self._gram),
                )
            )

    def candidates(self, code_points: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return sorted, distinct (item id, start offset) candidate pairs for ``starts``."""
        symbols = _to_byte_symbols(code_points)
        hit_counts = np.zeros(len(symbols) + 1, np.int32)
        gram_hashes = self._grams(symbols)
        hit_counts[1 : len(gram_hashes) + 1] = self._known_grams.may_hold(gram_hashes)
        hit_counts = np.cumsum(hit_counts, out=hit_counts)
        hits_before = hit_counts.take(starts)
        candidate_mask = np.array(
            [
                hit_counts.take(starts + span, mode="clip") - hits_before >= min_hits
                for span, min_hits in self._screens
            ]
        )
        candidate_indices = np.flatnonzero(candidate_mask.any(axis=0))
        collisions = self._collisions(
            symbols, starts[candidate_indices], candidate_mask[:, candidate_indices]
        )
        encoded_pairs = np.unique(np.concatenate([np.empty(0, np.int64), *collisions]))
        return np.column_stack(np.divmod(encoded_pairs, max(1, len(symbols))))

    def _collisions(
        self, symbols: np.ndarray, starts: np.ndarray, candidate_mask: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield encoded (item id, start offset) pairs whose hash keys collide.

        A shorter window's embedding is a prefix of a longer one's, so all buckets reuse each walk.
        """
        steps = np.array([bucket.steps for bucket in self._sizes])
        walks = np.array([bucket.walks for bucket in self._sizes])
        order = np.argsort((candidate_mask * steps[:, None]).max(axis=0), kind="stable")
        batch_size = max(1, EMBEDDING_BYTES // (steps.max() * walks.max()))
        for offset in range(0, len(order), batch_size):
            batch = order[offset : offset + batch_size]
            bucket_indices = np.flatnonzero(candidate_mask[:, batch].any(axis=1))
            embeddings = self._walks.embed(
                symbols,
                starts[batch],
                steps[bucket_indices].max(),
                slice(walks[bucket_indices].max()),
            )
            for bucket_index in bucket_indices:
                windows, item_ids = self._sizes[bucket_index].probe(embeddings)
                windows = batch[windows]
                yield (item_ids * len(symbols) + starts[windows])[
                    candidate_mask[bucket_index, windows]
                ]

    def _grams(self, symbols: np.ndarray) -> np.ndarray:
        hashes = np.zeros(max(0, len(symbols) - self._gram + 1), np.uint32)
        for offset in range(self._gram):
            hashes += symbols[offset : offset + len(hashes)]
            hashes *= HASH_MULTIPLIER
        return hashes


def _batch_walks(num_walks: int) -> list[range]:
    return [
        range(num_walks)[i : i + WALKS_AT_ONCE]
        for i in range(0, num_walks, WALKS_AT_ONCE)
    ]


def _to_byte_symbols(code_points: np.ndarray) -> np.ndarray:
    """Hash each code point to one byte. Collisions only produce extra candidates."""
    return (code_points ^ (code_points >> 8)).astype(np.uint8)


def _apply_random_edits(
    item: np.ndarray, num_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a copy with random deletions, insertions and substitutions, plus random padding."""
    symbols = item.tolist()
    for op, pos, source_pos in rng.integers(
        [3, len(item) - num_edits, len(item)], size=(num_edits, 3)
    ):
        symbols[pos : pos + (op != 1)] = [item[source_pos]] * int(op != 0)
    return np.concatenate([np.array(symbols, np.uint8), rng.permutation(item)])
