"""Simple-8b encoding of 32-bit ids (Anh and Moffat, 2010), with escape codes.

The top 4 bits of each 64-bit word hold a selector that divides the other 60 into equal-width slots,
with the first id in the lowest bits. An all-ones slot is an escape code: its id is the next entry
in an exception list, so one rare token does not widen every slot in the word. Selectors 0 and 1
encode runs of zeros.

Every block of ``BLOCK_IDS`` ids starts a new word. Per-block offsets into the words and exceptions
allow any range of blocks to be decoded independently, vectorised over all its words.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from territory_stats.llm.batches import lengths_to_offsets

# Slot count and slot width in bits, indexed by selector.
SLOTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.uint64)
ESCAPES = (np.uint64(1) << WIDTHS) - np.uint64(1)
SELECTOR_SHIFT = np.uint64(60)
BLOCK_IDS = 1024


class PackedIds(NamedTuple):
    """Encoded ids. ``offsets`` holds each block's word and exception offsets, then the totals."""

    n_ids: int
    words: np.ndarray
    exceptions: np.ndarray
    offsets: np.ndarray


def encode(ids: np.ndarray) -> PackedIds:
    """Encode unsigned 32-bit ids. Exceptions are stored in 16 bits if every id fits."""
    exception_dtype = np.dtype("<u2" if ids.max(initial=0) < 2**16 else "<u4")
    starts, selectors = _choose_selectors(ids, 8 * exception_dtype.itemsize)
    masks, shifts = _compute_slot_layout(selectors, starts, len(ids))
    is_escaped = (ids >= masks) & (masks > 0)
    words = np.bitwise_or.reduceat(np.minimum(ids, masks) << shifts, starts)
    words |= selectors.astype(np.uint64) << SELECTOR_SHIFT
    block_boundaries = np.append(np.arange(0, len(ids), BLOCK_IDS), len(ids))
    offsets = [
        np.searchsorted(positions, block_boundaries)
        for positions in (starts, np.flatnonzero(is_escaped))
    ]
    exceptions = ids[is_escaped].astype(exception_dtype)
    return PackedIds(
        len(ids), words, exceptions, np.column_stack(offsets).astype("<u4")
    )


def decode(
    packed: PackedIds, first_block: int = 0, end_block: int | None = None
) -> np.ndarray:
    """Decode the ids from ``first_block`` (inclusive) to ``end_block`` (exclusive)."""
    end_block = len(packed.offsets) - 1 if end_block is None else end_block
    word_offsets, exception_offsets = (
        packed.offsets[first_block : end_block + 1].astype(np.int64).T
    )
    n_ids = min(packed.n_ids, end_block * BLOCK_IDS) - first_block * BLOCK_IDS
    words = packed.words[word_offsets[0] : word_offsets[-1]]
    selectors = (words >> SELECTOR_SHIFT).astype(np.intp)
    # A block's last word may have unused slots, so realign the offsets at each block boundary.
    slot_offsets = lengths_to_offsets(SLOTS[selectors])
    unused_slots = slot_offsets[
        word_offsets[:-1] - word_offsets[0]
    ] - BLOCK_IDS * np.arange(len(word_offsets) - 1)
    starts = slot_offsets[:-1] - np.repeat(unused_slots, np.diff(word_offsets))
    masks, shifts = _compute_slot_layout(selectors, starts, n_ids)
    ids = (np.repeat(words, np.diff(starts, append=n_ids)) >> shifts) & masks
    ids[(ids == masks) & (masks > 0)] = packed.exceptions[
        exception_offsets[0] : exception_offsets[-1]
    ]
    return ids.astype("<u4")


def _compute_slot_layout(
    selectors: np.ndarray, starts: np.ndarray, n_ids: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bit mask and shift of each id's slot from each word's selector and start index."""
    ids_per_word = np.diff(starts, append=n_ids)
    slot_indices = (np.arange(n_ids) - np.repeat(starts, ids_per_word)).view(np.uint64)
    return np.repeat(ESCAPES[selectors], ids_per_word), slot_indices * np.repeat(
        WIDTHS[selectors], ids_per_word
    )


def _choose_selectors(
    ids: np.ndarray, exception_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's start index in ``ids`` and its selector, greedily minimising bits per id.

    The loop is vectorised across blocks, advancing each by one word per iteration.
    """
    num_blocks = -(-len(ids) // BLOCK_IDS)
    ids_by_position = (
        np.pad(ids, (0, num_blocks * BLOCK_IDS - len(ids)))
        .reshape(num_blocks, BLOCK_IDS)
        .T.copy()
    )
    limits = np.clip(ESCAPES, 1, 2**32 - 1).astype(np.uint32)[:, None]
    # Cumulative exception counts by position, selector and block. Overflow is safe because only
    # differences over at most 240 ids are read.
    cumulative_exceptions = np.zeros((BLOCK_IDS + 1, len(SLOTS), num_blocks), np.uint8)
    for position, values in enumerate(ids_by_position):
        np.add(
            cumulative_exceptions[position],
            (values >= limits).view(np.uint8),
            out=cumulative_exceptions[position + 1],
        )

    penalties = np.where(WIDTHS > 0, exception_bits, 2**20).astype(np.float32)[:, None]
    stride = len(SLOTS) * num_blocks
    selector_offsets = num_blocks * np.arange(len(SLOTS))[:, None]
    selectors = np.full(len(ids), -1, np.int8)
    active_blocks = np.arange(num_blocks)
    cursors = np.zeros(num_blocks, int)
    while len(active_blocks):
        remaining = (
            np.minimum(BLOCK_IDS, len(ids) - active_blocks * BLOCK_IDS) - cursors
        )
        ids_per_word = np.minimum(SLOTS[:, None], remaining)
        flat_indices = selector_offsets + (cursors * stride + active_blocks)
        exception_counts = cumulative_exceptions.take(
            flat_indices + ids_per_word * stride
        ) - cumulative_exceptions.take(flat_indices)
        best_selectors = np.argmin(
            (64 + penalties * exception_counts) / ids_per_word.astype(np.float32),
            axis=0,
        )
        selectors[active_blocks * BLOCK_IDS + cursors] = best_selectors
        is_unfinished = SLOTS[best_selectors] < remaining
        active_blocks = active_blocks[is_unfinished]
        cursors = (cursors + SLOTS[best_selectors])[is_unfinished]
    starts = np.flatnonzero(selectors >= 0)
    return starts, selectors[starts]
