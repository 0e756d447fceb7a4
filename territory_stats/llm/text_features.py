"""Surface-level text features that apply to any whitespace-delimited language."""

from __future__ import annotations

import math
import string

import numpy as np
import pyarrow.compute as pc

from territory_stats.llm.batches import WHITESPACE_BYTES, split_lowercase_words

BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "exclamations": "!?",
    "symbols": "#$%&*+<=>@\\^_`{|}~",
    "dividers": "|\t",
    "line_ends": "\n",
}
WORD_FEATURES = ("stutter", "repeated_trigrams", "top_word", "long_words", "brevity")
FEATURES = (*BYTE_CLASSES, *WORD_FEATURES)
LONG_WORD_BYTES = 25
# Smoothing terms added to the ratio denominators, so short texts don't get noisy extreme values.
PRIOR_BYTES, PRIOR_WORDS = 20, 4


def text_features(texts: list[bytes]) -> np.ndarray:
    """Return a matrix of values in [0, 1]: one row per ``FEATURES`` entry, one column per text."""
    class_masks = np.array(
        [[chr(code) in chars for code in range(256)] for chars in BYTE_CLASSES.values()]
    )
    byte_counts = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    non_whitespace_counts = byte_counts.sum(axis=1) - byte_counts[
        :, list(WHITESPACE_BYTES)
    ].sum(axis=1)
    class_ratios = np.minimum(
        class_masks @ byte_counts.T / (non_whitespace_counts + PRIOR_BYTES), 1
    )

    words, offsets = split_lowercase_words(texts)
    word_ids = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    is_long = pc.binary_length(words).to_numpy() > LONG_WORD_BYTES
    word_features = [
        _compute_word_features(word_ids[start:end], is_long[start:end])
        for start, end in zip(offsets[:-1], offsets[1:])
    ]
    return np.vstack([class_ratios, np.transpose(word_features)]).astype(np.float32)


def _compute_word_features(word_ids: np.ndarray, is_long: np.ndarray) -> list[float]:
    trigrams = np.sort((word_ids[:-2] << 42) ^ (word_ids[1:-1] << 21) ^ word_ids[2:])
    sorted_ids = np.sort(word_ids)
    run_ends = np.flatnonzero(sorted_ids[1:] != sorted_ids[:-1])
    run_lengths = np.diff(np.concatenate([[-1], run_ends, [len(word_ids) - 1]]))
    counts = [
        np.count_nonzero(word_ids[1:] == word_ids[:-1]),
        np.count_nonzero(trigrams[1:] == trigrams[:-1]),
        max(run_lengths.max() - 1, 0),
        np.count_nonzero(is_long),
    ]
    brevity = 1 / math.sqrt(1 + len(word_ids))
    return [*(count / (len(word_ids) + PRIOR_WORDS) for count in counts), brevity]
