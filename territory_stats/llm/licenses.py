"""Detect licence notices with an exact set-similarity join between text blocks and templates.

A block is a paragraph, and its tokens are word bigrams. It matches a template if it contains a
given fraction of the template's tokens. Tokens are ordered by ascending frequency in the whole
corpus, and the length, prefix and positional filters of PPJoin (Xiao et al., 2008) prune only
pairs that cannot match.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_sort,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    transform,
)

from territory_stats.llm.batches import (
    lengths_to_offsets,
    split_lowercase_words,
    map_texts,
)
from territory_stats.llm.corpus import select_keyed_texts, materialize
from territory_stats.llm.license_texts import PHRASES, TEMPLATES
from territory_stats.sources.tables import create_small_dataframe

SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
BLANK_LINE = re.compile(rb"\n[ \t\r]*\n")
PARSED_TEXT_SCHEMA = (
    "n_words long, phrases array<struct<word long, label string>>, "
    "blocks array<struct<first_word long, end_word long, tokens array<int>>>"
)
POSTING_SCHEMA = "rank int, template int, label string, wanted array<int>, rarer array<int>, needed int"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.85,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``phrases`` and ``notices``.

    Words are runs of ASCII letters, digits and non-ASCII characters, indexed from 0. ``phrases``
    has the ``word`` index and ``label`` of every phrase occurrence. ``notices`` has the
    ``first_word`` and ``end_word`` of every block that matches a template, with the ``template``
    index, its ``label`` and the ``containment``. Both arrays are sorted by position, and are empty
    for a text without words.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    parser = _LicenseTextParser([text for _, text in templates], phrases)
    rows = map_texts(
        select_keyed_texts(docs).drop("text_hash"), parser.read, PARSED_TEXT_SCHEMA
    )
    rows = materialize(rows.withColumn("serial", monotonically_increasing_id()))
    blocks = rows.select("serial", inline("blocks"))
    labelled_templates = list(
        zip((label for label, _ in templates), parser.template_tokens)
    )
    matches = _containment_join(
        blocks, labelled_templates, Fraction(threshold).limit_denominator(10_000)
    )
    notice = struct("first_word", "end_word", "template", "label", "containment")
    notices = matches.groupBy("serial").agg(
        array_sort(collect_list(notice)).alias("notices")
    )
    return rows.join(notices, "serial", "left").select(
        "doc_id", "n_words", "phrases", coalesce("notices", array()).alias("notices")
    )


def _containment_join(
    blocks: DataFrame,
    templates: Sequence[tuple[str, Sequence[int]]],
    threshold: Fraction,
) -> DataFrame:
    """Join blocks to templates where token containment is at least ``threshold``.

    The data collected or broadcast is bounded by the size of the templates.
    """
    token_counts = dict(
        blocks.select(explode("tokens")).groupBy("col").count().collect()
    )
    vocabulary = sorted({token for _, tokens in templates for token in tokens})
    ranks = np.argsort(
        np.argsort([token_counts.get(token, 0) for token in vocabulary], kind="stable")
    )

    # Prefix filter: a match must contain one of the template's size - min_overlap + 1 rarest tokens.
    postings = []
    for template_idx, (label, tokens) in enumerate(templates):
        sorted_ranks = sorted(ranks[tokens].tolist())
        min_overlap = math.ceil(threshold * len(tokens))
        for pos, rank in enumerate(sorted_ranks[: len(sorted_ranks) - min_overlap + 1]):
            postings.append(
                (
                    rank,
                    template_idx,
                    label,
                    sorted_ranks,
                    sorted_ranks[:pos],
                    min_overlap,
                )
            )
    inverted_index = create_small_dataframe(
        blocks.sparkSession, postings, POSTING_SCHEMA
    )

    rank_lookup = lit(ranks.astype(np.int32))
    sorted_ranks = array_sort(transform("tokens", lambda token: rank_lookup[token]))
    probes = blocks.withColumn("tokens", sorted_ranks).select(
        "*", posexplode("tokens").alias("place", "rank")
    )
    size = F.size("tokens")
    min_overlap = col("needed")
    length_filter = size >= min_overlap
    positional_filter = size - col("place") >= min_overlap
    is_first_shared_token = ~arrays_overlap("tokens", "rarer")
    overlap = F.size(array_intersect("tokens", "wanted"))
    return (
        probes.join(broadcast(inverted_index), "rank")
        .filter(
            length_filter
            & positional_filter
            & is_first_shared_token
            & (overlap >= min_overlap)
        )
        .withColumn("containment", overlap / F.size("wanted"))
    )


class _LicenseTextParser:
    """Finds phrases in texts and tokenizes their blocks, keeping only tokens found in a template."""

    def __init__(self, templates: Sequence[str], phrases: Mapping[str, str]):
        words, offsets = split_lowercase_words(
            [text.encode() for text in [*templates, *phrases]], SEPARATORS
        )
        self._vocabulary = words.unique()
        encoded = np.split(self._code(words), offsets[1:-1])
        template_bigrams = [
            self._pairs(word_ids[:-1], word_ids[1:])
            for word_ids in encoded[: len(templates)]
        ]
        self._phrases = list(zip(encoded[len(templates) :], phrases.values()))
        if not all(
            map(len, [*template_bigrams, *(word_ids for word_ids, _ in self._phrases)])
        ):
            raise ValueError("A template needs two words and a phrase one")
        self._tokens = np.unique(
            np.concatenate([np.empty(0, np.int64), *template_bigrams])
        )
        self.template_tokens = [
            np.unique(np.searchsorted(self._tokens, bigrams))
            for bigrams in template_bigrams
        ]

    def read(self, texts: list[bytes]) -> list:
        """Parse texts into the columns of ``PARSED_TEXT_SCHEMA``."""
        paragraphs = [BLANK_LINE.split(text) for text in texts]
        words, block_offsets = split_lowercase_words(
            [block for blocks in paragraphs for block in blocks], SEPARATORS
        )
        text_offsets = block_offsets[lengths_to_offsets(list(map(len, paragraphs)))]
        word_ids = self._code(words)
        return [
            np.diff(text_offsets),
            self._places(word_ids, text_offsets),
            self._blocks(word_ids, text_offsets, block_offsets),
        ]

    def _code(self, words: pa.Array) -> np.ndarray:
        return (
            pc.index_in(words, self._vocabulary)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )

    def _pairs(self, first_ids: np.ndarray, second_ids: np.ndarray) -> np.ndarray:
        return first_ids * len(self._vocabulary) + second_ids

    def _places(self, word_ids: np.ndarray, text_offsets: np.ndarray) -> list[list]:
        matches = [[] for _ in text_offsets[1:]]
        for phrase, label in self._phrases:
            starts = np.flatnonzero(
                word_ids[: max(0, len(word_ids) - len(phrase) + 1)] == phrase[0]
            )
            for pos in range(1, len(phrase)):
                starts = starts[word_ids[starts + pos] == phrase[pos]]
            for start, text_idx in zip(
                starts, _find_segment_indices(text_offsets, starts)
            ):
                if start + len(phrase) <= text_offsets[text_idx + 1]:
                    matches[text_idx].append((start - text_offsets[text_idx], label))
        return list(map(sorted, matches))

    def _blocks(
        self, word_ids: np.ndarray, text_offsets: np.ndarray, block_offsets: np.ndarray
    ) -> list[list]:
        starts = np.flatnonzero((word_ids[:-1] >= 0) & (word_ids[1:] >= 0))
        bigrams = self._pairs(word_ids[starts], word_ids[starts + 1])
        block_indices = _find_segment_indices(block_offsets, starts)
        is_token = np.isin(bigrams, self._tokens) & (
            starts + 1 < block_offsets[block_indices + 1]
        )
        tokens = np.searchsorted(self._tokens, bigrams[is_token]).tolist()
        candidate_blocks, token_starts = np.unique(
            block_indices[is_token], return_index=True
        )
        text_indices = _find_segment_indices(
            text_offsets, block_offsets[candidate_blocks]
        )
        spans = (
            np.column_stack(
                [block_offsets[candidate_blocks], block_offsets[candidate_blocks + 1]]
            )
            - text_offsets[text_indices, None]
        )
        blocks_by_text = [[] for _ in text_offsets[1:]]
        for text_idx, span, start, end in zip(
            text_indices, spans.tolist(), token_starts, [*token_starts[1:], None]
        ):
            blocks_by_text[text_idx].append((*span, list(set(tokens[start:end]))))
        return blocks_by_text


def _find_segment_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(offsets, positions, side="right") - 1
