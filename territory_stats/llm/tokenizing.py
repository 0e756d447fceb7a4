"""Encode text as token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import os
import re
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from territory_stats.errors import InputError
from territory_stats.llm.batches import lengths_to_offsets, map_texts, split_words
from territory_stats.llm.corpus import select_keyed_texts

# Each worker keeps a direct-mapped cache of words with few tokens, keyed by a 128-bit hash.
CACHE_BYTES, CACHED_IDS = 64 << 20, 11
ID_LIST_TYPE = pa.list_(pa.uint32())

# A plain word consists of Latin-1 letters followed by optional punctuation.
LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
PUNCTUATION = '!"#$%&()*+,-./:;=?'
PLAIN_WORD = re.compile(f"([{LETTERS}]*)([{re.escape(PUNCTUATION)}]*)")
WORD_PROBES = (
    LETTERS + PUNCTUATION,
    "The",
    "camelCase",
    *[f"été{char}" for char in PUNCTUATION],
)
SPACING_PROBE = "It's  one\tTest,\n\n42 étés \r\n(of\x0bspacing)\x0c. New York "


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise InputError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


class Encoder:
    """Encodes whole texts without special tokens.

    If the tokenizer discards whitespace, a word's ids don't depend on context and are cached. If
    it only lowercases plain words and splits off their punctuation, those words are passed directly
    to the underlying model, which is several times faster. Each fast path is enabled only if it
    matches the full tokenizer's output on probe strings.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenize = self._tokenizer.model.tokenize
        id_dtype = np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        entry_dtype = np.dtype(
            [("digest", "u8", 2), ("count", id_dtype), ("ids", id_dtype, CACHED_IDS)]
        )
        self._cache = np.zeros(CACHE_BYTES // entry_dtype.itemsize, entry_dtype)
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._spelling = [pre_tokenize(chr(code).lower())[0][0] for code in range(256)]

        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._by_word = self._ids(SPACING_PROBE) == sum(
            map(self._ids, SPACING_PROBE.split()), []
        )
        self._by_model = not any(map(PLAIN_WORD.fullmatch, added_tokens)) and all(
            self._ids_by_model(word) == self._ids(word) for word in WORD_PROBES
        )

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the token ids of each UTF-8 text."""
        if not self._by_word:
            return [
                np.array(self._ids(text.decode(errors="replace")), np.uint32)
                for text in texts
            ]
        words, offsets = split_words(texts)
        dict_array = words.dictionary_encode()
        ids = self._look_up(dict_array.dictionary.to_numpy(zero_copy_only=False)).take(
            dict_array.indices
        )
        return np.split(ids.values.to_numpy(), ids.offsets.to_numpy()[offsets[1:-1]])

    def _look_up(self, words: np.ndarray) -> pa.ListArray:
        digests = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, words)), "u8"
        ).reshape(-1, 2)
        slots = (digests[:, 0] % len(self._cache)).astype(np.intp)
        entries = self._cache.take(slots)
        is_miss = (entries["digest"] != digests).any(axis=1)
        hits = entries.compress(~is_miss)
        positions = np.arange(CACHED_IDS)
        flat_hit_ids = hits["ids"][positions < hits["count"][:, None]].astype(np.uint32)

        encode_word = self._ids_by_model if self._by_model else self._ids
        miss_ids = pa.array(
            [encode_word(word.decode(errors="replace")) for word in words[is_miss]],
            ID_LIST_TYPE,
        )
        counts = miss_ids.value_lengths().to_numpy()
        is_cacheable = counts <= CACHED_IDS
        entries = np.zeros(is_cacheable.sum(), entries.dtype)
        entries["digest"], entries["count"] = (
            digests[is_miss][is_cacheable],
            counts[is_cacheable],
        )
        entries["ids"][positions < counts[is_cacheable, None]] = miss_ids.filter(
            is_cacheable
        ).flatten()
        self._cache.put(slots[is_miss][is_cacheable], entries)

        hit_ids = pa.ListArray.from_arrays(
            lengths_to_offsets(hits["count"]), flat_hit_ids
        )
        indices = (
            np.where(is_miss, len(hits) + np.cumsum(is_miss), np.cumsum(~is_miss)) - 1
        )
        return pa.concat_arrays([hit_ids, miss_ids]).take(indices)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _ids_by_model(self, word: str) -> list[int]:
        match = PLAIN_WORD.fullmatch(word)
        if match is None:
            return self._ids(word)
        tokens = self._tokenize(match[1].translate(self._spelling))
        if match[2]:
            tokens += self._tokenize(match[2])
        return [token.id for token in tokens]


class SharedEncoder:
    """Broadcasts a vocabulary. Each worker lazily builds one ``Encoder`` for all its tasks."""

    def __init__(self, spark: SparkSession, path: str):
        definition = Path(path).read_text(encoding="utf-8")
        self._shared: Broadcast = spark.sparkContext.broadcast(
            {"definition": definition}
        )

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the token ids of each UTF-8 text."""
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(worker_state["definition"])
        return worker_state["encoder"].encode(texts)


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each row's ``KEY`` and ``n_tokens``, which includes the end-of-document token."""
    encoder = SharedEncoder(docs.sparkSession, tokenizer_path)
    return map_texts(
        select_keyed_texts(docs),
        lambda texts: [[len(ids) + 1 for ids in encoder.encode(texts)]],
        "n_tokens long",
    )
