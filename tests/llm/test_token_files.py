"""Tests for tokenization, Simple-8b encoding and token file I/O."""

from __future__ import annotations

import shutil
import zlib
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from territory_stats.errors import InputError
from territory_stats.llm import queries, simple8b, tokenizing
from territory_stats.llm.token_files import read_token_files, write_token_files
from tests.comparing import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_ROWS, by_id, make_documents, generate_text

BOUNDARY_VALUES = [2**bits + offset for bits in range(32) for offset in (-1, 0)] + [
    2**32 - 1
]
RUNS = st.lists(
    st.tuples(
        st.sampled_from(BOUNDARY_VALUES), st.sampled_from([1, 1, 1, 2, 7, 241, 1024])
    )
)


@settings(deadline=None, max_examples=60)
@given(RUNS)
def test_simple8b_round_trips_full_array_and_individual_blocks(runs):
    ids = np.array([value for value, count in runs for _ in range(count)], np.uint32)
    packed = simple8b.encode(ids)
    assert simple8b.decode(packed).tolist() == ids.tolist()
    for block, start in enumerate(range(0, len(ids), simple8b.BLOCK_IDS)):
        expected_ids = ids[start : start + simple8b.BLOCK_IDS]
        assert (
            simple8b.decode(packed, block, block + 1).tolist() == expected_ids.tolist()
        )


def test_outlier_id_is_stored_as_exception_without_increasing_bit_width():
    packed = simple8b.encode(np.array([2, 40_000, *[1] * 28], np.uint32))
    assert packed.words.tolist() == [int("0011" + "01" * 28 + "11" + "10", 2)]
    assert packed.exceptions.tolist() == [40_000]
    assert simple8b.encode(np.zeros(240, np.uint32)).words.tolist() == [0]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_tokenization(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", 2000)
    path = tokenizing.vocabulary_path(name)
    tokenizer = Tokenizer.from_file(path)
    encoder = tokenizing.Encoder(Path(path).read_text())
    fragments = [*" \t\n\x0b\x1c\x85 ́'sAΣİé漢42.", "<|endoftext|>", "'ll"]
    plain_text = st.text(tokenizing.LETTERS, max_size=6) | st.text(
        tokenizing.PUNCTUATION, max_size=3
    )

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(st.sampled_from(fragments) | plain_text | st.text(max_size=2)).map(
            "".join
        )
    )
    def assert_matches_tokenizer(text):
        for _ in range(2):
            [ids] = encoder.encode([text.encode()])
            assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids

    assert_matches_tokenizer()


@pytest.mark.usefixtures("at_scale")
def test_token_files_contain_all_rows_sorted_by_id(spark, output_dir, vocabulary):
    rows = [
        *EDGE_CASE_ROWS,
        *[(i * 37 % 101 + 9, generate_text(i, i)) for i in range(100)],
    ]
    docs = make_documents(spark, rows)
    write_token_files(docs, output_dir, vocabulary, end_id=70_000)
    output_files = sorted(Path(output_dir).glob("*.s8b"))
    assert len(output_files) > 1
    shutil.copy(output_files[0], f"{output_dir}/tokens-000000-failed-attempt.s8b")

    actual = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )
    encode = Tokenizer.from_file(vocabulary).encode
    expected = [(doc_id, (*encode(text or "").ids, 70_000)) for doc_id, text in rows]
    assert_rows_equal([(row.doc_id, tuple(row.ids)) for row in actual], expected)
    assert actual == sorted(actual, key=by_id)
    assert np.diff([row.start for row in actual]).tolist() == [
        len(row.ids) for row in actual[:-1]
    ]
    with pytest.raises(InputError, match="already holds"):
        write_token_files(docs, output_dir, vocabulary, end_id=1)


def test_token_file_contents_match_tokenizer_output(spark, sample_dir, vocabulary):
    docs = pd.read_parquet(f"{sample_dir}/documents.parquet").sort_values("doc_id")
    encodings = Tokenizer.from_file(vocabulary).encode_batch(docs["text"].tolist())
    ids = [np.array([*encoding.ids, 1], "<u4") for encoding in encodings]
    lengths = list(map(len, ids))
    offsets = np.cumsum([0, *lengths]).tolist()
    expected = zip(docs["doc_id"].tolist(), offsets, lengths, map(zlib.crc32, ids))
    assert_rows_equal(queries.token_file_contents(spark, sample_dir), expected)
