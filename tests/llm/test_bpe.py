"""Tests for BPE encoding and decoding, using the `tokenizers` library as the reference."""

from __future__ import annotations

import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from branchledger.llm.bpe import (
    DEFAULT_FILE,
    WordBpe,
    decode_documents,
    encode_and_decode,
    encode_documents,
)
from tests.llm.texts import to_multiset, make_documents_df, make_edge_case_rows


@pytest.fixture(scope="module")
def ours():
    return WordBpe.load()


@pytest.fixture(scope="module")
def expected():
    reference = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
    )

    def round_trip(text):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids), reference.decode(
            ids, skip_special_tokens=False
        )

    return round_trip


def round_trips(tokenizer, texts):
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    return list(zip(ids.to_pylist(), tokenizer.decode(ids).to_pylist()))


def test_documents_match_reference(spark, ours, expected):
    rows = [
        *make_edge_case_rows(),
        (1, "It's 2024: we'LL say<|endoftext|><|startoftext|>hi <|ENDOFTEXT|>"),
    ]
    result_df = encode_and_decode(make_documents_df(spark, rows), ours)
    assert to_multiset(result_df.collect()) == to_multiset(
        (doc_id, *expected(text)) for doc_id, text in rows
    )
    two_step_df = decode_documents(
        encode_documents(make_documents_df(spark, rows), ours), ours
    )
    assert to_multiset(two_step_df.collect()) == to_multiset(
        result_df.drop("token_ids").collect()
    )


def test_unicode_code_points_match_reference(ours, expected):
    code_points = [
        *range(0x3000),
        *range(0x3000, 0xD800, 23),
        *range(0xE000, 0x20000, 7),
    ]
    texts = [f"a{chr(code_point)}b {chr(code_point)}1" for code_point in code_points]
    assert round_trips(ours, texts) == [*map(expected, texts)]


def test_words_of_varying_length_match_reference(ours, expected):
    rng = random.Random(0)
    lengths = [*range(1, 140), 50_000]
    texts = [
        "".join(rng.choices(alphabet, k=n))
        for n in lengths
        for alphabet in ("a", "eht", "!?.")
    ]
    assert round_trips(ours, texts) == [*map(expected, texts)]


@settings(deadline=None, database=None)
@given(
    st.lists(st.text() | st.sampled_from(["'s", " ", "Σ", "\u0301", "<|endoftext|>"]))
)
def test_arbitrary_text_matches_reference(ours, expected, parts):
    assert round_trips(ours, ["".join(parts)]) == [expected("".join(parts))]


def test_handles_empty_input_and_null_or_unknown_token_ids(spark, ours):
    assert encode_and_decode(make_documents_df(spark, []), ours).collect() == []
    packed_ids = pa.array(
        [None, struct.pack("<3I", 320, 10**6, 321), struct.pack("<I", 320)]
    )
    assert ours.decode(packed_ids).to_pylist() == ["", "a</w> b</w>", "a</w>"]


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="word ends"):
        WordBpe.load(str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
