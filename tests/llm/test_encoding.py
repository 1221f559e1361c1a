"""Tests that the encoder's word cache never changes the token ids the tokenizer produces."""

import json
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crawlweave.llm import encoding
from crawlweave.llm.encoding import BYTE_BPE, WORD_BPE, Encoder
from tests.llm.corpus import load_reference_tokenizer, generate_text
from tests.support import read_rows, sample_dir

WHITESPACE_CHARS = " \n\t\r\x1c\x85\xa0\u2003\u3000"
EDGE_CASE_FRAGMENTS = [
    *"aZst'.,_1\u0301éİıẞΣЖ日😀",
    *WHITESPACE_CHARS,
    "  ",
    "'ll",
    " the",
    "<|endoftext|>",
]
TEXTS_STRATEGY = st.lists(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"), max_size=30
    ).map("".join),
    max_size=5,
)

load_cached_encoder = cache(Encoder.from_file)


def assert_same_ids(encoder: Encoder, texts: list[str]) -> None:
    ids, offsets = encoder.encode(
        pa.array(["unused", *texts], pa.string())[1:], end_id=7
    )
    expected = [
        [*encoder.tokenizer.encode(text, add_special_tokens=False).ids, 7]
        for text in texts
    ]
    assert [
        text_ids.tolist() for text_ids in np.split(ids, offsets[1:])[:-1]
    ] == expected


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(texts=TEXTS_STRATEGY)
def test_matches_tokenizer_on_edge_case_texts(name, texts):
    assert_same_ids(load_cached_encoder(name), texts)


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
def test_matches_tokenizer_on_all_fragment_triples_and_low_code_points(name):
    triples = [
        first + second + third
        for first in EDGE_CASE_FRAGMENTS
        for second in EDGE_CASE_FRAGMENTS
        for third in EDGE_CASE_FRAGMENTS
    ]
    assert_same_ids(
        load_cached_encoder(name),
        [
            *triples,
            *(f"{chr(code_point)} a{chr(code_point)}" for code_point in range(0x600)),
        ],
    )


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
def test_matches_tokenizer_when_cache_overflows(name, monkeypatch):
    monkeypatch.setattr(encoding, "_SLOT_BITS", 8)
    monkeypatch.setattr(encoding, "_REMEMBERED_IDS", 5000)
    encoder = Encoder.from_file(name)
    for row in read_rows(sample_dir(), "documents")[:40]:
        assert_same_ids(encoder, [row["text"], "x" * 23, "x" * 24, "x" * 25])


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
@pytest.mark.parametrize("at_once", [1, 2, 5])
def test_chunked_encoding_produces_same_ids(name, at_once, monkeypatch):
    monkeypatch.setattr(encoding, "SLICE_BYTES", at_once)
    monkeypatch.setattr(encoding, "_WORDS_AT_ONCE", at_once)
    pairs = [
        first + second
        for first in EDGE_CASE_FRAGMENTS
        for second in EDGE_CASE_FRAGMENTS
    ]
    assert_same_ids(
        load_cached_encoder(name),
        ["".join(pairs), "", *pairs[:100], generate_text(1, 50)],
    )


def test_unrecognised_tokenizer_falls_back_to_whole_text_encoding():
    tokenizer_config = json.loads(load_reference_tokenizer(BYTE_BPE).to_str())
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    assert_same_ids(
        Encoder(json.dumps(tokenizer_config)),
        ["word, word.\nword", "", "word", generate_text(1, 50)],
    )
