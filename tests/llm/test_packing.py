"""Tests that sequence packing puts each token in exactly one piece and each placement minimises the sum of squares."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from crawlweave.llm import packing
from crawlweave.llm.encoding import BYTE_BPE
from crawlweave.llm.packing import (
    OpenWindows,
    Piece,
    pack_documents,
    pack_stream,
    explode_sequence_pieces,
)
from tests.llm.corpus import (
    decode_token_ids,
    edge_case_documents,
    load_reference_tokenizer,
    generate_text,
    table,
)


def make_pieces(count: int, max_length: int) -> list[Piece]:
    lengths = random.Random(1).choices(range(1, max_length + 1), k=count)
    return [
        Piece(doc_id, length, 0, np.arange(length))
        for doc_id, length in enumerate(lengths)
    ]


def test_each_placement_minimises_sum_of_squares():
    windows, level_counts = OpenWindows(20), Counter()

    def simulate_placement(level: int, length: int) -> Counter:
        return (
            level_counts
            - Counter([level])
            + Counter([level + length] if level + length < 20 else [])
        )

    for piece in make_pieces(2000, 20):
        length = len(piece.ids)
        candidate_levels = [
            level for level in [0, *level_counts] if level + length <= 20
        ]
        best_level = min(
            candidate_levels,
            key=lambda level: (
                sum(count**2 for count in simulate_placement(level, length).values()),
                -level,
            ),
        )
        assert windows.best_level(length) == best_level
        assert (windows.place(piece) is not None) == (best_level + length == 20)
        level_counts = simulate_placement(best_level, length)


@pytest.mark.parametrize("top_up", [False, True])
@pytest.mark.parametrize("open_tokens", [500, 1 << 24])
def test_pack_stream_preserves_all_tokens_with_high_utilisation(
    top_up, open_tokens, monkeypatch
):
    monkeypatch.setattr(packing, "_OPEN_TOKENS", open_tokens)
    documents = make_pieces(3000, 250)
    windows = list(pack_stream(documents, 100, top_up))
    pieces = [piece for window in windows for piece in window]
    assert all(piece.ids[0] == piece.start for piece in pieces)
    assert sorted(
        (piece.doc_id, position) for piece in pieces for position in piece.ids.tolist()
    ) == [
        (document.doc_id, position)
        for document in documents
        for position in range(document.doc_tokens)
    ]
    fill_levels = [sum(len(piece.ids) for piece in window) for window in windows]
    assert max(fill_levels) == 100 and sum(fill_levels) > 90 * len(fill_levels)
    if not top_up:
        assert all(piece.start % 100 == 0 for piece in pieces)
    else:
        assert sum(level < 100 for level in fill_levels) <= 1


def test_open_token_limit_evicts_one_window_and_keeps_the_rest_open(monkeypatch):
    monkeypatch.setattr(packing, "_OPEN_TOKENS", 5000)
    documents = [
        Piece(doc_id, length, 0, np.arange(length))
        for doc_id, length in enumerate([60] * 51 + [40] * 50)
    ]
    assert Counter(map(len, pack_stream(documents, 100, top_up=False))) == {1: 1, 2: 50}


def test_sequences_contain_token_ids_of_all_documents(spark):
    rows = [(i, generate_text(i, i * 7)) for i in range(120)] + edge_case_documents()
    sequences_df = pack_documents(table(spark, rows)).cache()
    tokenizer = load_reference_tokenizer(BYTE_BPE)
    expected = Counter()
    actual = Counter()
    ids_by_sequence = defaultdict(list)
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, len(ids), *indexed_token) for indexed_token in enumerate(ids)
        )
    for piece in sorted(
        explode_sequence_pieces(sequences_df).collect(), key=lambda piece: piece.offset
    ):
        assert (piece.offset, piece.ids_crc32) == (
            len(ids_by_sequence[piece.sequence_id]),
            zlib.crc32(piece.ids),
        )
        assert len(ids := decode_token_ids(piece.ids)) == piece.length
        ids_by_sequence[piece.sequence_id] += ids
        actual.update(
            (piece.doc_id, piece.doc_tokens, *indexed_token)
            for indexed_token in enumerate(ids, piece.start)
        )
    assert actual == expected
    for sequence in sequences_df.collect():
        padding = (
            []
            if sequence.n_tokens.bit_count() == 1
            else [0] * (2048 - sequence.n_tokens)
        )
        assert (
            decode_token_ids(sequence.ids)
            == ids_by_sequence[sequence.sequence_id] + padding
        )
    assert sequences_df.filter("n_tokens <> 2048").count() <= 3
    sequences_df.unpersist()


def test_power_of_two_length_is_not_padded_and_empty_input_yields_no_sequences(spark):
    assert decode_token_ids(pack_documents(table(spark, [(1, "a")])).first().ids) == [
        64,
        1,
    ]
    assert pack_documents(table(spark, [])).isEmpty()
