"""Tests that sequence packing keeps every token exactly once, fills windows and balances steps."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from starmart.llm import queries
from starmart.llm.packing import (
    PackingLayout,
    Piece,
    Window,
    balance_steps,
    pack_windows,
    pack,
    explode_pieces,
)
from tests.llm.corpus import plain_ids, with_conflicting_columns
from tests.support import assert_same_rows


def test_pack_windows_selects_tiers_and_fills_gaps():
    assert pack_windows([27, 5, 7, 3, 3], (4, 8, 16)) == [
        Window(16, [Piece(0, 0, 16)]),
        Window(16, [Piece(0, 16, 11), Piece(1, 0, 5)]),
        Window(8, [Piece(2, 0, 7), Piece(4, 0, 1)]),
        Window(4, [Piece(3, 0, 3), Piece(4, 1, 1)]),
        Window(16, [Piece(4, 2, 1)]),
    ]


def test_steps_balance_tokens_and_attention_cost_across_ranks():
    rng, layout = random.Random(1), PackingLayout()
    lengths = [int(rng.lognormvariate(5, 1)) + 1 for _ in range(20_000)]
    windows = pack_windows(lengths, layout.tiers)
    min_pieces = sum(-(-length // 1024) for length in lengths)
    assert sum(len(window.pieces) for window in windows) < 1.3 * min_pieces
    assert {window.context for window in windows} == set(layout.tiers)

    total_cost = total_capacity = n_unbalanced_steps = 0
    for step in balance_steps(windows, layout):
        rank_tokens, rank_costs = Counter(), Counter()
        for rank, window in step:
            rank_tokens[rank] += window.context
            rank_costs[rank] += window.attention_cost
        assert len({window.context for _, window in step}) == 1
        n_unbalanced_steps += list(rank_tokens.values()) != [1024] * layout.ranks
        total_cost = total_cost + rank_costs.total()
        total_capacity = total_capacity + layout.ranks * max(rank_costs.values())
    assert (
        n_unbalanced_steps <= len(layout.tiers) and total_cost > 0.98 * total_capacity
    )


def test_edge_case_documents_round_trip(odd_docs, odd_rows):
    sequences = pack(
        with_conflicting_columns(odd_docs, "key", "ids"), end_id=0, pool_tokens=5000
    )
    packed_tokens = Counter(
        (piece.doc_id, piece.doc_tokens, piece.start + i, token)
        for piece in explode_pieces(sequences).collect()
        for i, token in enumerate(np.frombuffer(piece.ids, "<u4").tolist())
    )
    documents = [(doc_id, [*plain_ids(text), 0]) for doc_id, text in odd_rows]
    assert packed_tokens == Counter(
        (doc_id, len(ids), i, token)
        for doc_id, ids in documents
        for i, token in enumerate(ids)
    )


def test_packing_is_independent_of_row_order_within_partition(odd_docs):
    short_docs = odd_docs.filter("doc_id < 20").coalesce(1)
    assert_same_rows(
        pack(short_docs, 0), pack(short_docs.sortWithinPartitions("text"), 0)
    )


def test_packed_pieces_are_contiguous_with_little_padding(spark, sample, sample_texts):
    piece_lengths = defaultdict(list)
    for piece in queries.packed_pieces(spark, sample).orderBy("offset").collect():
        ids = np.array([*plain_ids(sample_texts[piece.doc_id]), 0], "<u4")
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.start : piece.start + piece.length]
        )
        assert piece.offset == sum(piece_lengths[piece.sequence_id])
        piece_lengths[piece.sequence_id].append(piece.length)
    sizes = list(map(sum, piece_lengths.values()))
    assert sum(sizes) == sum(len(plain_ids(text)) + 1 for text in sample_texts.values())
    assert (
        max(sizes) == 1024 and sum(size not in (256, 512, 1024) for size in sizes) <= 1
    )


def test_empty_input_returns_no_sequences(no_docs):
    assert pack(no_docs, 0).collect() == []


def test_layout_rejects_descending_tiers():
    with pytest.raises(ValueError):
        PackingLayout(tiers=(1024, 512))
