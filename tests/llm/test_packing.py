"""Tests for packing plans against exhaustive search, and round trips of packed sequences."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from journeykit.llm.packing import (
    build_sequences,
    tokenize_and_split,
    plan_minimum_slack_packing,
    pack_pieces,
)
from tests.llm.corpus import (
    documents,
    create_df,
    prose,
    assert_same_rows,
    with_edge_case_rows,
)
from tests.llm.test_token_counts import library_encoder, load_cached_vocabulary

TOKENIZER = "word_bpe_49k.json"


@given(st.lists(st.integers(1, 30), max_size=11))
def test_each_sequence_has_minimum_slack_given_longest_remaining_piece(lengths):
    remaining = Counter(lengths)
    for pattern, count in plan_minimum_slack_packing(Counter(lengths), 30):
        for _ in range(count):
            *others, longest = sorted(remaining.elements())
            subsets = [
                c for n in range(len(others) + 1) for c in combinations(others, n)
            ]
            sums = {longest + sum(subset) for subset in subsets}
            assert pattern <= remaining and sum(pattern.elements()) == max(
                s for s in sums if s <= 30
            )
            remaining -= pattern
    assert not remaining


def test_minimum_slack_packing_uses_fewer_sequences_than_greedy():
    assert (
        sum(count for _, count in plan_minimum_slack_packing({4: 2000, 3: 4000}, 10))
        == 2000
    )


def test_packed_sequences_round_trip_all_documents(spark, many_partitions):
    rows = with_edge_case_rows(
        [*(prose(i, 3 + i) for i in range(60)), "a " * 63, *["the same"] * 200]
    )
    pieces_df = tokenize_and_split(
        documents(spark, rows), load_cached_vocabulary(TOKENIZER), capacity=64
    )
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "'x' AS key", "'x' AS offset"), capacity=64
    )
    sequences = {
        row[0]: np.frombuffer(row.ids, "<u4")
        for row in build_sequences(packed_df).collect()
    }

    expected = []
    for doc_id, text in rows:
        ids = [*library_encoder(TOKENIZER)(text or ""), 0]
        expected += [
            (doc_id, pos // 64, pos, ids[pos : pos + 64])
            for pos in range(0, len(ids), 64)
        ]
    actual, sequence_lengths = [], defaultdict(int)
    for row in packed_df.orderBy("offset").collect():
        assert row.offset == sequence_lengths[row.sequence_id] and row.key == "x"
        sequence_lengths[row.sequence_id] += row.length
        ids = sequences[row.sequence_id][row.offset : row.offset + row.length]
        actual.append((row.doc_id, row.piece, row.start, ids.tolist()))
    assert_same_rows(actual, expected)
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= 64
    )
    assert len(sequence_lengths) <= sum(sequence_lengths.values()) / 64 + 2


def test_rejects_pieces_with_oversized_or_null_length(spark):
    pieces_df = create_df(
        spark, [(1, 0, 65), (2, 0, None)], "doc_id long, piece int, length long"
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(pieces_df, capacity=64)


def test_empty_input_returns_no_sequences(spark):
    assert pack_pieces(
        tokenize_and_split(documents(spark, []), load_cached_vocabulary(TOKENIZER))
    ).isEmpty()
