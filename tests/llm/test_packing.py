"""Tests that sequence packing minimizes the slack in each window and packs every token exactly once."""

from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tallyhouse.llm.bin_slack import find_best_fill, plan_windows
from tallyhouse.llm.packing import assemble_sequences, pack_documents
from tallyhouse.llm.tokenizing import Tokenizer
from tests.llm.support import (
    documents,
    reference_token_ids,
    make_edge_case_rows,
    make_random_text,
    with_clashing_columns,
)
from tests.support.comparing import assert_rows

VOCABULARY = "byte_bpe_50k.json"
HISTOGRAMS = st.dictionaries(st.integers(1, 40), st.integers(0, 6), max_size=4)


@pytest.fixture(scope="module")
def tokenizer(spark):
    return Tokenizer.load(spark, VOCABULARY)


def sequence_lengths(pieces, capacity):
    """Return the token count of each sequence, asserting that sequence IDs and offsets are contiguous."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (
            piece.offset == sum(sequences[piece.sequence_id])
            and 0 < piece.length <= capacity - piece.offset
        )
        sequences[piece.sequence_id].append(piece.length)
    assert list(sequences) == list(range(len(sequences)))
    return list(map(sum, sequences.values()))


@settings(deadline=None)
@given(HISTOGRAMS, st.integers(0, 100))
def test_best_fill_matches_brute_force_subset_sum(histogram, capacity):
    sums = (
        np.dot(list(histogram), counts)
        for counts in product(*(range(n + 1) for n in histogram.values()))
    )
    selected = find_best_fill(histogram, capacity)
    assert selected <= Counter(histogram)
    assert sum(selected.elements()) == max(total for total in sums if total <= capacity)


@given(HISTOGRAMS, st.integers(0, 40))
def test_plan_accounts_for_every_piece(histogram, max_slack):
    patterns, unplaced = plan_windows(histogram, 40, max_slack)
    total = Counter(unplaced)
    for pattern in patterns:
        assert 0 <= 40 - sum(Counter(pattern.counts).elements()) <= max_slack
        total.update(
            {
                length: count * pattern.repeats
                for length, count in pattern.counts.items()
            }
        )
    assert total == Counter(histogram)


def test_minimum_bin_slack_outperforms_first_fit_decreasing():
    patterns, _ = plan_windows({4: 2_000_000, 3: 4_000_000}, capacity=10, max_slack=10)
    assert [(pattern.counts, pattern.repeats) for pattern in patterns] == [
        ({4: 1, 3: 2}, 2_000_000)
    ]


def test_assembled_sequences_preserve_token_ids_of_edge_case_rows(spark, tokenizer):
    rows = make_edge_case_rows()
    pieces = pack_documents(
        with_clashing_columns(documents(spark, rows)), tokenizer, end_id=0, capacity=500
    )
    sequence_lengths(pieces.collect(), 500)
    actual = Counter()
    for sequence in assemble_sequences(
        pieces, tokenizer, pad_id=9, capacity=500
    ).collect():
        ids = np.frombuffer(sequence.ids, "<u2").tolist()
        assert ids[sequence.n_tokens :] == [9] * (500 - sequence.n_tokens)
        for piece in sequence.pieces:
            actual.update(
                (piece.doc_id, piece.start + i, ids[piece.offset + i])
                for i in range(piece.length)
            )
    encoded = zip(rows, reference_token_ids(VOCABULARY, [text for _, text in rows]))
    assert actual == Counter(
        (row[0], *indexed_token)
        for row, ids in encoded
        for indexed_token in enumerate([*ids, 0])
    )


def test_pieces_are_split_only_when_padding_exceeds_limit(spark, tokenizer):
    docs = documents(spark, [(doc_id, " a" * 59) for doc_id in range(11)])
    assert sequence_lengths(pack_documents(docs, tokenizer, 0, 100).collect(), 100) == [
        100
    ] * 6 + [60]
    assert (
        sequence_lengths(
            pack_documents(docs, tokenizer, 0, 100, max_padding=1).collect(), 100
        )
        == [60] * 11
    )


@pytest.mark.usefixtures("many_partitions")
def test_packing_is_independent_of_partitioning(spark, tokenizer):
    docs = documents(
        spark,
        [(doc_id, make_random_text(doc_id % 40, doc_id % 40)) for doc_id in range(300)],
    )
    assert_rows(
        *(
            pack_documents(df, tokenizer, 0, 64)
            for df in (docs.repartition(7), docs.coalesce(1))
        )
    )


def test_empty_input_returns_no_pieces(spark, tokenizer):
    assert pack_documents(documents(spark, []), tokenizer, 0).collect() == []
