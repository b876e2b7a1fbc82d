import math
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyworks.llm.packing import (
    WORD_TOKENIZER,
    assemble_sequences,
    pack_documents,
    packed_documents,
    assign_pieces_to_sequences,
)
from tallyworks.llm.packing_plan import best_fit, plan_sequences
from tallyworks.llm.tokens import get_tokenizer_path
from tests.comparing import sort_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_text


def n_sequences(plan):
    return sum(pattern.sequences for pattern in plan)


def reference_best_fit(lengths, capacity):
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        remaining = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=None,
        )
        if remaining is not None:
            remaining_capacities.remove(remaining)
        remaining_capacities.append(
            (capacity if remaining is None else remaining) - length
        )
    return len(remaining_capacities)


def assert_gapless(pieces, capacity):
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 24), max_size=60))
def test_plan_assigns_every_piece_and_is_no_worse_than_best_fit(lengths):
    counts = np.bincount(np.array(lengths, int), minlength=25)
    plan = plan_sequences(counts)
    assigned_counts = Counter()
    for pieces, sequence_count in plan:
        assert sum(pieces.elements()) <= 24
        assigned_counts.update(list(pieces.elements()) * sequence_count)
    assert assigned_counts == Counter(lengths)
    assert (
        n_sequences(plan)
        <= n_sequences(best_fit(counts))
        == reference_best_fit(lengths, 24)
    )


def test_exact_fit_plan_outperforms_best_fit_on_worst_case_input():
    counts = np.zeros(101, np.int64)
    counts[[51, 27, 26, 23]] = np.array([6, 6, 6, 12]) * 10**9
    assert (n_sequences(plan_sequences(counts)), n_sequences(best_fit(counts))) == (
        9 * 10**9,
        11 * 10**9,
    )


def test_splits_packs_and_assembles_edge_case_documents(spark, as_if_large):
    rows = EDGE_CASE_ROWS + [(100 + n, random_text(n % 40, n)) for n in range(150)]
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER)
    packed_df = pack_documents(
        documents(spark, rows), tokenizer_path, capacity=128, keep_ids=True
    )
    pieces = packed_df.collect()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), 128)):
            piece_tokens = token_ids[start : start + 128]
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(piece_tokens),
                    zlib.crc32(piece_tokens),
                    piece_tokens.tobytes(),
                )
            )
    assert sort_rows(piece[:6] for piece in pieces) == sort_rows(expected)
    assert_gapless(pieces, 128)

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[piece.sequence_id][4 * piece.offset :].startswith(piece.ids)
        for piece in pieces
    )


def test_distributes_equal_length_pieces_across_tasks(spark, as_if_large):
    pieces_df = spark.range(9000).selectExpr(
        "id AS doc_id", "0 AS piece", "if(id % 3 = 0, 4, 3) AS length"
    )
    assert (
        assert_gapless(assign_pieces_to_sequences(pieces_df, 10).collect(), 10) == 3000
    )
    with pytest.raises(ValueError, match="from 1 to 3"):
        assign_pieces_to_sequences(pieces_df, 3)


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_documents(
            documents(spark, []), get_tokenizer_path(WORD_TOKENIZER)
        ).collect()
        == []
    )


def test_packing_is_near_optimal_on_sample_corpus(spark, small_dir):
    pieces = packed_documents(spark, small_dir).collect()
    assert (
        assert_gapless(pieces, 4096)
        <= math.ceil(sum(piece.length for piece in pieces) / 4096) + 1
    )
