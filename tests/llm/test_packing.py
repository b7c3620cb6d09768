"""Tests for sequence packing with the sum-of-squares bin packing algorithm."""

import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from crowdtape.llm import queries
from crowdtape.llm.packing import (
    OpenWindows,
    Piece,
    fill_windows,
    pack_documents,
    explode_pieces,
)
from crowdtape.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    unpack_token_ids,
    make_documents_df,
    reference_token_ids,
)

WORD_TOKENIZER = queries.WORD_TOKENIZER


def make_unsplit_pieces(sizes):
    return [
        Piece(doc_id, 0, size, np.arange(size)) for doc_id, size in enumerate(sizes)
    ]


@given(st.lists(st.integers(1, 12), max_size=60))
def test_each_placement_minimizes_sum_of_squares(sizes):
    windows, level_counts = OpenWindows(12), Counter()
    for piece in make_unsplit_pieces(sizes):
        size = len(piece.ids)
        candidates = {
            level: level_counts
            - Counter([level])
            + Counter([level + size] if level + size < 12 else [])
            for level in [0, *level_counts]
            if level + size <= 12
        }
        best_level = min(
            candidates,
            key=lambda level: (
                sum(count**2 for count in candidates[level].values()),
                -level,
            ),
        )
        assert windows.best_level(size) == best_level
        windows.place(piece)
        level_counts = candidates[best_level]


@given(
    st.lists(st.integers(1, 50), max_size=60),
    st.sampled_from([1, 4, 16]),
    st.sampled_from([20, 10**6]),
)
def test_every_token_is_packed_exactly_once(sizes, min_gap, max_open_tokens):
    windows = list(
        fill_windows(make_unsplit_pieces(sizes), 16, min_gap, max_open_tokens)
    )
    pieces = [piece for window in windows for piece in window]
    assert all(0 < sum(len(piece.ids) for piece in window) <= 16 for window in windows)
    assert all(piece.ids[0] == piece.start for piece in pieces)
    packed_tokens = sorted(
        (piece.doc_id, token) for piece in pieces for token in piece.ids
    )
    assert packed_tokens == [
        (doc_id, token) for doc_id, size in enumerate(sizes) for token in range(size)
    ]
    if min_gap == 16:
        assert len(pieces) == sum(-(-size // 16) for size in sizes)
    if min_gap == 1 and max_open_tokens > sum(sizes):
        assert len(windows) == -(-sum(sizes) // 16)


def test_packs_all_edge_case_rows(spark):
    docs_df = make_documents_df(
        spark, EDGE_CASE_ROWS, clashing=["ids", "sequence_id", "offset"]
    )
    pieces = explode_pieces(
        pack_documents(
            docs_df, resolve_tokenizer_path(WORD_TOKENIZER), end_id=1, capacity=512
        )
    ).collect()
    packed_tokens = Counter(
        (row.doc_id, *token)
        for row in pieces
        for token in enumerate(unpack_token_ids(row.ids), row.start)
    )
    expected_ids = reference_token_ids(
        WORD_TOKENIZER, [text for _, text in EDGE_CASE_ROWS]
    )
    assert packed_tokens == Counter(
        (doc_id, *token)
        for (doc_id, _), tokens in zip(EDGE_CASE_ROWS, expected_ids)
        for token in enumerate([*tokens, 1])
    )
    assert (
        pack_documents(
            make_documents_df(spark, []),
            resolve_tokenizer_path(WORD_TOKENIZER),
            end_id=1,
        ).collect()
        == []
    )


def test_packs_entire_sample_corpus_with_under_one_percent_padding(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents").collect()
    tokens_by_doc = {
        doc.doc_id: [*tokens, 1]
        for doc, tokens in zip(
            docs, reference_token_ids(WORD_TOKENIZER, [doc.text for doc in docs])
        )
    }
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    sequence_lengths = defaultdict(int)
    doc_lengths = defaultdict(int)
    for row in sorted(pieces, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    for row in sorted(pieces, key=lambda row: row.start):
        assert (row.start, row.doc_tokens) == (
            doc_lengths[row.doc_id],
            len(tokens_by_doc[row.doc_id]),
        )
        assert row.ids_crc32 == zlib.crc32(
            np.array(
                tokens_by_doc[row.doc_id][row.start : row.start + row.length], "<u4"
            )
        )
        doc_lengths[row.doc_id] += row.length
    assert doc_lengths == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    assert max(sequence_lengths.values()) == 2048 and sum(
        sequence_lengths.values()
    ) > 0.99 * 2048 * len(sequence_lengths)
