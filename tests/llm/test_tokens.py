"""Tests for tokenization, token counts and Huffman-encoded token files."""

import heapq
import itertools
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from crowdtape.llm import queries
from crowdtape.llm.arrays import sizes_to_offsets
from crowdtape.llm.huffman import HuffmanCode, compute_code_lengths
from crowdtape.llm.token_counts import with_token_counts
from crowdtape.llm.token_files import read_token_files, write_token_files
from crowdtape.llm.tokenizing import Encoder, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    unpack_token_ids,
    make_documents_df,
    reference_token_ids,
    generate_text,
)

BYTES = queries.BYTE_TOKENIZER
WORDS = queries.WORD_TOKENIZER
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x00\x7f\x85  　​̸́.,'|<=1aZéßΣİ語🙂",
    *(
        "  ",
        "'s",
        "'ll",
        "<|endoftext|>",
        "<|startoftext|>",
        " the",
        "x" * 22,
        "x" * 23,
    ),
]


@cache
def encoder_and_library(name):
    return Encoder(resolve_tokenizer_path(name), slot_bits=6), Tokenizer.from_file(
        resolve_tokenizer_path(name)
    )


@pytest.mark.parametrize("name", [BYTES, WORDS])
@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_chunked_cached_encoding_matches_full_text_encoding(name, texts):
    encoder, reference_tokenizer = encoder_and_library(name)
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    token_ids, offsets = encoder.ids(pa.array(texts), end_id=1, batch_bytes=16)
    assert [tokens.tolist() for tokens in np.split(token_ids, offsets[1:-1])] == [
        [*tokens, 1] for tokens in expected
    ]
    assert encoder.lengths(pa.array(texts)).tolist() == [
        len(tokens) for tokens in expected
    ]


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_unicode_words_match_reference_tokenizer(name):
    texts = [f"{char} {char}e{char}{char} A{char}" for char in map(chr, range(0x600))]
    token_ids, _ = encoder_and_library(name)[0].ids(pa.array(texts), end_id=1)
    assert token_ids.tolist() == [
        token for tokens in reference_token_ids(name, texts) for token in (*tokens, 1)
    ]


def test_other_tokenizers_fall_back_to_full_text_encoding(tmp_path):
    texts = [generate_text(50, 1), "a,b", ""]
    sp_tokenizer = SentencePieceProcessor(
        model_file=resolve_tokenizer_path("piece_bpe_32k.model")
    )
    token_counts = Encoder(resolve_tokenizer_path("piece_bpe_32k.model")).lengths(
        pa.array(texts)
    )
    assert token_counts.tolist() == [
        len(tokens) for tokens in sp_tokenizer.encode(texts)
    ]

    prefix_space_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTES))
    prefix_space_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=True
    )
    prefix_space_tokenizer.save(str(tmp_path / "prefixing.json"))
    token_counts = Encoder(str(tmp_path / "prefixing.json")).lengths(pa.array(texts))
    assert token_counts.tolist() == [
        len(prefix_space_tokenizer.encode(text)) for text in texts
    ]


def test_counts_tokens_in_edge_case_rows(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS, clashing=["n_tokens", "note"])
    counts_df = with_token_counts(
        docs_df, resolve_tokenizer_path(BYTES), batch_bytes=4096
    )
    expected_ids = reference_token_ids(BYTES, [text for _, text in EDGE_CASE_ROWS])
    expected = [
        (doc_id, len((text or "").encode()), len(tokens), "extra")
        for (doc_id, text), tokens in zip(EDGE_CASE_ROWS, expected_ids)
    ]
    assert Counter(
        map(tuple, counts_df.select("doc_id", "n_bytes", "n_tokens", "note").collect())
    ) == Counter(expected)
    assert (
        with_token_counts(
            make_documents_df(spark, []), resolve_tokenizer_path(BYTES)
        ).collect()
        == []
    )


@given(st.lists(st.integers(1, 1000), min_size=2, max_size=40))
def test_loose_length_limit_matches_unconstrained_huffman_cost(counts):
    heap, optimal_cost = sorted(counts), 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        heapq.heappush(heap, merged)
        optimal_cost += merged
    assert np.array(counts) @ compute_code_lengths(np.array(counts), 24) == optimal_cost


def test_tight_length_limit_produces_optimal_length_limited_code():
    counts = np.array([1, 1, 2, 4, 8, 16, 64])
    feasible_codes = (
        candidate
        for candidate in itertools.product(range(1, 5), repeat=7)
        if sum(0.5**length for length in candidate) <= 1
    )
    lengths = compute_code_lengths(counts, 4)
    assert lengths.max() == 4 and counts @ lengths == min(
        counts @ candidate for candidate in feasible_codes
    )
    with pytest.raises(ValueError, match="Cannot code"):
        compute_code_lengths(counts, 2)


@given(
    st.lists(
        st.lists(st.integers(0, 40), min_size=1, max_size=50), min_size=1, max_size=5
    ),
    st.integers(1, 9),
)
def test_huffman_round_trip(docs, stride):
    token_ids = np.concatenate(docs)
    sizes = np.array([len(doc) for doc in docs])
    code = HuffmanCode(compute_code_lengths(np.bincount(token_ids), 6), stride)
    encoded, byte_offsets, checkpoints = code.encode(token_ids, sizes_to_offsets(sizes))
    assert (
        code.decode(encoded, np.diff(byte_offsets), sizes, checkpoints).tolist()
        == token_ids.tolist()
    )


def test_edge_case_rows_round_trip_through_token_files(spark, tmp_path):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS, clashing=["ids", "shard"])
    write_token_files(
        docs_df,
        str(tmp_path),
        resolve_tokenizer_path(BYTES),
        end_id=2,
        shard_tokens=50_000,
    )
    rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    expected_ids = reference_token_ids(BYTES, [text for _, text in EDGE_CASE_ROWS])
    expected = Counter(
        (doc_id, (*tokens, 2))
        for (doc_id, _), tokens in zip(EDGE_CASE_ROWS, expected_ids)
    )
    assert (
        Counter((row.doc_id, tuple(unpack_token_ids(row.ids))) for row in rows)
        == expected
    )
    assert [row.doc_id for row in rows] == [
        None,
        *sorted(doc_id for doc_id, _ in EDGE_CASE_ROWS if doc_id is not None),
    ]
    assert [row.start for row in rows] == sizes_to_offsets(
        [row.n_tokens for row in rows]
    )[:-1].tolist()
    assert sum(
        file.stat().st_size for file in tmp_path.glob("blocks/*.parquet")
    ) < 1.2 * sum(map(len, expected_ids))


@pytest.mark.parametrize("hot_id", [None, 50])
def test_skewed_doc_id_is_split_across_shards_preserving_order(
    spark, configure, tmp_path, hot_id
):
    docs_df = make_documents_df(
        spark, [(i if i < 100 else hot_id, generate_text(i % 9, i)) for i in range(900)]
    )

    def write_and_read(num_shards):
        configure({"spark.sql.shuffle.partitions": num_shards})
        write_token_files(
            docs_df.coalesce(2),
            f"{tmp_path}/{num_shards}",
            resolve_tokenizer_path(BYTES),
            end_id=2,
        )
        return (
            read_token_files(spark, f"{tmp_path}/{num_shards}")
            .orderBy("start")
            .collect()
        )

    assert write_and_read(1) == write_and_read(12)
    block_sizes_df = spark.read.parquet(f"{tmp_path}/12/blocks").selectExpr(
        "shard", "size(doc_ids) AS rows"
    )
    assert (
        max(
            row_count
            for _, row_count in block_sizes_df.groupBy("shard").sum("rows").collect()
        )
        < 300
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (None, "")]])
def test_token_files_handle_input_without_text(spark, tmp_path, rows):
    write_token_files(
        make_documents_df(spark, rows),
        str(tmp_path),
        resolve_tokenizer_path(BYTES),
        end_id=2,
    )
    assert [
        unpack_token_ids(row.ids)
        for row in read_token_files(spark, str(tmp_path)).collect()
    ] == [[2]] * len(rows)


def test_queries_match_reference_tokenizer_on_sample_corpus(spark, sample_dir):
    docs = (
        queries.read_table(spark, sample_dir, "documents").orderBy("doc_id").collect()
    )
    expected_ids = reference_token_ids(BYTES, [doc.text for doc in docs])
    expected_counts = [
        (doc.doc_id, len(doc.text.encode()), len(tokens), len(tokens) > 1024)
        for doc, tokens in zip(docs, expected_ids)
    ]
    assert sorted(queries.token_counts(spark, sample_dir).collect()) == expected_counts
    expected_file_rows = [
        (doc.doc_id, start, len(tokens) + 1, zlib.crc32(np.array([*tokens, 2], "<u4")))
        for doc, tokens, start in zip(
            docs,
            expected_ids,
            sizes_to_offsets([len(tokens) + 1 for tokens in expected_ids]),
        )
    ]
    assert (
        sorted(queries.token_files(spark, sample_dir).collect()) == expected_file_rows
    )
