"""Tests for phrase and proximity search in the positional index."""

import itertools
import re
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from crowdtape.llm import queries
from crowdtape.llm.decontamination import (
    build_index,
    compute_contamination,
    drop_contaminated,
    find_matches,
)
from crowdtape.llm.postings import (
    Phrases,
    PostingLists,
    build_inverted_segment,
    find_passages,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import assert_matches_sql

TEXTS = st.lists(
    st.lists(st.sampled_from("abC"), max_size=9).map(", ".join), min_size=1, max_size=4
)


def words_of(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def word_ngrams(text, ngram_size):
    words = words_of(text)
    return (
        {
            tuple(words[i : i + ngram_size])
            for i in range(max(len(words) - ngram_size + 1, 1))
        }
        if words
        else set()
    )


def search(texts, items, ngram_size, slop):
    """Index the texts as one segment and return the matching (item id, document index, word position) triples."""
    columns = build_inverted_segment(pa.array(range(len(texts))), pa.array(texts))
    (segment,) = pa.record_batch(
        columns, ["doc_ids", "n_words", "terms", "frequencies", "positions"]
    ).to_struct_array()
    phrases = Phrases.of(pa.array(range(len(items))), pa.array(items), ngram_size)
    postings = PostingLists(segment, phrases.terms)
    return {
        (
            item_id,
            postings.document_at(position),
            position - postings.doc_bounds[postings.document_at(position)],
        )
        for passages in find_passages(postings, phrases, slop)
        for item_id, first, last in zip(*passages)
        for position in range(first, last + 1)
    }


@settings(max_examples=400, deadline=None)
@given(TEXTS, TEXTS, st.integers(1, 4), st.integers(0, 2))
def test_search_matches_brute_force(texts, items, ngram_size, slop):
    expected = {
        (item_id, doc_index, position)
        for item_id, item_text in enumerate(items)
        for ngram in word_ngrams(item_text, ngram_size)
        for doc_index, words in enumerate(map(words_of, texts))
        for positions in itertools.combinations(range(len(words)), len(ngram))
        if positions[-1] - positions[0] < len(ngram) + slop
        and tuple(words[i] for i in positions) == ngram
        for position in range(positions[0], positions[-1] + 1)
    }
    actual = search(texts, items, ngram_size, slop)
    assert {hit[:2] for hit in actual} == {hit[:2] for hit in expected}
    assert actual <= expected if slop else actual == expected


def make_benchmark_df(spark, rows):
    return spark.createDataFrame(
        [(*row, 0) for row in rows], "item_id long, text string, doc_id long"
    )


def test_handles_edge_case_documents_and_benchmark_items(spark, tmp_path):
    suffix = " ".join(EDGE_CASE_ROWS[-1][1].split()[-25:])
    items = [(1, None), (2, "?!"), (9, suffix.upper()), (10, suffix), (10, suffix)]
    items += [(3, "same-ROW"), (None, "lost its id")]
    index = build_index(
        make_documents_df(spark, EDGE_CASE_ROWS, clashing=["segment", "item_id"]),
        str(tmp_path / "index"),
        64,
    )
    rows = compute_contamination(
        index, find_matches(index, make_benchmark_df(spark, items), block_bytes=150)
    ).collect()
    hits = {8: (25, ("10", "9")), 5: (2, ("3",)), None: (3, ())}
    expected = [
        (doc_id, len(words_of(text)), *hits.get(doc_id, (0, ())))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert Counter((*row[:3], tuple(row.item_ids)) for row in rows) == Counter(expected)


def test_slop_matches_passage_with_inserted_words(spark):
    words = generate_text(12, 7).split()
    docs_df = make_documents_df(
        spark,
        [(1, " ".join([*words[:6], "really", *words[6:]])), (2, generate_text(40, 8))],
        clashing=["start"],
    )
    benchmark_df = make_benchmark_df(spark, [(1, " ".join(words))])
    assert drop_contaminated(docs_df, benchmark_df).count() == 2
    assert [
        (row.doc_id, row.start)
        for row in drop_contaminated(docs_df, benchmark_df, slop=1).collect()
    ] == [(2, "extra")]


def test_handles_empty_tables(spark):
    empty_index = build_index(make_documents_df(spark, []))
    assert (
        compute_contamination(
            empty_index,
            find_matches(empty_index, make_benchmark_df(spark, [(1, "word")])),
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            make_documents_df(spark, EDGE_CASE_ROWS[:4]), make_benchmark_df(spark, [])
        ).count()
        == 4
    )


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.benchmark_overlap(spark, sample_dir)
    assert assert_matches_sql(
        result_df, sample_dir, queries.get_duckdb_sql("benchmark_overlap")
    )
    assert not result_df.filter("contaminated").isEmpty()
