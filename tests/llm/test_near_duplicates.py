"""Tests for near-duplicate detection with bottom-k sketches."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from crowdtape.llm import near_duplicates, queries
from crowdtape.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from crowdtape.llm.sketches import SimilarityConfig, Tile, compute_shingle_sets
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import assert_matches_sql


def shingles(text):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def apply_random_edits(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def brute_force_clusters(rows, threshold_percent):
    shingle_sets, labels = [shingles(text) for _, text in rows], list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    for (doc_id, _), shingle_set, cluster_label in zip(rows, shingle_sets, labels):
        member_ids = [
            other_id
            for (other_id, _), label in zip(rows, labels)
            if label == cluster_label and other_id is not None
        ]
        yield doc_id, len(shingle_set), min(member_ids, default=None), doc_id == min(
            member_ids, default=None
        )


def test_shingle_set_sizes_match_reference():
    texts = [text for _, text in EDGE_CASE_ROWS] + [
        "a b c d",
        "A b\tc d\ne",
        "x " * 50,
        "É é É é É é É",
    ]
    assert [len(hashes) for hashes in compute_shingle_sets(pa.array(texts), 5)] == [
        len(shingles(text)) for text in texts
    ]


@pytest.mark.parametrize("union", [20, 60, 100, 400, 4000])
def test_sketches_keep_pairs_at_threshold_and_verification_drops_pairs_below(union):
    rng = np.random.default_rng(union)
    overlap = union * 85 // 100
    for _ in range(200):
        values, num_left_only = rng.integers(
            -(2**62), 2**62, union + 1
        ), rng.integers(union - overlap + 1)
        shingle_sets = [
            np.sort(hashes)
            for hashes in (
                values[: num_left_only + overlap],
                values[num_left_only:-1],
                values[num_left_only:],
            )
        ]
        tile = Tile(
            np.concatenate(shingle_sets),
            np.array([len(hashes) for hashes in shingle_sets]),
            SimilarityConfig(85),
        )
        assert tile.near_copies(0, np.array([1, 2])).tolist() == [1]


def test_groups_match_brute_force_on_edge_cases_chains_and_sparse_clusters(spark):
    original = generate_text(200, 2)
    template = generate_text(60, 3)
    chain_words = generate_text(600, 4).split()
    texts = [
        *(apply_random_edits(original, 1 + seed % 5, seed) for seed in range(120)),
        *(f"{template} {generate_text(3 + seed % 6, seed)}" for seed in range(100)),
        *(" ".join(chain_words[i : i + 200]) for i in range(0, 400, 10)),
        *[
            apply_random_edits(EDGE_CASE_ROWS[-1][1], 900, 5),
            EDGE_CASE_ROWS[8][1].upper(),
            "ONE",
            "",
            None,
        ],
    ]
    rows = EDGE_CASE_ROWS + list(enumerate(texts, 100))
    docs_df = make_documents_df(spark, rows, clashing=["node", "kept", "fingerprint"])
    actual = find_near_duplicate_groups(
        docs_df, SimilarityConfig(85), block_nodes=16
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(brute_force_clusters(rows, 85))


@pytest.fixture
def tile_rows(monkeypatch):
    """Record the number of shingle sets sent to tiles in each comparison step."""
    original_tiled = near_duplicates._tiled
    counts = []

    def tiled_spy(*args):
        counts.append(original_tiled(*args).count())
        return original_tiled(*args)

    monkeypatch.setattr(near_duplicates, "_tiled", tiled_spy)
    return counts


def test_skips_pairwise_comparison_for_templated_pages_just_below_threshold(
    spark, tile_rows
):
    template = generate_text(100, 9)
    rows = [
        (doc_id, f"{template} " + " ".join(f"field{doc_id}x{i}" for i in range(10)))
        for doc_id in range(1500)
    ]
    assert find_near_duplicate_groups(
        make_documents_df(spark, rows), SimilarityConfig(85)
    ).filter("kept").count() == len(rows)
    assert tile_rows[-1] == 0


def test_pivot_comparison_deduplicates_large_cluster_to_one_row(spark, tile_rows):
    original = generate_text(300, 6)
    cluster_rows = [
        (100 + seed, apply_random_edits(original, seed % 3, seed))
        for seed in range(1500)
    ]
    deduped_df = drop_near_duplicates(
        make_documents_df(
            spark, EDGE_CASE_ROWS[:-1] + cluster_rows, clashing=["kept", "row"]
        )
    )
    assert deduped_df.columns == ["doc_id", "text", "kept", "row"]
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        {doc_id for doc_id, _ in EDGE_CASE_ROWS[:-1]} | {100}
    )
    assert sum(tile_rows) < 2 * len(cluster_rows)


def test_empty_table_has_no_groups(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.near_duplicates(spark, sample_dir)
    assert assert_matches_sql(
        result_df, sample_dir, queries.get_duckdb_sql("near_duplicates")
    )
