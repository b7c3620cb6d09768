"""Tests for exact top-k search using uniform thresholds."""

from operator import mul

import numpy as np
import pytest

from crowdtape.llm import queries
from crowdtape.llm.top_k import quantize, top_k_inner_products
from tests.support import assert_matches_sql


def brute_force_top_k(vectors, query_ids, k):
    for query_id in query_ids:
        candidates = [
            (-sum(map(mul, vectors[query_id], vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(candidates)[:k], 1)
        )


def make_vectors_df(spark, vectors):
    return spark.createDataFrame(
        [(*row, "extra") for row in vectors],
        "vec_id long, vector array<long>, score string",
    )


@pytest.mark.parametrize(("largest", "slices"), [(2, 3), (10**8, 2)])
def test_search_matches_brute_force_with_ties_skew_and_large_values(
    spark, largest, slices
):
    rng = np.random.default_rng(0)
    vectors = {
        vec_id: (
            rng.integers(-largest, largest + 1, 7).tolist()
            if vec_id % 3
            else [largest] * 7
        )
        for vec_id in range(600)
    }
    vectors_df = make_vectors_df(spark, vectors.items())
    result_df = top_k_inner_products(
        vectors_df, vectors_df.filter("vec_id % 2 = 0"), 5, slices, block_values=1100
    )
    assert sorted(result_df.collect()) == list(
        brute_force_top_k(vectors, range(0, 600, 2), 5)
    )


def test_finds_match_outside_every_partial_top_k_with_negative_thresholds(spark):
    vectors = {
        0: [1, 1],
        1: [-3, -3],
        **{vec_id: [0, -20] if vec_id % 2 else [-20, 0] for vec_id in range(2, 200)},
    }
    vectors_df = make_vectors_df(spark, vectors.items())
    assert sorted(
        top_k_inner_products(vectors_df, vectors_df.filter("vec_id = 0"), 2).collect()
    ) == [(0, 1, 1, -6), (0, 2, 2, -20)]


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [1.0, None],
        [float("nan")],
        [float("-inf")],
        [1e30],
        [1e9],
    ]
    valid_rows = [
        (0, [0.5, -0.001]),
        (1, []),
        (2, [1.0]),
        (3, [1.0, 1.0, 1.0]),
        (3, [1.0, 1.0, 1.0]),
        (3, [2.0]),
    ]
    floats_df = spark.createDataFrame(
        [*valid_rows, (None, [1.0]), *enumerate(invalid_vectors, 10)],
        "vec_id long, x array<float>",
    )
    vectors_df = floats_df.withColumn("vector", quantize("x", 256))
    expected = brute_force_top_k(
        {0: [128, -1], 1: [], 2: [256], 3: [256] * 3}, range(4), 5
    )
    assert sorted(top_k_inner_products(vectors_df, vectors_df, 5).collect()) == list(
        expected
    )
    assert (
        top_k_inner_products(make_vectors_df(spark, []), vectors_df, 5).collect() == []
    )
    assert (
        top_k_inner_products(vectors_df, make_vectors_df(spark, []), 5).collect() == []
    )


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.nearest_vectors(spark, sample_dir)
    assert assert_matches_sql(
        result_df, sample_dir, queries.get_duckdb_sql("nearest_vectors")
    )
