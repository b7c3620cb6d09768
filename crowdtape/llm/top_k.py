"""Exact top-k inner-product search using the three-phase uniform threshold algorithm (Cao and Wang, PODC 2004).

An inner product is the sum of partial scores over m slices of the dimensions. For a given query, each slice of
each block of rows forms one local score list.

1. Take the top k entries of each list. The k-th highest total among them is a lower bound (cutoff) for the result.
2. Broadcast the cutoffs. A row that meets a cutoff scores at least cutoff / m in some list, so each list
   emits only the entries at or above that uniform threshold.
3. Look up the remaining partial scores of those candidates and rank them by exact total.

All slices of a row are in the same partition, so the lookups need no shuffle. Each task emits at most k rows per query.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    floor,
    lit,
    pmod,
    size,
    transform,
    when,
    xxhash64,
)

from crowdtape.llm.arrays import sizes_to_offsets, parent_indices, concat_ranges
from crowdtape.llm.tasks import map_batches
from crowdtape.operators.joins import union_all
from crowdtape.operators.ordered import top_n
from crowdtape.storage.scratch import Checkpoint, materialize

ENTRIES_SCHEMA = "query_id long, vec_id long, score long"
QUERY_BLOCK_VALUES = 2**21
ROWS_AT_ONCE, QUERIES_AT_ONCE = 4096, 128

# Inner products of vectors within this squared norm cannot overflow or approach MIN_SCORE.
MAX_SQUARED_LENGTH = 2**61
MIN_SCORE = -(2**62)
NO_ID = np.iinfo(np.int64).max


@dataclass(frozen=True)
class QueryBlock:
    """Queries sorted by id, each with a cutoff: a (score, id) pair that k rows are known to rank at or above."""

    ids: np.ndarray
    vectors: np.ndarray
    cutoff_scores: np.ndarray
    cutoff_ids: np.ndarray


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component to floor(scale * x), or to null if it is null, non-finite or overflows a long."""
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    return transform(scaled, lambda x: when(F.abs(x) < 2.0**63, floor(x)))


def _to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Stack vectors into a matrix, truncating or zero-padding each to `dim` components."""
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), max(dim, sizes.max(initial=0))), np.int64)
    matrix[parent_indices(sizes), concat_ranges(0, sizes)] = (
        vectors.flatten().to_numpy()
    )
    return matrix[:, :dim]


def _compute_partial_scores(
    queries: np.ndarray, vectors: np.ndarray, slices: int
) -> np.ndarray:
    """Compute partial scores indexed by (slice, query, row), using the fastest dtype that keeps them exact."""
    score_bound = int(np.abs(queries).sum(axis=1).max()) * int(
        np.abs(vectors).max(initial=0)
    )
    dtype = (
        np.float32
        if score_bound < 2**24
        else np.float64 if score_bound < 2**53 else np.int64
    )
    sliced_matrices = (
        np.array_split(matrix.astype(dtype), slices, axis=1)
        for matrix in (queries, vectors)
    )
    return np.stack([left @ right.T for left, right in zip(*sliced_matrices)])


def _top_k_mask(lists: np.ndarray, cutoffs: np.ndarray, k: int) -> np.ndarray:
    """Phase 1: return a (query, row) mask of the rows in the top k of any score list."""
    mask = np.zeros(lists.shape[1:], bool)
    for top_indices in np.argpartition(lists, max(lists.shape[2] - k, 0), axis=2)[
        :, :, -k:
    ]:
        np.put_along_axis(mask, top_indices, True, axis=1)
    return mask


def _threshold_mask(lists: np.ndarray, cutoffs: np.ndarray, k: int) -> np.ndarray:
    """Phase 2: return a (query, row) mask of the rows that meet the uniform threshold in any score list."""
    threshold = -(-cutoffs // len(lists))
    return (lists >= threshold.astype(lists.dtype)[:, None]).any(axis=0)


def _select_top_k_entries(entries: np.ndarray, k: int) -> np.ndarray:
    """Return the top k entries per query from rows of (query index, vec_id, score)."""
    entries = entries[np.lexsort((entries[:, 1], -entries[:, 2], entries[:, 0]))]
    rank = (
        np.arange(len(entries))
        - sizes_to_offsets(np.bincount(entries[:, 0]))[entries[:, 0]]
    )
    return entries[rank < k]


def _scan_partition(
    batches: Iterator[pa.RecordBatch],
    shared: Broadcast,
    choose: Callable,
    k: int,
    slices: int,
) -> Iterator[list]:
    """Score the candidates that `choose` selects in a partition and yield the top k per query that meet the cutoff."""
    block: QueryBlock = shared.value
    top_entries = {
        query_start: np.zeros((0, 3), np.int64)
        for query_start in range(0, len(block.ids), QUERIES_AT_ONCE)
    }
    for rows in (
        batch.slice(offset, ROWS_AT_ONCE)
        for batch in batches
        for offset in range(0, len(batch), ROWS_AT_ONCE)
    ):
        ids = rows["vec_id"].to_numpy()
        vectors = _to_matrix(rows["vector"], block.vectors.shape[1])
        for query_start, current_top in top_entries.items():
            query_slice = slice(query_start, query_start + QUERIES_AT_ONCE)
            partial_scores = _compute_partial_scores(
                block.vectors[query_slice], vectors, slices
            )
            is_self_match = block.ids[query_slice, None] == ids
            partial_scores[:, is_self_match] = MIN_SCORE
            query_idx, row_idx = np.nonzero(
                choose(partial_scores, block.cutoff_scores[query_slice], k)
                & ~is_self_match
            )
            score = partial_scores[:, query_idx, row_idx].sum(axis=0).astype(np.int64)
            query_idx = query_start + query_idx
            vec_id = ids[row_idx]
            meets_cutoff = score >= block.cutoff_scores[query_idx] + (
                vec_id > block.cutoff_ids[query_idx]
            )
            top_entries[query_start] = _select_top_k_entries(
                np.vstack(
                    [
                        current_top,
                        np.column_stack([query_idx, vec_id, score])[meets_cutoff],
                    ]
                ),
                k,
            )
    for entries in top_entries.values():
        yield [block.ids[entries[:, 0]], entries[:, 1], entries[:, 2]]


def _search_block(
    vectors_df: DataFrame, queries: pa.Table, dim: int, k: int, slices: int
) -> DataFrame:
    def rank_candidates(block: QueryBlock, choose: Callable) -> DataFrame:
        entries_df = map_batches(
            vectors_df,
            _scan_partition,
            ENTRIES_SCHEMA,
            vectors_df.sparkSession.sparkContext.broadcast(block),
            choose,
            k,
            slices,
        )
        return top_n(entries_df, ["query_id"], [desc("score"), "vec_id"], k)

    queries = queries.sort_by("vec_id")
    ids = queries["vec_id"].to_numpy()
    query_vectors = _to_matrix(queries["vector"].combine_chunks(), dim)
    initial_block = QueryBlock(
        ids, query_vectors, np.full(len(ids), MIN_SCORE), np.full(len(ids), NO_ID)
    )

    kth_entries = (
        rank_candidates(initial_block, _top_k_mask).filter(col("rank") == k).toArrow()
    )
    cutoff_scores = initial_block.cutoff_scores.copy()
    cutoff_ids = initial_block.cutoff_ids.copy()
    query_idx = np.searchsorted(ids, kth_entries["query_id"].to_numpy())
    cutoff_scores[query_idx], cutoff_ids[query_idx] = (
        kth_entries["score"].to_numpy(),
        kth_entries["vec_id"].to_numpy(),
    )
    return rank_candidates(
        replace(initial_block, cutoff_scores=cutoff_scores, cutoff_ids=cutoff_ids),
        _threshold_mask,
    )


def _filter_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return (
        vectors_df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
        .filter(col("vec_id").isNotNull() & (squared_norm < MAX_SQUARED_LENGTH))
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def top_k_inner_products(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    k: int,
    slices: int = 2,
    block_values: int = QUERY_BLOCK_VALUES,
) -> DataFrame:
    """Return each query's top `k` rows, excluding itself, as `query_id`, `rank`, `vec_id` and the exact `score`.

    Both inputs need `vec_id` and an integer `vector`; other columns are ignored. Queries are broadcast in blocks
    of about `block_values` components, and each block scans all rows. Ties are broken by the smaller id.

    Rows are dropped if the id, the vector or any component is null, or if the norm could overflow a long score.
    Rows are deduplicated by id, keeping the smallest vector. Shorter vectors are zero-padded.
    A query with fewer than `k` candidates returns all of them, and an empty input returns no rows.
    """
    if k < 1 or slices < 1:
        raise ValueError("k and slices must be positive")
    valid_vectors_df = materialize(_filter_valid_vectors(vectors_df))
    query_checkpoint = Checkpoint(
        _filter_valid_vectors(queries_df), count=count("*"), width=F.max(size("vector"))
    )
    dim = query_checkpoint.measures["width"] or 1
    num_blocks = max(
        1, math.ceil(query_checkpoint.measures["count"] * dim / block_values)
    )
    hash_bucket = pmod(xxhash64("vec_id"), lit(num_blocks))
    query_blocks = (
        query_checkpoint.rows.filter(hash_bucket == block_idx).toArrow()
        for block_idx in range(num_blocks)
    )
    result_dfs = (
        _search_block(valid_vectors_df, block, dim, k, slices) for block in query_blocks
    )
    return union_all(result_dfs).select("query_id", "rank", "vec_id", "score")
