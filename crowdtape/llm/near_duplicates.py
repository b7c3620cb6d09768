"""Group near-duplicates using bottom-k MinHash sketches (Broder 1997), without enumerating all pairs in a group.

1. Hash all shingles with one function and keep the k smallest per text. Identical sets are deduplicated to one node.
2. Near-duplicates share most of these values, so they share at least one of their rarest few. Only those go into
   the inverted index (prefix filtering), so common passages do not make unrelated texts candidates.
3. Compare every member of a posting list with the list's pivot, its most typical member. This resolves a large
   group of duplicates in linear time.
4. Prune unresolved members that have too many unique shingles. Compare the rest
   with all other members, in tiles of bounded size.

Each comparison estimates the similarity from the sketch of the union, then verifies it on the full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from crowdtape.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    rebatch_by_bytes,
    flatten_bytes,
    groups,
    to_list_array,
)
from crowdtape.llm.sketches import SimilarityConfig, Tile, compute_shingle_sets
from crowdtape.llm.tasks import (
    HASH_WRITE_OPTIONS,
    filter_by_doc_id,
    select_id_and_text,
    map_batches,
)
from crowdtape.operators.graph import symmetrize_edges, connected_components
from crowdtape.operators.joins import skew_safe_join
from crowdtape.storage.scratch import materialize, materialize_and_clean_up

SKETCHED_SCHEMA = "doc_id long, n_shingles long, fingerprint binary, sketch array<long>"
EDGES_SCHEMA = "src long, dst long"
BLOCK_SHINGLES = 2**20
LINKS_PER_BATCH, LINKS_PER_TASK = 2**14, 2**20


def _compute_fingerprints(shingle_sets: list[np.ndarray]) -> list[bytes]:
    return [hashlib.sha256(values).digest()[:16] for values in shingle_sets]


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[list]:
    for batch in rebatch_by_bytes(batches, "text"):
        shingle_sets = compute_shingle_sets(batch["text"], similarity.shingle_words)
        sketches = [values[: similarity.sketch_size] for values in shingle_sets]
        sketch_array = to_list_array(
            np.concatenate(sketches),
            sizes_to_offsets([len(sketch) for sketch in sketches]),
        )
        yield [
            batch["doc_id"],
            [len(values) for values in shingle_sets],
            _compute_fingerprints(shingle_sets),
            sketch_array,
        ]


def _compute_shingles(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[list]:
    for batch in rebatch_by_bytes(batches, "text"):
        shingle_sets = compute_shingle_sets(batch["text"], similarity.shingle_words)
        yield [
            _compute_fingerprints(shingle_sets),
            to_binary_array(
                np.concatenate(shingle_sets),
                sizes_to_offsets([len(values) for values in shingle_sets]),
            ),
        ]


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Assign a `node` id to each distinct non-empty shingle set, keeping its smallest `doc_id`."""
    return (
        sketches.filter(col("n_shingles") > 0)
        .groupBy("fingerprint", "n_shingles", "sketch")
        .agg(F.min("doc_id").alias("doc_id"))
        .withColumn("node", monotonically_increasing_id())
    )


def _build_postings(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Index each node under just enough of its rarest values to share a posting list with every near-duplicate.

    The `typical` score rises with the frequency of a node's values, which favours an original over its duplicates.
    """
    values = nodes.select("node", "n_shingles", explode("sketch").alias("value"))
    shared_values = (
        values.groupBy("value").agg(count("*").alias("uses")).filter(col("uses") > 1)
    )
    by_node = (
        skew_safe_join(values, shared_values, "value")
        .groupBy("node", "n_shingles")
        .agg(sort_array(collect_list(struct("uses", "value"))).alias("shared"))
    )
    min_overlaps = similarity.least_overlaps
    size = col("n_shingles")
    prefix_length = (
        F.size("shared")
        + 1
        - get(lit(min_overlaps), least(size, lit(len(min_overlaps) - 1)).cast("int"))
    )
    log_frequency_sum = aggregate(
        "shared.uses", lit(0.0), lambda acc, frequency: acc + log(frequency)
    )
    return by_node.filter(prefix_length > 0).select(
        "node",
        "n_shingles",
        (log_frequency_sum / least(size, lit(similarity.sketch_size))).alias("typical"),
        explode(F.slice("shared.value", 1, prefix_length.cast("int"))).alias("value"),
    )


def _most_typical(column: str) -> Column:
    return max_by(column, struct("typical", column))


def _with_pivots(postings: DataFrame) -> DataFrame:
    """Add each posting list's `pivot` to its postings, dropping lists with a single member."""
    pivots = postings.groupBy("value").agg(
        _most_typical("node").alias("pivot"), count("*").alias("members")
    )
    return skew_safe_join(
        postings, pivots.filter(col("members") > 1).drop("members"), "value"
    )


def _recompute_shingle_sets(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Recompute `shingles` from text for the given nodes. Storing every set would double the corpus size."""
    nodes = materialize(nodes.select("node", "fingerprint", "doc_id"))
    texts = select_id_and_text(filter_by_doc_id(docs, nodes, "left_semi"))
    shingle_sets = map_batches(
        texts, _compute_shingles, "fingerprint binary, shingles binary", similarity
    )
    return (
        shingle_sets.dropDuplicates(["fingerprint"])
        .join(nodes, "fingerprint")
        .select("node", "shingles")
    )


def _tiled(members: DataFrame, block_nodes: int) -> DataFrame:
    """Assign members to tiles (`row`, `column`), pairing each probe once with every member of its group (`circle`).

    Probes are hashed into a group's first blocks and other members into the rest. A small group uses a single block.
    """
    is_probe = col("probe")
    block = col("block")
    other_block = col("other")
    weight = greatest(lit(BLOCK_SHINGLES // block_nodes), "n_shingles")
    probe_blocks, rest_blocks = (
        ceil(F.sum(weight * mask.cast("int")) / BLOCK_SHINGLES)
        for mask in (is_probe, ~is_probe)
    )
    block_counts = members.groupBy("circle").agg(
        probe_blocks.alias("probe_blocks"),
        when(F.sum(weight) > BLOCK_SHINGLES, rest_blocks)
        .otherwise(0)
        .alias("rest_blocks"),
    )
    node_hash = xxhash64("node")
    n_probe_blocks = col("probe_blocks")
    probe_block_id = when(
        is_probe | (col("rest_blocks") == 0), pmod(node_hash, n_probe_blocks)
    )
    n_paired_blocks = n_probe_blocks + when(is_probe, col("rest_blocks")).otherwise(0)
    return (
        skew_safe_join(members, block_counts.filter(n_probe_blocks > 0), "circle")
        .withColumn(
            "block",
            probe_block_id.otherwise(
                n_probe_blocks + pmod(node_hash, col("rest_blocks"))
            ),
        )
        .withColumn("other", explode(sequence(lit(0), n_paired_blocks - 1)))
        .select(
            *members.columns,
            block,
            least(block, other_block).alias("row"),
            greatest(block, other_block).alias("column"),
        )
    )


def _find_tile_edges(
    rows: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    node, label, block, row, column = (
        rows[name].to_numpy() for name in ("node", "label", "block", "row", "column")
    )
    data, bounds = flatten_bytes(rows["shingles"])
    tile = Tile(data.view(np.int64), np.diff(bounds) // 8, similarity)
    probe_mask = rows["probe"].to_numpy(zero_copy_only=False) & (block == row)
    return (
        (node[probe], node[match])
        for probe, match in tile.spanning_links(probe_mask, block == column, label)
    )


def _generate_edges(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[list]:
    edges = (
        edge
        for rows in groups(batches, "circle", "row", "column")
        for edge in _find_tile_edges(rows, similarity)
    )
    while chunk := list(islice(edges, LINKS_PER_BATCH)):
        yield list(zip(*chunk))


def _find_verified_edges(
    members: DataFrame,
    shingle_sets: DataFrame,
    similarity: SimilarityConfig,
    block_nodes: int,
) -> DataFrame:
    """Find edges that connect each `probe` to all its near-duplicates within its candidate group (`circle`)."""
    tile_keys = ["circle", "row", "column"]
    rows = (
        _tiled(members, block_nodes)
        .join(shingle_sets, "node")
        .repartition(*tile_keys)
        .sortWithinPartitions(*tile_keys)
    )
    return materialize(map_batches(rows, _generate_edges, EDGES_SCHEMA, similarity))


def _build_pivot_groups(postings: DataFrame) -> DataFrame:
    """Build one candidate group per pivot from all its posting lists, with the pivot as the only probe."""
    members = postings.select(
        col("pivot").alias("circle"), "node", "n_shingles"
    ).distinct()
    return members.withColumns(
        {"label": col("node"), "probe": col("node") == col("circle")}
    )


def _build_unresolved_groups(postings: DataFrame, pivot_edges: DataFrame) -> DataFrame:
    """Build candidate groups for posting lists whose members are not yet known to be connected.

    A node's `label` is the most typical node among itself and its neighbours. Lists whose pivots
    share a label form one group, and members with a different label are its probes.
    """
    nodes = postings.select(col("node").alias("dst"), "typical").distinct()
    neighbours = symmetrize_edges(pivot_edges).union(nodes.select("dst", "dst"))
    labels = (
        skew_safe_join(neighbours, nodes, "dst")
        .groupBy("src")
        .agg(_most_typical("dst"))
        .toDF("node", "label")
    )
    labelled = skew_safe_join(postings, labels, "node")
    list_stats = labelled.groupBy("value").agg(
        F.max(when(col("node") == col("pivot"), col("label"))).alias("circle"),
        (F.min("label") != F.max("label")).alias("mixed"),
    )
    members = skew_safe_join(labelled, list_stats.filter("mixed"), "value").select(
        "circle", "node", "n_shingles", "label"
    )
    return members.distinct().withColumn("probe", col("label") != col("circle"))


def _explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for batch in rebatch_by_bytes(batches, "shingles"):
        data, bounds = flatten_bytes(batch["shingles"])
        yield [
            np.repeat(batch["node"].to_numpy(), np.diff(bounds) // 8),
            data.view(np.int64),
        ]


def _prune_candidates(
    members: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Drop members that have too many unique (`private`) shingles to reach the similarity threshold.

    This runs in linear time and eliminates pages that share a template but each add their own content.
    """
    shingles = map_batches(
        shingle_sets.join(members, "node", "left_semi"),
        _explode_shingles,
        "node long, shingle long",
    )
    node_bounds = shingles.groupBy("shingle").agg(
        F.min("node").alias("node"), F.max("node").alias("last")
    )
    unique_counts = (
        node_bounds.filter(col("node") == col("last"))
        .groupBy("node")
        .agg(count("*").alias("private"))
    )
    with_counts = materialize(
        members.join(unique_counts, "node", "left").fillna({"private": 0})
    )
    group_mins = with_counts.groupBy("circle").agg(
        F.min("private").alias("fewest"), F.min("n_shingles").alias("smallest")
    )
    max_overlap = col("n_shingles") - col("private")
    min_union = col("n_shingles") + greatest("fewest", col("smallest") - max_overlap)
    return (
        skew_safe_join(with_counts, group_mins, "circle")
        .filter(100 * max_overlap >= percent * min_union)
        .select(members.columns)
    )


def _build_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Replace a partition's edges with an edge from each node to the smallest node in its local component."""
    edges = np.hstack(
        [
            np.zeros((2, 0), np.int64),
            *([batch["src"], batch["dst"]] for batch in batches),
        ]
    )
    nodes, endpoints = np.unique(edges, return_inverse=True)
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    yield [nodes, nodes[root]]


def _compress_paths(edges: DataFrame) -> DataFrame:
    """Shorten paths while preserving connectivity, so distributed connected components needs far fewer iterations."""
    return map_batches(
        edges.coalesce(edges.count() // LINKS_PER_TASK + 1),
        _build_star_edges,
        EDGES_SCHEMA,
    )


def _build_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig, block_nodes: int
) -> DataFrame:
    sketches = materialize(
        map_batches(
            select_id_and_text(docs), _compute_sketches, SKETCHED_SCHEMA, similarity
        ),
        HASH_WRITE_OPTIONS,
    )
    nodes = materialize(_deduplicate_sets(sketches), HASH_WRITE_OPTIONS)
    postings = materialize(_with_pivots(_build_postings(nodes, similarity)))
    shingle_sets = materialize(
        _recompute_shingle_sets(
            docs, nodes.join(postings, "node", "left_semi"), similarity
        ),
        HASH_WRITE_OPTIONS,
    )

    pivot_edges = _find_verified_edges(
        _build_pivot_groups(postings), shingle_sets, similarity, block_nodes
    )
    unresolved = materialize(
        _prune_candidates(
            materialize(_build_unresolved_groups(postings, pivot_edges)),
            shingle_sets,
            similarity.percent,
        )
    )
    edges = pivot_edges.union(
        _find_verified_edges(unresolved, shingle_sets, similarity, block_nodes)
    )

    components = connected_components(
        nodes.select("node", "fingerprint", "doc_id"), _compress_paths(edges)
    )
    min_doc_ids = components.groupBy("component").agg(F.min("doc_id").alias("smallest"))
    component_lookup = skew_safe_join(components, min_doc_ids, "component").select(
        "fingerprint", "smallest"
    )
    component_id = coalesce("smallest", "doc_id")
    return sketches.join(component_lookup, "fingerprint", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        col("doc_id").eqNullSafe(component_id).alias("kept"),
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_nodes: int = 1024,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the smallest id in the connected component) and `kept` per row.

    The full text is tokenized on ASCII whitespace, with A-Z lowercased. Shingles are
    compared by 64-bit hash. A task holds two blocks at a time, each with up to about `block_nodes` sets.

    Null or blank texts have no shingles, match nothing and are kept. Every input row produces an output row:
    identical rows get the same result, and rows that share an id are each evaluated on their own text. A row with a
    null id is kept only if all ids in its group are null. Other columns are ignored. Empty input gives empty output.
    """
    return materialize_and_clean_up(
        lambda: _build_duplicate_groups(
            docs.select("doc_id", "text"), similarity, block_nodes
        )
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns.

    Rows with the same id, including null, count as one document. If any of its texts is kept, its row
    with the longest text is returned. Empty input gives empty output.
    """
    doc_stats = (
        find_near_duplicate_groups(docs, similarity)
        .groupBy("doc_id")
        .agg(bool_or("kept"), count("*"))
    )
    dropped_or_repeated = materialize(
        doc_stats.toDF("doc_id", "kept", "rows").filter(
            ~col("kept") | (col("rows") > 1)
        )
    )
    unique_docs = filter_by_doc_id(docs, dropped_or_repeated, "left_anti")
    repeated_ids = dropped_or_repeated.filter("kept")
    if repeated_ids.isEmpty():
        return unique_docs
    longest_row = max_by(struct("*"), struct(length("text"), "text")).alias("row")
    return unique_docs.union(
        filter_by_doc_id(docs, repeated_ids, "left_semi")
        .groupBy("doc_id")
        .agg(longest_row)
        .select("row.*")
    )
