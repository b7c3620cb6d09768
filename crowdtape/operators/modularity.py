"""Detect connected communities in a weighted graph by modularity optimization.

Communities grow by repeated graph contraction, as in the Louvain method (Blondel et al., 2008). To choose merges
in parallel, each pass selects half of the communities by hash; each may merge into one neighbour from the other
half. Every contraction shrinks the graph, and the result is deterministic.

Every pass shuffles the edges, so each edge is stored only once and uses numeric node IDs instead of names.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from crowdtape.functions.sentiment import TOLERANCE
from crowdtape.operators.graph import symmetrize_edges, connected_components
from crowdtape.operators.joins import skew_safe_join
from crowdtape.storage.scratch import Checkpoint, materialize

# Contraction converges when the best merges of all communities combined would add less than this relative gain.
MIN_POTENTIAL_GAIN = 0.1
# Refinement converges when a pass improves modularity by less than this fraction.
MIN_GAIN = 0.02
# A pass can stall by chance depending on which half may move, so stop only after this many consecutive stalls.
MAX_STALLED_PASSES = 8


@dataclass(frozen=True)
class _GraphLevel:
    """A graph with numeric node IDs and each edge stored once. `nodes` has `node`, `name` and `strength` columns."""

    edges: DataFrame
    nodes: DataFrame
    total: float
    modularity: float


def _build_level(edges: DataFrame, nodes: Checkpoint) -> _GraphLevel:
    endpoints = least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    merged_edges = Checkpoint(
        edges.groupBy(*endpoints)
        .agg(F.sum("weight").alias("weight"))
        .sortWithinPartitions("src", "dst"),
        between=F.sum(when(col("src") != col("dst"), col("weight"))),
    )
    internal_strength = (nodes.measures["total"] or 0) - 2 * (
        merged_edges.measures["between"] or 0
    )
    total = nodes.measures["total"] or 1.0
    return _GraphLevel(
        merged_edges.rows,
        nodes.rows,
        total,
        internal_strength / total - (nodes.measures["squares"] or 0) / total**2,
    )


def _checkpoint_nodes(nodes: DataFrame) -> Checkpoint:
    return Checkpoint(
        nodes, total=F.sum("strength"), squares=F.sum(col("strength") ** 2)
    )


def _build_initial_level(edges: DataFrame) -> _GraphLevel:
    """Build the uncontracted graph. Node IDs follow name order, so tie-breaking by ID is the same as by name."""
    edges = materialize(edges.select("src", "dst", "weight"))
    nodes = _checkpoint_nodes(
        symmetrize_edges(edges)
        .groupBy(col("src").alias("name"))
        .agg(F.sum("weight").cast("double").alias("strength"))
        .orderBy("name")
        .withColumn("node", monotonically_increasing_id())
    )
    for endpoint in ("src", "dst"):
        node_ids = nodes.rows.select(col("name").alias(endpoint), "node")
        edges = (
            edges.join(node_ids, endpoint)
            .drop(endpoint)
            .withColumnRenamed("node", endpoint)
        )
    return _build_level(edges, nodes)


def _may_move(iteration: int) -> Column:
    """Return whether a node may move in this pass. Hashes the name because node IDs depend on partitioning."""
    return xxhash64("name", lit(iteration)) < 0


def _remap_nodes(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    targets = merges.select(col("src").alias(column), "target")
    return (
        df.join(targets, column, "left")
        .withColumn(column, coalesce("target", column))
        .drop("target")
    )


def _contract(level: _GraphLevel, merges: DataFrame) -> _GraphLevel:
    """Contract the graph by merging each `src` in `merges` into its `target` and dropping self-loops."""
    target_name = F.max(when(col("node") == col("former"), col("name")))
    nodes = (
        _remap_nodes(level.nodes.withColumn("former", col("node")), "node", merges)
        .groupBy("node")
        .agg(target_name.alias("name"), F.sum("strength").alias("strength"))
    )
    edges = _remap_nodes(_remap_nodes(level.edges, "src", merges), "dst", merges)
    return _build_level(
        edges.filter(col("src") != col("dst")), _checkpoint_nodes(nodes)
    )


def _find_best_merges(level: _GraphLevel, iteration: int) -> Checkpoint:
    """Find each community's best merge `target` for this pass, if any.

    The `prospect` metric is the potential modularity gain regardless of which communities may move.
    """
    nodes = level.nodes.select("node", "strength", _may_move(iteration))
    gain = col("gain")
    movable_endpoint = when(col("src_moves"), col("src")).otherwise(col("dst"))
    merge_source = when(col("src_moves") != col("dst_moves"), movable_endpoint).alias(
        "mover"
    )
    gains = (
        level.edges.filter(col("src") != col("dst"))
        .join(nodes.toDF("src", "own", "src_moves"), "src")
        .join(nodes.toDF("dst", "other", "dst_moves"), "dst")
        .select(
            "src",
            "dst",
            merge_source,
            (col("weight") - col("own") * col("other") / level.total).alias("gain"),
        )
    )
    target = max_by("dst", when(col("mover") == col("src"), struct(gain, "dst")))
    best_merges = (
        symmetrize_edges(gains.filter(gain > 0))
        .groupBy("src")
        .agg(target.alias("target"), F.max(gain).alias("gain"))
    )
    return Checkpoint(best_merges, prospect=F.sum(gain) / level.total)


def _move_nodes(graph: _GraphLevel, membership: DataFrame, iteration: int) -> DataFrame:
    """Select half of the nodes and assign each to its current or a neighbouring community by best modularity gain."""
    community_strengths = membership.groupBy(col("group").alias("choice")).agg(
        F.sum("strength").alias("group_strength")
    )
    movable_nodes = graph.nodes.filter(_may_move(iteration)).select(
        col("node").alias("src")
    )
    candidate_weights = (
        symmetrize_edges(graph.edges)
        .join(movable_nodes, "src", "left_semi")
        .join(membership.select(col("node").alias("dst"), "group"), "dst")
        .select("src", "group", "weight")
        .union(membership.select("node", "group", lit(0)))
        .groupBy(col("src").alias("node"), col("group").alias("choice"))
        .agg(F.sum("weight").alias("weight"))
    )
    is_current_community = col("choice") == col("group")
    strength_without_node = col("group_strength") - when(
        is_current_community, col("strength")
    ).otherwise(0.0)
    gain = col("weight") - col("strength") * strength_without_node / graph.total
    return (
        skew_safe_join(
            candidate_weights.join(membership, "node"), community_strengths, "choice"
        )
        .groupBy("node", "strength")
        .agg(
            max_by("choice", struct(gain, is_current_community, "choice")).alias(
                "group"
            )
        )
    )


def _get_internal_edges(graph: _GraphLevel, membership: DataFrame) -> DataFrame:
    """Return the edges with both endpoints in the same community."""
    labels = membership.select("node", "group")
    return graph.edges.join(labels.toDF("src", "group"), "src").join(
        labels.toDF("dst", "group"), ["dst", "group"]
    )


def _modularity(graph: _GraphLevel, membership: DataFrame) -> float:
    (internal_weight,) = (
        _get_internal_edges(graph, membership).agg(F.sum("weight")).first()
    )
    (sum_of_squares,) = (
        membership.groupBy("group")
        .agg((F.sum("strength") ** 2).alias("square"))
        .agg(F.sum("square"))
        .first()
    )
    return (
        2 * (internal_weight or 0) / graph.total
        - (sum_of_squares or 0) / graph.total**2
    )


def _refine(graph: _GraphLevel, membership: DataFrame, modularity: float) -> DataFrame:
    """Move individual nodes until convergence, then split disconnected communities, which never lowers modularity."""
    for iteration in itertools.count(-1, -1):
        new_membership = materialize(_move_nodes(graph, membership, iteration))
        gain = _modularity(graph, new_membership) - modularity
        if gain > TOLERANCE:
            membership = new_membership
            modularity = modularity + gain
        if gain <= MIN_GAIN * abs(modularity) + TOLERANCE:
            break
    return connected_components(graph.nodes, _get_internal_edges(graph, membership))


def detect_communities(edges: DataFrame) -> DataFrame:
    """Return each `node` of an undirected weighted graph with its `strength` (weighted degree) and community (`group`)."""
    graph = level = _build_initial_level(edges)
    membership = Checkpoint(
        graph.nodes.select("node", "strength", col("node").alias("group"))
    )
    stalled_passes = 0
    for iteration in itertools.count():
        best_merges = _find_best_merges(level, iteration)
        if stalled_passes == MAX_STALLED_PASSES or (
            best_merges.measures["prospect"] or 0.0
        ) <= MIN_POTENTIAL_GAIN * max(level.modularity, 0.0):
            break
        merges = best_merges.rows.filter(col("target").isNotNull())
        contracted = _contract(level, merges)
        # Merges that improve modularity individually can reduce it when combined. Skip the pass in that case.
        if contracted.modularity > level.modularity:
            level, stalled_passes = contracted, 0
            membership.advance(_remap_nodes(membership.rows, "group", merges))
        else:
            stalled_passes += 1
    names = graph.nodes.select("node", "name").toDF("component", "group")
    refined = _refine(graph, membership.rows, level.modularity).join(names, "component")
    return materialize(
        refined.select(col("name").alias("node"), col("strength").cast("long"), "group")
    )
