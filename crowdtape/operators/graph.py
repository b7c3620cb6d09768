"""Graph algorithms on edge DataFrames with columns `src`, `dst` and, for weighted algorithms, `weight`.

Steps use joins and partial aggregations, so the neighbours of high-degree nodes are never collected into a list.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from crowdtape.operators.joins import skew_safe_join
from crowdtape.session import register_pickle_by_value
from crowdtape.storage.scratch import Checkpoint, materialize, staged

register_pickle_by_value(__name__)

# Task-local k-core pruning only considers nodes whose degree is at most this multiple of k.
FRAGILE_FACTOR = 8


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    reverse = struct(col("dst").alias("src"), col("src").alias("dst"))
    return edges.select(
        inline(array(struct("src", "dst"), reverse)), *edges.drop("src", "dst").columns
    )


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each `node` with its total incoming weight (`received`) and weighted PageRank (`rank`). Ranks sum to 1.

    Nodes get numeric IDs up front, so iterations shuffle no names. Dangling nodes (no outgoing edges) distribute
    their rank uniformly across all nodes. Their total rank is collected while each iteration is checkpointed.
    """
    edges = materialize(edges)
    outgoing = edges.select(
        col("src").alias("node"), col("weight").alias("sent"), lit(0).alias("received")
    )
    nodes = Checkpoint(
        outgoing.union(edges.select("dst", lit(0), "weight"))
        .groupBy("node")
        .agg(F.sum("sent").alias("sent"), F.sum("received").alias("received"))
        .withColumns(
            {"number": monotonically_increasing_id(), "dead_end": col("sent") == 0}
        ),
        count=count("*"),
        dead_ends=count_if("dead_end"),
    )
    source_nodes = nodes.rows.select(
        col("node").alias("src"), col("number").alias("source"), "sent"
    )
    transitions = materialize(
        edges.join(source_nodes, "src")
        .join(nodes.rows.select(col("node").alias("dst"), "number", "dead_end"), "dst")
        .select(
            "source", "number", "dead_end", (col("weight") / col("sent")).alias("share")
        )
        # Add zero-weight self-loops so nodes without incoming edges stay in the result.
        .union(nodes.rows.select("number", "number", "dead_end", lit(0.0)))
    )

    num_nodes = nodes.measures["count"] or 1
    dangling_mass = nodes.measures["dead_ends"] / num_nodes
    ranks = Checkpoint(nodes.rows.select("number", lit(1 / num_nodes).alias("rank")))
    for _ in range(iterations):
        base_rank = (1 - damping + damping * dangling_mass) / num_nodes
        ranks.advance(
            transitions.join(
                ranks.rows.select(col("number").alias("source"), "rank"),
                "source",
                "left",
            )
            .groupBy("number", "dead_end")
            .agg(
                (base_rank + damping * F.sum(col("rank") * col("share"))).alias("rank")
            ),
            stranded=F.sum(when(col("dead_end"), col("rank"))),
        )
        dangling_mass = ranks.measures["stranded"] or 0.0
    return nodes.rows.join(ranks.rows, "number").select("node", "received", "rank")


def _find_low_degree_nodes(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Yield nodes with degree below `k`, including those that drop below `k` as removals cascade within a batch."""
    for batch in batches:
        adjacency = dict(
            zip(batch["node"].to_pylist(), map(set, batch["neighbours"].to_pylist()))
        )
        to_remove = [
            node for node, neighbours in adjacency.items() if len(neighbours) < k
        ]
        for node in to_remove:
            for neighbour in (
                other
                for other in adjacency[node]
                if other in adjacency and other != node
            ):
                adjacency[neighbour].discard(node)
                if len(adjacency[neighbour]) == k - 1:
                    to_remove.append(neighbour)
        yield pa.record_batch({"node": pa.array(to_remove, batch["node"].type)})


def k_core(edges: DataFrame, k: int) -> DataFrame:
    """Return `node`, `core_degree` and original `degree` for the maximal subgraph with all degrees at least `k`.

    Edge direction and duplicates are ignored. Nodes with degree below `k` are pruned with their edges until none
    remain. Between shuffles, each task prunes as many of its low-degree nodes as it can locally.
    """

    def compute_degrees(edges_df: DataFrame) -> DataFrame:
        return edges_df.groupBy("src").agg(count("*").alias("degree"))

    core_edges = Checkpoint(symmetrize_edges(edges.select("src", "dst")).distinct())
    num_below_k = count_if(col("degree") < k)
    initial_degrees = materialize(compute_degrees(core_edges.rows))
    degrees = Checkpoint(initial_degrees, weak=num_below_k)
    while degrees.measures["weak"]:
        candidate_edges = core_edges.rows.join(
            degrees.rows.filter(col("degree") <= FRAGILE_FACTOR * k), "src", "left_semi"
        )
        adjacency = candidate_edges.groupBy(col("src").alias("node")).agg(
            collect_list("dst").alias("neighbours")
        )
        with staged(
            edges.sparkSession,
            adjacency.mapInArrow(
                partial(_find_low_degree_nodes, k=k), adjacency.select("node").schema
            ),
        ) as pruned_nodes:
            remaining_edges = core_edges.rows.join(
                pruned_nodes.toDF("src"), "src", "left_anti"
            )
            core_edges.advance(
                remaining_edges.join(pruned_nodes.toDF("dst"), "dst", "left_anti")
            )
        degrees.advance(compute_degrees(core_edges.rows), weak=num_below_k)
    return degrees.rows.toDF("node", "core_degree").join(
        initial_degrees.toDF("node", "degree"), "node"
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each `node` with `component`, the smallest node in its connected component (possibly itself).

    Alternates the large-star and small-star steps of Kiveris et al. (SoCC 2014). Each component converges to a
    star centred on its smallest node, in a number of iterations polylogarithmic in the component size.
    """

    def aggregate_neighbours(edges_df: DataFrame) -> DataFrame:
        return edges_df.groupBy("src").agg(
            least("src", F.min("dst")).alias("smallest"), count("*").alias("degree")
        )

    src = col("src")
    dst = col("dst")
    smallest = col("smallest")
    num_unconverged = count_if((smallest < src) & (col("degree") > 1))
    current_edges = Checkpoint(
        symmetrize_edges(edges.select("src", "dst").filter(src != dst)).distinct()
    )
    neighbour_stats = Checkpoint(
        aggregate_neighbours(current_edges.rows), unsettled=num_unconverged
    )
    while neighbour_stats.measures["unsettled"]:
        large_star = (
            current_edges.rows.filter(dst > src)
            .join(neighbour_stats.rows, "src")
            .select(dst.alias("src"), smallest.alias("dst"))
        )
        min_neighbours = aggregate_neighbours(large_star).drop("degree")
        small_star = (
            skew_safe_join(large_star, min_neighbours, "src")
            .select("dst", "smallest")
            .union(min_neighbours)
            .toDF("src", "dst")
        )
        current_edges.advance(
            symmetrize_edges(small_star.filter(src != dst)).distinct()
        )
        neighbour_stats.advance(
            aggregate_neighbours(current_edges.rows), unsettled=num_unconverged
        )
    components = neighbour_stats.rows.select(
        src.alias("node"), smallest.alias("component")
    )
    return nodes.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
