"""Traverse reply trees of arbitrary depth using pointer doubling.

Nodes are rows of `id` and `parent`, where the parent is null or the id of another row. Each iteration doubles
the distance spanned by a node's ancestor pointer `up`, so a chain of a million replies takes twenty iterations
and no tree is collected into a single task. A node becomes inactive once its pointer passes a root, which most
do immediately. If an iteration deactivates no nodes, only cycles and their descendants remain.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, struct, when

from crowdtape.functions.fields import null_to_zero
from crowdtape.operators.joins import union_all
from crowdtape.storage.scratch import Checkpoint


def _checkpoint_nodes(nodes: DataFrame) -> Checkpoint:
    return Checkpoint(nodes, climbing=count("up"))


def _should_continue(checkpoints: list[Checkpoint]) -> bool:
    *previous_counts, active_count = (
        checkpoint.measures["climbing"] for checkpoint in checkpoints
    )
    return active_count > 0 and active_count not in previous_counts


def find_roots(nodes: DataFrame) -> DataFrame:
    """Add each node's `root` and depth (`steps`). Both are null for nodes in a cycle and their descendants."""
    is_root = col("parent").isNull()
    initial_columns = {
        "up": col("parent"),
        "root": when(is_root, col("id")),
        "steps": when(is_root, 0),
    }
    checkpoints = [_checkpoint_nodes(nodes.withColumns(initial_columns))]
    current = checkpoints[0].rows
    while _should_continue(checkpoints):
        stride = 2 ** (len(checkpoints) - 1)
        ancestors = current.select(
            col("id").alias("up"), struct("up", "root", "steps").alias("above")
        )
        active_nodes = checkpoints[-1].rows.dropna(subset="up").join(ancestors, "up")
        steps = (col("above.steps") + stride).alias("steps")
        checkpoints.append(
            _checkpoint_nodes(
                active_nodes.select(*nodes.columns, "above.up", "above.root", steps)
            )
        )
        current = union_all(
            [
                *(
                    checkpoint.rows.filter(col("up").isNull())
                    for checkpoint in checkpoints[:-1]
                ),
                checkpoints[-1].rows,
            ]
        )
    return current.drop("up")


def sum_descendants(nodes: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Return the `height` and the sums of `value_cols` over all descendants for each non-leaf node with a root.

    Each node holds partial sums over itself and its descendants less than one stride below. Propagating them one
    stride up extends that ancestor's coverage to two strides, and a node's incoming contributions add up to its
    descendant totals. This avoids generating all ancestor-descendant pairs, which is quadratic in chain length.
    """

    def propagate_to_ancestors(iteration: int) -> DataFrame:
        height = (col("height") + 2**iteration).alias("height")
        return checkpoints[iteration].rows.select(
            col("up").alias("id"), height, *value_cols
        )

    aggregations = [
        F.max("height").alias("height"),
        *(F.sum(name).alias(name) for name in value_cols),
    ]
    children = nodes.dropna(subset="parent").select(
        "id", col("parent").alias("up"), lit(0).alias("height"), *value_cols
    )
    checkpoints = [_checkpoint_nodes(children)]
    while _should_continue(checkpoints):
        current = checkpoints[-1].rows
        ancestors = current.select(col("id").alias("up"), col("up").alias("next_up"))
        contributions = (
            propagate_to_ancestors(len(checkpoints) - 1)
            .groupBy("id")
            .agg(struct(*aggregations).alias("received"))
        )
        updated = (
            current.join(ancestors, "up")
            .join(contributions, "id", "left")
            .select(
                "id",
                col("next_up").alias("up"),
                greatest("height", "received.height").alias("height"),
                *(
                    (col(name) + null_to_zero(f"received.{name}")).alias(name)
                    for name in value_cols
                ),
            )
        )
        checkpoints.append(_checkpoint_nodes(updated))
    subtrees = (
        union_all(map(propagate_to_ancestors, range(len(checkpoints))))
        .groupBy("id")
        .agg(*aggregations)
    )
    return subtrees.join(checkpoints[-1].rows, "id", "left_anti")
