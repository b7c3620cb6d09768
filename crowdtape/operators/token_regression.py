"""Ridge regression with one binary feature per token and an unpenalized intercept.

The normal equations are solved by conjugate gradient, with one pass over the examples per iteration. Frequent
tokens tend to co-occur, so plain gradient methods need hundreds of passes to converge. Preconditioning with the
exact normal equations of the most frequent tokens reduces that to one or two dozen.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode_outer,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

from crowdtape.functions.fields import null_to_zero
from crowdtape.operators.vectors import sum_over_batches
from crowdtape.session import register_pickle_by_value
from crowdtape.storage.scratch import Checkpoint, staged

register_pickle_by_value(__name__)

# Maximum number of coefficients fitted, and therefore broadcast, at a time: 16 MiB of doubles.
MAX_BLOCK_TOKENS = 2**21
COMMON_TOKENS = 512
MAX_ITERATIONS = 500
# Approximate upper bound on each coefficient's distance from the optimum for its block.
CONVERGENCE_TOLERANCE = 1e-4


class _SparseDesignMatrix:
    """One batch of the binary design matrix in coordinate (COO) format.

    A slot is a feature index. Slot 0 is the intercept and is set for every example.
    """

    def __init__(self, batch: pa.RecordBatch):
        self.rows = batch["slots"].value_parent_indices().to_numpy()
        self.slots = batch["slots"].flatten().to_numpy()
        self.targets = batch["target"].to_numpy()

    def per_slot(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-example values for each feature (`X.T @ values`)."""
        return np.bincount(self.slots, values[self.rows])

    def predict(self, weights: np.ndarray) -> np.ndarray:
        """Sum the feature weights for each example (`X @ weights`)."""
        return np.bincount(self.rows, weights[self.slots])

    def corner(self, size: int) -> np.ndarray:
        """Return the flattened Gram matrix of the first `size` features."""
        dense = np.zeros((len(self.targets), size), np.float32)
        mask = self.slots < size
        dense[self.rows[mask], self.slots[mask]] = 1
        return (dense.T @ dense).ravel()


def _sum_over_design_batches(
    examples: DataFrame,
    size: int,
    batch_fn: Callable[[_SparseDesignMatrix], np.ndarray],
) -> np.ndarray:
    return sum_over_batches(
        examples, size, lambda batch: batch_fn(_SparseDesignMatrix(batch))
    )


def _solve(examples: DataFrame, size: int, penalty: float) -> np.ndarray:
    """Solve for the optimal weight of each feature, given rows of `slots` and `target`."""
    num_common = min(COMMON_TOKENS, size)
    penalties = np.r_[0.0, np.full(size - 1, penalty)]
    diagonal = penalties + _sum_over_design_batches(
        examples, size, lambda design: np.bincount(design.slots)
    )
    gram = _sum_over_design_batches(
        examples, num_common**2, lambda design: design.corner(num_common)
    ).reshape(num_common, num_common)
    # Avoid `inv`: the threaded LU in some OpenBLAS builds deadlocks in a process that has forked to start the JVM.
    gram_inverse = np.linalg.pinv(
        gram + np.diag(penalties[:num_common]), hermitian=True
    )

    def apply_hessian(direction: np.ndarray) -> np.ndarray:
        broadcast = examples.sparkSession.sparkContext.broadcast(direction)
        product = _sum_over_design_batches(
            examples,
            size,
            lambda design: design.per_slot(design.predict(broadcast.value)),
        )
        broadcast.destroy()
        return product + penalties * direction

    weights, direction, rho = np.zeros(size), np.zeros(size), 1.0
    residual = _sum_over_design_batches(
        examples, size, lambda design: design.per_slot(design.targets)
    )
    for _ in range(MAX_ITERATIONS):
        # The penalty is a lower bound on the curvature, so the residual bounds the distance to the optimum.
        if np.linalg.norm(residual) <= CONVERGENCE_TOLERANCE * penalty:
            return weights
        preconditioned = np.r_[
            gram_inverse @ residual[:num_common],
            residual[num_common:] / diagonal[num_common:],
        ]
        direction, rho = (
            preconditioned + direction * (residual @ preconditioned) / rho,
            residual @ preconditioned,
        )
        hessian_product = apply_hessian(direction)
        step_size = rho / (direction @ hessian_product)
        weights = weights + step_size * direction
        residual = residual - step_size * hessian_product
    raise ArithmeticError(f"The regression did not converge in {MAX_ITERATIONS} steps")


def fit_token_ridge(
    examples: DataFrame,
    min_examples: int,
    penalty: float,
    block_tokens: int = MAX_BLOCK_TOKENS,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Fit a weight for each token that appears in at least `min_examples` rows.

    Takes rows of `id`, distinct `tokens` and `target`, and returns `token`, `examples` and `weight`.

    A vocabulary of up to `block_tokens` is fitted at once. A larger one is hashed into blocks of that size and
    fitted by block coordinate descent: each block is refitted on the residuals of the others, until every
    weight changes by less than `tolerance`.
    """
    if penalty <= 0:
        raise ValueError("The penalty must be positive")
    spark = examples.sparkSession
    example_tokens = examples.select(
        "id", "target", explode_outer("tokens").alias("token")
    )
    token_counts = (
        example_tokens.dropna(subset="token")
        .groupBy("token")
        .agg(count("*").alias("examples"))
    )
    state = Checkpoint(
        token_counts.filter(col("examples") >= min_examples), tokens=count("*")
    )
    num_blocks = max(math.ceil(state.measures["tokens"] / block_tokens), 1)
    frequency_window = Window.partitionBy("block").orderBy(desc("examples"), "token")
    state.advance(
        state.rows.withColumn("block", pmod(xxhash64("token"), lit(num_blocks)))
        .withColumn("slot", row_number().over(frequency_window))
        .withColumn("weight", lit(0.0))
    )

    blocks = sorted(state.rows.groupBy("block").count().collect())
    num_converged = 0
    for block, num_tokens in itertools.cycle(blocks):
        in_block = col("block") == block
        partial_residual = F.max("target") - null_to_zero(
            F.sum(when(~in_block, col("weight")))
        )
        slots = array_append(collect_list(when(in_block, col("slot"))), 0)
        block_examples = (
            example_tokens.join(state.rows, "token", "left")
            .groupBy("id")
            .agg(partial_residual.alias("target"), slots.alias("slots"))
        )
        with staged(spark, block_examples.drop("id")) as design:
            fitted = pa.table(
                {
                    "slot": np.arange(num_tokens + 1),
                    "fitted": _solve(design, num_tokens + 1, penalty),
                }
            )
        refitted = state.rows.join(
            spark.createDataFrame(fitted).withColumn("block", lit(block)),
            ["block", "slot"],
            "left",
        )
        updates = {
            "weight": coalesce("fitted", "weight"),
            "moved": F.abs(col("fitted") - col("weight")),
        }
        state.advance(
            refitted.withColumns(updates).drop("fitted"), moved=F.max("moved")
        )
        num_converged = num_converged + 1 if state.measures["moved"] < tolerance else 1
        if num_converged >= len(blocks):
            break
    return state.rows.select("token", "examples", "weight")
