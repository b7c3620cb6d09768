"""Per-group isotonic regression of success rates using the pool adjacent violators algorithm (PAVA).

Adjacent violators can be pooled in any order, so points are first pooled in parallel within each sorted Arrow
batch. The pools are then merged recursively, leaving only a few for a final pass over each group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from crowdtape.session import register_pickle_by_value
from crowdtape.storage.scratch import Checkpoint

register_pickle_by_value(__name__)

POOLED_POINTS_SCHEMA = (
    "group string, x double, trials long, successes long, pool double, rate double"
)


def _pool(points: pd.DataFrame) -> pd.DataFrame:
    """Run PAVA, adding `pool` (the pool's first `x`) and `rate` (its success rate, non-decreasing in `x`)."""
    points = points.sort_values("x")
    pools: list[tuple[int, int, int]] = []
    for start, (trials, successes) in enumerate(
        zip(points["trials"].tolist(), points["successes"].tolist())
    ):
        while pools and pools[-1][2] * trials >= successes * pools[-1][1]:
            start, prev_trials, prev_successes = pools.pop()
            trials = trials + prev_trials
            successes = successes + prev_successes
        pools.append((start, trials, successes))
    starts, trials, successes = np.array(pools).T
    lengths = np.diff(starts, append=len(points))
    return points.assign(
        pool=np.repeat(points["x"].to_numpy()[starts], lengths),
        rate=np.repeat(successes / trials, lengths),
    )


def _pool_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for _, points in batch.groupby("group"):
            yield _pool(points)


def rising_rates(points: DataFrame, few_pools: int = 10_000) -> DataFrame:
    """Add the isotonic fit `rate` to rows of `group`, `x` (unique per group), `trials` and `successes`.

    Within each group, the fitted rates minimize squared error subject to being non-decreasing in `x`.
    """
    sorted_points = points.repartitionByRange("group", "x").sortWithinPartitions(
        "group", "x"
    )
    pooled = Checkpoint(
        sorted_points.mapInPandas(_pool_batches, POOLED_POINTS_SCHEMA).drop("rate"),
        points=count("*"),
        pools=count_if(col("x") == col("pool")),
    )
    pools = pooled.rows.groupBy("group", col("pool").alias("x")).agg(
        F.sum("trials").alias("trials"), F.sum("successes").alias("successes")
    )
    if few_pools < pooled.measures["pools"] <= pooled.measures["points"] / 2:
        fitted = rising_rates(pools, few_pools)
    else:
        fitted = pools.groupBy("group").applyInPandas(_pool, POOLED_POINTS_SCHEMA)
    return pooled.rows.join(
        fitted.select("group", col("x").alias("pool"), "rate"), ["group", "pool"]
    ).drop("pool")
