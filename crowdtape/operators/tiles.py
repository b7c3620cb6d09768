"""Compare daily ticker time series pairwise using block matrix operations.

Series with similar date ranges are grouped into blocks. Each task compares two blocks in NumPy and returns only
the top matches. Block pairs with too little overlap in time are skipped. The cost depends only on the number of
tickers, and the full cross join is never materialized.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    concat_ws,
    explode,
    floor,
    greatest,
    least,
    pmod,
    xxhash64,
)

from crowdtape.session import register_pickle_by_value
from crowdtape.storage.scratch import materialize

register_pickle_by_value(__name__)

BLOCK_SIZE = 1000
PERIOD_DAYS = 91
RANKING_DECIMALS = 9

BlockComparator = Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]


def _plan_blocks(buckets: list[Row], min_days: int, block_size: int) -> list[tuple]:
    """Return each date-range bucket's key, first block, block count and the blocks that may overlap by `min_days`."""
    block_counts = [math.ceil(bucket.series / block_size) for bucket in buckets]
    block_ranges = [
        range(stop - count, stop)
        for count, stop in zip(block_counts, accumulate(block_counts))
    ]

    def find_overlapping_blocks(bucket: Row) -> list[int]:
        overlaps = (
            min(bucket.last, other.last) - max(bucket.first, other.first) + 1
            for other in buckets
        )
        return [
            block
            for days, blocks in zip(overlaps, block_ranges)
            if days >= min_days
            for block in blocks
        ]

    return [
        (bucket.era, blocks.start, len(blocks), find_overlapping_blocks(bucket))
        for bucket, blocks in zip(buckets, block_ranges)
    ]


def compare_in_tiles(
    series: DataFrame,
    compare: BlockComparator,
    schema: str,
    min_days: int,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Apply `compare(left, right)` to every ordered pair of blocks whose `days` may overlap by at least `min_days`.

    Each block is sorted by its unique `ticker`. Series are bucketed by their first and last quarter (the `era`
    column), and one row per bucket is collected to the driver.
    """
    first_day = array_min("days")
    last_day = array_max("days")
    bucket_key = concat_ws(
        " ", floor(first_day / PERIOD_DAYS), floor(last_day / PERIOD_DAYS)
    )
    series = materialize(series.withColumn("era", bucket_key))
    buckets = (
        series.groupBy("era")
        .agg(F.count("*"), F.min(first_day), F.max(last_day))
        .toDF("era", "series", "first", "last")
    )
    block_plan = _plan_blocks(buckets.collect(), min_days, block_size)
    plan_df = series.sparkSession.createDataFrame(
        block_plan, "era string, start long, blocks long, partners array<long>"
    )

    def compare_tile(tile: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        left, right = (
            pdf[pdf["block"] == block].sort_values("ticker", ignore_index=True)
            for block in tile
        )
        if left.empty or right.empty:
            return pd.DataFrame()
        return (
            compare(left, right)
            if tile[0] == tile[1]
            else pd.concat([compare(left, right), compare(right, left)])
        )

    return (
        series.join(plan_df, "era")
        .withColumn("block", col("start") + pmod(xxhash64("ticker"), col("blocks")))
        .select(*series.columns, "block", explode("partners").alias("other"))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .repartition(
            sum(count * len(overlapping) for *_, count, overlapping in block_plan) // 2
            + 1,
            "low",
            "high",
        )
        .groupBy("low", "high")
        .applyInPandas(compare_tile, schema)
    )


def top_n_indices(scores: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return row and column indices of the top `n` scores per row. Skip NaN and break ties by lowest column index."""
    col_indices = np.argsort(-scores.round(RANKING_DECIMALS), axis=1, kind="stable")[
        :, :n
    ]
    row_indices = np.broadcast_to(np.arange(len(scores))[:, None], col_indices.shape)
    is_valid = ~np.isnan(scores[row_indices, col_indices])
    return row_indices[is_valid], col_indices[is_valid]
