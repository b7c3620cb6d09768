"""Aggregate vote-weighted mean sentiment from additive partial sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

MEASURE_COLUMNS = ("sentiment", "count", "weight_sum")
SUM_COLUMNS = ("count", "weight_sum", "weighted_sum")


def aggregate_sentiment_sums(scored_df: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute `count`, `weight_sum` and `weighted_sum` per group from the `s` and `weight` columns.

    Partial aggregation runs before the shuffle, so a high-volume ticker does not cause skew.
    """
    return scored_df.groupBy(*keys).agg(
        count("*").alias("count"),
        F.sum("weight").alias("weight_sum"),
        F.sum(col("s") * col("weight")).alias("weighted_sum"),
    )


def sum_aggregates() -> list[Column]:
    """Return aggregate expressions that roll up `aggregate_sentiment_sums` output to a coarser grain."""
    return [F.sum(name).alias(name) for name in SUM_COLUMNS]


def weighted_mean() -> Column:
    """Compute weighted mean sentiment from the sum columns, or null if the total weight is zero."""
    return try_divide("weighted_sum", "weight_sum")


def roll_up_sentiment(scored_df: DataFrame, *keys: str) -> DataFrame:
    """Compute vote-weighted `sentiment`, `count` (including zero-weight rows) and `weight_sum` per group."""
    return aggregate_sentiment_sums(scored_df, *keys).select(
        *keys, weighted_mean().alias("sentiment"), "count", "weight_sum"
    )
