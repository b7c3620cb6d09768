"""Estimates from fixed-size summaries: distinct author counts, vote quantiles, heavy hitters and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    shiftrightunsigned,
    trunc,
    when,
    xxhash64,
)

from crowdtape.operators.ordered import top_n
from crowdtape.operators.rollup import roll_up_sentiment
from crowdtape.storage.scratch import materialize

# 2^14 HyperLogLog registers give a standard error under 1% using at most 8 KiB (less for small sets).
SKETCH_BITS = 14
# The rank error of an approximate quantile is at most the group size divided by this value.
QUANTILE_ACCURACY = 2000


def build_daily_author_sketches(mentions: DataFrame) -> DataFrame:
    """Build a mention count and mergeable HyperLogLog author `sketch` per ticker and day, ignoring null authors."""
    daily_groups = mentions.dropna(subset="author").groupBy("ticker", "date")
    return daily_groups.agg(
        count("*").alias("mentions"),
        hll_sketch_agg("author", SKETCH_BITS).alias("sketch"),
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into exact mention counts and approximate distinct author counts per ticker.

    Results are reported at the `day`, `week` and `all` grains.
    """
    grain = col("grain")
    period = when(grain == "day", col("date")).when(
        grain == "week", trunc("date", "week")
    )
    return (
        sketches.withColumn("grain", explode(lit(["day", "week", "all"])))
        .withColumn("period", period)
        .groupBy("grain", "ticker", "period")
        .agg(
            coalesce("period", F.min("date")).alias("period_start"),
            F.sum("mentions").alias("mentions"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("authors"),
        )
        .drop("period")
    )


def estimate_vote_quantiles(mentions: DataFrame) -> DataFrame:
    """Compute the exact item count and maximum votes, plus approximate p50, p90 and p99 votes, per ticker and kind."""
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    summary = mentions.groupBy("ticker", "kind").agg(
        count("*").alias("items"),
        F.max("score").alias("max_votes"),
        percentile_approx("score", list(percentiles.values()), QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    return summary.withColumns(
        {name: col("quantiles")[index] for index, name in enumerate(percentiles)}
    ).drop("quantiles")


def find_weekly_heavy_hitters(mentions: DataFrame, percent: int = 1) -> DataFrame:
    """Return the tickers that account for at least `percent` percent of a week's mentions.

    Week and ticker cardinality is low enough for exact partial aggregation in every task, which costs no more
    than a frequency sketch and has no approximation error.
    """
    return (
        mentions.groupBy(trunc("date", "week").alias("week_start"), "ticker")
        .agg(count("*").alias("mentions"))
        .withColumn(
            "week_mentions", F.sum("mentions").over(Window.partitionBy("week_start"))
        )
        .filter(col("mentions") * 100 >= col("week_mentions") * percent)
    )


def priority_sample(mentions: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to `sample_size` mentions per ticker, adjusting `weight` so that weighted sums stay unbiased.

    Uses priority sampling (Duffield, Lund and Thorup, JACM 2007): high-weight items are always included, and
    the rest are selected using a hash of the item key. Sampling is deterministic and does not use sentiment.
    """
    uniform = (shiftrightunsigned(xxhash64("kind", "id"), 11) + 1) / float(2**53)
    prioritized = mentions.withColumn("priority", col("weight") / uniform)
    candidates = top_n(
        prioritized, ["ticker"], [desc("priority"), "kind", "id"], sample_size + 1
    )
    priority_threshold = F.max(when(col("rank") > sample_size, col("priority"))).over(
        Window.partitionBy("ticker")
    )
    return candidates.withColumn(
        "weight", greatest("weight", priority_threshold)
    ).filter(col("rank") <= sample_size)


def estimate_sentiment_from_sample(
    scored_mentions: DataFrame, sample_size: int = 400
) -> DataFrame:
    """Estimate each ticker's sentiment from a priority sample, with counts of positive-weight and sampled items."""
    weighted_mentions = materialize(
        scored_mentions.filter(col("weight") > 0).select(
            "ticker", "kind", "id", "weight", "s"
        )
    )
    estimates = roll_up_sentiment(
        priority_sample(weighted_mentions, sample_size), "ticker"
    ).select(
        "ticker", col("count").alias("sampled"), col("sentiment").alias("estimate")
    )
    return (
        weighted_mentions.groupBy("ticker")
        .agg(count("*").alias("items"))
        .join(estimates, "ticker")
    )
