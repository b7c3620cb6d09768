"""Sentiment breakdowns: per-community aggregates, distributions, and top contributing items and words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    explode_outer,
    floor,
    get,
    grouping_id,
    lit,
    nullif,
    size,
    when,
)

from crowdtape.functions.text import tickers_in, extract_words
from crowdtape.operators.joins import broadcast_if_small, skew_safe_join
from crowdtape.operators.ordered import Timeline, apply_ordered_by_group, top_n
from crowdtape.operators.rollup import (
    sum_aggregates,
    aggregate_sentiment_sums,
    weighted_mean,
)
from crowdtape.storage.scratch import materialize

QUARTILES = {"q1": 1, "median": 2, "q3": 3}
SENTIMENT_CHUNKS_PER_UNIT = 256


def aggregate_by_community_and_kind(
    scored_mentions: DataFrame, posts: DataFrame
) -> DataFrame:
    """Aggregate each ticker's sentiment overall, by community, by kind and by both; `level` names the grouping set.

    A comment inherits its post's community, or null if the post is missing. Mentions are pre-aggregated per
    thread before the join, so each thread contributes one row per ticker regardless of its size.
    """
    post_communities = posts.select(
        col("id").alias("container"), col("container").alias("post_listing")
    )
    community = when(col("kind") == "post", col("container")).otherwise(
        col("post_listing")
    )
    sentiment_sums = skew_safe_join(
        aggregate_sentiment_sums(scored_mentions, "ticker", "kind", "container"),
        post_communities,
        "container",
        "left",
    )
    grouping_sets = [
        ["ticker", "community", "kind"],
        ["ticker", "community"],
        ["ticker", "kind"],
        ["ticker"],
    ]
    level = get(
        lit(["community_kind", "community", "kind", "ticker"]),
        grouping_id().cast("int"),
    )
    return (
        sentiment_sums.withColumn("community", community)
        .groupingSets(grouping_sets, "ticker", "community", "kind")
        .agg(level.alias("level"), *sum_aggregates())
        .select(
            "level",
            "ticker",
            "community",
            "kind",
            weighted_mean().alias("sentiment"),
            "count",
            "weight_sum",
        )
    )


def _aggregate_polarity_and_quartiles(
    values: DataFrame, timeline: Timeline
) -> DataFrame:
    sentiment = col("s")
    cumulative_weight = col("running_total")
    total_weight = nullif("group_total", lit(0))
    polarity_conditions = {
        "bullish": sentiment > 0,
        "bearish": sentiment < 0,
        "neutral": sentiment == 0,
    }
    return (
        timeline.with_running_total(values, "weight")
        .groupBy(*timeline.keys)
        .agg(
            *(
                F.sum(when(condition, col("items")).otherwise(0)).alias(name)
                for name, condition in polarity_conditions.items()
            ),
            *(
                F.min(
                    when(4 * cumulative_weight >= quartile * total_weight, sentiment)
                ).alias(name)
                for name, quartile in QUARTILES.items()
            ),
        )
    )


def compute_sentiment_distribution(scored_mentions: DataFrame) -> DataFrame:
    """Compute bullish, bearish and neutral counts and exact vote-weighted quartiles of `s` per ticker and day."""
    keys = ["ticker", "date"]
    value_counts = scored_mentions.groupBy(*keys, "s").agg(
        count("*").alias("items"), F.sum("weight").alias("weight")
    )
    chunk = floor(col("s") * SENTIMENT_CHUNKS_PER_UNIT)
    return apply_ordered_by_group(
        materialize(value_counts), keys, ["s"], chunk, _aggregate_polarity_and_quartiles
    )


def get_top_contributing_items(scored_mentions: DataFrame, n: int = 3) -> DataFrame:
    """Return the top `n` items per ticker and day by absolute contribution to the weighted mean sentiment."""
    keys = ["ticker", "date"]
    weighted_mentions = materialize(
        scored_mentions.select(
            *keys, "kind", "id", "weight", (col("s") * col("weight")).alias("pull")
        )
    )
    total_weights = weighted_mentions.groupBy(keys).agg(F.sum("weight").alias("total"))
    top_items = top_n(
        weighted_mentions.filter(col("pull") != 0),
        keys,
        [F.round(F.abs("pull"), 6).desc(), "kind", "id"],
        n,
    )
    contribution = (col("pull") / col("total")).alias("contribution")
    return top_items.join(total_weights, keys).select(
        *keys, "rank", "kind", "id", "weight", contribution
    )


def get_top_contributing_words(
    items: DataFrame, lexicon: DataFrame, n: int = 5
) -> DataFrame:
    """Return the top `n` lexicon words per ticker and polarity by absolute valence times document frequency."""
    valences = lexicon.filter(col("kind") == "word").select(
        col("token").alias("word"), "valence"
    )
    word_impacts = (
        items.select("text", tickers_in("text").alias("tickers"))
        .select(
            "tickers",
            explode(
                when(size("tickers") > 0, array_distinct(extract_words("text")))
            ).alias("word"),
        )
        .join(broadcast_if_small(valences), "word")
        .select(explode_outer("tickers").alias("ticker"), "word", "valence")
        .groupBy("ticker", "word", "valence")
        .agg(count("*").alias("comments"))
        .withColumns(
            {
                "impact": col("comments") * col("valence"),
                "side": when(col("valence") > 0, "positive").otherwise("negative"),
            }
        )
    )
    top_words = top_n(
        word_impacts,
        ["ticker", "side"],
        [F.round(F.abs("impact"), 6).desc(), "word"],
        n,
    )
    return top_words.select("ticker", "side", "rank", "word", "comments", "impact")
