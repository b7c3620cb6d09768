"""Author analytics: profiles, concentration, stance flips and the reply graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    min_by,
    signum,
    struct,
    try_divide,
)

from crowdtape.functions.fields import null_to_zero, parent_key, username
from crowdtape.functions.times import utc_hour
from crowdtape.operators.graph import k_core, page_rank
from crowdtape.operators.joins import skew_safe_join
from crowdtape.operators.mentions import ITEM_KEY, explode_mentions
from crowdtape.operators.modularity import detect_communities
from crowdtape.operators.ordered import Timeline, apply_ordered_by_group
from crowdtape.operators.rollup import aggregate_sentiment_sums
from crowdtape.storage.scratch import materialize


def get_author_profiles(items: DataFrame) -> DataFrame:
    """Return activity, votes, mean sentiment and top ticker per username.

    `items` must have a `tickers` column and a nullable sentiment column `s`.
    """
    items = materialize(
        items.select(
            username().alias("username"), "kind", "date", "score", "s", "tickers"
        )
    )
    activity = items.groupBy("username").agg(
        count_if(col("kind") == "post").alias("posts"),
        count_if(col("kind") == "comment").alias("comments"),
        count_distinct("date").alias("active_days"),
        F.sum("score").alias("votes"),
        avg("s").alias("mean_sentiment"),
    )
    ticker_stats = (
        explode_mentions(items)
        .groupBy("username", "ticker")
        .count()
        .groupBy("username")
        .agg(
            count("*").alias("tickers"),
            min_by("ticker", struct(-col("count"), "ticker")).alias("top_ticker"),
        )
    )
    return activity.join(ticker_stats, "username", "left").withColumn(
        "tickers", null_to_zero("tickers")
    )


def compute_author_concentration(scored_mentions: DataFrame) -> DataFrame:
    """Compute author weight concentration (Herfindahl index) per ticker and day, ignoring null authors.

    Also returns the top author's share of the weight and the sentiment excluding that author.
    """
    authored_mentions = scored_mentions.filter(
        (col("weight") > 0) & col("author").isNotNull()
    )
    # Sum as decimals to avoid catastrophic cancellation when the top author's contribution is subtracted.
    weighted_sum = col("weighted_sum").cast("decimal(37, 18)")
    weight = col("weight_sum")
    total_weight = col("total")
    daily_stats = (
        aggregate_sentiment_sums(authored_mentions, "ticker", "date", "author")
        .groupBy("ticker", "date")
        .agg(
            count("*").alias("authors"),
            F.sum(weight).alias("total"),
            F.sum(weight**2).alias("squares"),
            F.sum(weighted_sum).alias("pull"),
            F.min(struct(-weight, "author", weight, weighted_sum.alias("pull"))).alias(
                "top"
            ),
        )
    )
    weighted_sum_without_top = (col("pull") - col("top.pull")).cast("double")
    return daily_stats.select(
        "ticker",
        "date",
        "authors",
        col("top.author").alias("top_author"),
        (col("top.weight_sum") / total_weight).alias("top_share"),
        (col("squares") / total_weight**2).alias("concentration"),
        try_divide(
            weighted_sum_without_top, total_weight - col("top.weight_sum")
        ).alias("sentiment_without_top"),
    )


def find_stance_flips(scored_mentions: DataFrame) -> DataFrame:
    """Return mentions whose sentiment sign is opposite to the author's previous non-neutral mention of the ticker."""
    non_neutral_mentions = scored_mentions.filter(
        (col("s") != 0) & col("author").isNotNull()
    )
    output_cols = ["kind", "id", "ticker", "author", "created_at", "s"]

    def filter_sign_changes(df: DataFrame, timeline: Timeline) -> DataFrame:
        return timeline.with_previous(df, "s", "created_at").filter(
            signum("s") != signum("previous.s")
        )

    order_cols = ["created_at", "kind", "id"]
    flips = apply_ordered_by_group(
        materialize(non_neutral_mentions.select(output_cols)),
        ["author", "ticker"],
        order_cols,
        utc_hour("created_at"),
        filter_sign_changes,
    )
    return flips.select(*output_cols, "previous.*").toDF(
        *output_cols, "previous_s", "previous_at"
    )


def build_reply_edges(items: DataFrame) -> DataFrame:
    """Build directed edges where `weight` counts replies from author `src` to author `dst`, excluding self-replies."""
    authored_items = materialize(
        items.dropna(subset="author").select(*ITEM_KEY, "author", "parent_id")
    )
    replies = authored_items.select(*parent_key(), col("author").alias("src"))
    return (
        replies.join(
            authored_items.select(*ITEM_KEY, col("author").alias("dst")), ITEM_KEY
        )
        .filter(col("src") != col("dst"))
        .groupBy("src", "dst")
        .agg(count("*").alias("weight"))
    )


def compute_author_influence(items: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute the number of replies received and the PageRank of each author in the reply graph."""
    return page_rank(build_reply_edges(items), iterations).toDF(
        "author", "replies_received", "influence"
    )


def find_reply_k_core(items: DataFrame, min_neighbours: int = 5) -> DataFrame:
    """Return the reply graph's k-core: authors connected to at least `min_neighbours` other authors in the core."""
    return k_core(build_reply_edges(items), min_neighbours).withColumnRenamed(
        "node", "author"
    )


def find_author_clusters(items: DataFrame) -> DataFrame:
    """Detect connected communities in the reply graph, using the smallest author name as each cluster's id."""
    memberships = detect_communities(build_reply_edges(items))
    clusters = memberships.groupBy("group").agg(
        F.min("node").alias("circle_id"), count("*").alias("circle_size")
    )
    return skew_safe_join(memberships, clusters, "group").select(
        col("node").alias("author"),
        "circle_id",
        "circle_size",
        col("strength").alias("replies"),
    )
