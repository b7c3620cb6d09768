"""Analytics for discussion threads and their reply trees."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    lit,
    size,
    when,
)

from crowdtape.functions.fields import null_to_zero, parent_key
from crowdtape.operators.forest import find_roots, sum_descendants
from crowdtape.operators.mentions import ITEM_KEY, explode_mentions, with_sentiment
from crowdtape.operators.rollup import (
    sum_aggregates,
    aggregate_sentiment_sums,
    weighted_mean,
)
from crowdtape.storage.scratch import materialize


def compare_post_to_thread(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Return each post's sentiment with its thread's size, sentiment and count of opposing comments.

    Both inputs need a sentiment column `s`, which is null for unscored items.
    """
    sentiment = col("s")
    thread_stats = comments.groupBy(col("container").alias("post_id")).agg(
        count("*").alias("comments"),
        count_distinct("author").alias("commenters"),
        F.sum(sentiment * col("weight")).alias("weighted_sum"),
        F.sum(when(sentiment.isNotNull(), col("weight"))).alias("weight_sum"),
        count_if(sentiment > 0).alias("bullish"),
        count_if(sentiment < 0).alias("bearish"),
    )
    post_sentiments = posts.select(col("id").alias("post_id"), "s")
    return post_sentiments.join(thread_stats, "post_id", "left").select(
        "post_id",
        sentiment.alias("post_sentiment"),
        null_to_zero("comments").alias("comments"),
        null_to_zero("commenters").alias("commenters"),
        weighted_mean().alias("thread_sentiment"),
        null_to_zero(
            when(sentiment > 0, col("bearish")).when(sentiment < 0, col("bullish"))
        ).alias("opposing"),
    )


def _with_parent(comments: DataFrame) -> DataFrame:
    """Add a `parent` column with the parent comment's id, or null if the parent is not in `comments`."""
    parents = comments.select(
        concat(lit("t1_"), "id").alias("parent_id"), col("id").alias("parent")
    )
    return comments.join(parents, "parent_id", "left")


def resolve_comment_ancestry(comments: DataFrame) -> DataFrame:
    """Return each comment's parent, root and depth. `complete` is true if its ancestor chain reaches a post."""
    edges = materialize(comments.select("id", "parent_id"))
    root_flags = edges.select(
        col("id").alias("root"), col("parent_id").startswith("t3_").alias("complete")
    )
    return (
        find_roots(_with_parent(edges).select("id", "parent"))
        .join(root_flags, "root", "left")
        .select(
            "id",
            col("parent").alias("parent_comment_id"),
            col("root").alias("root_id"),
            (col("steps") + 1).alias("depth"),
            coalesce("complete", lit(False)).alias("complete"),
        )
    )


def aggregate_descendants(comments: DataFrame, scores: DataFrame) -> DataFrame:
    """For each comment with replies, return its subtree height and its descendants' count, weight and sentiment."""
    nodes = with_sentiment(comments, scores, "left").select(
        "id",
        "parent_id",
        lit(1).cast("long").alias("descendants"),
        when(col("s").isNotNull(), col("weight")).otherwise(0).alias("weight_sum"),
        null_to_zero(col("s") * col("weight")).alias("weighted_sum"),
    )
    sums = sum_descendants(
        _with_parent(materialize(nodes)), ["descendants", "weight_sum", "weighted_sum"]
    )
    return sums.select(
        "id", "descendants", "height", "weight_sum", weighted_mean().alias("sentiment")
    )


def roll_up_with_inherited_tickers(items: DataFrame, scores: DataFrame) -> DataFrame:
    """Roll up daily sentiment for comments without tickers, inheriting them from the nearest ancestor that has any.

    Comments without tickers form a forest. The parent of each root either has tickers, is a post or is missing,
    so the search never needs to go beyond that parent.
    """
    items = materialize(
        items.select(*ITEM_KEY, "parent_id", "date", "weight", "tickers")
    )
    tickerless_comments = items.filter(
        (col("kind") == "comment") & (size("tickers") == 0)
    )
    roots = find_roots(_with_parent(tickerless_comments).select("id", "parent")).dropna(
        subset="root"
    )
    sums = aggregate_sentiment_sums(
        with_sentiment(tickerless_comments, scores).join(roots, "id"), "root", "date"
    )
    parent_keys = tickerless_comments.select(col("id").alias("root"), *parent_key())
    inherited = sums.join(parent_keys, "root").join(
        items.select(*ITEM_KEY, "tickers"), ITEM_KEY
    )
    daily = explode_mentions(inherited).groupBy("ticker", "date").agg(*sum_aggregates())
    return daily.select(
        "ticker", "date", weighted_mean().alias("sentiment"), "count", "weight_sum"
    )
