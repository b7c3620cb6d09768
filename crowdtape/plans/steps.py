"""Individual ingestion, scoring and rollup steps as read-only queries, for tracing data lineage."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sort_array

from crowdtape.functions import fields
from crowdtape.functions.text import tickers_in
from crowdtape.jobs.scoring import DEFAULT_LOOK_BACK, unscored
from crowdtape.operators.observations import filter_valid_comments
from crowdtape.operators.records import (
    POST_TEXT_FIELDS,
    normalize_comments,
    normalize_posts,
)
from crowdtape.plans.inputs import DEFAULT_CLOCK, ForumDataset
from crowdtape.storage import tables

_SCORING_INPUT_COLUMNS = ["id", "score", "created_at", "text"]
_MENTION_COLUMNS = ["id", "ticker", "date", "s", "weight"]


def posts_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct post observations with defaults applied, an author key and a creation timestamp."""
    posts = normalize_posts(ForumDataset(spark, data_dir).read("raw_posts")).withColumn(
        "username", fields.username()
    )
    return posts.select(
        "batch_id",
        "seq",
        "id",
        "username",
        *POST_TEXT_FIELDS,
        "score",
        "num_comments",
        "created_at",
    ).distinct()


def comments_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct comment observations with defaults applied, an author key and a creation timestamp."""
    comments = normalize_comments(
        filter_valid_comments(ForumDataset(spark, data_dir).read("raw_comments"))
    )
    with_username = comments.withColumn("username", fields.username())
    return with_username.select(
        "batch_id", "seq", "id", "post_id", "username", "body", "score", "created_at"
    ).distinct()


def item_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's scoring and rollup inputs: first observed text, UTC date and current weight."""
    return (
        ForumDataset(spark, data_dir)
        .items()
        .select("kind", "id", "text", "date", "weight")
    )


def extract_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a sorted array of tickers from the text of each distinct observation."""
    tickers = sort_array(tickers_in("text")).alias("tickers")
    return (
        ForumDataset(spark, data_dir)
        .observations()
        .select("kind", "batch_id", "seq", "id", tickers)
        .distinct()
    )


def unscored_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts that the next scoring run would process."""
    forum = ForumDataset(spark, data_dir, "post")
    return unscored(
        forum.items_to_score(), forum.read("post_scores"), tables.POST
    ).select(_SCORING_INPUT_COLUMNS)


def unscored_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the comments that the next scoring run would process."""
    forum = ForumDataset(spark, data_dir, "comment")
    return unscored(
        forum.items_to_score(), forum.read("comment_scores"), tables.COMMENT
    ).select(_SCORING_INPUT_COLUMNS)


def rescore_window(
    spark: SparkSession,
    data_dir: str,
    clock: datetime = DEFAULT_CLOCK,
    look_back: timedelta = DEFAULT_LOOK_BACK,
) -> DataFrame:
    """Return the items in the rescoring lookback window, whether or not they are already scored."""
    return (
        ForumDataset(spark, data_dir)
        .items_to_score(clock - look_back)
        .select("kind", *_SCORING_INPUT_COLUMNS)
    )


def post_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rollup input from posts: one row per scored post and ticker."""
    return (
        ForumDataset(spark, data_dir, "post").scored_mentions().select(_MENTION_COLUMNS)
    )


def comment_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rollup input from comments: one row per scored comment and ticker."""
    return (
        ForumDataset(spark, data_dir, "comment")
        .scored_mentions()
        .select(_MENTION_COLUMNS)
    )
