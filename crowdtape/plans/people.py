"""Queries about authors and their discussions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crowdtape.analytics import authors, threads
from crowdtape.operators.mentions import with_sentiment
from crowdtape.plans.inputs import ForumDataset


def author_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each author's activity, votes received, typical sentiment and most mentioned ticker."""
    forum = ForumDataset(spark, data_dir)
    return authors.get_author_profiles(
        with_sentiment(forum.items_with_tickers(), forum.scores(), "left")
    )


def author_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure author concentration in each daily sentiment value and recompute the value without the top author."""
    return authors.compute_author_concentration(
        ForumDataset(spark, data_dir).scored_mentions()
    )


def author_stance_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when an author's stance on a ticker switches between bullish and bearish."""
    return authors.find_stance_flips(ForumDataset(spark, data_dir).scored_mentions())


def author_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank authors by PageRank in the reply graph."""
    return authors.compute_author_influence(ForumDataset(spark, data_dir).items())


def author_reply_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the reply graph's k-core: authors who each exchange replies with at least five others in the core."""
    return authors.find_reply_k_core(ForumDataset(spark, data_dir).items())


def author_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster authors who mostly reply to each other, to detect echo chambers."""
    return authors.find_author_clusters(ForumDataset(spark, data_dir).items())


def thread_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each post's sentiment with the vote-weighted sentiment of its comments."""
    posts, comments = (
        ForumDataset(spark, data_dir, kind) for kind in ("post", "comment")
    )
    return threads.compare_post_to_thread(
        *(
            with_sentiment(dataset.items(), dataset.scores(), "left")
            for dataset in (posts, comments)
        )
    )


def reply_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comment's parent, top-level ancestor and depth."""
    return threads.resolve_comment_ancestry(
        ForumDataset(spark, data_dir, "comment").items()
    )


def reply_subtree_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and vote-weighted sentiment of the reply subtree under each comment."""
    forum = ForumDataset(spark, data_dir, "comment")
    return threads.aggregate_descendants(forum.items(), forum.scores())


def inherited_ticker_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sentiment for comments without tickers, attributed to their nearest ancestor's tickers."""
    scores = ForumDataset(spark, data_dir, "comment").scores()
    return threads.roll_up_with_inherited_tickers(
        ForumDataset(spark, data_dir).items_with_tickers(), scores
    )
