"""Queries that load raw data into warehouse tables and return the result."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from crowdtape.jobs import archives
from crowdtape.jobs.ingest import Loader, ingest, upsert_comments, upsert_posts
from crowdtape.operators.joins import union_all
from crowdtape.operators.observations import (
    DEFAULT_LIMIT,
    DEFAULT_LISTINGS,
    rank_listing_posts,
    filter_valid_comments,
)
from crowdtape.operators.records import (
    POST_TEXT_FIELDS,
    comment_records,
    build_post_records,
    with_audit_fields,
)
from crowdtape.plans.inputs import (
    DEFAULT_CUTOFF,
    ForumDataset,
    open_warehouse,
    split_at_cutoff,
)
from crowdtape.storage import dimensions, tables, views


def ingest_forum(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    listings: Sequence[str] | None = DEFAULT_LISTINGS,
    limit: int | None = DEFAULT_LIMIT,
) -> DataFrame:
    """Load raw posts and comments into the seven forum tables and return each stored item with its tickers."""
    forum = ForumDataset(spark, data_dir)
    warehouse = open_warehouse(spark, output_dir)
    ingest(
        warehouse, forum.read("raw_posts"), forum.read("raw_comments"), listings, limit
    )
    return views.read_denormalized_items(warehouse.snapshot())


def top_posts_per_listing(
    spark: SparkSession, data_dir: str, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Return the top posts per listing and scraper run, as ranked by the site."""
    posts = (
        ForumDataset(spark, data_dir)
        .read("raw_posts")
        .select("batch_id", "seq", "listing", "id", "score")
    )
    return rank_listing_posts(posts, limit).select(
        "batch_id", "seq", "listing", "position", "id", "score"
    )


def authors_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each author a stable surrogate key, preserving the keys of existing authors."""
    forum = ForumDataset(spark, data_dir)
    warehouse = open_warehouse(spark, output_dir)
    known_authors = forum.read("known_authors")
    commenters = (
        forum.read("raw_comments").filter(col("kind") == "comment").select("author")
    )
    with warehouse.transaction() as transaction:
        dimensions.adopt(transaction, tables.AUTHORS, known_authors)
        Loader(transaction).register_authors(
            forum.read("raw_posts").select("author").union(commenters)
        )
        dimensions.verify_unique(transaction, tables.AUTHORS)
    merged = warehouse.read(tables.AUTHORS).join(
        known_authors.withColumnRenamed("author_id", "known_id"), "username", "left"
    )
    return merged.withColumn("is_new", col("known_id").isNull())


def posts_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Load posts fetched before the cutoff, then upsert the rest, inserting new posts and updating counters."""
    warehouse = open_warehouse(spark, output_dir)
    for batch in split_at_cutoff(
        ForumDataset(spark, data_dir).read("raw_posts"), cutoff
    ):
        with warehouse.transaction() as transaction:
            upsert_posts(transaction, batch)
    return views.read_enriched_posts(warehouse.snapshot()).select(
        "id",
        col("community").alias("listing"),
        "username",
        *POST_TEXT_FIELDS,
        "created_at",
        "score",
        "num_comments",
    )


def comments_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Load comments fetched at or after the cutoff, then upsert the earlier ones as late-arriving data."""
    warehouse = open_warehouse(spark, output_dir)
    for batch in reversed(
        split_at_cutoff(ForumDataset(spark, data_dir).read("raw_comments"), cutoff)
    ):
        with warehouse.transaction() as transaction:
            upsert_comments(transaction, batch)
    return views.read_enriched_comments(warehouse.snapshot()).select(
        "id", "post_id", "username", "body", "created_at", "score"
    )


def ticker_links_insert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Link items to the tickers they mention in two batches, the second inserting only missing pairs."""
    warehouse = open_warehouse(spark, output_dir)
    for batch in split_at_cutoff(ForumDataset(spark, data_dir).observations(), cutoff):
        with warehouse.transaction() as transaction:
            Loader(transaction).link_tickers(batch)
    return views.read_ticker_links(warehouse.snapshot()).select(
        "kind", "id", "ticker", "first_batch_id"
    )


def raw_json_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's audit JSON (its first observation, before defaults) and fields extracted from it."""
    forum = ForumDataset(spark, data_dir)
    records_by_kind = {
        "post": build_post_records(forum.read("raw_posts")),
        "comment": comment_records(filter_valid_comments(forum.read("raw_comments"))),
    }
    return with_audit_fields(
        union_all(
            df.select(lit(kind).alias("kind"), "id", "raw_json")
            for kind, df in records_by_kind.items()
        )
    )


def posts_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    communities: Sequence[str] = DEFAULT_LISTINGS,
) -> DataFrame:
    """Return valid posts for the given communities from a JSON Lines archive, quarantining invalid lines."""
    warehouse = open_warehouse(spark, output_dir)
    archives.scan_archive(
        warehouse, ForumDataset(spark, data_dir).read("archive_lines"), communities
    )
    return warehouse.read(tables.ARCHIVE_POSTS)


def archive_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load scraped posts, backfill from a bulk archive and return each post with its merge action."""
    forum = ForumDataset(spark, data_dir)
    warehouse = open_warehouse(spark, output_dir)
    with warehouse.transaction() as transaction:
        upsert_posts(transaction, forum.read("raw_posts"))
    archives.backfill_posts(warehouse, forum.read("archive_lines"))
    action = archives.backfill_action().alias("action")
    posts = views.read_enriched_posts(warehouse.snapshot())
    return posts.select(
        "id",
        "community",
        "title",
        "selftext",
        "created_at",
        "score",
        "num_comments",
        action,
    )


def comments_flatten(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten known posts' comment trees, at any depth, to one row per comment, quarantining invalid documents."""
    forum = ForumDataset(spark, data_dir)
    warehouse = open_warehouse(spark, output_dir)
    archives.unpack_threads(
        warehouse, forum.read("raw_threads"), forum.read("raw_posts")
    )
    return warehouse.read(tables.THREAD_COMMENTS)


def ingest_threads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load nested comment trees into the forum tables and return each stored comment with its tickers."""
    forum = ForumDataset(spark, data_dir)
    warehouse = open_warehouse(spark, output_dir)
    archives.unpack_threads(
        warehouse, forum.read("raw_threads"), forum.read("raw_posts")
    )
    archives.load_flattened_threads(warehouse)
    comments = views.read_denormalized_items(warehouse.snapshot()).filter(
        col("kind") == "comment"
    )
    return comments.withColumnsRenamed({"container": "post_id", "text": "body"}).drop(
        "kind", "num_comments"
    )
