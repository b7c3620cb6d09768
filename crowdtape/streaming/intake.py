"""Streaming ingestion of archive lines, comments, ticker links, scores, and comments joined to their posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sha2, unhex

from crowdtape.functions.fields import null_to_zero
from crowdtape.jobs.ingest import upsert_comments
from crowdtape.operators.classifier import Classifier
from crowdtape.operators.mentions import extract_observed_tickers
from crowdtape.operators.observations import (
    comment_observations,
    post_observations,
    filter_valid_comments,
)
from crowdtape.operators.records import normalize_posts
from crowdtape.sources.archive import (
    filter_accepted_lines,
    parse_archive,
    filter_rejected_lines,
)
from crowdtape.sources.schemas import (
    BINARY,
    DOUBLE,
    LONG,
    MODEL_COLUMNS,
    STRING,
    columns,
)
from crowdtape.storage.id_ranges import build_pruning_filter
from crowdtape.storage.merge import find_new_rows
from crowdtape.storage.scratch import cached
from crowdtape.storage.tables import ARCHIVE_POSTS, QUARANTINED_LINES
from crowdtape.storage.warehouse import Table, Transaction
from crowdtape.streaming.runner import StreamJob, append_to, deduplicate_stream

LINK_LOG = Table("link_log", columns(kind=STRING, id=STRING, ticker=STRING))
COMMENT_VERSION_SCORES = Table(
    "comment_version_scores",
    columns(id=STRING, digest=BINARY, body=STRING, **MODEL_COLUMNS),
    ("id", "digest"),
)
RUN_OBSERVATIONS = Table(
    "run_sightings",
    columns(
        kind=STRING,
        batch_id=LONG,
        seq=LONG,
        post_id=STRING,
        comment_id=STRING,
        listing=STRING,
        score=LONG,
        created_utc=DOUBLE,
    ),
    ("kind", "batch_id", "seq"),
)
COMMENTS_WITH_POSTS = Table(
    "comments_with_posts",
    columns(
        batch_id=LONG,
        comment_seq=LONG,
        post_seq=LONG,
        comment_id=STRING,
        post_id=STRING,
        listing=STRING,
        post_score=LONG,
        reply_seconds=DOUBLE,
    ),
)


def archive_ingest_job(lines: DataFrame) -> StreamJob:
    """Build a job that writes valid lines to `archive_posts` as typed rows and the rest to `quarantined_lines` as is."""

    def route_lines(transaction: Transaction, parsed_df: DataFrame) -> None:
        transaction.write(
            ARCHIVE_POSTS, normalize_posts(filter_accepted_lines(parsed_df))
        )
        transaction.write(QUARANTINED_LINES, filter_rejected_lines(parsed_df))

    return StreamJob("archive_intake", parse_archive(lines), route_lines)


def comments_job(raw_comments: DataFrame) -> StreamJob:
    """Build a job that upserts comments. The table is the only state, and arrival order does not matter."""
    return StreamJob("comments", filter_valid_comments(raw_comments), upsert_comments)


def link_log_job(raw_posts: DataFrame, raw_comments: DataFrame) -> StreamJob:
    """Build a job that appends each (item, ticker) pair to `link_log` the first time it is seen."""
    observations = post_observations(raw_posts).unionByName(
        comment_observations(raw_comments)
    )
    links = extract_observed_tickers(observations).select(LINK_LOG.schema.names)
    return StreamJob(LINK_LOG.name, deduplicate_stream(links), append_to(LINK_LOG))


def version_scores_job(raw_comments: DataFrame, classifier: Classifier) -> StreamJob:
    """Build a job that classifies each comment version once. Versions are identified by the SHA-256 of the body."""
    table = COMMENT_VERSION_SCORES
    digest = unhex(sha2("text", 256)).alias("digest")
    versions = comment_observations(raw_comments).select(
        "id", digest, "text", "created_at"
    )

    def classify_new_versions(transaction: Transaction, rows: DataFrame) -> None:
        pruning_filter = build_pruning_filter(transaction, table, rows)
        with cached(
            find_new_rows(
                transaction, table, rows.drop("created_at").distinct(), pruning_filter
            )
        ) as new_df:
            scored_df = new_df.join(
                classifier.classify(new_df, table.key), list(table.key)
            )
            transaction.write(table, scored_df.withColumnRenamed("text", "body"))

    return StreamJob(table.name, versions, classify_new_versions)


def _match_with_posts(transaction: Transaction, rows: DataFrame) -> None:
    """Store new post and comment observations, and append the joined rows in which at least one side is new."""
    min_batch_id, max_batch_id = rows.agg(F.min("batch_id"), F.max("batch_id")).first()
    existing_df = transaction.read(RUN_OBSERVATIONS).filter(
        col("batch_id").between(min_batch_id, max_batch_id)
    )
    transaction.write(
        RUN_OBSERVATIONS,
        rows.distinct().join(existing_df, list(RUN_OBSERVATIONS.key), "left_anti"),
    )
    new_df = transaction.written(RUN_OBSERVATIONS)
    observations = existing_df.withColumn("is_new", lit(False)).unionByName(
        new_df.withColumn("is_new", lit(True))
    )
    posts, comments = (
        observations.filter(col("kind") == kind).alias(kind)
        for kind in ("post", "comment")
    )
    joined_df = comments.join(posts, ["batch_id", "post_id"]).filter(
        col("comment.is_new") | col("post.is_new")
    )
    transaction.write(
        COMMENTS_WITH_POSTS,
        joined_df.select(
            "batch_id",
            col("comment.seq").alias("comment_seq"),
            col("post.seq").alias("post_seq"),
            "comment.comment_id",
            "post_id",
            "post.listing",
            null_to_zero("post.score").alias("post_score"),
            (col("comment.created_utc") - col("post.created_utc")).alias(
                "reply_seconds"
            ),
        ),
    )


def comments_with_posts_job(raw_posts: DataFrame, raw_comments: DataFrame) -> StreamJob:
    """Build a job that joins each comment to its post's observations from the same run, in any arrival order.

    Without a watermark, a stream-stream join would keep every row in its state store, and it could not handle the
    skew of a huge thread. Both sides are buffered in a narrow table instead, and a micro-batch reads only its own runs.
    """
    common_columns = ["batch_id", "seq", "created_utc"]
    posts = raw_posts.select(
        *common_columns,
        lit("post").alias("kind"),
        col("id").alias("post_id"),
        "listing",
        "score",
    )
    comments = filter_valid_comments(raw_comments).select(
        *common_columns, "kind", "post_id", col("id").alias("comment_id")
    )
    return StreamJob(
        COMMENTS_WITH_POSTS.name,
        posts.unionByName(comments, allowMissingColumns=True),
        _match_with_posts,
    )
