"""Queries that run a streaming job over all available input files and return its output table.

When rerun with the same `output_dir`, each resumes from its checkpoint and reads only new files.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from crowdtape.jobs.daily import read_daily
from crowdtape.operators.classifier import LinearClassifier
from crowdtape.plans.inputs import (
    DEFAULT_CLOCK,
    ForumDataset,
    open_warehouse,
    open_warehouse_with_scores,
)
from crowdtape.sources.archive import ACCEPTED
from crowdtape.sources.folder import DataFolder
from crowdtape.storage.tables import ARCHIVE_POSTS, QUARANTINED_LINES
from crowdtape.storage.views import read_enriched_comments
from crowdtape.storage.warehouse import Snapshot
from crowdtape.streaming import intake, refresh, signals
from crowdtape.streaming.runner import StreamJob

# Order-independent streams process a backlog in bounded micro-batches, so a failure replays only one batch.
RATE_LIMIT_OPTIONS = {"maxFilesPerTrigger": "2000"}


def _run_and_snapshot(job: StreamJob, output_dir: str | None) -> Snapshot:
    warehouse = open_warehouse(job.rows.sparkSession, output_dir)
    job.catch_up(warehouse)
    return warehouse.snapshot()


def incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str,
    output_dir: str | None = None,
    clock: datetime = DEFAULT_CLOCK,
) -> DataFrame:
    """Apply pending deliveries from a landing folder to all tables and return the updated daily table."""
    forum = ForumDataset(spark, data_dir)
    warehouse = open_warehouse_with_scores(forum, output_dir)
    refresh.refresh_job(
        refresh.read_deliveries(spark, landing_dir), forum.scorer(), lambda: clock
    ).catch_up(warehouse)
    return read_daily(warehouse)


def stream_archive_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate streamed archive lines, accepting or quarantining each once, and return every line's outcome."""
    snapshot = _run_and_snapshot(
        intake.archive_ingest_job(
            DataFolder(spark, data_dir).stream("archive_lines", **RATE_LIMIT_OPTIONS)
        ),
        output_dir,
    )
    accepted = snapshot.read(ARCHIVE_POSTS).select(
        "line_id", lit(ACCEPTED).alias("outcome"), "id"
    )
    return accepted.unionByName(snapshot.read(QUARANTINED_LINES).drop("line"))


def stream_comments_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each comment's current state from a stream with duplicate and out-of-order observations."""
    snapshot = _run_and_snapshot(
        intake.comments_job(
            DataFolder(spark, data_dir).stream("raw_comments", **RATE_LIMIT_OPTIONS)
        ),
        output_dir,
    )
    last_batch_id = col("last_seen.batch_id").alias("last_batch_id")
    return read_enriched_comments(snapshot).select(
        "id", "post_id", "username", "body", "created_at", "score", last_batch_id
    )


def stream_ticker_links(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit each item-ticker link exactly once from the post and comment streams."""
    folder = DataFolder(spark, data_dir)
    job = intake.link_log_job(
        folder.stream("raw_posts", **RATE_LIMIT_OPTIONS),
        folder.stream("raw_comments", **RATE_LIMIT_OPTIONS),
    )
    return _run_and_snapshot(job, output_dir).read(intake.LINK_LOG)


def stream_score_comments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score streamed comments with the classifier, once per distinct version of each comment."""
    folder = DataFolder(spark, data_dir)
    job = intake.version_scores_job(
        folder.stream("raw_comments", **RATE_LIMIT_OPTIONS),
        LinearClassifier(folder.read("classifier_weights")),
    )
    return (
        _run_and_snapshot(job, output_dir)
        .read(intake.COMMENT_VERSION_SCORES)
        .drop("digest")
    )


def stream_comment_post_join(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each streamed comment to its post's observation from the same scraper run."""
    folder = DataFolder(spark, data_dir)
    job = intake.comments_with_posts_job(
        folder.stream("raw_posts", **RATE_LIMIT_OPTIONS),
        folder.stream("raw_comments", **RATE_LIMIT_OPTIONS),
    )
    return _run_and_snapshot(job, output_dir).read(intake.COMMENTS_WITH_POSTS)


def stream_hourly_mentions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain hourly counts of the comments and authors that mention each ticker."""
    job = signals.hourly_mentions_job(
        DataFolder(spark, data_dir).stream("raw_comments", **RATE_LIMIT_OPTIONS)
    )
    return _run_and_snapshot(job, output_dir).read(signals.HOURLY_MENTIONS)


def stream_sliding_sentiment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute comment sentiment per ticker in 24-hour windows sliding by six hours, updated as votes change."""
    folder = DataFolder(spark, data_dir)
    job = signals.sliding_sentiment_job(
        folder.stream("raw_comments", **RATE_LIMIT_OPTIONS),
        folder.read("comment_scores"),
    )
    return _run_and_snapshot(job, output_dir).read(signals.SLIDING_SENTIMENT)


def stream_ticker_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each ticker's comments into bursts with no inactivity gap longer than 30 minutes."""
    job = signals.bursts_job(
        DataFolder(spark, data_dir).stream("raw_comments", **RATE_LIMIT_OPTIONS)
    )
    return _run_and_snapshot(job, output_dir).read(signals.BURSTS)


def stream_vote_jumps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit alerts for posts that mention a ticker and gain 50 or more votes between two observations."""
    job = signals.vote_jumps_job(DataFolder(spark, data_dir).stream("raw_posts"))
    return _run_and_snapshot(job, output_dir).read(signals.VOTE_JUMPS)
