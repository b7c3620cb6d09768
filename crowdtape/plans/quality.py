"""Data quality queries that monitor ingestion, completeness and revisions to published data."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from crowdtape.analytics import freshness, history
from crowdtape.jobs.scoring import DEFAULT_LOOK_BACK
from crowdtape.jobs.validation import validate_landing
from crowdtape.plans.inputs import (
    DEFAULT_CLOCK,
    DEFAULT_CUTOFF,
    ForumDataset,
    open_warehouse,
)
from crowdtape.sources.folder import DataFolder


def landing_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count duplicates, missing values, placeholders and broken references in raw data; quarantine invalid rows."""
    return validate_landing(
        open_warehouse(spark, output_dir), DataFolder(spark, data_dir)
    )


def run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each scraper run contributed: rows landed, items inserted, items seen again and votes changed."""
    return freshness.summarize_scraper_runs(
        ForumDataset(spark, data_dir).observations()
    )


def arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag before items first arrive, to size the refresh lookback window."""
    return freshness.compute_arrival_lag(ForumDataset(spark, data_dir).items())


def comment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each post's reported and landed comment counts, to find threads worth refetching."""
    forum = ForumDataset(spark, data_dir)
    return freshness.compute_thread_completeness(
        forum.read("raw_posts"), forum.read("raw_comments")
    )


def scoring_coverage(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Summarize the daily scoring backlog: unscored items, pending text volume and items due for rescoring."""
    forum = ForumDataset(spark, data_dir)
    return freshness.compute_scoring_backlog(
        forum.observations(), forum.scores(), clock - DEFAULT_LOOK_BACK
    )


def daily_revisions(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Find daily rows published at the cutoff and since revised by late-arriving items, edits or new votes."""
    forum = ForumDataset(spark, data_dir)
    return freshness.find_revisions_since(forum.observations(), forum.scores(), cutoff)


def daily_sentiment_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sentiment as of day end, a day later and a week later, for backtests without look-ahead bias."""
    forum = ForumDataset(spark, data_dir)
    return freshness.compute_daily_as_of_horizons(forum.observations(), forum.scores())


def vote_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each item's vote changes across scraper runs, to assess weight stability."""
    return history.summarize_vote_history(ForumDataset(spark, data_dir).observations())


def text_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's edit history, with validity intervals and the tickers added and removed by each edit."""
    return history.build_edit_history(ForumDataset(spark, data_dir).observations())
