"""Completeness and freshness metrics for ingested and scored data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    lag,
    length,
    lit,
    max_by,
    try_divide,
    when,
)

from crowdtape.functions.fields import first_seen, last_seen, null_to_zero
from crowdtape.functions.sentiment import TOLERANCE
from crowdtape.functions.times import timestamp_literal, utc_date
from crowdtape.operators.mentions import (
    ITEM_KEY,
    build_mentions_by_view,
    with_sentiment,
)
from crowdtape.operators.ordered import cumulative_frame
from crowdtape.operators.rollup import MEASURE_COLUMNS, roll_up_sentiment


def summarize_scraper_runs(observations: DataFrame) -> DataFrame:
    """Summarize ingested rows, new and previously seen items, and vote changes per scraper run and kind.

    Observations are deduplicated to one row per item and run before the window function compares runs.
    """
    score = col("score")
    previous_score = col("earlier")
    return (
        observations.groupBy("id", "kind", "batch_id")
        .agg(
            count("*").alias("rows"),
            null_to_zero(max_by("score", "seq")).alias("score"),
        )
        .withColumn(
            "earlier",
            lag("score").over(Window.partitionBy("id", "kind").orderBy("batch_id")),
        )
        .groupBy("batch_id", "kind")
        .agg(
            F.sum("rows").alias("landed_rows"),
            count("*").alias("items"),
            count_if(previous_score.isNull()).alias("inserted"),
            count(previous_score).alias("seen_again"),
            count_if(score != previous_score).alias("votes_changed"),
            null_to_zero(F.sum(score - previous_score)).alias("vote_delta"),
        )
    )


def compute_arrival_lag(items: DataFrame) -> DataFrame:
    """Compute item counts, weights and their cumulative shares by kind and days from creation to first fetch."""
    kind_window = Window.partitionBy("kind")
    cumulative_window = cumulative_frame(kind_window.orderBy("days_late"))
    share_measures = {
        "item_share_by_then": "items",
        "weight_share_by_then": "weight_sum",
    }
    return (
        items.groupBy(
            "kind", datediff(utc_date("fetched_at"), "date").alias("days_late")
        )
        .agg(count("*").alias("items"), F.sum("weight").alias("weight_sum"))
        .withColumns(
            {
                name: try_divide(
                    F.sum(measure).over(cumulative_window),
                    F.sum(measure).over(kind_window),
                )
                for name, measure in share_measures.items()
            }
        )
    )


def compute_thread_completeness(
    raw_posts: DataFrame, raw_comments: DataFrame
) -> DataFrame:
    """Count each post's comments: reported by the site, ingested, hidden behind a `more` placeholder, and missing."""
    reported_counts = raw_posts.groupBy(col("id").alias("post_id")).agg(
        null_to_zero(last_seen("num_comments")).alias("reported")
    )
    observed_counts = (
        raw_comments.groupBy("post_id", "id")
        .agg(
            bool_or(col("kind") == "comment").alias("shown"),
            bool_or(col("kind") == "more").alias("hidden"),
        )
        .groupBy("post_id")
        .agg(
            count_if("shown").alias("landed"),
            count_if(col("hidden") & ~col("shown")).alias("still_hidden"),
        )
    )
    missing_count = col("reported") - col("landed")
    joined_counts = reported_counts.join(observed_counts, "post_id", "full").fillna(
        0, ["landed", "still_hidden"]
    )
    return joined_counts.withColumn(
        "missing", when(missing_count < 0, 0).otherwise(missing_count)
    )


def compute_scoring_backlog(
    observations: DataFrame, scores: DataFrame, rescore_from: datetime
) -> DataFrame:
    """Count total, unscored, model-scored and due-for-rescore items, plus unscored characters, per kind and day."""
    text_lengths = observations.withColumn("characters", length("text"))
    items = text_lengths.groupBy(ITEM_KEY).agg(
        first_seen("created_at"), first_seen("characters")
    )
    is_unscored = col("s").isNull()
    return (
        with_sentiment(items, scores, "left")
        .groupBy("kind", utc_date("created_at").alias("date"))
        .agg(
            count("*").alias("items"),
            count_if(is_unscored).alias("unscored"),
            F.sum(when(is_unscored, col("characters")).otherwise(0)).alias(
                "unscored_chars"
            ),
            count_if(col("scorer") == "model").alias("classified"),
            count_if(col("created_at") >= timestamp_literal(rescore_from)).alias(
                "due_for_rescore"
            ),
        )
    )


def find_revisions_since(
    observations: DataFrame, scores: DataFrame, published_at: datetime
) -> DataFrame:
    """Return daily aggregates for dates before `published_at` that were changed by data fetched since then."""
    views = {
        "old": col("fetched_at") < timestamp_literal(published_at),
        "new": lit(True),
    }
    mentions = build_mentions_by_view(observations, views).filter(
        col("date") < utc_date(timestamp_literal(published_at))
    )
    pivoted_measures = [
        F.max(when(col("view") == view, col(measure))).alias(f"{view}_{measure}")
        for measure in MEASURE_COLUMNS
        for view in views
    ]
    has_changed = (
        ~col("old_count").eqNullSafe(col("new_count"))
        | ~col("old_weight_sum").eqNullSafe(col("new_weight_sum"))
        | (F.abs(col("old_sentiment") - col("new_sentiment")) > TOLERANCE)
    )
    daily_rollup = roll_up_sentiment(
        with_sentiment(mentions, scores), "ticker", "date", "view"
    )
    return (
        daily_rollup.groupBy("ticker", "date")
        .agg(*pivoted_measures)
        .filter(has_changed)
    )


def compute_daily_as_of_horizons(
    observations: DataFrame, scores: DataFrame, horizons: Sequence[int] = (0, 1, 7)
) -> DataFrame:
    """Compute the daily rollup for each horizon, using only rows fetched within `horizon_days` of their creation date."""
    days_late = datediff(utc_date("fetched_at"), utc_date("created_at"))
    mentions = build_mentions_by_view(
        observations, {horizon: days_late <= horizon for horizon in horizons}
    )
    return roll_up_sentiment(
        with_sentiment(mentions, scores), "view", "ticker", "date"
    ).withColumnRenamed("view", "horizon_days")
