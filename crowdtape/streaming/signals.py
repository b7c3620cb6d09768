"""Streaming signals per ticker: hourly counts, sliding-window sentiment, mention bursts and vote jumps."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode_outer,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    when,
    window,
)

from crowdtape.functions.fields import (
    OBSERVATION_ORDER,
    last_seen,
    observation_order,
    vote_weight,
)
from crowdtape.functions.sentiment import effective_sentiment
from crowdtape.functions.text import tickers_in
from crowdtape.functions.times import (
    seconds_between,
    time_bucket,
    utc_date,
    utc_hour,
    utc_week,
)
from crowdtape.operators.joins import skew_safe_join, union_all
from crowdtape.operators.mentions import explode_mentions, extract_observed_tickers
from crowdtape.operators.observations import comment_observations, post_observations
from crowdtape.operators.ordered import (
    Timeline,
    preceding_frame,
    apply_ordered_by_group,
    run_chunk,
)
from crowdtape.operators.records import scraped_position
from crowdtape.operators.rollup import roll_up_sentiment
from crowdtape.sources.schemas import (
    DOUBLE,
    LONG,
    STRING,
    STRING_ARRAY,
    TIMESTAMP,
    columns,
)
from crowdtape.storage.id_ranges import build_id_range_filter, build_pruning_filter
from crowdtape.storage.merge import merge, get_affected_partitions, upsert
from crowdtape.storage.scratch import materialize
from crowdtape.storage.tables import POSITION_SCHEMA, creation_day
from crowdtape.storage.warehouse import Table, Transaction
from crowdtape.streaming.runner import StreamJob, deduplicate_stream

HOURLY_MENTIONS = Table(
    "hourly_mentions",
    columns(ticker=STRING, hour_start=TIMESTAMP, comments=LONG, authors=LONG),
    ("ticker", "hour_start"),
    lambda: utc_week("hour_start"),
)
COMMENT_WEIGHTS = Table(
    "comment_weights",
    columns(
        id=STRING,
        created_at=TIMESTAMP,
        weight=LONG,
        tickers=STRING_ARRAY,
        first_seen=POSITION_SCHEMA,
        last_seen=POSITION_SCHEMA,
    ),
    ("id",),
    creation_day,
)
SLIDING_SENTIMENT = Table(
    "sliding_sentiment",
    columns(
        ticker=STRING,
        window_start=TIMESTAMP,
        sentiment=DOUBLE,
        count=LONG,
        weight_sum=LONG,
    ),
    ("ticker", "window_start"),
    lambda: utc_date("window_start"),
)
BURSTS = Table(
    "bursts",
    columns(ticker=STRING, started_at=TIMESTAMP, ended_at=TIMESTAMP, mentions=LONG),
    ("ticker", "started_at"),
    lambda: utc_week("ended_at"),
)
LAST_SCORES = Table(
    "last_scores",
    columns(id=STRING, batch_id=LONG, seq=LONG, score=LONG, created_at=TIMESTAMP),
    ("id",),
    lambda: utc_week("created_at"),
)
VOTE_JUMPS = Table(
    "vote_jumps",
    columns(
        batch_id=LONG,
        seq=LONG,
        id=STRING,
        previous_score=LONG,
        score=LONG,
        tickers=STRING_ARRAY,
    ),
)


def _add_counts(stored: DataFrame, more: DataFrame) -> DataFrame:
    by_ticker_hour = stored.unionByName(more).groupBy(*HOURLY_MENTIONS.key)
    return by_ticker_hour.agg(
        F.sum("comments").alias("comments"), F.sum("authors").alias("authors")
    )


def hourly_mentions_job(raw_comments: DataFrame) -> StreamJob:
    """Build a job that maintains exact distinct counts of comments and authors per ticker and UTC hour.

    Each comment and author in an hour gets its own small state row, so a busy hour does not become one huge
    state value. Those seen for the first time in a micro-batch are added to the stored counts.
    """
    members = (
        extract_observed_tickers(comment_observations(raw_comments))
        .withColumn("hour_start", utc_hour("created_at"))
        .unpivot(HOURLY_MENTIONS.key, ["id", "author"], "role", "member")
        .dropna(subset="member")
    )

    def update_counts(transaction: Transaction, new_members: DataFrame) -> None:
        is_comment = col("role") == "id"
        by_ticker_hour = new_members.groupBy(*HOURLY_MENTIONS.key)
        counts = by_ticker_hour.agg(
            count_if(is_comment).alias("comments"),
            count_if(~is_comment).alias("authors"),
        )
        merge(transaction, HOURLY_MENTIONS, counts, _add_counts)

    return StreamJob(HOURLY_MENTIONS.name, deduplicate_stream(members), update_counts)


def _merge_comment_weights(*parts: DataFrame) -> DataFrame:
    return (
        union_all(parts)
        .withColumn("ticker", explode_outer("tickers"))
        .groupBy("id")
        .agg(
            min_by("created_at", "first_seen").alias("created_at"),
            max_by("weight", "last_seen").alias("weight"),
            collect_set("ticker").alias("tickers"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def _include_adjacent_days(days: Iterable[str], offset: int) -> set[str]:
    return {
        (date.fromisoformat(day) + timedelta(days=step)).isoformat()
        for day in days
        for step in (0, offset)
    }


def sliding_sentiment_job(
    raw_comments: DataFrame, comment_scores: DataFrame
) -> StreamJob:
    """Build a job that maintains vote-weighted sentiment per ticker over 24-hour UTC windows sliding every six hours.

    New vote counts replace old ones, which a streaming sum cannot express. So each comment's current weight is
    stored in a table, and the windows that overlap the days affected by a micro-batch are recomputed from it.
    """
    scores = comment_scores.select(
        col("comment_id").alias("id"), effective_sentiment().alias("s")
    )
    observations = comment_observations(raw_comments).withColumns(
        {
            "weight": vote_weight(),
            "tickers": tickers_in("text"),
            "first_seen": scraped_position(),
            "last_seen": scraped_position(),
        }
    )

    def recompute_windows(transaction: Transaction, batch_df: DataFrame) -> None:
        pruning_filter = build_pruning_filter(transaction, COMMENT_WEIGHTS, batch_df)
        result = merge(
            transaction,
            COMMENT_WEIGHTS,
            _merge_comment_weights(batch_df),
            _merge_comment_weights,
            pruning_filter,
        )
        start_days = _include_adjacent_days(result.partitions, -1)
        comments = transaction.read(
            COMMENT_WEIGHTS, _include_adjacent_days(start_days, 1)
        )
        windowed_df = (
            explode_mentions(
                comments.join(
                    scores.filter(build_id_range_filter(comments, "id")), "id"
                )
            )
            .withColumn(
                "window_start", window("created_at", "24 hours", "6 hours").start
            )
            .filter(SLIDING_SENTIMENT.partition().isin(start_days))
        )
        transaction.write(
            SLIDING_SENTIMENT,
            roll_up_sentiment(windowed_df, "ticker", "window_start"),
            replacing=start_days,
        )

    return StreamJob(
        SLIDING_SENTIMENT.name,
        observations.select(COMMENT_WEIGHTS.schema.names),
        recompute_windows,
    )


def _merge_sessions(sessions: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each ticker's sessions that overlap or are at most `gap_seconds` apart."""
    ticker_window = Window.partitionBy("ticker").orderBy("started_at", "ended_at")
    previous_end = F.max("ended_at").over(preceding_frame(ticker_window))
    is_session_start = coalesce(
        seconds_between(previous_end, "started_at") > gap_seconds, lit(True)
    )
    return (
        sessions.withColumn("opened_at", when(is_session_start, col("started_at")))
        .withColumn("burst", F.max("opened_at").over(ticker_window))
        .groupBy("ticker", col("burst").alias("started_at"))
        .agg(F.max("ended_at").alias("ended_at"), F.sum("mentions").alias("mentions"))
    )


def bursts_job(
    raw_comments: DataFrame, gap: timedelta = timedelta(minutes=30)
) -> StreamJob:
    """Build a job that sessionizes each ticker's mentions into bursts separated by more than `gap` of inactivity.

    A late row can merge two bursts. Mentions in the same `gap`-sized time bucket always share a burst, so they
    are pre-aggregated, leaving at most a few rows per bucket even for a hot ticker. Only the tickers in the
    micro-batch are recomputed, and only the weekly partitions in which a stored burst changes are rewritten.
    """
    gap_seconds = int(gap.total_seconds())
    mentions = extract_observed_tickers(comment_observations(raw_comments)).select(
        "ticker", "id", "created_at"
    )

    def update_bursts(transaction: Transaction, new_mentions: DataFrame) -> None:
        (first_week,) = new_mentions.agg(
            utc_week(F.min("created_at") - lit(gap)).cast("string")
        ).first()
        if first_week is None:
            return
        candidate_weeks = [
            week for week in transaction.partitions(BURSTS) if week >= first_week
        ]
        buckets = new_mentions.groupBy(
            "ticker", time_bucket("created_at", gap_seconds)
        ).agg(
            F.min("created_at").alias("started_at"),
            F.max("created_at").alias("ended_at"),
            count("*").alias("mentions"),
        )
        if not candidate_weeks:
            transaction.write(BURSTS, _merge_sessions(buckets, gap_seconds))
            return
        buckets = materialize(buckets.select(BURSTS.schema.names))
        existing_df = materialize(
            transaction.read(BURSTS, candidate_weeks).join(
                buckets, "ticker", "left_semi"
            )
        )
        merged_df = materialize(
            _merge_sessions(existing_df.unionByName(buckets), gap_seconds).select(
                existing_df.columns
            )
        )
        stale_df = existing_df.subtract(merged_df)
        new_df = merged_df.subtract(existing_df)
        affected_weeks = get_affected_partitions(BURSTS, stale_df)
        unchanged_df = transaction.read(BURSTS, affected_weeks).join(
            stale_df, ["ticker", "started_at"], "left_anti"
        )
        transaction.write(
            BURSTS, unchanged_df.unionByName(new_df), replacing=affected_weeks
        )

    return StreamJob(BURSTS.name, deduplicate_stream(mentions), update_bursts)


def vote_jumps_job(raw_posts: DataFrame, min_gain: int = 50) -> StreamJob:
    """Build a job that alerts when a post mentioning a ticker gains at least `min_gain` votes over its previous score.

    Scraper runs must arrive complete and in order. Each post's latest known score is stored in a table, and any
    observation that is not newer is treated as a duplicate.
    """
    posts_with_score = post_observations(raw_posts).filter(col("score").isNotNull())
    observations = posts_with_score.select(
        *LAST_SCORES.schema.names, sort_array(tickers_in("text")).alias("tickers")
    )

    def detect_jumps(new_df: DataFrame, timeline: Timeline) -> DataFrame:
        return (
            timeline.with_previous(new_df.distinct(), "score")
            .withColumn("previous_score", coalesce("previous.score", "known_score"))
            .filter(
                (col("score") - col("previous_score") >= min_gain)
                & (size("tickers") > 0)
            )
        )

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        last_scores = transaction.read(LAST_SCORES).filter(
            build_pruning_filter(transaction, LAST_SCORES, batch_df)
        )
        last_scores = last_scores.select(
            "id",
            observation_order().alias("known_at"),
            col("score").alias("known_score"),
        )
        is_newer = col("known_at").isNull() | (observation_order() > col("known_at"))
        new_df = materialize(
            skew_safe_join(batch_df, last_scores, "id", "left").filter(is_newer)
        )
        transaction.write(
            VOTE_JUMPS,
            apply_ordered_by_group(
                new_df, ["id"], OBSERVATION_ORDER, run_chunk(), detect_jumps
            ),
        )
        upsert(
            transaction,
            LAST_SCORES,
            new_df.groupBy("id").agg(*map(last_seen, LAST_SCORES.schema.names[1:])),
        )

    return StreamJob(VOTE_JUMPS.name, observations, process_batch)
