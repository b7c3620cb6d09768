"""Queries about tickers: time series, sentiment drivers and relationships between tickers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crowdtape.analytics import breakdowns, estimates, peers, series, tickers
from crowdtape.operators.cooccurrence import count_cooccurrences
from crowdtape.operators.mentions import (
    SymbolFilter,
    extract_observed_tickers,
    split_by_stop_list,
)
from crowdtape.plans.inputs import ForumDataset, open_warehouse
from crowdtape.storage.merge import overwrite
from crowdtape.storage.tables import AUTHOR_SKETCHES


def period_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly and monthly sentiment per ticker, with share of voice and period-over-period change."""
    return series.aggregate_by_period(ForumDataset(spark, data_dir).scored_mentions())


def rolling_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily series per ticker, with 7-day rolling sentiment and the last known value."""
    return series.fill_date_gaps(ForumDataset(spark, data_dir).scored_mentions())


def sentiment_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive bullish or bearish days per ticker."""
    return series.find_sentiment_streaks(
        ForumDataset(spark, data_dir).scored_mentions()
    )


def top_tickers_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's ten most mentioned tickers, excluding stop symbols, with their previous-day rank."""
    forum = ForumDataset(spark, data_dir)
    return series.get_daily_top_tickers(
        SymbolFilter(stop_list=forum.read("stop_symbols")).apply(forum.mentions())
    )


def mention_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when a ticker's mention count far exceeds its baseline from the previous two weeks."""
    return series.detect_mention_spikes(
        ForumDataset(spark, data_dir).items_with_tickers()
    )


def community_sentiment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each ticker's sentiment by community and item kind (post or comment), with all subtotals."""
    posts = ForumDataset(spark, data_dir, "post").items()
    return breakdowns.aggregate_by_community_and_kind(
        ForumDataset(spark, data_dir).scored_mentions(), posts
    )


def sentiment_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sentiment distribution per ticker and day: counts by polarity and vote-weighted quartiles."""
    return breakdowns.compute_sentiment_distribution(
        ForumDataset(spark, data_dir).scored_mentions()
    )


def top_items_per_ticker_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three posts or comments that contribute most to each ticker's daily sentiment."""
    return breakdowns.get_top_contributing_items(
        ForumDataset(spark, data_dir).scored_mentions()
    )


def lexicon_word_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five positive and five negative words that contribute most to each ticker's comment sentiment."""
    forum = ForumDataset(spark, data_dir, "comment")
    return breakdowns.get_top_contributing_words(
        forum.items(), forum.read("lexicon_words")
    )


def ticker_first_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first community to post about each ticker and the lag of the other communities."""
    return tickers.get_first_mentions(ForumDataset(spark, data_dir, "post").items())


def ticker_co_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticker pairs that co-occur in at least two items, with their lift over chance."""
    _, pairs = count_cooccurrences(ForumDataset(spark, data_dir).items_with_tickers())
    return pairs


def ticker_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of frequently co-occurring tickers, excluding stop symbols."""
    forum = ForumDataset(spark, data_dir)
    items = split_by_stop_list(
        extract_observed_tickers(forum.observations()), forum.read("stop_symbols")
    )
    return tickers.cluster_tickers(items.withColumnRenamed("kept", "tickers"))


def ticker_sentiment_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's five most correlated peers by daily sentiment."""
    return peers.find_correlated_peers(ForumDataset(spark, data_dir).scored_mentions())


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticker pairs with a high estimated overlap in commenters."""
    return peers.estimate_audience_overlap(
        ForumDataset(spark, data_dir, "comment").mentions()
    )


def approx_ticker_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each ticker's daily, weekly and overall distinct author counts from stored daily sketches."""
    warehouse = open_warehouse(spark, output_dir)
    with warehouse.transaction() as transaction:
        overwrite(
            transaction,
            AUTHOR_SKETCHES,
            estimates.build_daily_author_sketches(
                ForumDataset(spark, data_dir).mentions()
            ),
        )
    return estimates.estimate_reach(warehouse.read(AUTHOR_SKETCHES))


def approx_vote_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate vote quantiles per ticker, to show how much viral items skew the weights."""
    return estimates.estimate_vote_quantiles(ForumDataset(spark, data_dir).mentions())


def approx_heavy_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: tickers with at least one percent of a week's mentions."""
    return estimates.find_weekly_heavy_hitters(ForumDataset(spark, data_dir).mentions())


def sampled_ticker_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each ticker's sentiment from at most 400 items, to gauge the sample size an expensive scorer needs."""
    return estimates.estimate_sentiment_from_sample(
        ForumDataset(spark, data_dir).scored_mentions()
    )
