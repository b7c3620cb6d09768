"""Queries that fit a model and return its predictions or learned parameters."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from crowdtape.models import forecasts, segments, senses, sentiment, topics
from crowdtape.operators.classifier import LinearClassifier
from crowdtape.operators.mentions import with_sentiment
from crowdtape.operators.rollup import roll_up_sentiment
from crowdtape.plans.inputs import DEFAULT_CUTOFF, ForumDataset, open_warehouse
from crowdtape.sources.directory import extract_equity_symbols
from crowdtape.sources.schemas import MODEL_COLUMNS
from crowdtape.storage.merge import overwrite
from crowdtape.storage.scratch import materialize
from crowdtape.storage.tables import LEARNED_LEXICON, TRAINED_CLASSIFIER


def train_sentiment_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a classifier on hand-labelled comments, save it, and classify every comment with the saved model."""
    forum = ForumDataset(spark, data_dir, "comment")
    warehouse = open_warehouse(spark, output_dir)
    comments = materialize(forum.items().select("id", "text"))
    labels = forum.read("comment_labels")
    with warehouse.transaction() as transaction:
        overwrite(
            transaction,
            TRAINED_CLASSIFIER,
            sentiment.train_classifier(comments, labels),
        )
    predictions = LinearClassifier(
        warehouse.read(TRAINED_CLASSIFIER), max_tokens=None
    ).classify(comments, ["id"])
    predictions_with_labels = predictions.join(
        labels.withColumnRenamed("comment_id", "id"), "id", "left"
    )
    return predictions_with_labels.select("id", "label", "holdout", *MODEL_COLUMNS)


def learn_lexicon_valences(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Learn word valences from labelled comments and store them, to extend the lexicon with forum slang."""
    forum = ForumDataset(spark, data_dir, "comment")
    warehouse = open_warehouse(spark, output_dir)
    valences = sentiment.learn_valences(
        forum.items(), forum.read("comment_labels"), forum.read("lexicon_words")
    )
    with warehouse.transaction() as transaction:
        overwrite(transaction, LEARNED_LEXICON, valences)
    return warehouse.read(LEARNED_LEXICON)


def calibrate_classifier_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate classifier accuracy at each confidence level, so that signed scores can be calibrated."""
    forum = ForumDataset(spark, data_dir)
    return sentiment.calibrate_confidence(
        forum.read("comment_scores"), forum.read("comment_labels")
    )


def blend_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a blend of lexicon and classifier scores instead of always giving the classifier precedence."""
    forum = ForumDataset(spark, data_dir)
    return sentiment.blend_scores(
        forum.read("comment_scores"), forum.read("comment_labels")
    )


def forecast_mentions(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = DEFAULT_CUTOFF,
    days: int = 14,
) -> DataFrame:
    """Forecast each ticker's mention count one day ahead, for `days` days starting at `cutoff`."""
    start_date = cutoff.astimezone(timezone.utc).date()
    return forecasts.forecast_next_day_mentions(
        ForumDataset(spark, data_dir).mentions(),
        start_date,
        start_date + timedelta(days=days - 1),
    )


def forecast_sentiment(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast each ticker's next daily sentiment from its history, starting at `cutoff`."""
    return forecasts.next_day_sentiment(
        ForumDataset(spark, data_dir).scored_mentions(),
        cutoff.astimezone(timezone.utc).date(),
    )


def forecast_final_votes(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict each post's final weight from its first observation, so that new posts are not underweighted."""
    return forecasts.predict_final_weights(
        ForumDataset(spark, data_dir).read("raw_posts"), cutoff
    )


def author_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group commenters into five segments by activity, votes and sentiment.

    The segments help distinguish bots, regulars, fans and sceptics.
    """
    forum = ForumDataset(spark, data_dir, "comment")
    return segments.segment_authors(with_sentiment(forum.items(), forum.scores()))


def ticker_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's topic mixture and the top words of each topic."""
    return topics.compute_topic_mixtures(ForumDataset(spark, data_dir).items())


def similar_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker's five nearest neighbours by the context words around its mentions."""
    return topics.find_nearest_by_context(ForumDataset(spark, data_dir).items())


def ticker_disambiguation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict from context whether the uppercase word in each mention refers to the stock."""
    forum = ForumDataset(spark, data_dir)
    whitelist = materialize(extract_equity_symbols(forum.read("symbol_feed_lines")))
    return senses.disambiguate_tickers(
        forum.observations(), whitelist, forum.read("stop_symbols")
    )


def daily_sentiment_disambiguated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily sentiment over only the mentions that refer to the stock.

    An ambiguous symbol such as IT is filtered per mention rather than included or excluded entirely.
    """
    stock_mentions = ticker_disambiguation(spark, data_dir).filter("is_stock")
    mentions = (
        ForumDataset(spark, data_dir)
        .scored_mentions()
        .join(stock_mentions, ["kind", "id", "ticker"], "left_semi")
    )
    return roll_up_sentiment(mentions, "ticker", "date")
