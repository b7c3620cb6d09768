"""Forecasts trained on data before a cutoff and returned with the actual values and a naive baseline after it.

Each forecast uses one pooled linear model, since most tickers have too little history for a per-ticker model.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_from_unix_date,
    expm1,
    first,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    log1p,
    posexplode,
    sequence,
    signum,
    try_divide,
    unix_date,
    when,
)

from crowdtape.functions.fields import (
    first_seen,
    last_seen,
    observation_order,
    null_to_zero,
    vote_weight,
)
from crowdtape.functions.sentiment import clip_sentiment
from crowdtape.functions.times import (
    SECONDS_PER_HOUR,
    from_epoch,
    timestamp_literal,
    seconds_between,
)
from crowdtape.operators.regression import fit_ridge
from crowdtape.storage.scratch import materialize

# Lookback windows, in days, for the moving-average features of a ticker's mentions.
MENTION_WINDOW_DAYS = (1, 3, 7, 28)
# Pseudocount of neutral items that shrinks small-sample means towards 0.
NEUTRAL_PRIOR_ITEMS = 10
# Caps log-scale predictions so that the resulting count fits in a 64-bit integer.
MAX_LOG_COUNT = 43.0


def _count_from_log(prediction: Column) -> Column:
    return expm1(least(greatest(prediction, lit(0.0)), lit(MAX_LOG_COUNT)))


def forecast_next_day_mentions(
    mentions: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Forecast mentions one day ahead from `first_day` to `last_day`, for each ticker seen before `first_day`."""
    ticker_window = Window.partitionBy("ticker").orderBy("day")
    start = unix_date(lit(first_day))
    end = unix_date(lit(last_day))
    features = {
        f"level_{days}": avg(log1p("actual")).over(ticker_window.rowsBetween(-days, -1))
        for days in MENTION_WINDOW_DAYS
    }
    history = materialize(
        mentions.groupBy("ticker", unix_date("date").alias("day"))
        .count()
        .filter(col("day") <= end)
        .withColumns(
            {
                "known_since": first("day").over(ticker_window),
                "until": coalesce(lead("day").over(ticker_window) - 1, end),
            }
        )
        .filter(col("known_since") < start)
        .select(
            "ticker",
            "count",
            posexplode(sequence("day", "until")).alias("silent_days", "day"),
        )
        .withColumn("actual", when(col("silent_days") == 0, col("count")).otherwise(0))
        .withColumns({"previous": lag("actual").over(ticker_window), **features})
        .dropna(subset="previous")
    )
    prediction = fit_ridge(
        history.filter(col("day") < start),
        [col(name) for name in features],
        log1p("actual"),
    )
    return history.filter(col("day") >= start).select(
        "ticker",
        date_from_unix_date("day").alias("date"),
        "actual",
        "previous",
        _count_from_log(prediction).alias("forecast"),
    )


def next_day_sentiment(scored_mentions: DataFrame, first_day: date) -> DataFrame:
    """Forecast each ticker's daily sentiment from `first_day` on, using only earlier days.

    Days without both an actual and a previous value are dropped. The tone features are unweighted means of
    past items, which are much less noisy than past vote-weighted values.
    """
    ticker_window = Window.partitionBy("ticker").orderBy(unix_date("date"))

    def smoothed_sentiment(start_offset: int) -> Column:
        lookback = ticker_window.rangeBetween(start_offset, -1)
        return null_to_zero(
            F.sum("s_sum").over(lookback)
            / (F.sum("items").over(lookback) + NEUTRAL_PRIOR_ITEMS)
        )

    features = {
        "previous": last("actual", ignorenulls=True).over(
            ticker_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        "tone_2d": smoothed_sentiment(-2),
        "tone_7d": smoothed_sentiment(-7),
        "tone_ever": smoothed_sentiment(Window.unboundedPreceding),
    }
    history = materialize(
        scored_mentions.groupBy("ticker", "date")
        .agg(
            try_divide(F.sum(col("s") * col("weight")), F.sum("weight")).alias(
                "actual"
            ),
            F.sum("s").alias("s_sum"),
            count("*").alias("items"),
        )
        .withColumns(features)
        .dropna(subset=["actual", "previous"])
    )
    prediction = fit_ridge(
        history.filter(col("date") < first_day),
        [col(name) for name in features],
        col("actual"),
    )
    holdout = history.filter(col("date") >= first_day)
    return holdout.select(
        "ticker",
        "date",
        "actual",
        "previous",
        clip_sentiment(prediction).alias("forecast"),
    )


def predict_final_weights(raw_posts: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the final vote weight of each post created at or after `cutoff` and observed more than once.

    The model predicts log-scale growth from the first observation, mainly from the post's age at that time.
    """
    posts = materialize(
        raw_posts.withColumns(
            {
                "created_at": from_epoch(col("created_utc")),
                "final_weight": vote_weight(),
            }
        )
        .groupBy("id")
        .agg(
            *map(first_seen, ("score", "num_comments", "created_at", "fetched_at")),
            last_seen("final_weight"),
            (F.min(observation_order()) != F.max(observation_order())).alias(
                "seen_again"
            ),
        )
        .filter("seen_again")
        .withColumn("first_weight", vote_weight())
    )
    log_votes = log1p("first_weight")
    has_votes = signum("first_weight")
    log_age = log1p(
        greatest(seconds_between("created_at", "fetched_at"), lit(0.0))
        / SECONDS_PER_HOUR
    )
    log_comments = log1p(greatest("num_comments", lit(0)))
    features = [
        log_votes,
        has_votes,
        log_age,
        log_votes * log_age,
        has_votes * log_age,
        log_comments,
        col("score").isNull(),
    ]
    is_training = col("created_at") < timestamp_literal(cutoff)
    log_growth = fit_ridge(
        posts.filter(is_training), features, log1p("final_weight") - log_votes
    )
    predicted = _count_from_log(log_votes + log_growth).alias("predicted_weight")
    return posts.filter(~is_training).select(
        "id", "first_weight", "final_weight", predicted
    )
