"""Daily time series analytics per ticker: period aggregates, rolling means, streaks, rankings and spikes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    explode_outer,
    lag,
    last,
    lead,
    lit,
    row_number,
    sequence,
    sqrt,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
)

from crowdtape.functions.fields import null_to_zero
from crowdtape.functions.sentiment import TOLERANCE
from crowdtape.operators.ordered import cumulative_frame
from crowdtape.operators.rollup import (
    MEASURE_COLUMNS,
    SUM_COLUMNS,
    sum_aggregates,
    aggregate_sentiment_sums,
    weighted_mean,
)
from crowdtape.storage.scratch import Checkpoint


def _ticker_date_window() -> WindowSpec:
    return Window.partitionBy("ticker").orderBy("date")


def aggregate_by_period(scored_mentions: DataFrame) -> DataFrame:
    """Aggregate weekly and monthly sentiment per ticker, with its share of mentions and period-over-period change."""
    is_weekly = col("grain") == "week"
    period_start = col("period_start")
    period_window = Window.partitionBy("grain", "ticker").orderBy(period_start)
    previous_period_start = when(is_weekly, date_sub(period_start, 7)).otherwise(
        add_months(period_start, -1)
    )
    is_consecutive = lag(period_start).over(period_window) == previous_period_start
    return (
        aggregate_sentiment_sums(scored_mentions, "ticker", "date")
        .withColumn("grain", explode(lit(["week", "month"])))
        .withColumn(
            "period_start",
            when(is_weekly, trunc("date", "week")).otherwise(trunc("date", "month")),
        )
        .groupBy("grain", "ticker", period_start)
        .agg(*sum_aggregates())
        .withColumn("sentiment", weighted_mean())
        .select(
            "grain",
            "ticker",
            period_start,
            *MEASURE_COLUMNS,
            (
                col("count")
                / F.sum("count").over(Window.partitionBy("grain", period_start))
            ).alias("share"),
            when(
                is_consecutive, col("sentiment") - lag("sentiment").over(period_window)
            ).alias("change"),
        )
    )


def fill_date_gaps(scored_mentions: DataFrame) -> DataFrame:
    """Return one row per day in each ticker's date range, with 7-day rolling measures and forward-filled sentiment."""
    ticker_window = _ticker_date_window()
    rolling_7d_window = ticker_window.rowsBetween(-6, Window.currentRow)
    observed_sentiment = when(
        col("weight_sum") > 0, struct(weighted_mean().alias("sentiment"), "date")
    )
    return (
        aggregate_sentiment_sums(scored_mentions, "ticker", "date")
        .withColumn(
            "gap", null_to_zero(datediff(lead("date").over(ticker_window), "date") - 1)
        )
        .withColumn("silent_days", explode(sequence(lit(0), "gap")))
        .withColumn("date", date_add("date", "silent_days"))
        .withColumns(
            {
                name: when(col("silent_days") == 0, col(name)).otherwise(0)
                for name in SUM_COLUMNS
            }
        )
        .withColumn(
            "known",
            last(observed_sentiment, ignorenulls=True).over(
                cumulative_frame(ticker_window)
            ),
        )
        .select(
            "ticker",
            "date",
            "count",
            F.sum("count").over(rolling_7d_window).alias("count_7d"),
            try_divide(
                F.sum("weighted_sum").over(rolling_7d_window),
                F.sum("weight_sum").over(rolling_7d_window),
            ).alias("sentiment_7d"),
            col("known.sentiment").alias("last_sentiment"),
            datediff("date", "known.date").alias("stale_days"),
        )
    )


def find_sentiment_streaks(scored_mentions: DataFrame, min_days: int = 2) -> DataFrame:
    """Return each ticker's maximal streaks of at least `min_days` consecutive bullish or consecutive bearish days."""
    direction = when(weighted_mean() > TOLERANCE, "bullish").when(
        weighted_mean() < -TOLERANCE, "bearish"
    )
    # Gaps and islands: the date minus its row number per ticker and direction is constant within a streak.
    streak_id = unix_date("date") - row_number().over(
        Window.partitionBy("ticker", "direction").orderBy("date")
    )
    return (
        aggregate_sentiment_sums(scored_mentions, "ticker", "date")
        .withColumn("direction", direction)
        .dropna(subset="direction")
        .withColumn("run", streak_id)
        .groupBy("ticker", "direction", "run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").cast("int").alias("days"),
            F.sum("count").alias("mentions"),
        )
        .filter(col("days") >= min_days)
        .select("ticker", "start_date", "end_date", "direction", "days", "mentions")
    )


def get_daily_top_tickers(mentions: DataFrame, n: int = 10) -> DataFrame:
    """Return the `n` most mentioned tickers per day, with their previous-day rank among all tickers."""
    rank_window = Window.partitionBy("date").orderBy(
        desc("mentions"), desc("weight_sum"), "ticker"
    )
    ticker_window = _ticker_date_window()
    mentioned_previous_day = datediff("date", lag("date").over(ticker_window)) == 1
    return (
        mentions.groupBy("ticker", "date")
        .agg(count("*").alias("mentions"), F.sum("weight").alias("weight_sum"))
        .withColumn("rank", row_number().over(rank_window))
        .withColumn(
            "previous_rank",
            when(mentioned_previous_day, lag("rank").over(ticker_window)),
        )
        .filter(col("rank") <= n)
        .select("date", "rank", "ticker", "mentions", "weight_sum", "previous_rank")
    )


def detect_mention_spikes(
    items: DataFrame,
    lookback_days: int = 14,
    min_mentions: int = 5,
    z_threshold: float = 3.0,
) -> DataFrame:
    """Return days when a ticker's mentions exceed the baseline by more than `z_threshold` standard deviations.

    The baseline is the mean over the previous `lookback_days`, counting days without mentions as 0. Days too
    close to the earliest item in the dataset have an incomplete baseline and are skipped.
    """
    daily_groups = items.select(
        "date", explode_outer("tickers").alias("ticker")
    ).groupBy("ticker", "date")
    daily_counts = Checkpoint(
        daily_groups.agg(count("*").alias("mentions")), first_date=F.min("date")
    )
    baseline_window = (
        Window.partitionBy("ticker")
        .orderBy(unix_date("date"))
        .rangeBetween(-lookback_days, -1)
    )
    # Integer-valued decimals keep the variance exact, so constant counts have a standard deviation of exactly 0.
    mention_count = col("mentions").cast("decimal(15, 0)")
    total = null_to_zero(F.sum(mention_count).over(baseline_window))
    sum_sq = null_to_zero(F.sum(mention_count * mention_count).over(baseline_window))
    excess = col("mentions") - col("baseline")
    return (
        daily_counts.rows.dropna(subset="ticker")
        .withColumn("baseline", total.cast("double") / lookback_days)
        .withColumn(
            "deviation", sqrt(lookback_days * sum_sq - total * total) / lookback_days
        )
        .filter(
            datediff("date", lit(daily_counts.measures["first_date"]).cast("date"))
            >= lookback_days
        )
        .filter(
            (col("mentions") >= min_mentions)
            & (excess - z_threshold * col("deviation") > TOLERANCE)
        )
        .withColumn("z", try_divide(excess, "deviation"))
    )
