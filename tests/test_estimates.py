"""Tests comparing approximate aggregations with exact results."""

import bisect
from datetime import date

import pytest
from pyspark.sql.functions import col, date_add, lit, when

from crowdtape.analytics import estimates
from crowdtape.plans import tickers
from tests.support import query_duckdb, collect_tuples


def test_reach_has_exact_mention_counts_and_approximate_author_counts(spark, forum_dir):
    exact = query_duckdb(
        forum_dir,
        """SELECT grain, ticker, min(if(grain = 'all', date, period)) AS start, count(*), count(DISTINCT author)
           FROM (SELECT *, unnest(['day', 'week', 'all']) AS grain,
                        unnest([date, date_trunc('week', date)::DATE, NULL]) AS period
                 FROM mentions WHERE author IS NOT NULL)
           GROUP BY grain, ticker, period ORDER BY ALL""",
    )
    estimated = collect_tuples(tickers.approx_ticker_reach(spark, forum_dir))
    for (*actual, estimated_authors), (*expected, exact_authors) in zip(
        estimated, map(dict.values, exact), strict=True
    ):
        assert actual == expected and abs(estimated_authors - exact_authors) <= max(
            2, 0.05 * exact_authors
        )


def test_merged_sketches_count_returning_authors_once(spark):
    mentions_df = spark.range(300_000).select(
        lit("ZQX").alias("ticker"),
        date_add(lit(date(2024, 1, 1)), (col("id") % 7).cast("int")).alias("date"),
        (col("id") % 100_000).cast("string").alias("author"),
    )
    reach_df = estimates.estimate_reach(
        estimates.build_daily_author_sketches(mentions_df)
    ).filter("grain != 'day'")
    assert [
        author_count for (author_count,) in collect_tuples(reach_df, "authors")
    ] == pytest.approx([100_000] * 2, rel=0.03)


def test_vote_quantiles_are_observed_values_within_rank_tolerance(spark, forum_dir):
    groups = query_duckdb(
        forum_dir,
        "SELECT ticker, kind, list(score ORDER BY score) AS votes FROM mentions GROUP BY ALL ORDER BY ALL",
    )
    for actual, group in zip(
        collect_tuples(tickers.approx_vote_quantiles(spark, forum_dir)),
        groups,
        strict=True,
    ):
        votes = group["votes"]
        rank_tolerance = 0.005 * len(group["votes"]) + 1
        assert actual[:4] == (group["ticker"], group["kind"], len(votes), votes[-1])
        for quantile, value in zip((0.5, 0.9, 0.99), actual[4:]):
            min_rank = bisect.bisect_left(votes, value) + 1
            max_rank = bisect.bisect_right(votes, value)
            assert (
                min_rank <= max_rank
                and min_rank - rank_tolerance
                <= quantile * len(votes)
                <= max_rank + rank_tolerance
            )


def test_sampled_sentiment_is_exact_up_to_sample_size_and_approximate_above_it(
    spark, forum_dir
):
    exact = query_duckdb(
        forum_dir,
        "SELECT ticker, count(*), sum(s * weight) / sum(weight) FROM scored WHERE weight > 0 GROUP BY 1 ORDER BY 1",
    )
    estimated = collect_tuples(tickers.sampled_ticker_sentiment(spark, forum_dir))
    for actual, (ticker, item_count, mean) in zip(
        estimated, map(dict.values, exact), strict=True
    ):
        assert actual == (
            ticker,
            item_count,
            min(item_count, 400),
            pytest.approx(mean, abs=1e-9 if item_count <= 400 else 0.1),
        )


def test_sampled_sentiment_accounts_for_rare_high_weight_items(spark):
    is_viral = col("id") < 5
    mentions_df = spark.range(50_005).select(
        lit("ZQX").alias("ticker"),
        lit("post").alias("kind"),
        when(is_viral, 10_000).otherwise(1).alias("weight"),
        when(is_viral, -1.0).otherwise(1.0).alias("s"),
        col("id").cast("string"),
    )
    assert collect_tuples(estimates.estimate_sentiment_from_sample(mentions_df)) == [
        ("ZQX", 50_005, 400, pytest.approx(0.0, abs=0.1))
    ]
