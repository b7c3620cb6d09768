"""Test models against exact optima where they exist, and on holdout accuracy otherwise. Test texts are synthetic."""

import itertools
import random
import re
from collections import Counter
from datetime import date, timedelta
from string import ascii_uppercase

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from crowdtape.models import forecasts, segments, senses, sentiment, topics
from crowdtape.models.contexts import compute_context_word_stats
from crowdtape.operators import isotonic
from crowdtape.operators.classifier import LinearClassifier
from crowdtape.operators.token_regression import fit_token_ridge
from crowdtape.plans import learning
from crowdtape.plans.inputs import ForumDataset
from crowdtape.storage import tables
from crowdtape.storage.warehouse import Warehouse
from tests.support import (
    query_duckdb,
    assert_matches_sql,
    assert_rows_equal,
    make_input_df,
    collect_dicts,
    collect_tuples,
    with_shared_definitions,
)

TARGETS = {"positive": 1.0, "neutral": 0.0, "negative": -1.0}


def fit_ridge(features, targets, penalty):
    """Fit a ridge regression and return the intercept followed by the coefficients."""
    design = np.column_stack([np.ones(len(targets)), features])
    return np.linalg.solve(
        design.T @ design + np.diag([0] + [penalty] * (design.shape[1] - 1)),
        design.T @ targets,
    )


def error_ratio(forecast, baseline, actual):
    return ((forecast - actual) ** 2).sum() / ((baseline - actual) ** 2).sum()


def test_trained_classifier_beats_majority_baseline_and_is_saved(
    spark, sample_dir, tmp_path
):
    result = learning.train_sentiment_classifier(spark, sample_dir, str(tmp_path))
    pdf = pd.DataFrame(collect_dicts(result))
    holdout = pdf[pdf.holdout.eq(True)]
    training = pdf[pdf.holdout.eq(False)]
    assert (holdout.label == holdout.model_label).mean() > (
        holdout.label == training.label.mode()[0]
    ).mean() + 0.15
    assert pdf.model_conf.between(1 / 3, 1).all() and set(pdf.model_label) == set(
        TARGETS
    )

    saved_model = LinearClassifier(
        Warehouse(spark, str(tmp_path)).read(tables.TRAINED_CLASSIFIER), max_tokens=None
    )
    predictions = saved_model.classify(
        ForumDataset(spark, sample_dir, "comment").items(), ["id"]
    )
    assert_rows_equal(
        collect_tuples(predictions), collect_tuples(result, *predictions.columns)
    )


def test_classifier_training_excludes_holdout_labels(spark):
    comments = spark.createDataFrame([("c1", "to the moon")], "id string, text string")
    labels = make_input_df(
        spark,
        "comment_labels",
        [{"comment_id": "c1", "label": "positive", "holdout": True}],
    )
    predictions = LinearClassifier(
        sentiment.train_classifier(comments, labels)
    ).classify(comments, ["id"])
    assert collect_tuples(predictions, "model_conf") == [(pytest.approx(1 / 3),)]


def test_learned_valences_match_ridge_solution(spark, sample_dir):
    training_join = "items JOIN comment_labels ON id = comment_id AND kind = 'comment' AND NOT holdout"
    examples = query_duckdb(sample_dir, f"SELECT text, label FROM {training_join}")
    bags = [
        {word.lower() for word in re.findall("[A-Za-z]+", example["text"])}
        for example in examples
    ]
    counts = {
        word: count
        for word, count in Counter(word for bag in bags for word in bag).items()
        if count >= 5
    }
    weights = fit_ridge(
        [[word in bag for word in counts] for bag in bags],
        [TARGETS[e["label"]] for e in examples],
        10,
    )
    lexicon = {
        row["token"]: row["valence"]
        for row in query_duckdb(sample_dir, "FROM lexicon_words WHERE kind = 'word'")
    }

    expected = [
        (word, counts[word], weight, lexicon.get(word))
        for word, weight in zip(counts, weights[1:])
    ]
    assert_rows_equal(
        collect_tuples(learning.learn_lexicon_valences(spark, sample_dir)),
        expected,
        tolerance=1e-3,
    )


@pytest.mark.parametrize("block_tokens", [3, 6])
def test_blockwise_ridge_with_rare_tokens_matches_exact_solution(
    spark, monkeypatch, block_tokens
):
    monkeypatch.setattr("crowdtape.operators.token_regression.COMMON_TOKENS", 4)
    rng, words = random.Random(6), list("abcdef")
    bags = [[word for word in words if rng.random() < 0.3] for _ in range(199)] + [
        ["rare", "a"]
    ]
    targets = [("a" in bag) - ("b" in bag) + rng.gauss(0, 0.3) for bag in bags]
    rows = list(zip(range(200), bags, targets))
    examples = spark.createDataFrame(
        rows, "id int, tokens array<string>, target double"
    ).coalesce(1)

    fitted = fit_token_ridge(examples, 2, 10.0, block_tokens, tolerance=1e-3)
    expected = fit_ridge([[word in bag for word in words] for bag in bags], targets, 10)
    assert_rows_equal(
        collect_tuples(fitted, "token", "weight"),
        zip(words, expected[1:]),
        tolerance=1e-3,
    )


def test_calibration_matches_isotonic_fit_across_arrow_batches(
    spark, sample_dir, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    points = query_duckdb(
        sample_dir,
        """SELECT model_label, model_conf, count(*) AS n, count(*) FILTER (label = model_label) AS hits
           FROM comment_scores JOIN comment_labels USING (comment_id)
           WHERE NOT holdout AND model_conf IS NOT NULL AND model_label IN ('positive', 'neutral', 'negative')
           GROUP BY ALL ORDER BY ALL""",
    )
    expected = []
    for _, group in pd.DataFrame(points).groupby("model_label"):
        cum_n, cum_hits = np.r_[0, group.n.cumsum()], np.r_[0, group.hits.cumsum()]
        for i, point in enumerate(group.itertuples(index=False), 1):
            fit = max(
                ((cum_hits[i:] - cum_hits[start]) / (cum_n[i:] - cum_n[start])).min()
                for start in range(i)
            )
            expected.append((*point, fit))
    assert_rows_equal(
        collect_tuples(learning.calibrate_classifier_confidence(spark, sample_dir)),
        expected,
    )


def test_blend_matches_ridge_solution_and_is_zero_without_training_rows(
    spark, sample_dir
):
    pdf = pd.DataFrame(
        query_duckdb(
            sample_dir,
            "FROM comment_scores LEFT JOIN comment_labels USING (comment_id)",
        )
    )
    features = np.column_stack(
        [
            pdf.lex_compound,
            pdf.model_signed.fillna(0),
            pdf.lex_compound * pdf.model_signed.isna(),
        ]
    )
    train_mask = pdf.holdout.eq(False)
    intercept, *weights = fit_ridge(
        features[train_mask], pdf.label[train_mask].map(TARGETS), 1
    )
    expected = zip(
        pdf.comment_id,
        pdf.model_signed.fillna(pdf.lex_compound),
        (intercept + features @ weights).clip(-1, 1),
    )
    assert_rows_equal(
        collect_tuples(learning.blend_scorers(spark, sample_dir)), expected
    )

    forum = ForumDataset(spark, sample_dir)
    untrained = sentiment.blend_scores(
        forum.read("comment_scores"), forum.read("comment_labels").where("holdout")
    )
    assert set(collect_tuples(untrained, "blended_s")) == {(0.0,)}


def test_mention_forecasts_beat_previous_day_baseline(spark, forum_dir):
    result = learning.forecast_mentions(spark, forum_dir)
    expected_sql = """WITH counts AS (SELECT ticker, date, count(*) AS n FROM mentions GROUP BY ALL)
        SELECT g.ticker, g.date, coalesce(t.n, 0) AS actual, coalesce(y.n, 0) AS previous
        FROM (SELECT DISTINCT ticker, DATE '2024-02-16' + unnest(range(14))::INT AS date
              FROM counts WHERE counts.date < DATE '2024-02-16') g
        LEFT JOIN counts t ON t.ticker = g.ticker AND t.date = g.date
        LEFT JOIN counts y ON y.ticker = g.ticker AND y.date = g.date - 1"""
    assert_matches_sql(
        result.drop("forecast"), forum_dir, with_shared_definitions(expected_sql)
    )
    log_pdf = np.log1p(result.select("forecast", "previous", "actual").toPandas())
    assert (
        log_pdf.forecast.min() >= 0
        and error_ratio(log_pdf.forecast, log_pdf.previous, log_pdf.actual) < 0.7
    )


def test_sentiment_forecasts_beat_last_value_baseline(spark, forum_dir):
    result = learning.forecast_sentiment(spark, forum_dir)
    expected_sql = """SELECT ticker, date, sentiment AS actual,
               lag(sentiment) OVER (PARTITION BY ticker ORDER BY date) AS previous
        FROM daily WHERE weight_sum > 0 QUALIFY previous IS NOT NULL AND date >= DATE '2024-02-16'"""
    assert_matches_sql(
        result.drop("forecast"), forum_dir, with_shared_definitions(expected_sql)
    )
    pdf = result.toPandas()
    assert (
        pdf.forecast.between(-1, 1).all()
        and error_ratio(pdf.forecast, pdf.previous, pdf.actual) < 0.7
    )


@pytest.mark.parametrize(
    "forecast",
    [
        forecasts.next_day_sentiment,
        lambda mentions, day: forecasts.forecast_next_day_mentions(mentions, day, day),
    ],
)
def test_forecast_ignores_same_day_and_future_data(spark, forecast):
    rng = random.Random(8)
    first_day = date(2024, 2, 1)

    def make_mentions(days):
        return [
            (
                rng.choice("AB"),
                first_day + timedelta(rng.choice(days)),
                rng.uniform(-1, 1),
                1,
            )
            for _ in range(90)
        ]

    def run_forecast(rows):
        mentions = spark.createDataFrame(
            rows, "ticker string, date date, s double, weight long"
        )
        return collect_tuples(
            forecast(mentions, first_day).where(col("date") == first_day),
            "ticker",
            "forecast",
        )

    history = make_mentions(range(-20, 0))
    baseline = run_forecast(history + make_mentions([0]))
    with_future = run_forecast(history + make_mentions([0, 1, 2]))
    assert len(baseline) == 2
    assert_rows_equal(baseline, with_future)


def test_final_vote_forecasts_beat_initial_vote_baseline(spark, sample_dir):
    result = learning.forecast_final_votes(spark, sample_dir)
    expected_sql = """SELECT id, arg_min(weight, place) AS first_weight, arg_max(weight, place) AS final_weight
        FROM observations WHERE kind = 'post' GROUP BY id
        HAVING count(*) > 1 AND arg_min(date, place) >= DATE '2024-02-16'"""
    assert_matches_sql(
        result.drop("predicted_weight"),
        sample_dir,
        with_shared_definitions(expected_sql),
    )
    log_pdf = np.log1p(result.drop("id").toPandas())
    assert (
        error_ratio(
            log_pdf.predicted_weight, log_pdf.first_weight, log_pdf.final_weight
        )
        < 0.7
    )


def test_author_segments_are_compact_and_converged(spark, sample_dir):
    result = learning.author_segments(spark, sample_dir)
    expected_sql = """SELECT author, count(*) AS comments, avg(weight) AS mean_weight, avg(s) AS mean_s
        FROM items JOIN sentiments USING (kind, id) WHERE kind = 'comment' AND author IS NOT NULL GROUP BY author"""
    assert_matches_sql(
        result.drop("segment"), sample_dir, with_shared_definitions(expected_sql)
    )

    pdf = result.toPandas()
    points = np.column_stack(
        [np.log(pdf.comments), np.log1p(pdf.mean_weight), pdf.mean_s]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == pdf.segment).mean() > 0.99
    assert distances[np.arange(len(pdf)), pdf.segment].sum() < 0.5 * (points**2).sum()


def test_identical_authors_share_a_segment(spark):
    comments = spark.createDataFrame(
        [("ann", 1, 0.1), ("bo", 1, 0.1), (None, 9, 1.0)],
        "author string, weight long, s double",
    )
    assert collect_tuples(segments.segment_authors(comments), "author", "segment") == [
        ("ann", 0),
        ("bo", 0),
    ]


SECTORS = {
    "OIL": "barrel rig crude refinery",
    "BANK": "loan deposit branch credit",
    "CHIP": "wafer fab node silicon",
}


@pytest.fixture(scope="module")
def sector_talk(spark):
    rng = random.Random(9)
    texts = [
        f"the {rng.choice(words.split())} news for ${sector}{letter} was about {rng.choice(words.split())} today"
        for sector, words in SECTORS.items()
        for letter in "ABCD" * 60
    ]
    rows = [("post", str(i), text) for i, text in enumerate([*texts, "", None, "LONE"])]
    return spark.createDataFrame(rows, "kind string, id string, text string")


def test_topics_recover_sectors_and_exclude_common_words(sector_talk):
    pdf = topics.compute_topic_mixtures(sector_talk, topics=6, top_words=4).toPandas()
    assert pdf.groupby("ticker").share.sum().tolist() == pytest.approx([1.0] * 13)
    for dominant_topic in pdf.loc[
        pdf.groupby("ticker").share.idxmax().drop("LONE")
    ].itertuples():
        assert set(dominant_topic.top_words) == set(
            SECTORS[dominant_topic.ticker[:-1]].split()
        )


def test_nearest_tickers_are_in_same_sector(sector_talk):
    nearest = collect_tuples(
        topics.find_nearest_by_context(sector_talk, n=3, block_size=5)
    )
    assert len(nearest) == 12 * 3
    assert all(
        ticker != peer and ticker[:-1] == peer[:-1] and 0.8 < similarity <= 1
        for ticker, _, peer, similarity in nearest
    )


def test_large_vocabulary_drops_no_tickers(spark):
    symbols = [
        "".join(letters) for letters in itertools.product("ABCDEFGHIJKLMNOPQ", repeat=3)
    ][:4500]
    rows = [
        ("post", symbol, f"{symbol} about{symbol.lower()} in{symbols[i // 50].lower()}")
        for i, symbol in enumerate(symbols)
    ]
    items = spark.createDataFrame(rows, "kind string, id string, text string")
    assert topics.compute_topic_mixtures(items, topics=3).select(
        "ticker"
    ).distinct().count() == len(symbols)
    assert topics.find_nearest_by_context(items).count() == 5 * len(symbols)


def test_forum_tickers_have_topic_mixtures_and_near_exact_peers(spark, sample_dir):
    tickers, word_stats = compute_context_word_stats(
        ForumDataset(spark, sample_dir).items(), 5
    )
    assert set(
        collect_tuples(learning.ticker_topics(spark, sample_dir), "ticker")
    ) == set(collect_tuples(tickers))

    word_stats = word_stats.toPandas()
    word_stats["weight"] = (
        np.log1p(word_stats.uses / word_stats.expected) * word_stats.importance
    )
    vectors = word_stats.pivot(index="ticker", columns="word", values="weight").fillna(
        0.0
    )
    vectors = vectors.div(np.linalg.norm(vectors, axis=1), axis=0)
    fifth_best = dict(
        zip(vectors.index, np.sort(vectors.values @ vectors.values.T, axis=1)[:, -6])
    )
    peers = learning.similar_tickers(spark, sample_dir).toPandas()
    assert set(peers.ticker) == set(
        word_stats.ticker[word_stats.duplicated("word", keep=False)]
    )
    assert (peers.similarity >= peers.ticker.map(fifth_best) - 1e-3).mean() > 0.9


@pytest.mark.parametrize(
    "vocabulary, texts, block_size", [(30, 2, 10), (17_000, 60, 150)]
)
def test_peers_match_brute_force_when_words_span_many_blocks(
    spark, vocabulary, texts, block_size
):
    rng = random.Random(3)
    symbols = [
        "".join(letters) for letters in itertools.product(ascii_uppercase, repeat=3)
    ]

    def sample_words():
        return " ".join(rng.sample(symbols[:vocabulary], 5)).lower()

    documents = [
        f"{sample_words()} {symbol} {sample_words()}"
        for symbol in symbols[:300] * texts
    ] + ["LONE unheard"]
    rows = [("post", str(i), text) for i, text in enumerate(documents)]
    items = spark.createDataFrame(rows, "kind string, id string, text string")
    word_stats = compute_context_word_stats(items, 5)[1].toPandas()
    word_stats["weight"] = (
        np.log1p(word_stats.uses / word_stats.expected) * word_stats.importance
    )
    vectors = word_stats.pivot(index="ticker", columns="word", values="weight").fillna(
        0.0
    )
    vectors = vectors.div(np.linalg.norm(vectors, axis=1), axis=0)
    expected = {}
    for ticker, cosines in (vectors @ vectors.T).iterrows():
        top_peers = cosines[cosines > 0].drop(ticker).round(9).nlargest(5)
        expected |= {
            (ticker, rank, peer): cosines[peer]
            for rank, peer in enumerate(top_peers.index, 1)
        }

    actual = collect_tuples(
        topics.find_nearest_by_context(items, block_size=block_size)
    )
    match_count = sum(row[:3] in expected for row in actual)
    assert match_count == len(actual) == len(expected) == 1500
    assert {row[:3]: row[3] for row in actual} == pytest.approx(expected)


def test_ambiguous_symbols_are_resolved_by_context(spark):
    stock_texts = [
        f"bought {prefix}{ticker} calls"
        for ticker in ("ZQX", "ZQY")
        for prefix in ("$", "", "")
    ] * 20
    other_texts = [f"so funny {word} honestly" for word in ("LOL", "OMG")] * 40
    texts = {
        "stock": "bought IT calls",
        "word": "so funny IT honestly",
        "tagged": "funny $LOL honestly",
        "none": None,
    }
    rows = [
        ("post", str(id), text)
        for id, text in [*enumerate(stock_texts + other_texts), *texts.items()]
    ]

    def make_symbols_df(*symbols):
        return make_input_df(
            spark, "stop_symbols", [{"symbol": symbol} for symbol in symbols]
        )

    observations = spark.createDataFrame(rows, "kind string, id string, text string")
    result = senses.disambiguate_tickers(
        observations,
        make_symbols_df("ZQX", "ZQY", "IT"),
        make_symbols_df("LOL", "IT", None),
    )
    assert collect_tuples(result.where(col("id").isin(*texts)), "id", "is_stock") == [
        ("stock", True),
        ("tagged", True),
        ("word", False),
    ]


def test_disambiguated_rollup_keeps_stocks_and_drops_other_uppercase_words(
    spark, sample_dir
):
    retained_counts = Counter()
    for ticker, count in collect_tuples(
        learning.daily_sentiment_disambiguated(spark, sample_dir), "ticker", "count"
    ):
        retained_counts[ticker] += count
    has_cashtag = "bool_or(contains(text, '$' || ticker || ' '))"
    symbols = query_duckdb(
        sample_dir,
        f"SELECT ticker, count(*) AS n, {has_cashtag} AS tagged FROM scored GROUP BY 1",
    )

    def compute_retention_rate(tagged):
        group = [row for row in symbols if row["n"] >= 30 and row["tagged"] == tagged]
        return sum(retained_counts[row["ticker"]] for row in group) / sum(
            row["n"] for row in group
        )

    assert compute_retention_rate(True) > 0.95 and compute_retention_rate(False) < 0.1


def test_recursive_pooling_reduces_pool_count_and_preserves_rates(
    spark, configure, monkeypatch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rng = random.Random(3)
    pool_counts = []
    original_fit = isotonic.rising_rates
    rows = [("g", x / 3000, 1, int(rng.random() < x / 3000)) for x in range(3000)]
    points = spark.createDataFrame(
        rows, "group string, x double, trials long, successes long"
    )
    two_pass_result = collect_tuples(original_fit(points))
    monkeypatch.setattr(
        isotonic,
        "rising_rates",
        lambda *args: pool_counts.append(args[0].count()) or original_fit(*args),
    )
    assert_rows_equal(
        collect_tuples(original_fit(points, few_pools=10)), two_pass_result
    )
    assert len(pool_counts) > 1 and pool_counts[-1] < 100


def test_disambiguation_beats_stop_list_on_manual_labels(spark, sample_dir):
    labels = spark.read.parquet(
        f"{sample_dir}/mention_labels.parquet"
    ).withColumnRenamed("is_stock", "truth")
    pdf = (
        learning.ticker_disambiguation(spark, sample_dir)
        .join(labels, ["kind", "id", "ticker"])
        .toPandas()
    )
    is_stop_symbol = pdf.ticker.isin(
        [row["symbol"] for row in query_duckdb(sample_dir, "FROM stop_symbols")]
    )
    assert (pdf.is_stock == pdf.truth).mean() > (is_stop_symbol != pdf.truth).mean()
