"""Test pairwise ticker computations against brute-force results."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from crowdtape.analytics.peers import (
    find_correlated_peers,
    find_overlap_candidates,
    estimate_audience_overlap,
)
from crowdtape.analytics.tickers import cluster_tickers, collapse_equivalent_tickers
from crowdtape.models.topics import build_peer_buckets
from crowdtape.operators import cooccurrence
from crowdtape.operators.cooccurrence import count_cooccurrences
from crowdtape.operators.ordered import HOT_GROUP_ROWS_KEY
from crowdtape.operators.tiles import compare_in_tiles
from crowdtape.plans import tickers
from tests.support import query_duckdb, assert_rows_equal, collect_tuples


def assert_pair_counts(spark, items, expected, **options):
    _, pairs = count_cooccurrences(
        spark.createDataFrame([(item,) for item in items], "tickers array<string>"),
        **options,
    )
    assert {
        (a, b): count
        for a, b, count in collect_tuples(pairs, "ticker_a", "ticker_b", "together")
    } == expected


@pytest.mark.parametrize("narrow_limit", [0, 4])
def test_pair_counts_are_exact_regardless_of_narrow_limit(spark, narrow_limit):
    rng = random.Random(2)
    items = [
        rng.sample([f"T{i}" for i in range(40)], rng.choice([0, 1, 2, 3, 6, 6, 12]))
        for _ in range(60)
    ]
    items += items[:10]
    pair_counts = Counter(
        pair for item in items for pair in combinations(sorted(item), 2)
    )
    assert_pair_counts(
        spark,
        items,
        {pair: n for pair, n in pair_counts.items() if n >= 2},
        narrow_limit=narrow_limit,
    )


def test_wide_item_is_counted_without_enumerating_pairs(spark):
    wide_item = [f"T{i}" for i in range(100_000)]
    assert_pair_counts(
        spark, [wide_item, ["T1", "T99999", "other"]], {("T1", "T99999"): 2}
    )


@pytest.mark.parametrize(("one_in", "hot_rows"), [(4, 1000), (9, 20)])
def test_pair_counts_are_exact_with_jaccard_threshold(
    spark, configure, one_in, hot_rows
):
    configure({HOT_GROUP_ROWS_KEY: hot_rows})
    rng = random.Random(3)
    symbols = [f"T{i}" for i in range(40)]
    weights = [1 / rank for rank in range(1, 41)]
    items = [
        sorted(set(rng.choices(symbols, weights, k=rng.choice([1, 3, 8, 20]))))
        for _ in range(150)
    ]
    items += items[:15]
    ticker_counts = Counter(ticker for item in items for ticker in item)
    pair_counts = Counter(pair for item in items for pair in combinations(item, 2))
    expected = {
        (a, b): n
        for (a, b), n in pair_counts.items()
        if n >= 2 and n * one_in >= ticker_counts[a] + ticker_counts[b] - n
    }
    assert 0 < len(expected) < len(pair_counts)
    assert_pair_counts(spark, items, expected, narrow_limit=3, one_in=one_in)


def test_infrequent_wide_items_add_no_candidates(spark, monkeypatch):
    count_partners = cooccurrence._count_partners
    candidate_counts = []

    def count_partners_spy(anchored):
        candidate_counts.append(anchored.agg(F.sum(F.size("partners"))).first()[0])
        return count_partners(anchored)

    monkeypatch.setattr(cooccurrence, "_count_partners", count_partners_spy)
    pairs = [(f"A{i}", f"B{i}") for i in range(300)]
    wide_items = [
        [f"only{i}", *(ticker for pair in pairs for ticker in pair)] for i in range(3)
    ]
    assert_pair_counts(
        spark,
        [*map(list, pairs)] * 70 + wide_items,
        dict.fromkeys(pairs, 73),
        one_in=20,
    )
    assert candidate_counts == [len(pairs)]


def test_vector_comparisons_scale_linearly_when_all_tickers_share_a_word(spark):
    def count_comparisons(num_tickers):
        rows = [
            (f"T{i}", word, 1.0)
            for i in range(num_tickers)
            for word in ("stock", f"sector{i // 10}")
        ]
        buckets = build_peer_buckets(
            spark.createDataFrame(rows, "ticker string, word string, weight double"),
            2,
            50,
        )
        assert buckets.count() == len(rows)
        return sum(
            size**2
            for (size,) in collect_tuples(
                buckets.groupBy("word", "part").count(), "count"
            )
        )

    assert count_comparisons(4000) < 4.5 * count_comparisons(1000)


def test_correlated_peers_are_exact_across_tiles(spark):
    rng = random.Random(4)
    series = {
        f"T{i}": {day: rng.uniform(-1, 1) for day in rng.sample(range(24), 16)}
        for i in range(14)
    }
    series["TWIN"] = series["COPY"] = series["T0"]
    series["FLAT"] = {day: 0.3 for day in range(20)} | {40: 0.9}
    series["FAINT"] = {
        day: 0.7 + 1e-6 * value for day, value in series["T1"].items()
    } | {40: -0.9, 23: 0.7}
    expected = []
    for ticker, ticker_series in series.items():
        peers = []
        for peer, peer_series in series.items():
            x, y = (
                [values[day] for day in ticker_series if day in peer_series]
                for values in (ticker_series, peer_series)
            )
            if (
                peer != ticker
                and len(x) >= 10
                and min(max(x) - min(x), max(y) - min(y)) >= 1e-9
            ):
                peers.append((peer, len(x), statistics.correlation(x, y)))
        peers.sort(key=lambda row: (-round(row[2], 9), row[0]))
        expected += [(ticker, rank, *row) for rank, row in enumerate(peers[:5], 1)]

    rows = [
        (ticker, date(2024, 1, 1) + timedelta(day), s, 1)
        for ticker in series
        for day, s in series[ticker].items()
    ]
    mentions = spark.createDataFrame(
        rows, "ticker string, date date, s double, weight long"
    )
    assert_rows_equal(
        collect_tuples(find_correlated_peers(mentions, block_size=5)), expected
    )


def assert_overlaps(actual, audiences):
    eligible = {
        ticker: authors
        for ticker, authors in sorted(audiences.items())
        if len(authors) >= 10
    }
    jaccard = {
        (a, b): len(eligible[a] & eligible[b]) / len(eligible[a] | eligible[b])
        for a, b in combinations(eligible, 2)
    }
    required_pairs = {pair for pair, overlap in jaccard.items() if overlap >= 0.2}
    assert required_pairs and required_pairs <= {row[:2] for row in actual}
    for a, b, overlap, size_a, size_b in actual:
        assert jaccard[a, b] >= 0.1 and abs(overlap - jaccard[a, b]) < 0.05
        assert (size_a, size_b) == (len(eligible[a]), len(eligible[b]))


def test_audience_overlap_approximates_jaccard_on_forum_data(spark, forum_dir):
    audiences = defaultdict(set)
    for row in query_duckdb(
        forum_dir,
        "SELECT ticker, author FROM mentions WHERE kind = 'comment' AND author IS NOT NULL",
    ):
        audiences[row["ticker"]].add(row["author"])
    assert_overlaps(
        collect_tuples(tickers.approx_audience_overlap(spark, forum_dir)), audiences
    )


def test_audience_overlap_beyond_sketch_size_and_across_tiles(spark):
    author_ranges = {
        f"T{i}": range(700 * i, 700 * i + 900 * (1 + i % 5)) for i in range(12)
    }
    rows = [
        (ticker, f"author{author}")
        for ticker, authors in author_ranges.items()
        for author in authors
    ]
    result = estimate_audience_overlap(
        spark.createDataFrame(rows, "ticker string, author string"), block_size=4
    )
    assert_overlaps(
        collect_tuples(result),
        {ticker: set(authors) for ticker, authors in author_ranges.items()},
    )


def test_duplicate_ticker_list_forms_one_cluster_without_enumerating_pairs(spark):
    wide_item = [f"T{i}" for i in range(2000)]
    items = spark.createDataFrame(
        [(wide_item,), ([*wide_item, "once"],)], "tickers array<string>"
    )
    assert (
        collect_tuples(collapse_equivalent_tickers(items)[1], "tickers")
        == [(["T0"],)] * 2
    )
    assert Counter(
        collect_tuples(cluster_tickers(items), "cluster_id", "cluster_size")
    ) == {("T0", 2000): 2000, ("once", 1): 1}


def test_author_in_every_audience_adds_no_candidates(spark):
    rows = [
        (f"T{i}", [-1, *range(10 * (i // 2), 10 * (i // 2) + 10)]) for i in range(2000)
    ]
    sketches = spark.createDataFrame(rows, "ticker string, sketch array<long>")
    assert find_overlap_candidates(sketches, lit(2), block_size=100).count() == 1000


def test_series_with_disjoint_date_ranges_are_not_compared(spark):
    def count_tile_pairs(left, right):
        return pd.DataFrame({"pairs": [len(left) * len(right)]})

    rows = [
        (f"T{i}", list(range(400 * (i % 5), 400 * (i % 5) + 20))) for i in range(50)
    ]
    series = spark.createDataFrame(rows, "ticker string, days array<int>")
    assert (
        sum(
            pairs
            for (pairs,) in collect_tuples(
                compare_in_tiles(series, count_tile_pairs, "pairs long", 10, 4)
            )
        )
        == 5 * 10**2
    )


def test_large_sketches_sharing_few_rare_values_are_not_candidates(spark):
    def make_sketch(i):
        pair_hashes = [min(i, j) * 100 + max(i, j) for j in range(60)]
        return [*pair_hashes, *range(10_000 + 40 * (i // 2), 10_040 + 40 * (i // 2))]

    rows = [(f"T{i:02}", make_sketch(i)) for i in range(60)]
    candidates = find_overlap_candidates(
        spark.createDataFrame(rows, "ticker string, sketch array<long>"), lit(15), 100
    )
    assert collect_tuples(candidates) == [
        (f"T{i:02}", f"T{i + 1:02}") for i in range(0, 60, 2)
    ]


def test_candidate_filters_keep_all_pairs_meeting_overlap_threshold(spark):
    rng = random.Random(6)
    weights = [rank**-0.8 for rank in range(1, 301)]
    sketch_size = 40
    rows = [
        (f"T{n}", f"author{a}")
        for n in range(120)
        for a in rng.choices(range(300), weights, k=10 + n)
    ]
    mentions = spark.createDataFrame(rows, "ticker string, author string")
    audiences = defaultdict(list)
    for ticker, author_hash in collect_tuples(
        mentions.select("ticker", xxhash64("author")).distinct()
    ):
        audiences[ticker].append(author_hash)
    expected = []
    for (a, hashes_a), (b, hashes_b) in combinations(audiences.items(), 2):
        cutoff = min(
            (
                hashes[sketch_size - 1]
                for hashes in (hashes_a, hashes_b)
                if len(hashes) > sketch_size
            ),
            default=2**63,
        )
        x, y = (
            {author_hash for author_hash in hashes if author_hash <= cutoff}
            for hashes in (hashes_a, hashes_b)
        )
        if (
            min(len(hashes_a), len(hashes_b)) >= 10
            and (overlap := len(x & y) / len(x | y)) >= 0.15
        ):
            expected.append((a, b, overlap, len(hashes_a), len(hashes_b)))
    assert 100 < len(expected) < 6000
    assert_rows_equal(
        collect_tuples(
            estimate_audience_overlap(mentions, sketch_size=sketch_size, block_size=16)
        ),
        expected,
    )
