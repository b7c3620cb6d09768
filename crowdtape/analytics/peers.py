"""Ticker similarity by sentiment correlation and audience overlap."""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_max,
    array_min,
    array_union,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    unix_date,
    when,
    xxhash64,
)

from crowdtape.functions.sentiment import TOLERANCE
from crowdtape.operators.joins import skew_safe_join
from crowdtape.operators.ordered import top_n
from crowdtape.operators.rollup import roll_up_sentiment
from crowdtape.operators.tiles import (
    BLOCK_SIZE,
    RANKING_DECIMALS,
    top_n_indices,
    compare_in_tiles,
)
from crowdtape.session import register_pickle_by_value
from crowdtape.storage.scratch import materialize

register_pickle_by_value(__name__)

SKETCH_SIZE = 1000
# Two sketches are compared in full once their prefix matches reach the required overlap divided by this value.
MIN_SHARED_DIVISOR = 3

# A variance below this fraction of the sum of squares is unreliable due to catastrophic cancellation.
CANCELLATION_THRESHOLD = 1e-4


def _align_to_calendar(
    series: pd.DataFrame, calendar: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the series as a zero-filled matrix with one column per day, and a mask of the observed values."""
    rows = np.repeat(np.arange(len(series)), series["days"].map(len))
    columns = np.searchsorted(calendar, np.concatenate(series["days"]))
    values, mask = np.zeros((2, len(series), len(calendar)))
    values[rows, columns], mask[rows, columns] = np.concatenate(series["values"]), 1.0
    return values, mask


def _center_and_normalize(values: np.ndarray, shared_mask: np.ndarray) -> np.ndarray:
    """Mean-center and L2-normalize each row over the days in `shared_mask`. Constant rows become NaN."""
    values = np.where(shared_mask, values, np.nan)
    has_variance = np.nanmax(values, axis=1) - np.nanmin(values, axis=1) >= TOLERANCE
    centered = np.nan_to_num(values - np.nanmean(values, axis=1, keepdims=True))
    return (
        centered
        / np.where(has_variance, np.linalg.norm(centered, axis=1), np.nan)[:, None]
    )


def _compute_top_correlations(
    left: pd.DataFrame, right: pd.DataFrame, n: int, min_days: int
) -> pd.DataFrame:
    """Return each ticker's top `n` Pearson correlations over shared days, using masked matrix products.

    Pairs with a near-constant series are recomputed from centered values for numerical stability.
    """
    calendar = np.unique(np.concatenate([*left["days"], *right["days"]]))
    (x, mask_x), (y, mask_y) = _align_to_calendar(left, calendar), _align_to_calendar(
        right, calendar
    )
    shared_days = mask_x @ mask_y.T
    sum_x = x @ mask_y.T
    sum_y = mask_x @ y.T
    sum_sq_x = x**2 @ mask_y.T
    sum_sq_y = mask_x @ (y**2).T
    with np.errstate(all="ignore"):
        sum_sq_dev_x = sum_sq_x - sum_x**2 / shared_days
        sum_sq_dev_y = sum_sq_y - sum_y**2 / shared_days
        correlation = (x @ y.T - sum_x * sum_y / shared_days) / np.sqrt(
            sum_sq_dev_x * sum_sq_dev_y
        )

    tickers = left["ticker"].to_numpy()
    peers = right["ticker"].to_numpy()
    is_eligible = (shared_days >= min_days) & (tickers[:, None] != peers)
    is_near_constant = (
        sum_sq_dev_x <= CANCELLATION_THRESHOLD * sum_sq_x + TOLERANCE
    ) | (sum_sq_dev_y <= CANCELLATION_THRESHOLD * sum_sq_y + TOLERANCE)
    unstable_pairs = np.argwhere(is_eligible & is_near_constant)
    for start in range(0, len(unstable_pairs), BLOCK_SIZE):
        rows, columns = unstable_pairs[start : start + BLOCK_SIZE].T
        shared_mask = mask_x[rows] * mask_y[columns] > 0
        correlation[rows, columns] = (
            _center_and_normalize(x[rows], shared_mask)
            * _center_and_normalize(y[columns], shared_mask)
        ).sum(axis=1)
    correlation = np.where(is_eligible, correlation.clip(-1, 1), np.nan)
    top_indices = top_n_indices(correlation, n)
    pairs = pd.DataFrame(
        {"ticker": tickers[top_indices[0]], "peer": peers[top_indices[1]]}
    )
    return pairs.assign(
        days=shared_days[top_indices].astype(int), correlation=correlation[top_indices]
    )


def find_correlated_peers(
    scored_mentions: DataFrame,
    n: int = 5,
    min_days: int = 10,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each ticker's exact top `n` peers by daily sentiment correlation over at least `min_days` shared days."""
    point = struct(unix_date("date").alias("days"), col("sentiment").alias("values"))
    series = (
        roll_up_sentiment(scored_mentions, "ticker", "date")
        .dropna(subset="sentiment")
        .groupBy("ticker")
        .agg(collect_list(point).alias("points"))
        .select("ticker", "points.days", "points.values")
        .where(
            (size("days") >= min_days)
            & (array_max("values") - array_min("values") >= TOLERANCE)
        )
    )
    compare = partial(_compute_top_correlations, n=n, min_days=min_days)
    schema = "ticker string, peer string, days long, correlation double"
    candidates = compare_in_tiles(series, compare, schema, min_days, block_size)
    top_peers = top_n(
        candidates,
        ["ticker"],
        [F.round("correlation", RANKING_DECIMALS).desc(), "peer"],
        n,
    )
    return top_peers.select("ticker", "rank", "peer", "days", "correlation")


def _min_candidate_matches(min_overlap: Column) -> Column:
    return ceil(min_overlap / MIN_SHARED_DIVISOR)


def find_overlap_candidates(
    sketches: DataFrame,
    min_overlap: Column,
    block_size: int,
    overlap_quota: Column | None = None,
) -> DataFrame:
    """Return candidate pairs (`ticker_a`, `ticker_b`) whose `sketch` overlap may reach both sides' `min_overlap`.

    If both sides have an `overlap_quota`, the overlap must also reach their sum. `ticker_a` has the smaller sketch.

    Uses prefix filtering (Wang et al., SIGMOD 2012): of n shared values, each of the k rarest is followed by at
    least n - k values in both frequency-ordered sketches. Each sketch can therefore omit its most frequent values,
    such as a bot that mentions every ticker, and a few shared values do not make two large sketches a candidate
    pair. Remaining hot keys are salted to spread them across tasks.
    """
    overlap_quota = (
        (lit(None) if overlap_quota is None else overlap_quota)
        .cast("double")
        .alias("quota")
    )
    hashes = sketches.select("ticker", explode("sketch").alias("hash"))
    bounds = sketches.select(
        "ticker",
        size("sketch").alias("size"),
        min_overlap.cast("int").alias("least"),
        overlap_quota,
    )
    hashes_by_frequency_desc = sort_array(
        collect_list(struct("count", "hash")), asc=False
    )["hash"]
    shared_hash_counts = hashes.groupBy("hash").count().where(col("count") > 1)
    postings = materialize(
        skew_safe_join(hashes, shared_hash_counts, "hash")
        .groupBy("ticker")
        .agg(hashes_by_frequency_desc.alias("hashes"))
        .join(bounds, "ticker")
        .select(*bounds.columns, posexplode("hashes").alias("commoner", "hash"))
        .where(col("commoner") >= col("least") - _min_candidate_matches(col("least")))
    )
    postings_with_salt_count = skew_safe_join(
        postings,
        postings.groupBy("hash").agg(ceil(count("*") / block_size).alias("parts")),
        "hash",
    )
    salted = postings_with_salt_count.withColumn(
        "part", pmod(xxhash64("ticker"), col("parts"))
    ).alias("a")
    replicated = postings_with_salt_count.withColumn(
        "part", explode(sequence(lit(0), col("parts") - 1))
    ).alias("b")
    pair_min_overlap = greatest(
        "a.least", "b.least", ceil(col("a.quota") + col("b.quota") - TOLERANCE)
    )
    return (
        salted.join(replicated, ["hash", "part"])
        .where("a.size < b.size OR a.size = b.size AND a.ticker < b.ticker")
        .where(
            (pair_min_overlap <= col("a.size"))
            & (
                least("a.commoner", "b.commoner")
                >= pair_min_overlap - _min_candidate_matches(pair_min_overlap)
            )
        )
        .groupBy(col("a.ticker").alias("ticker_a"), col("b.ticker").alias("ticker_b"))
        .agg(
            (count("*") >= _min_candidate_matches(F.max(pair_min_overlap))).alias(
                "enough"
            )
        )
        .where("enough")
        .drop("enough")
    )


def estimate_audience_overlap(
    mentions: DataFrame,
    threshold: float = 0.15,
    min_audience: int = 10,
    sketch_size: int = SKETCH_SIZE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return ticker pairs whose author sets have an estimated Jaccard similarity (`overlap`) of at least `threshold`.

    Each audience is summarized by a KMV sketch of its `sketch_size` smallest author hashes (Beyer et al.,
    SIGMOD 2007). Results are exact up to that size; beyond it, the standard error near the threshold is about 0.011.
    """
    audiences = materialize(
        mentions.dropna(subset="author").select("ticker", "author").distinct()
    )
    audience_sizes = (
        audiences.groupBy("ticker")
        .agg(count("*").alias("audience"))
        .where(col("audience") >= min_audience)
    )
    smallest_hashes = top_n(
        audiences.select("ticker", xxhash64("author").alias("hash")),
        ["ticker"],
        ["hash"],
        sketch_size,
    )
    hash_cutoff = when(col("audience") > sketch_size, array_max("sketch")).otherwise(
        lit(2**63 - 1)
    )
    sketches = (
        smallest_hashes.groupBy("ticker")
        .agg(collect_set("hash").alias("sketch"))
        .join(audience_sizes, "ticker")
    )
    sketches = materialize(sketches.withColumn("horizon", hash_cutoff))

    hash_count = size("sketch")
    min_hash_count = min(min_audience, sketch_size)
    min_overlap = threshold * greatest(
        hash_count, (hash_count + min_hash_count) / (1 + threshold)
    )
    overlap_quota = when(
        col("audience") <= sketch_size, hash_count * threshold / (1 + threshold)
    )
    pairs = find_overlap_candidates(
        sketches, ceil(min_overlap - TOLERANCE), block_size, overlap_quota
    )
    # Join the smaller sketch first, because it is shuffled with every pair in the second join.
    for side in "ab":
        pairs = pairs.join(
            sketches.toDF(*(f"{name}_{side}" for name in sketches.columns)),
            f"ticker_{side}",
        )
    # Both sketches contain every author hash up to the lower of their two cutoffs (`horizon`).
    union_sample = F.filter(
        array_union("sketch_a", "sketch_b"),
        lambda value: value <= least("horizon_a", "horizon_b"),
    )
    jaccard = (
        size(array_intersect("sketch_a", "sketch_b")) / size(union_sample)
    ).alias("overlap")
    sides = [
        struct(*(col(f"{name}_{side}").alias(name) for name in ("ticker", "audience")))
        for side in "ab"
    ]
    return (
        pairs.select(least(*sides).alias("a"), greatest(*sides).alias("b"), jaccard)
        .where(col("overlap") >= threshold)
        .select("a.ticker", "b.ticker", "overlap", "a.audience", "b.audience")
        .toDF("ticker_a", "ticker_b", "overlap", "audience_a", "audience_b")
    )
