"""Exact co-occurrence counts for ticker pairs that share at least two items, with an optional Jaccard threshold.

Most items mention only a few tickers, and their pairs are aggregated map-side. However, a pasted stock screen can
mention thousands, and enumerating all of its pairs would be quadratic. These wide items go through a prefix filter
(Chaudhuri et al., ICDE 2006): a ticker that must share n items with a partner is pruned from its n - 1 widest
items. A qualifying pair is still found in a narrower item, and a lookup adds back any pruned co-occurrences. The
remainder of each wide item is rebalanced across the cluster, with one input row per ticker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    when,
)

from crowdtape.functions.fields import null_to_zero
from crowdtape.operators.joins import skew_safe_join
from crowdtape.operators.ordered import apply_ordered_by_group
from crowdtape.storage.scratch import Checkpoint, materialize

NARROW_ITEM_TICKERS = 32


def _with_partners(baskets: DataFrame) -> DataFrame:
    """Return one row per basket and `ticker_a`, with the `partners` that sort after it."""
    anchored = baskets.select(
        "tickers", "items", posexplode("tickers").alias("at", "ticker_a")
    )
    return anchored.select(
        "ticker_a",
        "items",
        F.slice("tickers", col("at") + 2, size("tickers")).alias("partners"),
    )


def _count_partners(anchored: DataFrame) -> DataFrame:
    pairs = anchored.select("ticker_a", explode("partners").alias("ticker_b"), "items")
    return pairs.groupBy("ticker_a", "ticker_b").agg(F.sum("items").alias("together"))


def _join_ticker_metric(
    pairs: DataFrame, ticker_metric: DataFrame, name: str
) -> DataFrame:
    """Add `<name>_a` and `<name>_b` by joining a lookup table of `ticker` and one metric column."""
    for side in "ab":
        pairs = pairs.join(
            ticker_metric.toDF(f"ticker_{side}", f"{name}_{side}"),
            f"ticker_{side}",
            "left",
        )
    return pairs


def _meets_overlap_threshold(
    overlap: Column, count_sum: Column, one_in: int | None
) -> Column:
    """Check the minimum overlap and optional Jaccard threshold for two tickers whose item counts total `count_sum`."""
    return (overlap >= 2) & (
        overlap * one_in >= count_sum - overlap if one_in else lit(True)
    )


def _find_prunable_baskets(members: DataFrame, one_in: int | None) -> DataFrame:
    """Return the (`ticker`, `basket`) rows that can be pruned. Baskets representing multiple items are never pruned."""
    min_overlap = greatest(lit(2), ceil(col("named") / one_in)) if one_in else lit(2)
    chunk_key = struct(
        "basket.width", substring("basket.digest", 1, 2).alias("stretch")
    )
    single_item_members = members.filter(col("items") == 1)
    ranked = apply_ordered_by_group(
        single_item_members,
        ["ticker"],
        ["basket"],
        chunk_key,
        lambda df, ordering: ordering.with_running_total(df, "items"),
    )
    rank_from_widest = col("group_total") - col("running_total") + 1
    return ranked.filter(rank_from_widest < min_overlap).select("ticker", "basket")


def _generate_wide_candidates(members: DataFrame, one_in: int | None) -> DataFrame:
    """Generate partners like `_with_partners`, dropping those whose item counts rule out the overlap threshold."""
    tickers = sort_array(collect_list(struct("ticker", "named"))).alias("tickers")
    count_a = col("ticker_a.named")
    candidates = F.filter(
        "partners",
        lambda partner: _meets_overlap_threshold(
            least(count_a, partner.named), count_a + partner.named, one_in
        ),
    )
    anchored = _with_partners(members.groupBy("basket", "items").agg(tickers))
    return anchored.select("ticker_a.ticker", "items", candidates["ticker"]).toDF(
        *anchored.columns
    )


def _add_pruned_counts(
    candidates: DataFrame, members: DataFrame, pruned: DataFrame, one_in: int | None
) -> DataFrame:
    """Return full counts for the candidate pairs that can still meet the overlap threshold.

    All of a pair's uncounted baskets were pruned for its `holder`, the ticker with the narrower pruned basket.
    """
    cutoffs = pruned.groupBy("ticker").agg(
        struct(F.min("basket").alias("narrowest"), count("*").alias("baskets"))
    )
    a_is_holder = coalesce(
        col("cut_a.narrowest") <= col("cut_b.narrowest"), col("cut_a").isNull()
    )

    def select_by_holder(col_if_a: str, col_if_b: str) -> Column:
        return when(a_is_holder, col(col_if_a)).otherwise(col(col_if_b))

    join_keys = {
        "holder": select_by_holder("ticker_a", "ticker_b"),
        "ticker": select_by_holder("ticker_b", "ticker_a"),
    }
    return (
        _join_ticker_metric(candidates, cutoffs, "cut")
        .withColumns(
            {**join_keys, "skipped": select_by_holder("cut_a.baskets", "cut_b.baskets")}
        )
        .filter(
            _meets_overlap_threshold(
                col("together") + null_to_zero("skipped"),
                col("items_a") + col("items_b"),
                one_in,
            )
        )
        .join(pruned.withColumnRenamed("ticker", "holder"), "holder", "left")
        .join(members, ["basket", "ticker"], "left")
        .groupBy("ticker_a", "ticker_b", "items_a", "items_b")
        .agg((F.max("together") + count("items")).alias("together"))
    )


def _count_pairs_with_wide_baskets(
    narrow: DataFrame, wide: DataFrame, tickers: DataFrame, one_in: int | None
) -> DataFrame:
    # Baskets are already deduplicated, so width and content hash give the wide ones a strict total order.
    basket_key = struct(
        size("tickers").alias("width"),
        sha2(array_join("tickers", " "), 256).alias("digest"),
    )
    members = wide.withColumn("basket", basket_key).select(
        "basket", "items", explode("tickers").alias("ticker")
    )
    members = materialize(
        skew_safe_join(members, tickers.withColumnRenamed("items", "named"), "ticker")
    )
    pruned = materialize(_find_prunable_baskets(members, one_in))
    wide_candidates = _generate_wide_candidates(
        members.join(pruned, ["ticker", "basket"], "left_anti"), one_in
    )
    partial_counts = _count_partners(
        _with_partners(narrow).unionByName(wide_candidates.hint("rebalance"))
    )
    return _add_pruned_counts(
        _join_ticker_metric(partial_counts, tickers, "items"), members, pruned, one_in
    )


def _count_baskets(items: DataFrame) -> DataFrame:
    """Count the `items` for each distinct, non-empty, sorted set of `tickers`."""
    baskets = items.filter(size("tickers") > 0).groupBy(
        sort_array("tickers").alias("tickers")
    )
    return baskets.agg(count("*").alias("items"))


def count_cooccurrences(
    items: DataFrame, narrow_limit: int = NARROW_ITEM_TICKERS, one_in: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return ticker counts and pair co-occurrence counts, given one row per item with its distinct `tickers`.

    Ticker counts have `ticker` and `items`. Pairs have `ticker_a` < `ticker_b`, the co-occurrence count
    `together` (at least two), `items_a`, `items_b`, `lift` and `jaccard`. If `one_in` is set, a pair must also
    have a Jaccard similarity of at least 1 / `one_in`.
    """
    is_wide = size("tickers") > narrow_limit
    baskets = Checkpoint(
        _count_baskets(items), items=F.sum("items"), wide=count_if(is_wide)
    )
    exploded = baskets.rows.select(explode("tickers").alias("ticker"), "items")
    tickers = materialize(exploded.groupBy("ticker").agg(F.sum("items").alias("items")))
    if baskets.measures["wide"]:
        pairs = _count_pairs_with_wide_baskets(
            baskets.rows.filter(~is_wide), baskets.rows.filter(is_wide), tickers, one_in
        )
    else:
        pairs = _join_ticker_metric(
            _count_partners(_with_partners(baskets.rows)), tickers, "items"
        )

    overlap = col("together")
    items_a = col("items_a")
    items_b = col("items_b")
    return tickers, pairs.filter(
        _meets_overlap_threshold(overlap, items_a + items_b, one_in)
    ).select(
        "ticker_a",
        "ticker_b",
        overlap,
        items_a,
        items_b,
        (overlap / items_a * (baskets.measures["items"] or 0) / items_b).alias("lift"),
        (overlap / (items_a + items_b - overlap)).alias("jaccard"),
    )
