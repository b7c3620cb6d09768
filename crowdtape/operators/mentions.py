"""Aggregate observations into items and extract their ticker mentions.

An item is a post or a comment, identified by `id` and `kind`. A mention is an (item, ticker) pair.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    explode_outer,
    inline,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    when,
)

from crowdtape.functions.fields import (
    first_seen,
    last_seen,
    observation_order,
    null_to_zero,
    vote_weight,
)
from crowdtape.functions.sentiment import effective_sentiment
from crowdtape.functions.text import tickers_in
from crowdtape.functions.times import utc_date
from crowdtape.operators.joins import broadcast_if_small

# `id` comes first because Spark sorts fastest when the leading key has high cardinality.
ITEM_KEY = ["id", "kind"]


def _explode_tickers(observations: DataFrame) -> DataFrame:
    return observations.withColumn("ticker", explode_outer(tickers_in("text")))


def _aggregate_observations(
    observations: DataFrame, *extra_aggs: Column, key: Sequence[str] = tuple(ITEM_KEY)
) -> DataFrame:
    first_seen_aggs = map(
        first_seen, ("container", "parent_id", "author", "created_at", "fetched_at")
    )
    aggregated = observations.groupBy(*key).agg(
        *first_seen_aggs, last_seen("score"), *extra_aggs
    )
    return aggregated.withColumns(
        {
            "date": utc_date("created_at"),
            "score": null_to_zero("score"),
            "weight": vote_weight(),
        }
    )


def build_items(observations: DataFrame) -> DataFrame:
    """Return one row per item with its first-seen fields, latest `score`, and derived `date` and `weight`.

    Each field is aggregated separately, so column pruning avoids reading and shuffling unused fields.
    """
    return _aggregate_observations(observations, first_seen("text"))


def build_items_of_kind(observations: DataFrame, kind: str) -> DataFrame:
    """Like `build_items`, but for a single `kind`.

    The result is partitioned by `id` alone, so joining it to that kind's scores does not shuffle the text.
    """
    filtered = observations.filter(col("kind") == kind)
    return _aggregate_observations(filtered, first_seen("text"), key=["id"]).withColumn(
        "kind", lit(kind)
    )


def items_with_tickers(observations: DataFrame) -> DataFrame:
    """Like `build_items`, but replace the text with the `tickers` found in any version of it.

    Tickers are extracted during the scan, so the text is never shuffled. Each item's ticker set is bounded by
    the number of symbols of up to five letters, regardless of how often the item was observed.
    """
    return _aggregate_observations(
        _explode_tickers(observations), collect_set("ticker").alias("tickers")
    )


def explode_mentions(items: DataFrame) -> DataFrame:
    """Explode `tickers` into one row per item and ticker."""
    return items.withColumn("ticker", explode("tickers")).drop("tickers")


def extract_observed_tickers(observations: DataFrame) -> DataFrame:
    """Return one row per observation and ticker in its text. Also supports streaming DataFrames."""
    return observations.withColumn("ticker", explode(tickers_in("text")))


def build_ticker_links(observations: DataFrame) -> DataFrame:
    """Return each (item, ticker) pair from any version of the text, with the first batch it appeared in."""
    return (
        extract_observed_tickers(observations)
        .groupBy(*ITEM_KEY, "ticker")
        .agg(F.min("batch_id").alias("first_batch_id"))
    )


def build_mentions_by_view(
    observations: DataFrame, views: Mapping[str | int, Column]
) -> DataFrame:
    """Build mentions for several subsets of the observations in a single pass.

    `views` maps each label, returned in the `view` column, to the predicate that selects its observations.
    """
    labels_by_flag = {f"_visible_{i}": label for i, label in enumerate(views)}
    df = _explode_tickers(
        observations.withColumns(
            {flag: views[label] for flag, label in labels_by_flag.items()}
        )
    )
    view_aggs = [
        struct(
            lit(label).alias("view"),
            utc_date(min_by("created_at", when(col(flag), observation_order()))).alias(
                "date"
            ),
            vote_weight(max_by("score", when(col(flag), observation_order()))).alias(
                "weight"
            ),
            collect_set(when(col(flag), col("ticker"))).alias("tickers"),
        )
        for flag, label in labels_by_flag.items()
    ]
    aggregated = df.groupBy(ITEM_KEY).agg(array(*view_aggs).alias("states"))
    return explode_mentions(aggregated.select(*ITEM_KEY, inline("states")))


def key_scores_by_item(scores: DataFrame, kind: str) -> DataFrame:
    """Add `kind` and rename `<kind>_id` to `id` so the scores can be joined on `ITEM_KEY`."""
    return scores.select(lit(kind).alias("kind"), "*").withColumnRenamed(
        f"{kind}_id", "id"
    )


def with_sentiment(
    items: DataFrame, scores: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add each item's sentiment `s` and the `scorer` that produced it. Use a left join to keep unscored items."""
    scorer = when(col("model_signed").isNotNull(), "model").otherwise("lexicon")
    return items.join(
        scores.select(
            *ITEM_KEY, effective_sentiment().alias("s"), scorer.alias("scorer")
        ),
        ITEM_KEY,
        how,
    )


@dataclass(frozen=True)
class SymbolFilter:
    """Ticker filter with an optional whitelist and stop list, each matched exactly on its `symbol` column."""

    whitelist: DataFrame | None = None
    stop_list: DataFrame | None = None

    def apply(self, df: DataFrame) -> DataFrame:
        """Return the rows whose `ticker` is on the whitelist and not on the stop list."""
        for symbols, how in (
            (self.whitelist, "left_semi"),
            (self.stop_list, "left_anti"),
        ):
            if symbols is not None:
                listed_tickers = broadcast_if_small(
                    symbols.select(col("symbol").alias("ticker"))
                )
                df = df.join(listed_tickers, "ticker", how).select(df.columns)
        return df


ALL_SYMBOLS = SymbolFilter()


def flag_listed(df: DataFrame, symbols: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean column named `flag_col` indicating whether `ticker` has an exact match in `symbols`."""
    listed_tickers = symbols.select(
        col("symbol").alias("ticker"), lit(True).alias(flag_col)
    ).distinct()
    return df.join(broadcast_if_small(listed_tickers), "ticker", "left").fillna(
        {flag_col: False}
    )


def split_by_stop_list(mentions: DataFrame, stop_list: DataFrame) -> DataFrame:
    """Return one row per item with sorted arrays of its allowed (`kept`) and stop-listed (`dropped`) tickers."""

    def collect_tickers(condition: Column) -> Column:
        return sort_array(collect_set(when(condition, col("ticker"))))

    return (
        flag_listed(mentions, stop_list, "stopped")
        .groupBy(ITEM_KEY)
        .agg(
            collect_tickers(~col("stopped")).alias("kept"),
            collect_tickers(col("stopped")).alias("dropped"),
        )
        .select("kind", "id", "kept", "dropped")
    )
