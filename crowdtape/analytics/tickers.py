"""Ticker analytics: co-occurrence clusters, first mentions per community and stop list candidates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    concat,
    count,
    explode,
    first,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    replace,
    row_number,
    struct,
    upper,
    when,
    xxhash64,
)

from crowdtape.functions.text import cashtags_in, lower_case_lookalikes_in, tickers_in
from crowdtape.functions.times import seconds_between
from crowdtape.operators.cooccurrence import count_cooccurrences
from crowdtape.operators.graph import connected_components
from crowdtape.operators.joins import skew_safe_join
from crowdtape.operators.mentions import SymbolFilter, extract_observed_tickers
from crowdtape.storage.scratch import materialize


def collapse_equivalent_tickers(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return a mapping from `ticker` to its canonical ticker (`twin`), and the items with only canonical tickers.

    Tickers mentioned in exactly the same two or more items are equivalent; the alphabetically first is canonical.
    A ticker found in only one item maps to null. This shrinks long copy-pasted ticker lists before pairs are counted.
    """
    mentions = materialize(
        items.select(monotonically_increasing_id().alias("item"), "tickers")
    )
    mentions = mentions.select("item", explode("tickers").alias("ticker"))
    digest = struct(
        count("*").alias("items"),
        *(bit_xor(xxhash64("item", lit(seed))) for seed in (0, 1)),
    )
    digests = materialize(mentions.groupBy("ticker").agg(digest.alias("digest")))
    canonical_tickers = (
        digests.filter(col("digest.items") > 1)
        .groupBy("digest")
        .agg(F.min("ticker").alias("twin"))
    )
    ticker_mapping = materialize(
        skew_safe_join(digests, canonical_tickers, "digest", "left").drop("digest")
    )
    canonical_mentions = mentions.join(
        ticker_mapping.filter(col("ticker") == col("twin")), "ticker", "left_semi"
    )
    return ticker_mapping, canonical_mentions.groupBy("item").agg(
        collect_list("ticker").alias("tickers")
    )


def cluster_tickers(items: DataFrame, one_in: int = 20) -> DataFrame:
    """Cluster tickers by the connected components of their co-occurrence graph.

    Two tickers share an edge if they co-occur in at least two items and in at least 1/`one_in` of their items.
    """
    ticker_mapping, collapsed_items = collapse_equivalent_tickers(items)
    frequent_pairs = count_cooccurrences(collapsed_items, one_in=one_in)[1].select(
        "ticker_a", "ticker_b"
    )
    edges = frequent_pairs.union(ticker_mapping.dropna()).toDF("src", "dst")
    members = connected_components(
        ticker_mapping.select(col("ticker").alias("node")), edges
    ).toDF("ticker", "cluster_id")
    sizes = members.groupBy("cluster_id").agg(count("*").alias("cluster_size"))
    return skew_safe_join(members, sizes, "cluster_id").select(
        "ticker", "cluster_id", "cluster_size"
    )


def get_first_mentions(posts: DataFrame) -> DataFrame:
    """Return the post count and first post per ticker and listing, with its rank and lag behind the first listing."""
    ticker_window = Window.partitionBy("ticker").orderBy("first_at", "listing")
    return (
        extract_observed_tickers(posts)
        .groupBy("ticker", col("container").alias("listing"))
        .agg(
            count("*").alias("posts"),
            min_by("id", struct("created_at", "id")).alias("first_post_id"),
            F.min("created_at").alias("first_at"),
        )
        .withColumns(
            {
                "position": row_number().over(ticker_window),
                "lag_seconds": seconds_between(
                    first("first_at").over(ticker_window), "first_at"
                ),
            }
        )
    )


def find_stop_list_candidates(
    items: DataFrame,
    stop_list: DataFrame,
    min_items: int = 10,
    cashtag_percent: int = 2,
) -> DataFrame:
    """Find frequent tickers not on the stop list that have a `$` prefix in under `cashtag_percent`% of their items."""
    tokens = concat(
        tickers_in("text"), cashtags_in("text"), lower_case_lookalikes_in("text")
    )
    token, ticker = col("spelling"), col("ticker")
    conditions = {
        "items": token == ticker,
        "cashtag_items": token.startswith("$"),
        "lower_items": token == lower(ticker),
    }
    counts = (
        items.select(explode(tokens).alias("spelling"))
        .groupBy(token)
        .count()
        .withColumn("ticker", upper(replace(token, lit("$"))))
        .groupBy(ticker)
        .agg(
            *(
                F.sum(when(cond, col("count")).otherwise(0)).alias(name)
                for name, cond in conditions.items()
            )
        )
    )
    low_cashtag_rate = col("cashtag_items") * 100 < col("items") * cashtag_percent
    return SymbolFilter(stop_list=stop_list).apply(
        counts.filter((col("items") >= min_items) & low_cashtag_rate)
    )
