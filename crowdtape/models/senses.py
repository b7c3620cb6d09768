"""Weakly supervised word sense disambiguation: decide whether an uppercase word refers to a stock.

Cashtags are the positive examples. Stop-listed or unlisted words that rarely appear as cashtags are the
negative examples. Naive Bayes separates the two by their context words, with a per-symbol prior based on
the symbol's cashtag rate. Training and inference use only aggregations and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    posexplode,
    try_divide,
    when,
)

from crowdtape.functions.fields import null_to_zero
from crowdtape.models.contexts import is_ticker, occurrences
from crowdtape.operators.joins import broadcast_if_small
from crowdtape.operators.mentions import flag_listed
from crowdtape.storage.scratch import Checkpoint, materialize

CONTEXT_RADIUS = 2
# Base priors for a symbol before any occurrence is observed, and their strength as a pseudocount.
LISTED_PRIOR = 0.95
CONTESTED_PRIOR = 0.3
UNLISTED_PRIOR = 0.5
PRIOR_PSEUDOCOUNT = 20
# Clip priors away from 0 and 1 so that context can always override them.
MIN_PRIOR = 0.01
# Symbols with a prior at or below this threshold provide the negative examples.
NON_STOCK_THRESHOLD = 0.2
SMOOTHING = 2.0


def _mask_token(token: Column) -> Column:
    """Convert a context token to a feature. Mask tickers and numbers so that the model learns phrasing, not names."""
    return (
        when(token.isNull() | token.isin(".", "!", "?"), "<stop>")
        .when(is_ticker(token), "<capitals>")
        .when(token.rlike(r"\A\$?\d"), "<number>")
        .otherwise(lower(token))
    )


def _estimate_symbol_priors(
    mentions: DataFrame, whitelist: DataFrame, stop_list: DataFrame
) -> DataFrame:
    """Estimate each ticker's `prior` probability of referring to the stock from its cashtag rate."""
    counts = mentions.groupBy("ticker").agg(
        count("*").alias("uses"), count_if("cashtag").alias("tagged")
    )
    cashtag_count = col("tagged")
    symbols = Checkpoint(
        flag_listed(flag_listed(counts, whitelist, "listed"), stop_list, "stopped"),
        usual_rate=try_divide(
            F.sum(cashtag_count), F.sum(when(cashtag_count > 0, col("uses")))
        ),
    )
    base_prior = when(col("stopped"), CONTESTED_PRIOR * col("listed").cast("int"))
    base_prior = base_prior.when(col("listed"), LISTED_PRIOR).otherwise(UNLISTED_PRIOR)
    baseline_rate = symbols.measures["usual_rate"]
    stock_share = (
        (cashtag_count / baseline_rate + PRIOR_PSEUDOCOUNT * base_prior)
        / (col("uses") + PRIOR_PSEUDOCOUNT)
        if baseline_rate
        else base_prior
    )
    prior = greatest(lit(MIN_PRIOR), least(lit(1 - MIN_PRIOR), stock_share))
    return symbols.rows.select("ticker", prior.alias("prior"))


def _compute_log_likelihood_ratios(features: DataFrame) -> DataFrame:
    """Compute the stock vs. non-stock log-likelihood ratio per context position (`place`) and token `shape`."""
    counts = Checkpoint(
        features.filter(col("cashtag") | (col("prior") <= NON_STOCK_THRESHOLD))
        .groupBy("place", "shape")
        .agg(
            count_if("cashtag").alias("stock"), count_if(~col("cashtag")).alias("other")
        ),
        stock=F.sum("stock"),
        other=F.sum("other"),
    )
    stock_total = counts.measures["stock"]
    other_total = counts.measures["other"]
    if not stock_total or not other_total:
        return counts.rows.select("place", "shape", lit(0.0).alias("evidence"))
    smoothing_term = SMOOTHING / min(stock_total, other_total)
    ratio = (col("stock") / stock_total + smoothing_term) / (
        col("other") / other_total + smoothing_term
    )
    return counts.rows.select("place", "shape", log(ratio).alias("evidence"))


def disambiguate_tickers(
    observations: DataFrame, whitelist: DataFrame, stop_list: DataFrame
) -> DataFrame:
    """Return the `probability` of a stock reference per item and ticker, taking the maximum over occurrences.

    A `cashtag` has probability 1. Filtering on `is_stock` replaces a fixed stop list.
    """
    mentions = materialize(
        occurrences(observations, CONTEXT_RADIUS)
        .distinct()
        .withColumn("use", monotonically_increasing_id())
    )
    features = (
        mentions.join(
            broadcast_if_small(_estimate_symbol_priors(mentions, whitelist, stop_list)),
            "ticker",
        )
        .select(
            "kind",
            "id",
            "ticker",
            "use",
            "cashtag",
            "prior",
            posexplode("around").alias("place", "token"),
        )
        .withColumn("shape", _mask_token(col("token")))
    )
    prior = col("prior")
    posterior = prior / (prior + (1 - prior) * exp(-null_to_zero(F.sum("evidence"))))
    return (
        features.join(
            broadcast_if_small(_compute_log_likelihood_ratios(features)),
            ["place", "shape"],
            "left",
        )
        .groupBy("use", "kind", "id", "ticker", "cashtag", "prior")
        .agg(when(col("cashtag"), 1.0).otherwise(posterior).alias("probability"))
        .groupBy("kind", "id", "ticker")
        .agg(
            bool_or("cashtag").alias("cashtag"),
            F.max(prior).alias("symbol_prior"),
            F.max("probability").alias("probability"),
        )
        .withColumn("is_stock", col("probability") >= 0.5)
    )
