"""Context words around ticker mentions, used for topic modelling, ticker vectors and word sense disambiguation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    get,
    lit,
    lower,
    posexplode_outer,
    replace,
    sqrt,
    when,
)

from crowdtape.functions.text import WORD_CHARACTER, extract_matches
from crowdtape.operators.joins import skew_safe_join
from crowdtape.storage.scratch import Checkpoint, materialize

# Matches a word with an optional leading dollar sign, or sentence-ending punctuation.
TOKEN_PATTERN = rf"\$?{WORD_CHARACTER}+|[.!?]"

# Baseline importance of an uninformative word such as "the". A perfectly informative word scores about 1.
BACKGROUND_WORD_IMPORTANCE = 0.001


def is_ticker(token: Column) -> Column:
    """Check whether a token looks like a ticker or cashtag. A string comparison rejects lowercase words first."""
    return (token < "a") & token.rlike(r"\A\$?[A-Z]{1,5}\z")


def occurrences(texts: DataFrame, radius: int) -> DataFrame:
    """Return one row per `ticker` occurrence in each row's full `text`, with a `cashtag` flag.

    `around` holds the context window of `radius` tokens on each side, padded with nulls at the text boundaries.
    """
    offsets = [offset for offset in range(-radius, radius + 1) if offset]
    return (
        texts.select(
            "kind", "id", extract_matches("text", TOKEN_PATTERN).alias("tokens")
        )
        .select("*", posexplode_outer("tokens").alias("at", "token"))
        .filter(is_ticker(col("token")))
        .select(
            "kind",
            "id",
            replace("token", lit("$")).alias("ticker"),
            col("token").startswith("$").alias("cashtag"),
            array(*(get("tokens", col("at") + offset) for offset in offsets)).alias(
                "around"
            ),
        )
    )


def compute_context_word_stats(
    items: DataFrame, radius: int
) -> tuple[DataFrame, DataFrame]:
    """Return all tickers, and the observed `uses`, `expected` count and `importance` per `ticker` and context `word`.

    The vocabulary is not pruned. When a word occurs near a ticker at least twice as often as expected by chance,
    the excess beyond a noise margin counts as significant. A word's importance increases with the ratio of its
    significant excess to its total count.
    """
    token, observed = col("token"), col("uses")
    word = when(token.rlike(r"\A\p{L}{3,}\z") & ~is_ticker(token), lower(token)).alias(
        "word"
    )
    context_tokens = occurrences(items, radius).select(
        "ticker", explode("around").alias("token")
    )
    checkpoint = Checkpoint(
        context_tokens.groupBy("ticker", word).agg(count("*").alias("uses")),
        total=F.sum(when(col("word").isNotNull(), observed)),
    )
    counts = pairs = checkpoint.rows.dropna()
    for key in ("ticker", "word"):
        counts = skew_safe_join(
            counts, pairs.groupBy(key).agg(F.sum(observed).alias(f"{key}_uses")), key
        )
    expected = (
        col("ticker_uses") / (checkpoint.measures["total"] or 1) * col("word_uses")
    )
    counts = materialize(
        counts.select("ticker", "word", observed, expected.alias("expected"))
    )

    excess = observed - col("expected") - 2 * sqrt("expected") - 1
    significant_excess = when(
        (observed >= 2 * col("expected")) & (excess > 0), excess
    ).otherwise(0.0)
    importance = (
        (F.sum(significant_excess) / F.sum(observed)) ** 2 + BACKGROUND_WORD_IMPORTANCE
    ).alias("importance")
    word_stats = materialize(
        skew_safe_join(counts, counts.groupBy("word").agg(importance), "word")
    )
    return checkpoint.rows.select("ticker").distinct(), word_stats
