"""Lexicon-based sentiment scoring, following the VADER rules of Hutto and Gilbert (ICWSM 2014).

The lexicon has columns `token`, `kind` (`word`, `booster`, `dampener` or `negator`) and `valence`. Texts are
exploded into tokens, joined to the lexicon and aggregated per text. When the lexicon is broadcast, this runs in
a single stage and only one narrow row per text is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    count_if,
    get,
    least,
    lit,
    lower,
    octet_length,
    posexplode_outer,
    replace,
    size,
    split,
    sqrt,
    try_divide,
    upper,
    when,
)

from crowdtape.functions.sentiment import TOLERANCE
from crowdtape.functions.text import WHITE_SPACE, extract_matches, or_empty
from crowdtape.operators.joins import broadcast_if_small

# Published VADER rule weights.
ALL_CAPS_GAIN = 0.733
BOOSTER_GAIN = 0.293
BOOSTER_DECAY_BY_DISTANCE = {1: 1.0, 2: 0.95, 3: 0.9}
NEGATION_FACTOR = -0.74
BEFORE_BUT_FACTOR = 0.5
AFTER_BUT_FACTOR = 1.5
EXCLAMATION_GAIN = 0.292
MAX_EXCLAMATIONS = 4
QUESTION_GAIN = 0.18
MANY_QUESTIONS_GAIN = 0.96
NORMALIZATION_ALPHA = 15

# Matches two or more consecutive non-whitespace characters. Group 1 excludes leading and trailing ASCII
# punctuation, and may be empty.
_NON_WHITESPACE = f"[^{WHITE_SPACE}]"
TOKEN_PATTERN = rf"(?={_NON_WHITESPACE}{_NON_WHITESPACE})\p{{Punct}}*+((?:{_NON_WHITESPACE}*[^\p{{Punct}}{WHITE_SPACE}])?)\p{{Punct}}*+"


def _count_occurrences(text: Column, character: str) -> Column:
    return octet_length(text) - octet_length(replace(text, lit(character)))


def _punctuation_emphasis(text: Column) -> Column:
    question_count = _count_occurrences(text, "?")
    question_gain = (
        when(question_count > 3, MANY_QUESTIONS_GAIN)
        .when(question_count > 1, question_count * QUESTION_GAIN)
        .otherwise(0.0)
    )
    return (
        least(_count_occurrences(text, "!"), lit(MAX_EXCLAMATIONS)) * EXCLAMATION_GAIN
        + question_gain
    )


def _sign(value: Column) -> Column:
    return when(value >= TOLERANCE, 1.0).when(value <= -TOLERANCE, -1.0).otherwise(0.0)


def _explode_tokens(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per token, with the three preceding tokens and text-level features.

    A text without tokens produces a single row with a null token.
    """
    text = or_empty("text")
    lowercase_tokens = split(lower(array_join("tokens", " ")), " ")
    but_position = (
        when(
            lower(text).contains("but"), array_position(lowercase_tokens, "but")
        ).otherwise(0)
        - 1
    )
    features = texts.withColumn(
        "tokens", extract_matches(text, TOKEN_PATTERN, 1)
    ).select(
        *keys,
        "tokens",
        size("tokens").alias("token_count"),
        but_position.alias("but_at"),
        _punctuation_emphasis(text).alias("emphasis"),
        text.rlike(r"\p{Ll}").alias("mixed_case"),
    )
    preceding_tokens = {
        f"before_{distance}": get("tokens", col("at") - distance)
        for distance in BOOSTER_DECAY_BY_DISTANCE
    }
    return (
        features.select("*", posexplode_outer("tokens").alias("at", "written"))
        .withColumns(preceding_tokens)
        .drop("tokens")
    )


def _compute_token_valences(tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return sentiment words with their adjusted valence `v`, plus each text's first row so it can be counted."""
    words = lexicon.filter(col("kind") == "word").select(
        col("token").alias("word"), col("valence").alias("v")
    )
    modifiers = lexicon.filter(col("kind") != "word").select(
        "token", col("kind").alias("role")
    )
    valence, raw_token, position, but_position, role = map(
        col, ("v", "written", "at", "but_at", "role")
    )

    df = tokens.join(words, lower(raw_token) == col("word"), "left").filter(
        valence.isNotNull() | position.isNull() | (position == 0)
    )
    has_caps_emphasis = (
        col("mixed_case") & (raw_token != col("word")) & (raw_token == upper(raw_token))
    )
    df = df.withColumn(
        "v",
        when(has_caps_emphasis, valence + _sign(valence) * ALL_CAPS_GAIN).otherwise(
            valence
        ),
    )
    for distance, decay in BOOSTER_DECAY_BY_DISTANCE.items():
        gain = _sign(valence) * BOOSTER_GAIN * decay
        adjusted_valence = (
            when(role == "booster", valence + gain)
            .when(role == "dampener", valence - gain)
            .when(role == "negator", valence * NEGATION_FACTOR)
            .otherwise(valence)
        )
        df = df.join(modifiers, lower(f"before_{distance}") == col("token"), "left")
        df = df.withColumn("v", adjusted_valence).drop("token", "role")
    is_after_but = (but_position >= 0) & (position > but_position)
    contrast_factor = (
        when(position < but_position, BEFORE_BUT_FACTOR)
        .when(is_after_but, AFTER_BUT_FACTOR)
        .otherwise(1.0)
    )
    return df.withColumn("v", coalesce(valence * contrast_factor, lit(0.0)))


def compute_lexicon_scores(
    texts: DataFrame, lexicon: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Score the full `text` of each row, identified by `keys`. Rows with the same keys must be exact duplicates.

    `lex_compound` is the sentiment score from -1 to 1. `lex_pos`, `lex_neg` and `lex_neu` are the positive,
    negative and neutral proportions of the text. All four are zero for a text without tokens.
    """
    token_valence = col("v")
    num_copies = count_if(coalesce("at", lit(0)) == 0)
    totals = (
        _compute_token_valences(
            _explode_tokens(texts, keys), broadcast_if_small(lexicon)
        )
        .groupBy(*keys)
        .agg(
            (F.sum(token_valence) / num_copies).alias("valence"),
            (
                F.sum(when(_sign(token_valence) > 0, token_valence + 1).otherwise(0.0))
                / num_copies
            ).alias("positive"),
            (
                F.sum(when(_sign(token_valence) < 0, 1 - token_valence).otherwise(0.0))
                / num_copies
            ).alias("negative"),
            (
                F.max("token_count") - count_if(_sign(token_valence) != 0) / num_copies
            ).alias("neutral"),
            F.max("emphasis").alias("emphasis"),
        )
    )
    valence = col("valence")
    emphasis = col("emphasis")
    neutral = col("neutral")
    polarity = _sign(col("positive") - col("negative"))
    positive = col("positive") + when(polarity > 0, emphasis).otherwise(0.0)
    negative = col("negative") + when(polarity < 0, emphasis).otherwise(0.0)
    raw_compound = _sign(valence) * (F.abs(valence) + emphasis)

    def to_proportion(score: Column) -> Column:
        return coalesce(try_divide(score, positive + negative + neutral), lit(0.0))

    return totals.select(
        *keys,
        to_proportion(positive).alias("lex_pos"),
        to_proportion(negative).alias("lex_neg"),
        to_proportion(neutral).alias("lex_neu"),
        (raw_compound / sqrt(raw_compound * raw_compound + NORMALIZATION_ALPHA)).alias(
            "lex_compound"
        ),
    )
