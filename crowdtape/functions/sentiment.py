"""Column expressions for converting scorer output to signed sentiment scores and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, greatest, least, lit, lower, when

LABELS = ("negative", "neutral", "positive")

# Lexicon scores with an absolute value below this threshold are neutral.
NEUTRAL_BAND = 0.05

# Absolute tolerance for floating-point comparisons.
TOLERANCE = 1e-9


def effective_sentiment() -> Column:
    """Return the classifier's signed score, even if it is 0, falling back to the lexicon score if it is null."""
    return coalesce("model_signed", "lex_compound")


def label_sign(label: Column) -> Column:
    """Map `positive` to 1, `negative` to -1 and any other label to 0."""
    return when(label == "positive", 1.0).when(label == "negative", -1.0).otherwise(0.0)


def model_columns(label: Column, confidence: Column) -> list[Column]:
    """Build the stored label, confidence and signed score columns from the model's raw label and confidence."""
    label = lower(label)
    return [
        label.alias("model_label"),
        confidence.alias("model_conf"),
        (label_sign(label) * confidence).alias("model_signed"),
    ]


def lexicon_label(compound: Column) -> Column:
    """Map a lexicon compound score to a sentiment label."""
    return (
        when(compound >= NEUTRAL_BAND, "positive")
        .when(compound <= -NEUTRAL_BAND, "negative")
        .otherwise("neutral")
    )


def clip_sentiment(value: Column) -> Column:
    """Clip a value to the sentiment range [-1, 1]."""
    return greatest(lit(-1.0), least(lit(1.0), value))
