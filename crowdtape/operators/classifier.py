"""Text classifiers, and a scorer that combines classifier and lexicon scores."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    element_at,
    exp,
    explode_outer,
    lit,
    lower,
    when,
)

from crowdtape.functions.sentiment import model_columns
from crowdtape.functions.text import LETTERS_PATTERN, extract_matches
from crowdtape.operators.joins import broadcast_if_small
from crowdtape.operators.lexicon import compute_lexicon_scores
from crowdtape.sources.schemas import MODEL_COLUMNS

# Default maximum classifier input length, in tokens. Longer texts are truncated.
MAX_TOKENS = 256
MAX_LABELS = 1000
BIAS_TOKEN = "[bias]"


class Classifier(Protocol):
    """Interface for text classifiers."""

    def classify(self, texts: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Classify `text`; return `keys`, `model_label`, `model_conf` and `model_signed`. Keys must be unique."""


class LinearClassifier:
    """A bag-of-words model stored as a table of `token`, `label` and `weight`, and applied with a join."""

    def __init__(self, weights: DataFrame, max_tokens: int | None = MAX_TOKENS):
        bias = F.sum(when(col("token") == BIAS_TOKEN, col("weight")).otherwise(0.0))
        self._biases = dict(
            sorted(weights.groupBy("label").agg(bias).take(MAX_LABELS + 1))
        )
        if not 0 < len(self._biases) <= MAX_LABELS:
            raise ValueError(f"A classifier needs between 1 and {MAX_LABELS} labels")
        self._columns = {
            label: f"weight_{index}" for index, label in enumerate(self._biases)
        }
        pivot_columns = [
            F.sum(when(col("label") == label, col("weight"))).alias(c)
            for label, c in self._columns.items()
        ]
        self._weights = broadcast_if_small(weights.groupBy("token").agg(*pivot_columns))
        self._max_tokens = max_tokens

    def classify(self, texts: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Predict the highest-scoring label and its softmax confidence. Ties go to the first label by code point."""
        tokens = extract_matches("text", LETTERS_PATTERN)
        if self._max_tokens is not None:
            tokens = F.slice(tokens, 1, self._max_tokens)
        logits = [
            coalesce(F.sum(self._columns[label]), lit(0.0)) + bias
            for label, bias in self._biases.items()
        ]
        scores = (
            texts.select(*keys, explode_outer(tokens).alias("written"))
            .join(self._weights, lower("written") == col("token"), "left")
            .groupBy(*keys)
            .agg(array(*logits).alias("totals"))
            .withColumn("best", array_max("totals"))
        )
        max_logit = col("best")
        label = element_at(
            lit(list(self._biases)), array_position("totals", max_logit).cast("int")
        )
        # Subtract the maximum logit before exponentiating to avoid overflow.
        confidence = 1 / sum(
            exp(col("totals")[index] - max_logit) for index in range(len(logits))
        )
        return scores.select(*keys, *model_columns(label, confidence))


@dataclass(frozen=True)
class Scorer:
    """Scores texts with a required lexicon and an optional classifier."""

    lexicon: DataFrame
    classifier: Classifier | None = None

    def score(self, texts: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the keys and all seven score columns. The three model columns are null without a classifier."""
        scores = compute_lexicon_scores(texts, self.lexicon, keys)
        if self.classifier is None:
            return scores.withColumns(
                {
                    name: lit(None).cast(data_type)
                    for name, data_type in MODEL_COLUMNS.items()
                }
            )
        return scores.join(self.classifier.classify(texts, keys), list(keys))
