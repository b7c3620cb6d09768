"""Evaluation of the lexicon and classifier scorers against each other and against manual labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
)

from crowdtape.functions.sentiment import LABELS, lexicon_label


def compute_scorer_agreement(scores: DataFrame) -> DataFrame:
    """Cross-tabulate lexicon and model labels per kind for model-scored items.

    Each row has the item count and share, the mean absolute score difference and the mean model confidence.
    """
    return (
        scores.dropna(subset=["model_label", "model_signed"])
        .groupBy(
            "kind", lexicon_label(col("lex_compound")).alias("lex_label"), "model_label"
        )
        .agg(
            count("*").alias("items"),
            (count("*") / F.sum(count("*")).over(Window.partitionBy("kind"))).alias(
                "share"
            ),
            avg(F.abs(col("model_signed") - col("lex_compound"))).alias("mean_gap"),
            avg("model_conf").alias("mean_conf"),
        )
    )


def compute_precision_recall(comment_scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute counts, precision, recall and F1 per scorer (`lexicon`, `model`, `combined`) and label."""
    lexicon_prediction = lexicon_label(col("lex_compound"))
    predictions = {
        "lexicon": lexicon_prediction,
        "model": col("model_label"),
        "combined": coalesce("model_label", lexicon_prediction),
    }

    def count_predictions(scorer: str, label: str) -> Column:
        is_actual = col("label") == label
        is_predicted = predictions[scorer] == label
        return struct(
            lit(scorer).alias("scorer"),
            lit(label).alias("label"),
            count_if(is_actual & predictions[scorer].isNotNull()).alias("actual"),
            count_if(is_predicted).alias("predicted"),
            count_if(is_actual & is_predicted).alias("correct"),
        )

    count_structs = array(
        *(
            count_predictions(scorer, label)
            for scorer in predictions
            for label in LABELS
        )
    )
    counts = (
        comment_scores.join(labels, "comment_id")
        .agg(count_structs.alias("tallies"))
        .select(inline("tallies"))
    )
    return counts.withColumns(
        {
            "precision": try_divide("correct", "predicted"),
            "recall": try_divide("correct", "actual"),
            "f1": try_divide(2 * col("correct"), col("actual") + col("predicted")),
        }
    )
