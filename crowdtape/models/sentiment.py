"""Train sentiment scorers on hand-labelled comments. Holdout labels are never used for training."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_if,
    explode,
    inline,
    lit,
    log,
    size,
    struct,
    when,
)

from crowdtape.functions.fields import null_to_zero
from crowdtape.functions.sentiment import (
    LABELS,
    clip_sentiment,
    effective_sentiment,
    label_sign,
)
from crowdtape.functions.text import extract_words
from crowdtape.operators.classifier import BIAS_TOKEN
from crowdtape.operators.isotonic import rising_rates
from crowdtape.operators.regression import fit_ridge
from crowdtape.operators.token_regression import fit_token_ridge
from crowdtape.storage.scratch import Checkpoint, materialize

# Class-neutral pseudocount added to every word for smoothing.
PRIOR_PSEUDOCOUNT = 3
# Chi-square statistic at which a word's weight is shrunk by half.
SHRINKAGE_CHI_SQUARE = 6


def with_training_label(df: DataFrame, labels: DataFrame, id_column: str) -> DataFrame:
    """Inner join `df` to the non-holdout hand labels, adding the `label` column."""
    training_labels = labels.filter(~col("holdout")).select(
        col("comment_id").alias(id_column), "label"
    )
    return df.join(training_labels, id_column)


def train_classifier(comments: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit multinomial naive Bayes on word counts; return its `token`, `label` and `weight` rows.

    The output uses the `LinearClassifier` format, so it can replace a supplied model. Training is count-based,
    so it is deterministic and keeps the full vocabulary. Chi-square shrinkage reduces weights whose class
    association may be due to chance, which suppresses the many rare words. Each class's comment and word
    totals use add-one smoothing.
    """
    examples = Checkpoint(
        with_training_label(comments, labels, "id").select(
            "label", extract_words("text").alias("words")
        ),
        **{
            f"{label}_comments": 1 + count_if(col("label") == label) for label in LABELS
        },
        **{
            f"{label}_words": 1
            + null_to_zero(F.sum(when(col("label") == label, size("words"))))
            for label in LABELS
        },
    )
    word_totals = {label: examples.measures[f"{label}_words"] for label in LABELS}
    class_shares = {
        label: count / sum(word_totals.values()) for label, count in word_totals.items()
    }
    token_count = sum(map(col, LABELS))
    chi_square = sum(
        (col(label) - token_count * share) ** 2 / (token_count * share)
        for label, share in class_shares.items()
    )

    def word_weight(label: str) -> Column:
        lift = (col(label) / class_shares[label] + PRIOR_PSEUDOCOUNT) / (
            token_count + PRIOR_PSEUDOCOUNT
        )
        return log(lift) * chi_square / (chi_square + SHRINKAGE_CHI_SQUARE)

    def explode_label_weights(weight_fn: Callable[[str], Column]) -> Column:
        return inline(
            array(
                *(
                    struct(lit(label).alias("label"), weight_fn(label).alias("weight"))
                    for label in LABELS
                )
            )
        )

    counts = (
        examples.rows.select("label", explode("words").alias("token"))
        .groupBy("token")
        .agg(*(count_if(col("label") == label).alias(label) for label in LABELS))
    )
    biases = comments.sparkSession.range(1).select(
        lit(BIAS_TOKEN),
        explode_label_weights(
            lambda label: log(lit(examples.measures[f"{label}_comments"]))
        ),
    )
    return counts.select("token", explode_label_weights(word_weight)).union(biases)


def learn_valences(
    comments: DataFrame,
    labels: DataFrame,
    lexicon: DataFrame,
    min_comments: int = 5,
    penalty: float = 10.0,
) -> DataFrame:
    """Return the ridge weight and lexicon valence of each word in at least `min_comments` training comments."""
    examples = materialize(
        with_training_label(comments, labels, "id").select(
            "id",
            array_distinct(extract_words("text")).alias("tokens"),
            label_sign(col("label")).alias("target"),
        )
    )
    learned_valences = fit_token_ridge(examples, min_comments, penalty).toDF(
        "token", "comments", "learned_valence"
    )
    lexicon_valences = lexicon.filter(col("kind") == "word").select(
        "token", col("valence").alias("lexicon_valence")
    )
    return learned_valences.join(lexicon_valences, "token", "left")


def calibrate_confidence(comment_scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Count correct predictions per classifier label and confidence, and calibrate with isotonic regression."""
    points = (
        with_training_label(comment_scores, labels, "comment_id")
        .filter(col("model_label").isin(*LABELS) & col("model_conf").isNotNull())
        .groupBy(col("model_label").alias("group"), col("model_conf").alias("x"))
        .agg(
            F.count("*").alias("trials"),
            count_if(col("model_label") == col("label")).alias("successes"),
        )
    )
    fitted = rising_rates(points).select("group", "x", "trials", "successes", "rate")
    return fitted.toDF("model_label", "model_conf", "comments", "correct", "calibrated")


def blend_scores(comment_scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each scored comment's current sentiment and a learned blend of its lexicon and classifier scores."""
    compound = col("lex_compound")
    features = [
        compound,
        null_to_zero("model_signed"),
        when(col("model_signed").isNull(), compound).otherwise(0.0),
    ]
    blended = fit_ridge(
        with_training_label(comment_scores, labels, "comment_id"),
        features,
        label_sign(col("label")),
    )
    return comment_scores.select(
        "comment_id",
        effective_sentiment().alias("current_s"),
        clip_sentiment(blended).alias("blended_s"),
    )
