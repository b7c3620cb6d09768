"""Queries that score text sentiment and compare scorers."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crowdtape.analytics import scorers
from crowdtape.functions.fields import OBSERVATION_ORDER
from crowdtape.jobs.scoring import (
    ITEM_KINDS,
    DEFAULT_LOOK_BACK,
    ScoringMode,
    score_items,
)
from crowdtape.operators.classifier import Classifier, LinearClassifier, Scorer
from crowdtape.operators.lexicon import compute_lexicon_scores
from crowdtape.operators.partitions import repartition_if_small
from crowdtape.operators.pretrained import OnnxModel, PretrainedClassifier
from crowdtape.plans.inputs import (
    DEFAULT_CLOCK,
    ForumDataset,
    open_warehouse_with_scores,
)
from crowdtape.storage.views import read_scores


def _score_both_kinds(
    forum: ForumDataset,
    output_dir: str | None,
    scorer: Scorer,
    clock: datetime,
    mode: ScoringMode,
    look_back: timedelta = DEFAULT_LOOK_BACK,
) -> DataFrame:
    warehouse = open_warehouse_with_scores(forum, output_dir)
    items = forum.items_to_score(
        clock - look_back if mode is ScoringMode.RESCORE else None
    )
    score_items(warehouse, ITEM_KINDS, scorer, clock, mode, look_back, items)
    return read_scores(warehouse.snapshot())


def score_new_items(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clock: datetime = DEFAULT_CLOCK,
) -> DataFrame:
    """Score all unscored posts and comments and return both score tables after the merge."""
    forum = ForumDataset(spark, data_dir)
    return _score_both_kinds(forum, output_dir, forum.scorer(), clock, ScoringMode.NEW)


def rescore_recent_items(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clock: datetime = DEFAULT_CLOCK,
    look_back: timedelta = DEFAULT_LOOK_BACK,
) -> DataFrame:
    """Rescore recent items, fully overwriting their rows, and return both score tables after the merge."""
    forum = ForumDataset(spark, data_dir)
    return _score_both_kinds(
        forum, output_dir, forum.scorer(), clock, ScoringMode.RESCORE, look_back
    )


def score_items_with_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clock: datetime = DEFAULT_CLOCK,
    with_classifier: bool = True,
) -> DataFrame:
    """Score unscored items with the lexicon and, by default, the classifier, and return the inserted rows."""
    forum = ForumDataset(spark, data_dir)
    merged_scores = _score_both_kinds(
        forum, output_dir, forum.scorer(with_classifier), clock, ScoringMode.NEW
    )
    return merged_scores.join(forum.scores(), ["kind", "id"], "left_anti")


def lexicon_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each raw comment row with the lexicon, applying capitalization, booster, negation and contrast rules."""
    forum = ForumDataset(spark, data_dir)
    texts = forum.read("raw_comments").select(
        *OBSERVATION_ORDER, col("body").alias("text")
    )
    return compute_lexicon_scores(
        repartition_if_small(texts, "seq"),
        forum.read("lexicon_words"),
        OBSERVATION_ORDER,
    )


def classifier_sentiment(
    spark: SparkSession, data_dir: str, classifier: Classifier | None = None
) -> DataFrame:
    """Predict each post's label, confidence and signed score, using the dataset's linear classifier by default."""
    forum = ForumDataset(spark, data_dir, "post")
    return (classifier or LinearClassifier(forum.read("classifier_weights"))).classify(
        forum.items(), ["id"]
    )


def pretrained_model_sentiment(
    spark: SparkSession, data_dir: str, model_dir: str
) -> DataFrame:
    """Predict a label, confidence and signed score for each post and comment with a pretrained ONNX model."""
    classifier = PretrainedClassifier(spark, OnnxModel.load(spark, model_dir))
    return classifier.classify(ForumDataset(spark, data_dir).items(), ["kind", "id"])


def scorer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare lexicon and classifier labels, to assess the impact of switching scorers."""
    return scorers.compute_scorer_agreement(ForumDataset(spark, data_dir).scores())


def scorer_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall of the lexicon, the classifier and their combination against manual labels."""
    forum = ForumDataset(spark, data_dir)
    return scorers.compute_precision_recall(
        forum.read("comment_scores"), forum.read("comment_labels")
    )
