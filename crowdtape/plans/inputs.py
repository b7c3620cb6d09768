"""Shared input datasets and warehouse helpers for the named queries."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from crowdtape.functions.times import timestamp_literal
from crowdtape.jobs.scoring import DEFAULT_LOOK_BACK, import_scores
from crowdtape.operators.classifier import LinearClassifier, Scorer
from crowdtape.operators.joins import union_all
from crowdtape.operators.mentions import (
    build_items,
    build_items_of_kind,
    items_with_tickers,
    key_scores_by_item,
    explode_mentions,
    with_sentiment,
)
from crowdtape.operators.observations import comment_observations, post_observations
from crowdtape.sources.folder import DataFolder
from crowdtape.storage.scratch import new_scratch_folder
from crowdtape.storage.warehouse import Warehouse

# A fixed default clock keeps query results reproducible. The cutoff separates an initial load from an
# incremental one, and a forecast's training period from its prediction period.
DEFAULT_CLOCK = datetime(2024, 3, 1, tzinfo=timezone.utc)
DEFAULT_CUTOFF = DEFAULT_CLOCK - DEFAULT_LOOK_BACK

_OBSERVATION_BUILDERS = {"post": post_observations, "comment": comment_observations}


class ForumDataset:
    """Raw data for posts, comments or both, read lazily from one input directory."""

    def __init__(self, spark: SparkSession, data_dir: str, *kinds: str):
        self.spark = spark
        self.read = DataFolder(spark, data_dir).read
        self._kinds = kinds or tuple(_OBSERVATION_BUILDERS)

    def observations(self) -> DataFrame:
        """Return one row per observation of an item."""
        return union_all(
            _OBSERVATION_BUILDERS[kind](self.read(f"raw_{kind}s"))
            for kind in self._kinds
        )

    def scores(self) -> DataFrame:
        """Return the sentiment scores stored by earlier runs."""
        return union_all(
            key_scores_by_item(self.read(f"{kind}_scores"), kind)
            for kind in self._kinds
        )

    def items(self) -> DataFrame:
        """Return one row per item, with its first observed text."""
        return build_items(self.observations())

    def items_to_score(self, since: datetime | None = None) -> DataFrame:
        """Like `items`, but deduplicate each kind separately so that joining its score table needs no second shuffle.

        If `since` is set, return only items created at or after it. Older texts are dropped before the shuffle.
        """
        is_recent = (
            lit(True)
            if since is None
            else col("created_at") >= timestamp_literal(since)
        )
        observations = self.observations().withColumn(
            "text", when(is_recent, col("text"))
        )
        return union_all(
            build_items_of_kind(observations, kind) for kind in self._kinds
        ).filter(is_recent)

    def items_with_tickers(self) -> DataFrame:
        """Return one row per item, with the tickers from all versions of its text."""
        return items_with_tickers(self.observations())

    def mentions(self) -> DataFrame:
        """Return one row per item and ticker."""
        return explode_mentions(self.items_with_tickers())

    def scored_mentions(self) -> DataFrame:
        """Return one row per scored item and ticker, with its sentiment `s`."""
        return explode_mentions(
            with_sentiment(self.items_with_tickers(), self.scores())
        )

    def scorer(self, with_classifier: bool = False) -> Scorer:
        """Build a scorer from the dataset's lexicon and, optionally, its linear classifier."""
        classifier = (
            LinearClassifier(self.read("classifier_weights"))
            if with_classifier
            else None
        )
        return Scorer(self.read("lexicon_words"), classifier)


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir`, defaulting to a new directory in the cluster's shared scratch space."""
    return output_dir or new_scratch_folder(spark, "output").path


def open_warehouse(spark: SparkSession, output_dir: str | None) -> Warehouse:
    """Open the warehouse in `output_dir`, defaulting to a new one in the cluster's shared scratch space."""
    return Warehouse(spark, resolve_output_folder(spark, output_dir))


def open_warehouse_with_scores(
    forum: ForumDataset, output_dir: str | None
) -> Warehouse:
    """Like `open_warehouse`, but seed a new warehouse with the scores from the input directory."""
    warehouse = open_warehouse(forum.spark, output_dir)
    if warehouse.snapshot().version == 0:
        import_scores(
            warehouse, forum.read("post_scores"), forum.read("comment_scores")
        )
    return warehouse


def split_at_cutoff(df: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Split rows into those fetched before `cutoff` and those fetched at or after it."""
    is_before_cutoff = col("fetched_at") < timestamp_literal(cutoff)
    return df.filter(is_before_cutoff), df.filter(~is_before_cutoff)
