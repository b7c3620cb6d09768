"""Toxicity scoring with a recurrent network applied to all overlapping windows of each text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, octet_length, xxhash64

from crowdtape.llm.labels import get_binary_labels
from crowdtape.llm.tasks import prepare_workers
from crowdtape.llm.window_model import WindowModelConfig, WindowModel
from crowdtape.llm.window_training import train_window_model
from crowdtape.operators.joins import union_all
from crowdtape.storage.scratch import materialize, scratch_scope


def _sample_training_data(
    docs_df: DataFrame, labels_df: DataFrame, rows_per_label: int, max_bytes: int
) -> pa.Table:
    """Sample whole texts and their `label` by id hash, dropping the longest to fit within `max_bytes`."""
    with scratch_scope():
        matched_labels_df = materialize(labels_df.join(docs_df, "doc_id", "left_semi"))
        sampled_labels_df = union_all(
            matched_labels_df.filter(col("label") == label)
            .orderBy(xxhash64("doc_id"), "doc_id")
            .limit(rows_per_label)
            for label in (0, 1)
        )
        texts_df = materialize(
            docs_df.select("doc_id", "text")
            .dropna()
            .join(broadcast(sampled_labels_df), "doc_id")
            .groupBy("doc_id", "label")
            .agg(F.min("text").alias("text"))
            .withColumn("size", octet_length("text"))
        )
        sizes = np.sort(texts_df.select("size").toArrow()["size"].to_numpy())
        size_cutoff = sizes[np.cumsum(sizes) > max_bytes].min(
            initial=np.iinfo(sizes.dtype).max
        )
        return (
            texts_df.filter(col("size") < int(size_cutoff)).toArrow().sort_by("doc_id")
        )


def fit_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_col: str = "toxic",
    rows_per_label: int = 2000,
    max_bytes: int = 8 * 2**20,
    settings: WindowModelConfig = WindowModelConfig(),
) -> WindowModel | None:
    """Train a toxicity model on a sample of at most `rows_per_label` texts per class and `max_bytes` in total.

    Labels that are null, conflicting or not matched to a text containing words are ignored, and texts are
    deduplicated. Returns None if either class has no examples left.
    """
    sample = _sample_training_data(
        docs_df, get_binary_labels(labels_df, label_col), rows_per_label, max_bytes
    )
    return train_window_model(
        sample["text"].combine_chunks(), sample["label"].to_numpy(), settings
    )


def _toxicity_score(docs_df: DataFrame, model: WindowModel | None) -> Column:
    if model is None:
        return lit(0.0)
    prepare_workers(docs_df.sparkSession)
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.score(texts))

    # Mark the UDF nondeterministic so the optimizer cannot push a filter on the score below a repartition.
    return toxicity.asNondeterministic()(col("text").cast("string"))


def with_toxicity(docs_df: DataFrame, model: WindowModel | None) -> DataFrame:
    """Add `score`, the maximum window toxicity (0 to 1) over the untruncated `text`. Requires no shuffle.

    The score is 0 if the text is null or has no words, or if `model` is None. Each row is scored on its text
    alone, including duplicates and rows without an id. Other columns pass through; an existing `score` is
    replaced. An empty input returns no rows.
    """
    return docs_df.withColumn("score", _toxicity_score(docs_df, model))


def drop_toxic(
    docs_df: DataFrame, model: WindowModel | None, threshold: float
) -> DataFrame:
    """Keep the rows that `with_toxicity` would score below `threshold`, leaving their columns unchanged."""
    return docs_df.filter(_toxicity_score(docs_df, model) < threshold)
