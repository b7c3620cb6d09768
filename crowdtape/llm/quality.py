"""Score text quality with regularized quadratic discriminant analysis (QDA) on document-level statistics."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, expr

from crowdtape.llm.arrays import slice_by_size, rebatch_by_bytes, byte_lengths
from crowdtape.llm.discriminant import Discriminant
from crowdtape.llm.labels import get_binary_labels
from crowdtape.llm.tasks import select_id_and_text, map_batches, prepare_workers
from crowdtape.llm.text_statistics import STATISTICS, compute_text_statistics
from crowdtape.operators.joins import fits_broadcast
from crowdtape.storage.scratch import materialize


def _compute_batch_statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for batch in rebatch_by_bytes(batches, "text"):
        yield [batch["doc_id"], *compute_text_statistics(batch["text"]).T.copy()]


def _compute_moments_by_label(statistics: DataFrame) -> np.ndarray:
    """Return the `compute_moments` matrices for labels 0 and 1, using one groupBy with partial aggregation."""
    terms = ["1D", *STATISTICS]
    rows, columns = np.triu_indices(len(terms))
    agg_exprs = (
        expr(f"sum({terms[row]} * {terms[column]})")
        for row, column in zip(rows, columns)
    )
    moments = np.zeros((2, len(terms), len(terms)))
    for label, *sums in statistics.groupBy("label").agg(*agg_exprs).collect():
        moments[label, rows, columns] = moments[label, columns, rows] = sums
    return moments


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    pooling: float = 0.5,
    shrinkage: float = 0.03,
) -> Discriminant:
    """Fit the quality model on all labelled documents in one pass.

    Labels are joined to the computed statistics, so no text is shuffled. Null, conflicting and unmatched labels
    are ignored. If either class has no examples, the model scores every text with the prior of label 1, using
    add-one (Laplace) smoothing.
    """
    labels = materialize(get_binary_labels(labels, label_col))
    if fits_broadcast(labels):
        docs = docs.join(broadcast(labels), "doc_id", "left_semi")
    schema = ", ".join(["doc_id long", *(f"{name} double" for name in STATISTICS)])
    labelled_stats = map_batches(
        select_id_and_text(docs), _compute_batch_statistics, schema
    ).join(labels, "doc_id")
    return Discriminant.fit(
        _compute_moments_by_label(labelled_stats), pooling, shrinkage
    )


def _quality_score(docs: DataFrame, model: Discriminant) -> Column:
    prepare_workers(docs.sparkSession)

    @arrow_udf("double")
    def score_quality(texts: pa.Array) -> pa.Array:
        scores = np.zeros(len(texts))
        for chunk in slice_by_size(byte_lengths(texts)):
            scores[chunk] = model.probability(compute_text_statistics(texts[chunk]))
        return pa.array(scores)

    return score_quality(col("text").cast("string"))


def with_quality(docs: DataFrame, model: Discriminant) -> DataFrame:
    """Add `score`, the probability that the full, untruncated `text` is high quality. Requires no shuffle.

    A null text is scored as an empty one, whose statistics are all 0. Each row is scored on its text alone,
    including duplicates and rows without an id. Other columns pass through, and an existing `score` is
    overwritten. Empty input produces empty output.
    """
    return docs.withColumn("score", _quality_score(docs, model))


def drop_low_quality(
    docs: DataFrame, model: Discriminant, threshold: float
) -> DataFrame:
    """Keep rows whose `with_quality` score is at least `threshold`, leaving their columns unchanged."""
    return docs.filter(_quality_score(docs, model) >= threshold)
