"""Manual document labels and holdout fold selection for classifier evaluation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, when


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def get_binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one `label` (0 or 1) per `doc_id`, dropping null ids, other values and ids with conflicting labels."""
    return (
        labels.select("doc_id", col(label_col).cast("int").alias("label"))
        .filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(when(F.min("label") == F.max("label"), F.min("label")).alias("label"))
        .dropna()
    )
