"""Pipeline that filters, deduplicates, decontaminates and packs raw documents into training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the data directory containing the `labels`
and `benchmark` tables. Every stage except the last filters rows and preserves the input schema. Empty input
produces empty output, and texts are processed without truncation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crowdtape.llm import queries
from crowdtape.llm.decontamination import drop_contaminated
from crowdtape.llm.near_duplicates import drop_near_duplicates
from crowdtape.llm.quality import drop_low_quality
from crowdtape.llm.sketches import SimilarityConfig
from crowdtape.llm.toxicity import drop_toxic
from crowdtape.operators.partitions import repartition_if_small
from crowdtape.storage.scratch import new_scratch_folder, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxic passage. Null and empty texts are kept; duplicate rows are scored independently."""
    return drop_toxic(
        repartition_if_small(docs, "doc_id"),
        queries.train_toxicity_model(docs, sf_dir),
        queries.TOXICITY_THRESHOLD,
    )


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents. Null text is treated as empty; duplicate rows are scored independently."""
    return drop_low_quality(
        docs, queries.train_quality_model(docs, sf_dir), queries.QUALITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, with one row per id. Texts without words never match."""
    return drop_near_duplicates(docs, SimilarityConfig(percent=80, shingle_words=5))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Rows with the same id are dropped together."""
    return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences and return the segments. Null or empty text yields one EOS token."""
    return queries.build_training_pieces(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each output to shared scratch storage and deleting the previous one."""
    docs = queries.read_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = new_scratch_folder(spark, name)
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(folder.path)
        folder.remove_on_exit()
        if previous_folder:
            previous_folder.remove()
        docs = spark.read.parquet(folder.path)
        previous_folder = folder
    return docs
