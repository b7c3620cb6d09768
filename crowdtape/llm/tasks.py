"""Helpers for running this package's NumPy and Arrow code in Spark tasks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crowdtape.operators.joins import broadcast_if_small
from crowdtape.operators.partitions import repartition_if_small
from crowdtape.storage.scratch import new_scratch_folder

# Each task holds several copies of a batch outside the JVM heap, so Spark's 64 MB default is expensive for text.
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 6 * 10**6

# Parquet checks the row group size every 100 rows by default, which is too infrequent for megabyte-sized rows.
LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": str(32 * 2**20),
    "parquet.page.size.row.check.min": "1",
}
# Hashes are incompressible, and dictionary encoding them only adds overhead.
HASH_WRITE_OPTIONS = {"compression": "none", "parquet.enable.dictionary": "false"}

_shipped: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the executors and cap the Arrow batch size, unless the session already configures it."""
    _ship_library(spark)
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def _ship_library(spark: SparkSession) -> None:
    """Make the library importable on the executors, so that workers can cache their tokenizer across tasks."""
    if spark.sparkContext in _shipped:
        return
    package_dir = Path(__file__).resolve().parents[1]
    zip_buffer = io.BytesIO()
    if package_dir.is_dir():
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    str(source.relative_to(package_dir.parent)), source.read_bytes()
                )
        scratch_dir = new_scratch_folder(spark, "code")
        zip_file = scratch_dir / f"{scratch_dir.name}.zip"
        zip_file.create(zip_buffer.getvalue())
        scratch_dir.remove_on_exit()
        spark.sparkContext.addPyFile(zip_file.path)
    _shipped.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[..., Iterator[list]], schema: str, *args
) -> DataFrame:
    """Apply `func(batches, *args)` to each partition. `func` must yield lists of columns in `schema` order."""
    prepare_workers(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches, *args):
            yield pa.record_batch(columns, schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text`, so other columns are pruned and cannot collide with intermediate columns."""
    return repartition_if_small(
        docs.select(col("doc_id").cast("long"), col("text").cast("string")), "doc_id"
    )


def filter_by_doc_id(docs: DataFrame, doc_ids: DataFrame, how: str) -> DataFrame:
    """Apply a null-safe semi or anti join on `doc_id`. Text is shuffled only if `doc_ids` is too large to broadcast."""
    join_keys = broadcast_if_small(doc_ids.select("doc_id"))
    return docs.alias("docs").join(
        join_keys.alias("listed"), expr("docs.doc_id <=> listed.doc_id"), how
    )
