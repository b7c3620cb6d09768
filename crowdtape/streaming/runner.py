"""Write streams to a warehouse with exactly-once semantics."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from crowdtape.storage.scratch import scratch_scope, staged
from crowdtape.storage.warehouse import Table, Transaction, Warehouse

# State is unbounded without a watermark, so keep it on disk in RocksDB and use changelog checkpointing.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

BatchHandler = Callable[[Transaction, DataFrame], object]


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings. A query copies them when it starts."""
    unset_keys = [
        key for key in STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, STATE_STORE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row of a stream once, in the first micro-batch that contains it.

    `dropDuplicates` would send all copies of a row to one task, whereas an aggregation combines them before the
    shuffle. Micro-batches are identified by their timestamp, which Spark logs and so preserves across retries.
    A row is new if it has only been seen with one timestamp.
    """
    timestamped_df = df.withColumn("_batch", current_timestamp())
    flagged_df = timestamped_df.groupBy(df.columns).agg(
        (F.min("_batch") == F.max("_batch")).alias("_new")
    )
    return flagged_df.filter("_new").drop("_new")


def append_to(table: Table) -> BatchHandler:
    """Return a handler that appends each micro-batch to a table."""
    return lambda transaction, batch_df: transaction.write(table, batch_df)


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the handler that processes each of its micro-batches in a transaction.

    The micro-batch ID is committed together with its writes. If the job fails between that commit and
    Spark's own checkpoint, the replayed micro-batch is detected and skipped.
    """

    name: str
    rows: DataFrame
    apply: BatchHandler

    def start(self, warehouse: Warehouse, every: str | None = None) -> StreamingQuery:
        """Start the query from its checkpoint in the warehouse. Without a trigger interval, stop once caught up."""
        checkpoint = warehouse.root / f"checkpoints/{self.name}"

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            progress = {
                "query": json.loads((checkpoint / "metadata").read_text())["id"],
                "batch": batch_id,
            }
            # Staging runs stateful operators exactly once, even for a replayed batch, and moves the rows to the
            # warehouse's session, where adaptive query execution and column pruning apply.
            with scratch_scope(), staged(
                warehouse.spark, batch_df
            ) as staged_df, warehouse.transaction() as transaction:
                if transaction.marks.get(self.name) != progress:
                    self.apply(transaction, staged_df)
                    transaction.marks[self.name] = progress

        writer = self.rows.writeStream.foreachBatch(process_batch).outputMode("update")
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        with _use_state_store_defaults(self.rows.sparkSession):
            return writer.start(checkpointLocation=checkpoint.path)

    def catch_up(self, warehouse: Warehouse) -> None:
        """Process all data that has arrived since the last run, blocking until done."""
        self.start(warehouse).awaitTermination()
