"""Intermediate results that survive executor loss.

Results are written as Parquet under the cluster's shared checkpoint folder. Unlike a native Spark checkpoint,
Parquet also gives the optimizer accurate size statistics and allows column pruning in later steps.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from crowdtape.storage.files import COMPRESSION_OPTIONS, Location, WorkFolder

_scoped_folders: ContextVar[list[WorkFolder] | None] = ContextVar(
    "scoped_folders", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single-machine session may go without one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="crowdtape-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, purpose: str) -> WorkFolder:
    """Return a unique scratch path under the shared checkpoint folder."""
    return WorkFolder(Location(spark, get_shared_folder(spark)), f"crowdtape-{purpose}")


def _write_and_read(
    rows: DataFrame, folder: WorkFolder, options: Mapping[str, str] | None = None
) -> DataFrame:
    rows.write.options(**(options or {})).parquet(folder.path)
    return folder.spark.read.schema(rows.schema).parquet(folder.path)


class Checkpoint:
    """A DataFrame materialized to Parquet, with aggregate metrics observed during the write.

    Checkpointing truncates lineage. The files are kept until `advance` replaces them, or until the enclosing
    `scratch_scope` or the application exits. `options` are passed to the Parquet writer.
    """

    rows: DataFrame
    measures: dict[str, Any]

    def __init__(
        self,
        rows: DataFrame,
        options: Mapping[str, str] | None = None,
        /,
        **measures: Column,
    ):
        self._options = options
        self._write(rows, measures)

    def advance(self, rows: DataFrame, /, **measures: Column) -> None:
        """Checkpoint the next iteration, then delete the previous checkpoint it was computed from."""
        previous_folder = self._folder
        self._write(rows, measures)
        previous_folder.remove()

    def _write(self, rows: DataFrame, measures: dict[str, Column]) -> None:
        observation = Observation()
        if measures:
            rows = rows.observe(
                observation, *(expr.alias(name) for name, expr in measures.items())
            )
        self._folder = new_scratch_folder(rows.sparkSession, "step")
        self.rows = _write_and_read(rows, self._folder, self._options)
        self.measures = observation.get if measures else {}
        if (folders := _scoped_folders.get()) is None:
            self._folder.remove_on_exit()
        else:
            folders.append(self._folder)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete checkpoints created within the block on exit, so they do not accumulate in long-running jobs."""
    folders: list[WorkFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def materialize(rows: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Checkpoint `rows` so that downstream steps can reuse them without recomputation."""
    return Checkpoint(rows, options).rows


def materialize_and_clean_up(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `compute` and delete its intermediate checkpoints."""
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(materialize, compute())


@contextmanager
def staged(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Stage `rows` as Parquet, read them back through `spark` and delete the files when the block exits."""
    folder = new_scratch_folder(spark, "stage")
    try:
        yield _write_and_read(rows, folder, COMPRESSION_OPTIONS)
    finally:
        folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` on the executors for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
