"""Tests for retrying tasks that fail after emitting their rows."""

from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path
from unittest.mock import patch

from pyspark import TaskContext

import corpus_pipeline
from crowdtape.llm import queries
from crowdtape.session import build_session
from tests.support import collect_tuples

JOBS = (
    corpus_pipeline.run,
    queries.token_files,
    queries.nearest_vectors,
    queries.main_texts,
)


def run_without_and_with_losses(data_dir, folder):
    """Return each job's rows without and with injected task failures, plus the number of retried tasks.

    Enabling task retries requires a dedicated SparkSession.
    """
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": f"{folder}/shared",
        "spark.sql.warehouse.dir": f"{folder}/catalog",
    }
    spark = build_session("local[4,2]", spark_conf)
    spark.sparkContext.setLogLevel("OFF")
    dataframe_cls = type(spark.range(0))
    retry_count = spark.sparkContext.accumulator(0)
    original_map_in_arrow = dataframe_cls.mapInArrow

    def map_in_arrow_with_failures(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("a loss that is made up for the test")
            retry_count.add(1)

        return original_map_in_arrow(df, fail_first_attempt, schema)

    with spark:
        baseline = [collect_tuples(job(spark, data_dir)) for job in JOBS]
        with patch.object(dataframe_cls, "mapInArrow", map_in_arrow_with_failures):
            return (
                baseline,
                [collect_tuples(job(spark, data_dir)) for job in JOBS],
                retry_count.value,
            )


def test_task_retries_do_not_drop_or_duplicate_rows(sample_dir, tmp_path):
    smallest_sample_dir = str(Path(sample_dir).with_name("sf0.001"))
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        baseline, recovered, retry_count = pool.submit(
            run_without_and_with_losses, smallest_sample_dir, tmp_path
        ).result()
    assert all(baseline) and retry_count >= len(JOBS)
    assert recovered == baseline
