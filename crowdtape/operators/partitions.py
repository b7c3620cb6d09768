"""Repartition small tables to increase parallelism."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

MIN_TASK_BYTES = 2**19
SMALL_BYTES_PER_CORE = 8 * 2**20


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small table by `key` and sort each partition, since its few files would leave most cores idle.

    Large tables, and tables too small to split, are returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(
        str(
            df._jdf.queryExecution()
            .analyzed()
            .collectLeaves()
            .head()
            .stats()
            .sizeInBytes()
        )
    )
    if not MIN_TASK_BYTES < size_bytes <= num_cores * SMALL_BYTES_PER_CORE:
        return df
    return df.repartition(
        min(num_cores, math.ceil(size_bytes / MIN_TASK_BYTES)), key
    ).sortWithinPartitions(key)
