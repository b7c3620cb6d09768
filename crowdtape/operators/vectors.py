"""Sum a fixed-size vector, such as a gradient, over all rows of a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_over_batches(
    df: DataFrame, size: int, batch_fn: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    """Sum `batch_fn` over all Arrow batches, first within each partition and then with a shuffle by vector index.

    Vectors shorter than `size` are treated as zero-padded.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            batch_vector = batch_fn(batch)
            total[: len(batch_vector)] += batch_vector
        yield pa.record_batch({"at": np.flatnonzero(total), "value": total[total != 0]})

    sums = (
        df.mapInArrow(sum_partition, "at long, value double")
        .groupBy("at")
        .agg(F.sum("value"))
        .toArrow()
    )
    vector = np.zeros(size)
    vector[sums[0].to_numpy()] = sums[1].to_numpy()
    return vector
