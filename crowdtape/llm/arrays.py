"""Moving between Arrow batches and flat numpy arrays inside a task.

Lists of lists are held as one flat array and its `bounds`: list `i` is `flat[bounds[i]:bounds[i + 1]]`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 2**20


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where lists of these sizes start when laid end to end, and where the last one ends."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:], dtype=np.int64)
    return bounds


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start up to start + size, end to end."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """For each element of lists of these sizes, the number of its list."""
    return np.repeat(np.arange(len(sizes)), sizes)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each list of integers or booleans; 0 for an empty one."""
    totals = np.zeros(len(bounds) - 1, np.int64)
    filled = bounds[:-1] < bounds[1:]
    totals[filled] = np.add.reduceat(
        values[: bounds[-1]], bounds[:-1][filled], dtype=np.int64
    )
    return totals


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """The indexes at which a run of equal values starts."""
    fresh = np.ones(len(values), bool)
    fresh[1:] = values[1:] != values[:-1]
    return np.flatnonzero(fresh)


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values, several times faster than `np.unique` finds them."""
    values = np.sort(values)
    return values[find_run_starts(values)]


def slice_by_size(sizes: np.ndarray, budget: int = BATCH_BYTES) -> Iterator[slice]:
    """Consecutive slices whose sizes sum to at most `budget`. An element beyond it gets a slice of its own."""
    bounds, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + budget, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def byte_lengths(values: pa.Array) -> np.ndarray:
    """The bytes in each string; 0 for null."""
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, budget: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that are balanced by the bytes of one column."""
    for batch in batches:
        for part in slice_by_size(byte_lengths(batch[column]), budget):
            yield batch[part]


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and their bounds. Null is empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(flat: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value per list, holding its elements as they lie in memory."""
    buffers = [
        None,
        pa.py_buffer((bounds * flat.itemsize).astype(np.int32)),
        pa.py_buffer(flat),
    ]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def to_list_array(flat: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """One array value per list."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), flat)


def sliding_byte_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """A view whose element `i` is the value of this type that starts at byte `i`, with zeros beyond the end."""
    padded = np.concatenate([data, np.zeros(np.dtype(dtype).itemsize, np.uint8)])
    return np.ndarray(len(data) + 1, dtype, padded, strides=(1,))


def groups(batches: Iterable[pa.RecordBatch], *keys: str) -> Iterator[pa.RecordBatch]:
    """One batch per run of rows with equal integer keys. The caller bounds the size of the runs."""
    parts, current = [], None
    for batch in batches:
        columns = [batch[key].to_numpy() for key in keys]
        starts = np.unique(
            np.concatenate([find_run_starts(column) for column in columns])
        )
        for start, stop in pairwise([*starts, len(batch)]):
            key = [column[start] for column in columns]
            if parts and key != current:
                yield pa.concat_batches(parts)
                parts = []
            parts.append(batch[start:stop])
            current = key
    if parts:
        yield pa.concat_batches(parts)
