"""Combining tables, with joins that hold up when one key has a large share of the rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    lit,
    map_keys,
    map_values,
    octet_length,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

MAX_BROADCAST_BYTES = 64 * 2**20
ROW_OVERHEAD_BYTES, SLOT_BYTES = 48, 8


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """All rows of one or more tables, with columns matched by name."""
    return reduce(lambda left, right: left.unionByName(right), parts)


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    """About how much room a value takes in a row, with all that is nested in it."""
    content = zero = lit(0).cast("long")
    if isinstance(kind, StringType | BinaryType):
        content = octet_length(value)
    elif isinstance(kind, ArrayType):
        content = aggregate(
            value,
            zero,
            lambda total, element: total
            + _estimate_value_bytes(element, kind.elementType),
        )
    elif isinstance(kind, MapType):
        keys = ArrayType(kind.keyType)
        values = ArrayType(kind.valueType)
        content = _estimate_value_bytes(map_keys(value), keys) + _estimate_value_bytes(
            map_values(value), values
        )
    elif isinstance(kind, StructType):
        content = sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            zero,
        )
    return SLOT_BYTES + coalesce(content, zero)


def estimate_row_bytes(rows: DataFrame) -> Column:
    """About how much room each row of a table takes in memory."""
    return sum(
        (
            _estimate_value_bytes(col(field.name), field.dataType)
            for field in rows.schema
        ),
        lit(ROW_OVERHEAD_BYTES),
    )


def fits_broadcast(rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Measure a table."""
    (size,) = rows.agg(F.sum(estimate_row_bytes(rows))).first()
    return (size or 0) <= max_bytes


def broadcast_if_small(
    rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Mark a table for broadcast if it fits; otherwise it is shuffled."""
    return broadcast(rows) if fits_broadcast(rows, max_bytes) else rows


def skew_safe_join(
    rows: DataFrame, side: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows`, in which a key may be hot, to a `side` that has one row per key.

    Adaptive execution splits a hot partition over many tasks, but only if both inputs come straight from a
    shuffle. A side that was just aggregated on the join key keeps its partitioning and would rule that
    out, so it is given a shuffle of its own.
    """
    return rows.join(
        side.hint("rebalance"), on if isinstance(on, str) else list(on), how
    )
