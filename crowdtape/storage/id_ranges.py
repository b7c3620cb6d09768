"""Id range pruning for reading a few days of items from a table keyed by item id.

Forums assign ids chronologically, so one day's items fall within a narrow id range. Range predicates are
pushed down to the Parquet scan, which skips files from other periods and drops out-of-range rows before
the shuffle. Non-chronological ids only widen the ranges and do not affect correctness.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from crowdtape.functions.times import utc_date
from crowdtape.storage.warehouse import Snapshot, Table

MAX_RANGES = 32


def compute_id_ranges(items_df: DataFrame) -> list[tuple[str, str]]:
    """Return up to `MAX_RANGES` disjoint, inclusive ranges covering every `id`, computed per `created_at` day."""
    daily_bounds = (
        items_df.groupBy(utc_date("created_at")).agg(F.min("id"), F.max("id")).collect()
    )
    ranges: list[tuple[str, str]] = []
    for min_id, max_id in sorted(row[1:] for row in daily_bounds):
        if ranges and min_id <= ranges[-1][1]:
            ranges[-1] = ranges[-1][0], max(max_id, ranges[-1][1])
        else:
            ranges.append((min_id, max_id))
    group_size = math.ceil(len(ranges) / MAX_RANGES) or 1
    range_groups = (
        ranges[start : start + group_size]
        for start in range(0, len(ranges), group_size)
    )
    return [(group[0][0], group[-1][1]) for group in range_groups]


def build_id_range_filter(items_df: DataFrame, id_column: str) -> Column:
    """Build a predicate on `id_column` that matches all given item ids, usually with few false positives."""
    predicates = (
        col(id_column).between(min_id, max_id)
        for min_id, max_id in compute_id_ranges(items_df)
    )
    return reduce(lambda left, right: left | right, predicates, lit(False))


def build_pruning_filter(
    snapshot: Snapshot, table: Table, items_df: DataFrame
) -> Column:
    """Apply `build_id_range_filter` to a table whose first key column is the item id.

    If the table is empty, return an always-true predicate to avoid scanning `items_df`.
    """
    return (
        build_id_range_filter(items_df, table.key[0])
        if snapshot.partitions(table)
        else lit(True)
    )
