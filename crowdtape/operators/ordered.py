"""Skew-safe window operations over ordered groups that may be too large for one task.

A window processes each group in a single task, which is the cheapest plan for nearly all groups.
`apply_ordered_by_group` detects hot groups and applies the same transformation to them in chunks. Chunks are
defined by an expression that is non-decreasing in the sort order, such as a timestamp truncated to the hour.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lag,
    lead,
    lit,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

from crowdtape.functions.fields import null_to_zero
from crowdtape.operators.joins import broadcast_if_small, estimate_row_bytes
from crowdtape.storage.scratch import Checkpoint, materialize

# Session config: groups with more rows than this are split into chunks.
HOT_GROUP_ROWS_KEY = "spark.crowdtape.hotGroupRows"
DEFAULT_HOT_GROUP_ROWS = 100_000
# Session config: approximate maximum bytes per task when repartitioning regular (non-hot) groups.
TASK_BYTES_KEY = "spark.crowdtape.orderedTaskBytes"
DEFAULT_TASK_BYTES = 32 * 2**20

RUN_CHUNK_BITS = 16
TOP_N_SALTS = 1024


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return `window` with a frame from the first row through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Return `window` with a frame covering all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def run_chunk() -> Column:
    """Return the chunk key for observation order: up to 65,536 consecutive `seq` values of one scraper run."""
    return struct("batch_id", shiftright("seq", RUN_CHUNK_BITS).alias("stretch"))


@dataclass(frozen=True)
class Timeline:
    """Window operations for groups that fit in one task. `keys` must be non-null and `order` must have no ties."""

    keys: Sequence[str]
    order: Sequence[str]

    def _window(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(*self.order)

    def with_previous(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add `previous`: a struct of `columns` from the preceding row in the group, or null for the first row."""
        return df.withColumn("previous", lag(struct(*columns)).over(self._window()))

    def with_running_max(self, df: DataFrame, column: str) -> DataFrame:
        """Add `running_max`: the maximum of `column` up to and including each row."""
        return df.withColumn(
            "running_max", F.max(column).over(cumulative_frame(self._window()))
        )

    def with_running_total(self, df: DataFrame, column: str) -> DataFrame:
        """Add `running_total`, the sum of `column` up to and including each row, and `group_total`."""
        full_frame = self._window().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        total = F.sum(column)
        return df.withColumns(
            {
                "running_total": total.over(cumulative_frame(self._window())),
                "group_total": total.over(full_frame),
            }
        )


@dataclass(frozen=True)
class ChunkedTimeline(Timeline):
    """`Timeline` for hot groups. Processes chunks in parallel, then combines them using one or two rows per chunk."""

    chunk: Column

    def with_previous(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add `previous`, passing only the first and last row of each chunk through the group-wide window."""
        previous_row = lag(struct(*columns))
        chunk_window = self._window("_chunk")
        has_next = lead(lit(True), 1, False).over(chunk_window)
        lagged = (
            self._spread(df)
            .withColumn("previous", previous_row.over(chunk_window))
            .withColumn("_inner", col("previous").isNotNull() & has_next)
        )
        cross_chunk_previous = coalesce("previous", previous_row.over(self._window()))
        boundary_rows = lagged.filter(~col("_inner")).withColumn(
            "previous", cross_chunk_previous
        )
        return materialize(
            lagged.filter("_inner").unionByName(boundary_rows).drop("_chunk", "_inner")
        )

    def with_running_max(self, df: DataFrame, column: str) -> DataFrame:
        """Add `running_max`, seeding each chunk with the maximum of the preceding chunks."""
        accumulated = self._accumulate(df, column, F.max)
        return accumulated.select(
            *df.columns, greatest("_before", "_within").alias("running_max")
        )

    def with_running_total(self, df: DataFrame, column: str) -> DataFrame:
        """Add `running_total` and `group_total`, offsetting each chunk by the sum of the preceding chunks."""
        running_total = (null_to_zero("_before") + col("_within")).alias(
            "running_total"
        )
        return self._accumulate(df, column, F.sum).select(
            *df.columns, running_total, col("_all").alias("group_total")
        )

    def _spread(self, df: DataFrame) -> DataFrame:
        """Repartition by keys and chunk explicitly, since a window would reuse partitioning on the keys alone."""
        return df.withColumn("_chunk", self.chunk).repartition(*self.keys, "_chunk")

    def _accumulate(
        self, df: DataFrame, column: str, agg_func: Callable[[str], Column]
    ) -> DataFrame:
        df = self._spread(df)
        group_window = Window.partitionBy(*self.keys)
        chunk_aggregates = (
            df.groupBy(*self.keys, "_chunk")
            .agg(agg_func(column).alias("_part"))
            .withColumn(
                "_before",
                agg_func("_part").over(preceding_frame(group_window.orderBy("_chunk"))),
            )
            .withColumn("_all", agg_func("_part").over(group_window))
        )
        running_in_chunk = agg_func(column).over(
            cumulative_frame(self._window("_chunk"))
        )
        return df.join(chunk_aggregates, [*self.keys, "_chunk"]).withColumn(
            "_within", running_in_chunk
        )


def apply_ordered_by_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    chunk: Column,
    transform: Callable[[DataFrame, Timeline], DataFrame],
) -> DataFrame:
    """Apply `transform` to all groups. Scans `df` once up front to get each group's row count and estimated size.

    Regular groups are shuffled once, regardless of how many windows and aggregations `transform` runs on their
    keys. Each of those holds a task's rows in memory, so the number of tasks scales with the data size.
    """
    spark = df.sparkSession
    is_hot = col("count") > int(
        spark.conf.get(HOT_GROUP_ROWS_KEY, str(DEFAULT_HOT_GROUP_ROWS))
    )
    group_sizes = df.groupBy(*keys).agg(
        count("*").alias("count"), F.sum(estimate_row_bytes(df)).alias("_bytes")
    )
    # One row per hot group, plus one null-key row for all regular groups.
    size_summary = group_sizes.groupBy(when(is_hot, struct(*keys)).alias("hot")).agg(
        F.sum("_bytes").alias("bytes")
    )
    skew_stats = Checkpoint(
        size_summary,
        hot=count("hot"),
        bytes=F.sum(when(col("hot").isNull(), col("bytes"))),
    )
    num_tasks = math.ceil(
        (skew_stats.measures["bytes"] or 0)
        / int(spark.conf.get(TASK_BYTES_KEY, str(DEFAULT_TASK_BYTES)))
    )
    repartition_args = (
        [max(num_tasks, spark.sparkContext.defaultParallelism), *keys]
        if num_tasks > 1
        else keys
    )
    if not skew_stats.measures["hot"]:
        return transform(df.repartition(*repartition_args), Timeline(keys, order))
    hot_keys = broadcast_if_small(
        skew_stats.rows.filter(col("hot").isNotNull()).select("hot.*")
    )
    regular_df, hot_df = (
        df.join(hot_keys, list(keys), how) for how in ("left_anti", "left_semi")
    )
    regular_result = transform(
        regular_df.repartition(*repartition_args), Timeline(keys, order)
    )
    return regular_result.unionByName(
        transform(hot_df, ChunkedTimeline(keys, order, chunk))
    )


def top_n(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based row number in `rank_col`.

    For small `n`, Spark limits each input partition to `n` rows per group before the shuffle. Above
    `windowGroupLimitThreshold`, rows are first ranked within salted subgroups to get a similar reduction.
    """

    def limit_per_group(
        candidates: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return candidates.withColumn(rank_col, row_number).filter(col(rank_col) <= n)

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = limit_per_group(
            df, *keys, pmod(xxhash64(*df.columns), lit(TOP_N_SALTS))
        ).drop(rank_col)
    return limit_per_group(df, *keys)
