"""Propagate deletions: remove items from the warehouse tables and recompute the affected daily rows."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from crowdtape.functions.fields import last_seen
from crowdtape.jobs.daily import revise_rows, count_items_per_daily_row
from crowdtape.operators.observations import filter_valid_comments
from crowdtape.session import run_concurrently
from crowdtape.storage import tables
from crowdtape.storage.merge import delete, get_affected_partitions, find_existing_rows
from crowdtape.storage.scratch import materialize
from crowdtape.storage.warehouse import Table, Transaction, Warehouse
from crowdtape.streaming.intake import COMMENT_VERSION_SCORES, LINK_LOG

log = logging.getLogger(__name__)

DELETED_TEXT = "[deleted]"


@dataclass(frozen=True)
class ErasureResult:
    """Counts of rows deleted per table, and of scored `items` removed per daily (`ticker`, `date`) row."""

    removed: dict[str, int]
    daily_losses: DataFrame


def find_deleted_items(raw_posts: DataFrame, raw_comments: DataFrame) -> DataFrame:
    """Return the `kind` and `id` of items whose latest observation shows them as deleted by their author."""

    def find_deleted(df: DataFrame, kind: str, text_col: str) -> DataFrame:
        latest = (
            df.withColumn("gone", col(text_col) == DELETED_TEXT)
            .groupBy("id")
            .agg(last_seen("gone"))
        )
        return latest.filter("gone").select(lit(kind).alias("kind"), "id")

    return find_deleted(raw_posts, "post", "selftext").union(
        find_deleted(filter_valid_comments(raw_comments), "comment", "body")
    )


def _ids(items: DataFrame, kind: tables.ItemKind) -> DataFrame:
    return items.filter(col("kind") == kind.name).select("id")


def _keys_by_table(items: DataFrame) -> Iterator[tuple[Table, DataFrame]]:
    """Yield each table of item-level text, votes, links or scores, with the item keys under its column names."""
    for kind in tables.ITEM_KINDS:
        for table in (kind.items, kind.votes, kind.links, kind.scores):
            yield table, _ids(items, kind).toDF(table.key[0])
    yield tables.ARCHIVE_POSTS, _ids(items, tables.POST)
    yield from (
        (table, _ids(items, tables.COMMENT))
        for table in (tables.THREAD_COMMENTS, COMMENT_VERSION_SCORES)
    )
    yield from ((table, items) for table in (tables.SCORED_MENTIONS, LINK_LOG))


def _delete_and_verify(
    transaction: Transaction, table: Table, keys: DataFrame
) -> tuple[str, int]:
    deleted_count = delete(transaction, table, keys)
    if (
        deleted_count
        and not transaction.read(table).join(keys, keys.columns, "left_semi").isEmpty()
    ):
        raise RuntimeError(f"{table.name} still holds an erased item")
    log.info("%s: %d rows removed", table.name, deleted_count)
    return table.name, deleted_count


def erase_items(warehouse: Warehouse, items: DataFrame) -> ErasureResult:
    """Delete the items (`kind`, `id`) along with their audit copies, links and scores. Their replies are kept.

    The operation is idempotent and atomic across all tables. Replaced files remain on disk until the folders
    listed by `Snapshot.superseded_paths` are removed. Quarantine tables contain unparsed input and are
    not searched.
    """
    items = materialize(items.select("kind", "id").distinct())
    with warehouse.transaction() as transaction:
        days = set()
        for kind in tables.ITEM_KINDS:
            days |= get_affected_partitions(
                kind.votes,
                find_existing_rows(transaction, kind.votes, _ids(items, kind)),
            )
        daily_item_counts = count_items_per_daily_row(transaction, days, items)
        delete_tasks = (
            partial(_delete_and_verify, transaction, *target)
            for target in _keys_by_table(items)
        )
        deleted_counts = dict(run_concurrently(warehouse.spark, *delete_tasks))
        revise_rows(transaction, days, daily_item_counts)
    return ErasureResult(deleted_counts, daily_item_counts)
