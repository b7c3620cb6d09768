"""Refresh the votes of existing items without reading, writing or scoring any text."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count, lit, struct, when

from crowdtape.functions.fields import vote_weight
from crowdtape.jobs.daily import revise_rows, count_items_per_daily_row
from crowdtape.operators.joins import union_all
from crowdtape.operators.observations import filter_valid_comments
from crowdtape.operators.records import build_vote_records
from crowdtape.session import run_concurrently
from crowdtape.storage.id_ranges import build_pruning_filter
from crowdtape.storage.merge import upsert
from crowdtape.storage.scratch import Checkpoint, materialize
from crowdtape.storage.tables import COMMENT, POST, ItemKind
from crowdtape.storage.warehouse import Transaction, Warehouse


def _update_counters(
    transaction: Transaction, kind: ItemKind, rows: DataFrame
) -> tuple[list[str], DataFrame]:
    """Update counters from newer observations. Returns the date partitions and keys of items whose weight changed."""
    incoming = materialize(build_vote_records(rows, kind.counters))
    pruning_filter = build_pruning_filter(transaction, kind.votes, incoming)
    update_columns = ["last_seen", *kind.counters]
    updates = Checkpoint(
        transaction.read(kind.votes)
        .filter(pruning_filter)
        .join(incoming.select("id", struct(update_columns).alias("new")), "id")
        .filter(col("new.last_seen") > col("last_seen"))
        .select(
            "id",
            "created_at",
            "first_seen",
            "new.*",
            (vote_weight("new.score") != vote_weight()).alias("moved"),
        ),
        rows=count("*"),
        days=collect_set(when(col("moved"), kind.votes.partition())),
    )
    if updates.measures["rows"]:
        upsert(transaction, kind.votes, updates.rows, pruning_filter)
    return updates.measures["days"], updates.rows.filter("moved").select(
        "id", lit(kind.name).alias("kind")
    )


def refresh_votes(
    warehouse: Warehouse, raw_posts: DataFrame, raw_comments: DataFrame
) -> DataFrame:
    """Update the counters of existing items from a raw batch and recompute the daily rows whose weights change.

    Unknown items and stale observations are ignored, so a replay writes nothing. All changes are committed
    atomically. Returns the number of reweighted `items` per `ticker` and `date`.
    """
    with warehouse.transaction() as transaction:
        days_by_kind, reweighted = zip(
            *run_concurrently(
                warehouse.spark,
                partial(_update_counters, transaction, POST, raw_posts),
                partial(
                    _update_counters,
                    transaction,
                    COMMENT,
                    filter_valid_comments(raw_comments),
                ),
            )
        )
        affected_days = set().union(*days_by_kind)
        affected_rows = count_items_per_daily_row(
            transaction, affected_days, union_all(reweighted)
        )
        revise_rows(transaction, affected_days, affected_rows)
    return affected_rows
