"""Score the text of posts and comments and maintain the two score tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from enum import Enum
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit

from crowdtape.functions.times import timestamp_literal, utc_date
from crowdtape.operators.classifier import Scorer
from crowdtape.operators.key_filter import KeyFilter
from crowdtape.session import run_concurrently
from crowdtape.storage import tables
from crowdtape.storage.merge import insert_missing, upsert
from crowdtape.storage.scratch import Checkpoint, cached, scratch_scope
from crowdtape.storage.tables import ItemKind
from crowdtape.storage.views import read_weighted_items, stored_texts
from crowdtape.storage.warehouse import Snapshot, Transaction, Warehouse

log = logging.getLogger(__name__)

ITEM_KINDS = ("post", "comment")
DEFAULT_LOOK_BACK = timedelta(days=14)


class ScoringMode(str, Enum):
    """Selects the items to score. The modes are mutually exclusive: a rescore skips older unscored items."""

    NEW = "new"
    RESCORE = "rescore"


def unscored(items: DataFrame, scores: DataFrame, kind: ItemKind) -> DataFrame:
    """Return the items of the given kind that have no row in its score table."""
    scored_ids = scores.select(col(kind.id_column).alias("id"))
    return items.filter(col("kind") == kind.name).join(scored_ids, "id", "left_anti")


def filter_created_since(items: DataFrame, start: datetime) -> DataFrame:
    """Return the items created at or after `start`."""
    return items.filter(col("created_at") >= timestamp_literal(start))


def read_item_texts(snapshot: Snapshot, kind: ItemKind, items: DataFrame) -> DataFrame:
    """Read the stored texts of `items`, pruning date partitions and prefiltering by id to minimise the shuffle."""
    item_keys = Checkpoint(
        items.select("id", "created_at"),
        days=collect_set(kind.items.partition()),
        count=F.count("*"),
    )
    texts = stored_texts(snapshot, kind, item_keys.measures["days"])
    candidates, _ = KeyFilter(
        item_keys.rows.select("id"), item_keys.measures["count"]
    ).split(texts)
    return candidates.join(item_keys.rows, "id", "left_semi")


def import_scores(
    warehouse: Warehouse, post_scores: DataFrame, comment_scores: DataFrame
) -> None:
    """Import externally computed scores for items that have no score in the warehouse."""
    null_date = {"item_date": lit(None).cast("date")}
    with warehouse.transaction() as transaction:
        run_concurrently(
            warehouse.spark,
            lambda: insert_missing(
                transaction, tables.POST_SCORES, post_scores.withColumns(null_date)
            ),
            lambda: insert_missing(
                transaction,
                tables.COMMENT_SCORES,
                comment_scores.withColumns(null_date),
            ),
        )


@dataclass(frozen=True)
class ScoringConfig:
    """The scorer and item selection settings for a scoring run.

    Mode `new` scores items that have no score row. Mode `rescore` scores all items created within `look_back`
    of `clock` and overwrites their entire rows, so rescoring without a classifier clears earlier classifier values.
    """

    scorer: Scorer
    clock: datetime
    mode: ScoringMode = ScoringMode.NEW
    look_back: timedelta = DEFAULT_LOOK_BACK

    def apply(
        self, transaction: Transaction, kind: ItemKind, items: DataFrame | None = None
    ) -> int:
        """Select items of the given kind according to the mode, score them and return their count."""
        with scratch_scope():
            pending = (
                self._due_in_store(transaction, kind)
                if items is None
                else self._due(transaction, kind, items)
            )
            return self.store(transaction, kind, pending)

    def store(
        self, transaction: Transaction, kind: ItemKind, pending: DataFrame
    ) -> int:
        """Score all `pending` items, write the scores and return their count. Skips the write for empty input."""
        keys = [kind.id_column, "item_date"]
        with cached(
            pending.select("id", utc_date("created_at"), "text").toDF(*keys, "text")
        ) as texts:
            count = texts.count()
            if count:
                scores = self.scorer.score(texts, keys).withColumn(
                    "scored_at", timestamp_literal(self.clock)
                )
                if self.mode is ScoringMode.RESCORE:
                    upsert(transaction, kind.scores, scores)
                else:
                    transaction.write(kind.scores, scores)
        log.info("%s: %d rows scored", kind.scores.name, count)
        return count

    def _due_in_store(self, snapshot: Snapshot, kind: ItemKind) -> DataFrame:
        days = snapshot.partitions(kind.items)
        if self.mode is ScoringMode.RESCORE:
            start = self.clock - self.look_back
            first_day = start.astimezone(timezone.utc).date().isoformat()
            return filter_created_since(
                stored_texts(snapshot, kind, [day for day in days if day >= first_day]),
                start,
            )
        if not snapshot.partitions(kind.scores):
            return stored_texts(snapshot, kind, days)
        return read_item_texts(
            snapshot,
            kind,
            unscored(
                read_weighted_items(snapshot, kind), snapshot.read(kind.scores), kind
            ),
        )

    def _due(self, snapshot: Snapshot, kind: ItemKind, items: DataFrame) -> DataFrame:
        if self.mode is ScoringMode.NEW:
            return unscored(items, snapshot.read(kind.scores), kind)
        return filter_created_since(
            items.filter(col("kind") == kind.name), self.clock - self.look_back
        )


def score_items(
    warehouse: Warehouse,
    kinds: str | Sequence[str],
    scorer: Scorer,
    as_of: datetime,
    mode: ScoringMode | str = ScoringMode.NEW,
    look_back: timedelta = DEFAULT_LOOK_BACK,
    items: DataFrame | None = None,
) -> dict[str, int]:
    """Score items of kind `post`, `comment` or both, with or without tickers. Returns the scored row count per table.

    `items` (`kind`, `id`, `text`, `created_at`) defaults to the items in the warehouse.
    """
    item_kinds = [
        tables.get_item_kind(name)
        for name in dict.fromkeys([kinds] if isinstance(kinds, str) else kinds)
    ]
    config = ScoringConfig(scorer, as_of, ScoringMode(mode), look_back)
    with warehouse.transaction() as transaction:
        counts = run_concurrently(
            warehouse.spark,
            *(partial(config.apply, transaction, kind, items) for kind in item_kinds),
        )
    return {kind.scores.name: count for kind, count in zip(item_kinds, counts)}
