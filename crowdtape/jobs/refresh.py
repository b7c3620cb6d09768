"""Pipelines that chain ingestion, scoring and the daily rollup."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from crowdtape.jobs.daily import refresh_daily, recompute_days
from crowdtape.jobs.ingest import Loader, ingest
from crowdtape.jobs.scoring import ScoringConfig, score_items, read_item_texts
from crowdtape.operators.classifier import Scorer
from crowdtape.operators.joins import union_all
from crowdtape.operators.mentions import (
    ALL_SYMBOLS,
    SymbolFilter,
    explode_mentions,
    with_sentiment,
)
from crowdtape.operators.observations import (
    DEFAULT_LIMIT,
    DEFAULT_LISTINGS,
    select_landed,
)
from crowdtape.session import run_concurrently
from crowdtape.storage.tables import ITEM_KINDS, ItemKind
from crowdtape.storage.views import DayFilteredView, read_scores
from crowdtape.storage.warehouse import Transaction, Warehouse


def score_and_roll_up(
    warehouse: Warehouse,
    scorer: Scorer,
    as_of: datetime,
    symbols: SymbolFilter = ALL_SYMBOLS,
    items: DataFrame | None = None,
    items_with_tickers: DataFrame | None = None,
) -> dict[str, int]:
    """Score new posts and comments, then refresh the daily table. Returns the scored row count per table.

    Each stage commits separately, so a restart does not score anything twice. `items` and `items_with_tickers`
    are read from the warehouse by default.
    """
    scored_counts = score_items(warehouse, "post", scorer, as_of, items=items)
    scored_counts |= score_items(warehouse, "comment", scorer, as_of, items=items)
    mentions = None
    if items_with_tickers is not None:
        mentions = explode_mentions(
            with_sentiment(items_with_tickers, read_scores(warehouse.snapshot()))
        )
    refresh_daily(warehouse, symbols, mentions)
    return scored_counts


def full_refresh(
    warehouse: Warehouse,
    raw_posts: DataFrame,
    raw_comments: DataFrame,
    scorer: Scorer,
    as_of: datetime,
    listings: Sequence[str] | None = DEFAULT_LISTINGS,
    limit: int | None = DEFAULT_LIMIT,
    symbols: SymbolFilter = ALL_SYMBOLS,
) -> dict[str, int]:
    """Run the pipeline from raw rows to the daily table. A rerun after a failure at any stage gives the same tables."""
    ingest(warehouse, raw_posts, raw_comments, listings, limit)
    return score_and_roll_up(warehouse, scorer, as_of, symbols)


def apply_delivery(
    transaction: Transaction,
    raw_posts: DataFrame,
    raw_comments: DataFrame,
    scorer: Scorer,
    as_of: datetime,
    listings: Sequence[str] | None = None,
    limit: int | None = None,
    symbols: SymbolFilter = ALL_SYMBOLS,
) -> None:
    """Incrementally update all tables from a batch of complete scraper runs.

    Scoring and the rollup cover only the creation dates of the incoming items, however late those items arrive.
    """
    posts, comments = select_landed(raw_posts, raw_comments, listings, limit)
    changes = Loader(transaction).load(posts, comments, listings or ())
    affected_days = frozenset().union(
        *(changes[kind.votes.name].partitions for kind in ITEM_KINDS)
    )

    def score_affected_days(kind: ItemKind) -> DataFrame:
        view = DayFilteredView(transaction, kind, affected_days)
        ScoringConfig(scorer, as_of).store(
            transaction, kind, read_item_texts(transaction, kind, view.unscored())
        )
        return view.scored_mentions()

    mentions = run_concurrently(
        transaction.spark, *(partial(score_affected_days, kind) for kind in ITEM_KINDS)
    )
    recompute_days(transaction, affected_days, union_all(mentions), symbols)
