"""Maintain the daily table of vote-weighted sentiment per ticker and UTC day."""

from __future__ import annotations

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from crowdtape.operators.mentions import (
    ALL_SYMBOLS,
    ITEM_KEY,
    SymbolFilter,
    with_sentiment,
)
from crowdtape.operators.rollup import roll_up_sentiment
from crowdtape.storage.merge import upsert
from crowdtape.storage.scratch import materialize
from crowdtape.storage.tables import DAILY_SENTIMENT
from crowdtape.storage.views import (
    read_scored_mentions_for_days,
    read_mentions,
    read_scores,
)
from crowdtape.storage.warehouse import WriteResult, Snapshot, Transaction, Warehouse

log = logging.getLogger(__name__)

RUN_MARK = "daily_runs"
KEY = list(DAILY_SENTIMENT.key)


def _build_daily_rows(
    transaction: Transaction, scored_mentions: DataFrame, symbols: SymbolFilter
) -> DataFrame:
    daily = roll_up_sentiment(symbols.apply(scored_mentions), "ticker", "date")
    run_number = transaction.marks[RUN_MARK] = transaction.marks.get(RUN_MARK, 0) + 1
    return daily.withColumn("run", lit(run_number))


def refresh_daily(
    warehouse: Warehouse,
    symbols: SymbolFilter = ALL_SYMBOLS,
    scored_mentions: DataFrame | None = None,
) -> WriteResult:
    """Roll up the full history and upsert it into the daily table. Keys absent from the rollup are left unchanged.

    `scored_mentions` defaults to the scored mentions in the warehouse. Unscored items are excluded.
    """
    with warehouse.transaction() as transaction:
        if scored_mentions is None:
            scored_mentions = with_sentiment(
                read_mentions(transaction), read_scores(transaction)
            )
        result = upsert(
            transaction,
            DAILY_SENTIMENT,
            _build_daily_rows(transaction, scored_mentions, symbols),
        )
    log.info("%s: %d rows written", DAILY_SENTIMENT.name, result.rows)
    return result


def _get_month_starts(days: Collection[str]) -> set[str]:
    return {date.fromisoformat(day).replace(day=1).isoformat() for day in days}


def recompute_days(
    transaction: Transaction,
    days: Collection[str],
    scored_mentions: DataFrame,
    symbols: SymbolFilter = ALL_SYMBOLS,
) -> WriteResult:
    """Replace the rows for `days` (ISO dates) with a rollup of all scored mentions for those days.

    As in `refresh_daily`, existing rows for tickers excluded by `symbols` are left unchanged.
    """
    if not days:
        return WriteResult()
    existing = transaction.read(DAILY_SENTIMENT, _get_month_starts(days))
    stale = symbols.apply(
        existing.filter(col("date").isin(*map(date.fromisoformat, days)))
    )
    return _replace(
        transaction,
        days,
        stale,
        _build_daily_rows(transaction, scored_mentions, symbols),
    )


def revise_rows(
    transaction: Transaction, days: Collection[str], keys: DataFrame
) -> WriteResult:
    """Recompute the existing rows for the given (`ticker`, `date`) keys from the items stored for `days`.

    Rows with no remaining scored items are deleted. No new rows are inserted.
    """
    if not days:
        return WriteResult()
    stale = transaction.read(DAILY_SENTIMENT, _get_month_starts(days)).join(
        keys, KEY, "left_semi"
    )
    updates = _build_daily_rows(
        transaction, read_scored_mentions_for_days(transaction, days), ALL_SYMBOLS
    )
    return _replace(transaction, days, stale, updates.join(stale, KEY, "left_semi"))


def _replace(
    transaction: Transaction,
    days: Collection[str],
    stale: DataFrame,
    updates: DataFrame,
) -> WriteResult:
    unchanged = transaction.read(DAILY_SENTIMENT, _get_month_starts(days)).join(
        stale, KEY, "left_anti"
    )
    result = transaction.write(
        DAILY_SENTIMENT,
        unchanged.unionByName(updates),
        replacing=_get_month_starts(days),
    )
    log.info("%s: %d days revised", DAILY_SENTIMENT.name, len(days))
    return result


def count_items_per_daily_row(
    snapshot: Snapshot, days: Collection[str], items: DataFrame
) -> DataFrame:
    """Eagerly count the `items` that contribute to each (`ticker`, `date`) row. All items must fall within `days`."""
    matched_mentions = read_scored_mentions_for_days(snapshot, days).join(
        items, ITEM_KEY, "left_semi"
    )
    return materialize(matched_mentions.groupBy(KEY).agg(count("*").alias("items")))


def read_daily(
    warehouse: Warehouse, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Read the published daily series: `ticker`, `date`, `sentiment`, `count` and `weight_sum`.

    `first` and `last` are optional inclusive date bounds. Monthly partitions outside that range are pruned.
    """
    snapshot = warehouse.snapshot()
    months = snapshot.partitions_between(
        DAILY_SENTIMENT, first or date.min, last or date.max
    )
    series = snapshot.read(DAILY_SENTIMENT, months if first or last else None).drop(
        "run"
    )
    if first:
        series = series.filter(col("date") >= first)
    return series.filter(col("date") <= last) if last else series
