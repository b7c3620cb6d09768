"""Queries that build the daily sentiment table and its underlying mentions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from crowdtape.jobs import erasure, refresh, votes
from crowdtape.jobs.daily import KEY, read_daily, refresh_daily
from crowdtape.jobs.ingest import Loader
from crowdtape.operators.mentions import (
    SymbolFilter,
    items_with_tickers,
    explode_mentions,
    with_sentiment,
)
from crowdtape.operators.observations import (
    DEFAULT_LIMIT,
    DEFAULT_LISTINGS,
    filter_valid_comments,
)
from crowdtape.plans.inputs import (
    DEFAULT_CLOCK,
    DEFAULT_CUTOFF,
    ForumDataset,
    open_warehouse,
    split_at_cutoff,
    open_warehouse_with_scores,
)
from crowdtape.sources.directory import extract_equity_symbols
from crowdtape.storage.merge import overwrite
from crowdtape.storage.scratch import materialize
from crowdtape.storage.tables import DAILY_SENTIMENT, SCORED_MENTIONS
from crowdtape.storage.warehouse import Warehouse


def daily_sentiment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the main output: vote-weighted sentiment, mention count and total weight per ticker and UTC day."""
    forum = ForumDataset(spark, data_dir)
    warehouse = open_warehouse(spark, output_dir)
    refresh_daily(warehouse, scored_mentions=forum.scored_mentions())
    return read_daily(warehouse)


def daily_sentiment_listed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    use_whitelist: bool = True,
    use_stop_list: bool = True,
) -> DataFrame:
    """Build the daily table for exchange-listed equities only, excluding tickers on the stop list."""
    forum = ForumDataset(spark, data_dir)
    warehouse = open_warehouse(spark, output_dir)
    symbol_filter = SymbolFilter(
        (
            materialize(extract_equity_symbols(forum.read("symbol_feed_lines")))
            if use_whitelist
            else None
        ),
        forum.read("stop_symbols") if use_stop_list else None,
    )
    refresh_daily(warehouse, symbol_filter, forum.scored_mentions())
    return read_daily(warehouse)


def daily_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Write the rollup as of `cutoff`, then upsert a full rollup with the stop list applied.

    The `run` column identifies the run that wrote each row.
    """
    forum = ForumDataset(spark, data_dir)
    warehouse = open_warehouse(spark, output_dir)
    pre_cutoff, _ = split_at_cutoff(forum.observations(), cutoff)
    refresh_daily(
        warehouse,
        scored_mentions=explode_mentions(
            with_sentiment(items_with_tickers(pre_cutoff), forum.scores())
        ),
    )
    refresh_daily(
        warehouse,
        SymbolFilter(stop_list=forum.read("stop_symbols")),
        forum.scored_mentions(),
    )
    return warehouse.read(DAILY_SENTIMENT)


def scored_mentions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the rollup's fact table: one row per scored item and ticker, with date, sentiment and weight."""
    warehouse = open_warehouse(spark, output_dir)
    with warehouse.transaction() as transaction:
        overwrite(
            transaction,
            SCORED_MENTIONS,
            ForumDataset(spark, data_dir).scored_mentions(),
        )
    return warehouse.read(SCORED_MENTIONS)


def score_and_roll_up(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clock: datetime = DEFAULT_CLOCK,
) -> DataFrame:
    """Score new posts and comments before refreshing the daily table, so that no item is omitted."""
    forum = ForumDataset(spark, data_dir)
    warehouse = open_warehouse_with_scores(forum, output_dir)
    refresh.score_and_roll_up(
        warehouse,
        forum.scorer(),
        clock,
        items=forum.items_to_score(),
        items_with_tickers=forum.items_with_tickers(),
    )
    return read_daily(warehouse)


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clock: datetime = DEFAULT_CLOCK,
    listings: Sequence[str] | None = DEFAULT_LISTINGS,
    limit: int | None = DEFAULT_LIMIT,
) -> DataFrame:
    """Build all tables from raw data alone: ingest, score every text and roll up."""
    forum = ForumDataset(spark, data_dir)
    warehouse = open_warehouse(spark, output_dir)
    refresh.full_refresh(
        warehouse,
        forum.read("raw_posts"),
        forum.read("raw_comments"),
        forum.scorer(),
        clock,
        listings,
        limit,
    )
    return read_daily(warehouse)


def _build_populated_warehouse(
    forum: ForumDataset,
    output_dir: str | None,
    raw_posts: DataFrame,
    raw_comments: DataFrame,
) -> Warehouse:
    """Populate a warehouse with the given items and their links, the dataset's scores and the daily table."""
    warehouse = open_warehouse_with_scores(forum, output_dir)
    with warehouse.transaction() as transaction:
        Loader(transaction).load(raw_posts, filter_valid_comments(raw_comments))
    refresh_daily(warehouse)
    return warehouse


def _with_item_counts(
    daily_df: DataFrame, item_counts: DataFrame, name: str
) -> DataFrame:
    return daily_df.join(
        item_counts.withColumnRenamed("items", name), KEY, "left"
    ).fillna({name: 0})


def refresh_votes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Load rows fetched before `cutoff`, update only the votes from later rows, and return the daily table."""
    forum = ForumDataset(spark, data_dir)
    pre_cutoff, post_cutoff = zip(
        split_at_cutoff(forum.read("raw_posts"), cutoff),
        split_at_cutoff(forum.read("raw_comments"), cutoff),
    )
    warehouse = _build_populated_warehouse(forum, output_dir, *pre_cutoff)
    old_weights = (
        read_daily(warehouse)
        .select(*KEY, "weight_sum")
        .withColumnRenamed("weight_sum", "old_weight_sum")
    )
    reweighted_counts = votes.refresh_votes(warehouse, *post_cutoff)
    return _with_item_counts(
        read_daily(warehouse).join(old_weights, KEY), reweighted_counts, "reweighted"
    )


def erase_deleted_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all items, erase those deleted by their authors, and return the daily table with erased counts per row."""
    forum = ForumDataset(spark, data_dir)
    raw_tables = forum.read("raw_posts"), forum.read("raw_comments")
    warehouse = _build_populated_warehouse(forum, output_dir, *raw_tables)
    report = erasure.erase_items(warehouse, erasure.find_deleted_items(*raw_tables))
    return _with_item_counts(read_daily(warehouse), report.daily_losses, "erased")
