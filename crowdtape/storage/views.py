"""Denormalized views over the warehouse tables, for jobs and downstream consumers."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    sort_array,
)

from crowdtape.functions.fields import vote_weight
from crowdtape.functions.symbols import ticker_from_id
from crowdtape.functions.times import utc_date
from crowdtape.operators.joins import union_all
from crowdtape.operators.mentions import ITEM_KEY, key_scores_by_item, with_sentiment
from crowdtape.storage import tables
from crowdtape.storage.id_ranges import build_id_range_filter
from crowdtape.storage.tables import ItemKind
from crowdtape.storage.warehouse import Snapshot, Table


def _union_item_kinds(read_kind: Callable[[ItemKind], DataFrame]) -> DataFrame:
    return union_all(
        read_kind(kind).withColumn("kind", lit(kind.name)) for kind in tables.ITEM_KINDS
    )


def read_item_records(snapshot: Snapshot, kind: ItemKind) -> DataFrame:
    """Read items of the given kind with their current counters and `username`."""
    counters_df = snapshot.read(kind.votes).select("id", "last_seen", *kind.counters)
    return (
        snapshot.read(kind.items)
        .join(snapshot.read(tables.AUTHORS), "author_id", "left")
        .join(counters_df, "id")
    )


def read_enriched_posts(snapshot: Snapshot) -> DataFrame:
    """Read posts with their counters, `community` and `username`."""
    return read_item_records(snapshot, tables.POST).join(
        snapshot.read(tables.COMMUNITIES), "community_id", "left"
    )


def read_enriched_comments(snapshot: Snapshot) -> DataFrame:
    """Read comments with their votes and `username`."""
    return read_item_records(snapshot, tables.COMMENT)


def stored_texts(
    snapshot: Snapshot, kind: ItemKind, days: Collection[str]
) -> DataFrame:
    """Read `id`, `text` and `created_at` for the given item kind and days."""
    return snapshot.read(kind.items, days).select(
        "id", kind.text().alias("text"), "created_at"
    )


def read_weighted_items(
    snapshot: Snapshot, kind: ItemKind, days: Collection[str] | None = None
) -> DataFrame:
    """Read `kind`, `id`, `created_at`, `date` and `weight` for the given item kind, optionally limited to `days`."""
    return snapshot.read(kind.votes, days).select(
        lit(kind.name).alias("kind"),
        "id",
        "created_at",
        utc_date("created_at").alias("date"),
        vote_weight().alias("weight"),
    )


def _read_links_for_kind(snapshot: Snapshot, kind: ItemKind) -> DataFrame:
    """Read ticker links for the given item kind. The symbol is decoded from the ticker id, so no join is needed."""
    ticker = ticker_from_id(col("ticker_id")).alias("ticker")
    return snapshot.read(kind.links).select(
        col(kind.id_column).alias("id"), ticker, "first_batch_id"
    )


def read_ticker_links(snapshot: Snapshot) -> DataFrame:
    """Read `kind`, `id`, `ticker` and `first_batch_id` for all ticker links."""
    return _union_item_kinds(lambda kind: _read_links_for_kind(snapshot, kind))


def read_scores(snapshot: Snapshot) -> DataFrame:
    """Read the union of post and comment scores, keyed by `kind` and `id`."""
    scores_df = union_all(
        key_scores_by_item(snapshot.read(kind.scores), kind.name)
        for kind in tables.ITEM_KINDS
    )
    return scores_df.drop("item_date")


def read_mentions(snapshot: Snapshot) -> DataFrame:
    """Return one row per stored item and linked ticker."""
    return _union_item_kinds(lambda kind: read_weighted_items(snapshot, kind)).join(
        read_ticker_links(snapshot), ITEM_KEY
    )


class DayFilteredView:
    """A view of the `items` of one kind for the given days. Link and score reads are pruned by item id range."""

    def __init__(self, snapshot: Snapshot, kind: ItemKind, days: Collection[str]):
        self.items = read_weighted_items(snapshot, kind, days)
        self._near = build_id_range_filter(self.items, "id")
        self._snapshot = snapshot
        self._kind = kind

    def _scores(self) -> DataFrame:
        return key_scores_by_item(
            self._snapshot.read(self._kind.scores), self._kind.name
        ).filter(self._near)

    def unscored(self) -> DataFrame:
        """Return the items that have no score row."""
        return self.items.join(self._scores(), "id", "left_anti")

    def scored_mentions(self) -> DataFrame:
        """Return one row per scored item and linked ticker, with its sentiment `s`."""
        links_df = (
            _read_links_for_kind(self._snapshot, self._kind)
            .filter(self._near)
            .withColumn("kind", lit(self._kind.name))
        )
        return with_sentiment(self.items.join(links_df, ITEM_KEY), self._scores())


def read_scored_mentions_for_days(
    snapshot: Snapshot, days: Collection[str]
) -> DataFrame:
    """Read scored mentions from the posts and comments created on the given days."""
    return union_all(
        DayFilteredView(snapshot, kind, days).scored_mentions()
        for kind in tables.ITEM_KINDS
    )


def read_denormalized_items(snapshot: Snapshot) -> DataFrame:
    """Denormalize the seven forum tables into one row per item, with ids resolved to names and sorted `tickers`."""
    common_columns = ["id", "username", "created_at", "score"]
    posts_df = read_enriched_posts(snapshot).select(
        *common_columns,
        lit("post").alias("kind"),
        col("community").alias("container"),
        tables.POST.text().alias("text"),
        "num_comments",
    )
    comments_df = read_enriched_comments(snapshot).select(
        *common_columns,
        lit("comment").alias("kind"),
        col("post_id").alias("container"),
        col("body").alias("text"),
    )
    tickers_df = (
        _union_item_kinds(
            lambda kind: snapshot.read(kind.links).withColumnRenamed(
                kind.id_column, "id"
            )
        )
        .join(snapshot.read(tables.TICKERS), "ticker_id")
        .groupBy(ITEM_KEY)
        .agg(sort_array(collect_set("ticker")).alias("tickers"))
    )
    return (
        posts_df.unionByName(comments_df, allowMissingColumns=True)
        .join(tickers_df, ITEM_KEY, "left")
        .withColumn("tickers", coalesce("tickers", array()))
        .select(
            "kind",
            "id",
            "container",
            "username",
            "text",
            "created_at",
            "score",
            "num_comments",
            "tickers",
        )
    )


def count_table_rows(
    snapshot: Snapshot, tables_to_count: Collection[Table] = tables.CORE_TABLES
) -> DataFrame:
    """Return the `table_name` and `row_count` of each table as of the given snapshot."""
    count_dfs = (
        snapshot.read(table).select(
            lit(table.name).alias("table_name"), count("*").alias("row_count")
        )
        for table in tables_to_count
    )
    return union_all(count_dfs)
