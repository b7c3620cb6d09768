"""Load raw posts and comments into the seven forum tables and the two vote tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, explode, lit

from crowdtape.functions.fields import username
from crowdtape.functions.symbols import ticker_id, ticker_from_id
from crowdtape.operators.joins import union_all
from crowdtape.operators.mentions import build_ticker_links
from crowdtape.operators.observations import (
    DEFAULT_LIMIT,
    DEFAULT_LISTINGS,
    comment_observations,
    post_observations,
    filter_valid_comments,
    select_landed,
)
from crowdtape.operators.records import (
    RecordTransform,
    comment_records,
    merge_records,
    build_post_records,
    build_vote_records,
)
from crowdtape.session import run_concurrently
from crowdtape.storage import tables
from crowdtape.storage.dimensions import register, with_ids
from crowdtape.storage.files import COMPRESSION_OPTIONS
from crowdtape.storage.id_ranges import build_pruning_filter
from crowdtape.storage.merge import delete, insert_missing, merge
from crowdtape.storage.scratch import Checkpoint, materialize, scratch_scope
from crowdtape.storage.tables import ItemKind
from crowdtape.storage.warehouse import WriteResult, Table, Transaction, Warehouse

log = logging.getLogger(__name__)

ProgressCallback = Callable[[Table, WriteResult], None]
RecordsBuilder = Callable[[RecordTransform], DataFrame]

LISTING_LOAD_MARK = "listing_load"


def log_progress(table: Table, change: WriteResult) -> None:
    """Log the number of rows written to a table."""
    log.info("%s: %d rows written", table.name, change.rows)


class Loader:
    """Merges observations into the forum tables within one transaction. Never removes existing items or links."""

    def __init__(
        self, transaction: Transaction, progress: ProgressCallback = log_progress
    ):
        self.changes: dict[str, WriteResult] = {}
        self._transaction = transaction
        self._progress = progress

    def load(
        self, posts: DataFrame, comments: DataFrame, listings: Sequence[str] = ()
    ) -> dict[str, WriteResult]:
        """Load the selected raw rows into the forum and vote tables. `listings` are registered even if empty."""

        def write_items() -> None:
            self.register_names(posts, comments, listings)
            self._together(
                lambda: self.merge_posts(posts), lambda: self.merge_comments(comments)
            )

        observations = post_observations(posts).unionByName(
            comment_observations(comments)
        )
        self._together(write_items, lambda: self.link_tickers(observations))
        return self.changes

    def register_names(
        self,
        posts: DataFrame,
        comments: DataFrame | None = None,
        listings: Sequence[str] = (),
    ) -> None:
        """Assign ids to the communities and authors in all observations, not just each item's earliest one."""
        listing_names = self._transaction.spark.range(1).select(
            explode(lit(list(listings)).cast("array<string>"))
        )
        communities = posts.select(col("listing").alias("community")).union(
            listing_names
        )
        authors = (
            posts
            if comments is None
            else posts.select("author").union(comments.select("author"))
        )
        self._together(
            lambda: self._done(
                tables.COMMUNITIES,
                register(self._transaction, tables.COMMUNITIES, communities),
            ),
            lambda: self.register_authors(authors),
        )

    def register_authors(self, df: DataFrame) -> None:
        """Register every `author` in the authors dimension."""
        usernames = df.select(username().alias("username"))
        self._done(
            tables.AUTHORS, register(self._transaction, tables.AUTHORS, usernames)
        )

    def merge_posts(self, posts: DataFrame, position: Column | None = None) -> None:
        """Insert new posts and update the counters of existing ones. Authors and communities must be registered."""

        def build_records(transform: RecordTransform) -> DataFrame:
            return with_ids(
                build_post_records(posts, position, transform),
                self._transaction,
                tables.COMMUNITIES,
            )

        self._merge_items(
            tables.POST,
            build_records,
            build_vote_records(posts, tables.POST.counters, position),
        )

    def merge_comments(
        self, comments: DataFrame, position: Column | None = None
    ) -> None:
        """Insert new comments and update the votes of existing ones. Authors must be registered."""
        votes = build_vote_records(comments, tables.COMMENT.counters, position)
        self._merge_items(
            tables.COMMENT, partial(comment_records, comments, position), votes
        )

    def link_tickers(
        self, observations: DataFrame, kinds: Sequence[ItemKind] = tables.ITEM_KINDS
    ) -> None:
        """Insert missing tickers and item-ticker links. Editing an item can add a link but never removes one."""
        transaction = self._transaction

        def insert_links(kind: ItemKind) -> DataFrame:
            items = observations.filter(col("kind") == kind.name)
            links = build_ticker_links(items).withColumns(
                {kind.id_column: col("id"), "ticker_id": ticker_id("ticker")}
            )
            pruning_filter = build_pruning_filter(transaction, kind.links, items)
            self._done(
                kind.links,
                insert_missing(transaction, kind.links, links, pruning_filter),
            )
            return transaction.written(kind.links).select("ticker_id")

        ticker_ids = union_all(
            self._together(*(partial(insert_links, kind) for kind in kinds))
        ).distinct()
        tickers = ticker_ids.withColumn("ticker", ticker_from_id(col("ticker_id")))
        self._done(tables.TICKERS, insert_missing(transaction, tables.TICKERS, tickers))

    def _merge_items(
        self, kind: ItemKind, build_records: RecordsBuilder, votes: DataFrame
    ) -> None:
        transaction = self._transaction
        with scratch_scope():
            if transaction.partitions(kind.votes):
                writes = self._merging_writes(
                    kind, build_records, materialize(votes, COMPRESSION_OPTIONS)
                )
            else:
                writes = partial(transaction.write, kind.votes, votes), partial(
                    self._add_texts, kind, build_records
                )
            for table, change in zip((kind.votes, kind.items), self._together(*writes)):
                self._done(table, change)

    def _add_texts(
        self,
        kind: ItemKind,
        build_records: RecordsBuilder,
        skip_ids: DataFrame | None = None,
    ) -> WriteResult:
        def prepare_for_write(df: DataFrame) -> DataFrame:
            to_insert = df if skip_ids is None else df.join(skip_ids, "id", "left_anti")
            return kind.items.gather(
                with_ids(to_insert, self._transaction, tables.AUTHORS)
            )

        return self._transaction.write(
            kind.items, build_records(prepare_for_write), gathered=True
        )

    def _merging_writes(
        self, kind: ItemKind, build_records: RecordsBuilder, votes: DataFrame
    ) -> tuple[Callable[[], WriteResult], ...]:
        """Return the two callables that merge the votes and write the texts.

        Counter updates rewrite only the narrow votes table. Stored text is replaced only by an earlier observation.
        """
        transaction = self._transaction
        pruning_filter = build_pruning_filter(self._transaction, kind.votes, votes)
        existing = (
            transaction.read(kind.votes)
            .filter(pruning_filter)
            .select("id", col("first_seen").alias("since"))
        )
        is_outdated = (col("first_seen") < col("since")).alias("outdated")
        matched = Checkpoint(
            votes.join(existing, "id").select("id", is_outdated),
            outdated=count_if("outdated"),
        )

        def write_texts() -> WriteResult:
            if matched.measures["outdated"]:
                delete(
                    transaction,
                    kind.items,
                    matched.rows.filter("outdated").select("id"),
                )
            return self._add_texts(
                kind, build_records, matched.rows.filter("NOT outdated")
            )

        merge_fn = partial(merge_records, counters=kind.counters)
        return (
            partial(merge, transaction, kind.votes, votes, merge_fn, pruning_filter),
            write_texts,
        )

    def _together(self, *actions: Callable[[], object]) -> list:
        return run_concurrently(self._transaction.spark, *actions)

    def _done(self, table: Table, change: WriteResult) -> None:
        self.changes[table.name] = change
        self._progress(table, change)


def ingest(
    warehouse: Warehouse,
    raw_posts: DataFrame,
    raw_comments: DataFrame,
    listings: Sequence[str] | None = DEFAULT_LISTINGS,
    limit: int | None = DEFAULT_LIMIT,
) -> dict[str, WriteResult]:
    """Load the first `limit` posts per listing and scraper run, with their comments. None disables either filter.

    Returns the write result for each table. The load is idempotent and independent of batch order.
    """
    posts, comments = select_landed(raw_posts, raw_comments, listings, limit)
    with warehouse.transaction() as transaction:
        return Loader(transaction).load(posts, comments, listings or ())


def ingest_by_listing(
    warehouse: Warehouse,
    raw_posts: DataFrame,
    raw_comments: DataFrame,
    load_name: str,
    listings: Sequence[str] = DEFAULT_LISTINGS,
    limit: int | None = DEFAULT_LIMIT,
    progress: ProgressCallback = log_progress,
) -> list[str]:
    """Like `ingest`, but commit each listing separately so that a failure rolls back only the current one.

    A restart with the same `load_name` skips completed listings. Returns the listings loaded by this call.
    """
    loaded = []
    for listing in listings:
        with warehouse.transaction() as transaction:
            completed = transaction.marks.get(LISTING_LOAD_MARK, {}).get(load_name, [])
            if listing in completed:
                continue
            posts, comments = select_landed(raw_posts, raw_comments, [listing], limit)
            Loader(transaction, progress).load(posts, comments, [listing])
            transaction.marks[LISTING_LOAD_MARK] = {load_name: [*completed, listing]}
        loaded.append(listing)
    return loaded


def upsert_posts(transaction: Transaction, raw_posts: DataFrame) -> None:
    """Merge post observations into the posts table and its two dimensions, without linking tickers."""
    loader = Loader(transaction)
    loader.register_names(raw_posts)
    loader.merge_posts(raw_posts)


def upsert_comments(transaction: Transaction, raw_comments: DataFrame) -> None:
    """Merge comment observations into the comments and authors tables. The parent posts do not have to exist."""
    comments = filter_valid_comments(raw_comments)
    loader = Loader(transaction)
    loader.register_authors(comments)
    loader.merge_comments(comments)
