"""Load sources other than flat scraper rows: bulk post archives and nested comment trees."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when, xxhash64

from crowdtape.jobs.ingest import Loader
from crowdtape.operators.joins import skew_safe_join
from crowdtape.operators.observations import (
    DEFAULT_LISTINGS,
    comment_observations,
    post_observations,
)
from crowdtape.operators.records import normalize_posts
from crowdtape.session import run_concurrently
from crowdtape.sources.archive import (
    filter_accepted_lines,
    parse_archive,
    filter_rejected_lines,
)
from crowdtape.sources.schemas import RAW_COMMENTS_SCHEMA
from crowdtape.sources.threads import flatten_threads
from crowdtape.storage import tables
from crowdtape.storage.merge import insert_missing, overwrite
from crowdtape.storage.scratch import cached
from crowdtape.storage.warehouse import WriteResult, Warehouse


def scan_archive(
    warehouse: Warehouse,
    lines: DataFrame,
    communities: Sequence[str] | None = DEFAULT_LISTINGS,
) -> dict[str, WriteResult]:
    """Overwrite `archive_posts` with the valid posts of the given communities, and quarantine invalid lines."""
    with warehouse.transaction() as transaction, cached(parse_archive(lines)) as parsed:
        posts = normalize_posts(filter_accepted_lines(parsed))
        if communities is not None:
            posts = posts.filter(col("community").isin(list(communities)))
        posts_result = overwrite(transaction, tables.ARCHIVE_POSTS, posts)
        quarantine_result = insert_missing(
            transaction, tables.QUARANTINED_LINES, filter_rejected_lines(parsed)
        )
        return {
            tables.ARCHIVE_POSTS.name: posts_result,
            tables.QUARANTINED_LINES.name: quarantine_result,
        }


def backfill_posts(warehouse: Warehouse, lines: DataFrame) -> dict[str, WriteResult]:
    """Merge an archive into the stored posts, link its tickers and quarantine its invalid lines.

    Archive lines are ordered after all stored observations and before any later scraper run. They therefore
    insert missing posts and update the counters of existing ones, and the next run can update those again.
    """
    with warehouse.transaction() as transaction, cached(parse_archive(lines)) as parsed:
        (latest,) = transaction.read(tables.POST_VOTES).agg(F.max("last_seen")).first()
        batch_id, backfill_number = (
            (latest.batch_id, latest.backfill + 1) if latest else (0, 1)
        )
        posts = filter_accepted_lines(parsed).withColumns(
            {
                "batch_id": lit(batch_id).cast("long"),
                "seq": col("line_id"),
                "listing": col("community"),
                "fetched_at": lit(None).cast("timestamp"),
            }
        )
        loader = Loader(transaction)

        def store_posts() -> None:
            sort_key = struct("batch_id", lit(backfill_number).alias("backfill"), "seq")
            loader.register_names(posts)
            loader.merge_posts(posts, sort_key)

        quarantine_result, *_ = run_concurrently(
            warehouse.spark,
            lambda: insert_missing(
                transaction, tables.QUARANTINED_LINES, filter_rejected_lines(parsed)
            ),
            lambda: loader.link_tickers(post_observations(posts), [tables.POST]),
            store_posts,
        )
        return {**loader.changes, tables.QUARANTINED_LINES.name: quarantine_result}


def backfill_action() -> Column:
    """Label a stored post as `inserted` by a backfill, last `updated` by one, or `untouched`."""
    return (
        when(col("first_seen.backfill") > 0, "inserted")
        .when(col("last_seen.backfill") > 0, "updated")
        .otherwise("untouched")
    )


def unpack_threads(
    warehouse: Warehouse, raw_threads: DataFrame, posts: DataFrame
) -> dict[str, WriteResult]:
    """Deduplicate and flatten the posts' comment trees into `thread_comments`, and quarantine malformed documents."""
    post_ids = posts.select(col("id").alias("post_id")).distinct()
    matched_threads = skew_safe_join(
        raw_threads.distinct(), post_ids, "post_id", "left_semi"
    )
    with warehouse.transaction() as transaction, cached(
        flatten_threads(matched_threads)
    ) as flattened:
        is_valid = col("problem").isNull()
        return {
            table.name: overwrite(transaction, table, flattened.filter(condition))
            for table, condition in (
                (tables.THREAD_COMMENTS, is_valid),
                (tables.QUARANTINED_THREADS, ~is_valid),
            )
        }


def load_flattened_threads(warehouse: Warehouse) -> dict[str, WriteResult]:
    """Merge `thread_comments` into the comments, authors and link tables in the same way as flat raw comments.

    Tree nodes have no sequence number, so they are ordered after their run's flat rows. They can update votes but
    never overwrite the text from those rows. A row hash breaks ties between conflicting nodes in the same run.
    """
    with warehouse.transaction() as transaction:
        nodes = transaction.read(tables.THREAD_COMMENTS).dropna(
            subset=["id", "created_at"]
        )
        raw_columns = {
            "seq": xxhash64(*nodes.columns),
            "kind": lit("comment"),
            "created_utc": col("created_at").cast("double"),
            "fetched_at": lit(None).cast("timestamp"),
        }
        comments = nodes.withColumns(raw_columns).select(RAW_COMMENTS_SCHEMA.names)
        loader = Loader(transaction)
        loader.register_authors(comments)
        run_concurrently(
            warehouse.spark,
            lambda: loader.merge_comments(
                comments, struct("batch_id", lit(1).alias("backfill"), "seq")
            ),
            lambda: loader.link_tickers(
                comment_observations(comments), [tables.COMMENT]
            ),
        )
        return loader.changes
