"""Filter raw post and comment observations and normalize them to a common schema.

An observation is one scraped snapshot of a post or comment. The common schema is `kind`, `id`,
`batch_id`, `seq`, `container` (a post's listing or a comment's post), `parent_id`, `author` (null if
missing or empty), `text`, `score`, `created_at` and `fetched_at`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, octet_length

from crowdtape.functions.fields import author_or_null
from crowdtape.functions.text import or_empty, post_text
from crowdtape.functions.times import from_epoch
from crowdtape.operators.joins import (
    MAX_BROADCAST_BYTES,
    ROW_OVERHEAD_BYTES,
    estimate_row_bytes,
)
from crowdtape.operators.key_filter import KeyFilter
from crowdtape.operators.ordered import top_n
from crowdtape.storage.scratch import Checkpoint, materialize

DEFAULT_LISTINGS = ("stocks", "wallstreetbets", "investing")
DEFAULT_LIMIT = 200


def filter_valid_comments(raw_comments: DataFrame) -> DataFrame:
    """Return comments that have a creation time, excluding "load more" placeholders."""
    return raw_comments.filter(
        (col("kind") == "comment") & col("created_utc").isNotNull()
    )


def rank_listing_posts(raw_posts: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Return the first `limit` distinct observations per batch and listing, with a 1-based `position`."""
    return top_n(
        raw_posts.distinct(), ["batch_id", "listing"], ["seq"], limit, "position"
    )


def select_landed(
    raw_posts: DataFrame,
    raw_comments: DataFrame,
    listings: Sequence[str] | None,
    limit: int | None,
) -> tuple[DataFrame, DataFrame]:
    """Return the first `limit` posts per batch for each of `listings`, and the valid comments fetched with them.

    Pass None to disable either restriction. Only the key columns are ranked. A small key set is broadcast, which
    keeps repeated downstream reads cheap. For a large one, a Bloom filter and its false positives are broadcast.
    Only if those are also too large are the rows that pass the filter shuffle-joined and materialized once.
    """
    posts = (
        raw_posts
        if listings is None
        else raw_posts.filter(col("listing").isin(list(listings)))
    )
    post_keys = posts.select("batch_id", "seq", "listing", col("id").alias("post_id"))
    selected_keys_df = (
        post_keys.select("batch_id", "post_id").distinct()
        if limit is None
        else rank_listing_posts(post_keys, limit)
    )
    selected_keys = Checkpoint(
        selected_keys_df,
        size=F.sum(octet_length("post_id") + 2 * ROW_OVERHEAD_BYTES),
        count=count("*"),
    )

    def filter_by_selected_keys(rows: DataFrame, *join_keys: str) -> DataFrame:
        if (selected_keys.measures["size"] or 0) <= MAX_BROADCAST_BYTES:
            return rows.join(
                broadcast(selected_keys.rows), list(join_keys), "left_semi"
            )
        bloom_filter = KeyFilter(
            selected_keys.rows.select(*join_keys), selected_keys.measures["count"]
        )
        candidates, _ = bloom_filter.split(rows)
        candidate_keys = candidates.select(*join_keys).distinct()
        false_positives = Checkpoint(
            candidate_keys.join(selected_keys.rows, list(join_keys), "left_anti"),
            size=F.sum(estimate_row_bytes(candidate_keys)),
        )
        if (
            max(bloom_filter.size, false_positives.measures["size"] or 0)
            <= MAX_BROADCAST_BYTES
        ):
            return candidates.dropna(subset=list(join_keys)).join(
                broadcast(false_positives.rows), list(join_keys), "left_anti"
            )
        return materialize(
            candidates.join(selected_keys.rows, list(join_keys), "left_semi")
        )

    comments = filter_by_selected_keys(
        filter_valid_comments(raw_comments), "batch_id", "post_id"
    )
    return (
        posts if limit is None else filter_by_selected_keys(posts, "batch_id", "seq")
    ), comments


def _to_observation_schema(
    rows: DataFrame, kind: str, container: str, parent_id: Column, text: Column
) -> DataFrame:
    return rows.select(
        lit(kind).alias("kind"),
        "id",
        "batch_id",
        "seq",
        col(container).alias("container"),
        parent_id.alias("parent_id"),
        author_or_null().alias("author"),
        text.alias("text"),
        "score",
        from_epoch(col("created_utc")).alias("created_at"),
        "fetched_at",
    )


def post_observations(raw_posts: DataFrame) -> DataFrame:
    """Convert raw posts to the common observation schema."""
    return _to_observation_schema(
        raw_posts, "post", "listing", lit(None).cast("string"), post_text()
    )


def comment_observations(raw_comments: DataFrame) -> DataFrame:
    """Convert valid raw comments to the common observation schema."""
    return _to_observation_schema(
        filter_valid_comments(raw_comments),
        "comment",
        "post_id",
        col("parent_id"),
        or_empty("body"),
    )
