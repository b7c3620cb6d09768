"""Build and merge post and comment records, keeping the first observed content and the latest counters."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, from_json, greatest, least, lit, struct

from crowdtape.functions.fields import (
    COMMENT_AUDIT_FIELDS,
    POST_AUDIT_FIELDS,
    audit_json,
    null_to_zero,
    username,
)
from crowdtape.functions.text import or_empty
from crowdtape.functions.times import from_epoch
from crowdtape.storage.tables import COMMENT, POST

POST_TEXT_FIELDS = ("title", "selftext", "url", "permalink")

RecordTransform = Callable[[DataFrame], DataFrame]


def _with_defaults(
    df: DataFrame, text_columns: Sequence[str], counters: Sequence[str]
) -> DataFrame:
    defaults = {name: or_empty(name) for name in text_columns} | {
        name: null_to_zero(name) for name in counters
    }
    return df.withColumns({**defaults, "created_at": from_epoch(col("created_utc"))})


def normalize_posts(raw_posts: DataFrame) -> DataFrame:
    """Fill null text fields with empty strings and null counters with 0, and add `created_at`."""
    return _with_defaults(raw_posts, POST_TEXT_FIELDS, POST.counters)


def normalize_comments(raw_comments: DataFrame) -> DataFrame:
    """Fill a null body with an empty string and a null score with 0, and add `created_at`."""
    return _with_defaults(raw_comments, ["body"], COMMENT.counters)


def scraped_position() -> Column:
    """Return the sort key that orders scraper observations chronologically."""
    return struct("batch_id", lit(0).alias("backfill"), "seq")


def _build_records(
    df: DataFrame,
    position: Column,
    counters: Sequence[str],
    audit_fields: Sequence[str],
    arrange: RecordTransform | None,
) -> DataFrame:
    """Deduplicate by `id`, then add the audit JSON so that it is built once per item and is not shuffled."""
    content_columns = df.drop("id", "batch_id", "seq", "fetched_at").columns
    first = F.min(struct(position.alias("first_seen"), *content_columns)).alias("first")
    last = F.max(struct(position.alias("last_seen"), *counters)).alias("last")
    deduped = (
        df.groupBy("id")
        .agg(first, last)
        .select("id", "first.*", "last")
        .withColumn("username", username())
    )
    if arrange:
        deduped = arrange(
            deduped.withColumn("created_at", from_epoch(col("created_utc")))
        )
    latest_values = {name: col("last")[name] for name in ("last_seen", *counters)}
    return deduped.withColumns(
        {"raw_json": audit_json(audit_fields), **latest_values}
    ).drop("last")


def build_post_records(
    raw_posts: DataFrame,
    position: Column | None = None,
    arrange: RecordTransform | None = None,
) -> DataFrame:
    """Build one record per post, with `community` set to the listing where it was first seen.

    `arrange` may join, filter and shuffle the records by `id`, `username` and `created_at`. It runs before
    the audit JSON is added, since that column duplicates the text.
    """
    position = scraped_position() if position is None else position
    records = _build_records(
        raw_posts, position, POST.counters, POST_AUDIT_FIELDS, arrange
    )
    return normalize_posts(records).withColumn("community", col("listing"))


def comment_records(
    comments: DataFrame,
    position: Column | None = None,
    arrange: RecordTransform | None = None,
) -> DataFrame:
    """Build one record per comment from raw rows without placeholders. See `build_post_records` for `arrange`."""
    position = scraped_position() if position is None else position
    records = _build_records(
        comments.drop("kind"), position, COMMENT.counters, COMMENT_AUDIT_FIELDS, arrange
    )
    return normalize_comments(records)


def build_vote_records(
    df: DataFrame, counters: Sequence[str], position: Column | None = None
) -> DataFrame:
    """Build one record per `id` with only `created_at`, `first_seen`, `last_seen` and the latest counters."""
    position = scraped_position() if position is None else position
    first = F.min(
        struct(
            position.alias("first_seen"),
            from_epoch(col("created_utc")).alias("created_at"),
        )
    )
    last = F.max(
        struct(
            position.alias("last_seen"),
            *(null_to_zero(name).alias(name) for name in counters),
        )
    )
    return (
        df.groupBy("id")
        .agg(first.alias("first"), last.alias("last"))
        .select("id", "first.*", "last.*")
    )


def merge_records(
    stored: DataFrame, incoming: DataFrame, counters: Sequence[str]
) -> DataFrame:
    """Merge records by `id`, taking counters from the latest observation and all other columns from the earliest.

    The merge is associative, commutative and idempotent, so load order and replays do not affect the result.
    It is implemented as a join to reuse the incoming records' existing partitioning by `id`.
    """
    immutable_columns = stored.drop("id", "first_seen", "last_seen", *counters).columns
    structs = struct("first_seen", *immutable_columns).alias("first"), struct(
        "last_seen", *counters
    ).alias("last")
    joined = (
        stored.select("id", *structs)
        .alias("old")
        .join(incoming.select("id", *structs).alias("new"), "id", "full")
    )
    first = least("old.first", "new.first")
    last = greatest("old.last", "new.last")
    return joined.select("id", first.alias("first"), last.alias("last")).select(
        "id", "first.*", "last.*"
    )


def with_audit_fields(records: DataFrame) -> DataFrame:
    """Add `json_author`, `json_text` and `json_score`, parsed from `raw_json` with nulls preserved."""
    audit = col("_copy")
    parsed = records.withColumn(
        "_copy",
        from_json(
            "raw_json", "author string, selftext string, body string, score long"
        ),
    )
    fields = {
        "json_author": audit.author,
        "json_text": coalesce(audit.selftext, audit.body),
        "json_score": audit.score,
    }
    return parsed.withColumns(fields).drop("_copy")
