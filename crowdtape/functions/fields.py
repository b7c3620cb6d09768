"""Column expressions for normalizing post and comment fields and deduplicating observations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    greatest,
    lit,
    max_by,
    min_by,
    nullif,
    struct,
    substr,
    to_json,
    when,
)

OBSERVATION_ORDER = ("batch_id", "seq")

# Fields included in the audit JSON of posts and comments.
POST_AUDIT_FIELDS = (
    "id",
    "community",
    "author",
    "title",
    "selftext",
    "url",
    "permalink",
    "score",
    "num_comments",
)
COMMENT_AUDIT_FIELDS = ("id", "post_id", "author", "body", "score", "created_utc")


def observation_order() -> Column:
    """Return the sort key for observations: scraper run, then position within the run."""
    return struct(*OBSERVATION_ORDER)


def first_seen(column: str) -> Column:
    """Aggregate the column to its value in the earliest observation, even if that value is null."""
    return min_by(column, observation_order()).alias(column)


def last_seen(column: str) -> Column:
    """Aggregate the column to its value in the latest observation, even if that value is null."""
    return max_by(column, observation_order()).alias(column)


def null_to_zero(column: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(column, lit(0))


def author_or_null(author: Column | str = "author") -> Column:
    """Return the author's name, or null if it is missing or empty."""
    return nullif(author, lit(""))


def username(author: Column | str = "author") -> Column:
    """Build the natural key for the authors table. Missing authors all map to `u_deleted`."""
    return concat(lit("u_"), coalesce(author_or_null(author), lit("deleted")))


def vote_weight(score: Column | str = "score") -> Column:
    """Return an item's weight for weighted means: its net votes, or 0 if they are negative or null."""
    return greatest(score, lit(0).cast("long"))


def parent_key() -> list[Column]:
    """Parse `parent_id` into `id` and `kind` columns. The prefix `t3_` marks a post and `t1_` a comment."""
    parent = col("parent_id")
    kind = when(parent.startswith("t3_"), "post").when(
        parent.startswith("t1_"), "comment"
    )
    return [substr(parent, lit(4)).alias("id"), kind.alias("kind")]


def audit_json(fields: Sequence[str]) -> Column:
    """Serialize raw fields to JSON before defaults apply. Nulls are kept; a null author becomes the string `None`."""
    values = [
        coalesce(name, lit("None")).alias(name) if name == "author" else name
        for name in fields
    ]
    return to_json(struct(*values), {"ignoreNullFields": "false"})
