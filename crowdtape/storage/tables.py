"""Warehouse table definitions: seven forum tables, two vote tables, two score tables, daily series and others."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, trunc
from pyspark.sql.types import StructType

from crowdtape.functions.text import post_text
from crowdtape.functions.times import utc_date, utc_week
from crowdtape.sources.schemas import (
    BINARY,
    DATE,
    DOUBLE,
    INPUT_SCHEMAS,
    INT,
    LONG,
    STRING,
    TIMESTAMP,
    columns,
)
from crowdtape.storage.warehouse import Table

# An observation's position in the ingestion history. `backfill` is 0 for the scraper run `batch_id` itself
# and increments for each archive merged after that run. Items store their first and last position, which
# makes loads idempotent and order-independent.
POSITION_SCHEMA = columns(batch_id=LONG, backfill=INT, seq=LONG)


def creation_day() -> Column:
    """Return the creation date used to partition items. Loads and rescoring both touch only a few days."""
    return utc_date("created_at")


def score_period() -> Column:
    """Return the week used to partition scores.

    Using the item's week means rescoring does not rewrite older weeks. Imported scores use the week of `scored_at`.
    """
    return coalesce(trunc("item_date", "week"), utc_week("scored_at"))


def calendar_month() -> Column:
    """Return the month of `date`. Tables with one row per ticker and day are small enough to partition by month."""
    return trunc("date", "month")


COMMUNITIES = Table(
    "communities", columns(community_id=LONG, community=STRING), ("community",)
)
AUTHORS = Table("authors", INPUT_SCHEMAS["known_authors"], ("username",))
TICKERS = Table("tickers", columns(ticker_id=LONG, ticker=STRING), ("ticker",))

POSTS = Table(
    "posts",
    columns(
        id=STRING,
        community_id=LONG,
        author_id=LONG,
        title=STRING,
        selftext=STRING,
        url=STRING,
        permalink=STRING,
        created_at=TIMESTAMP,
        raw_json=STRING,
        first_seen=POSITION_SCHEMA,
    ),
    ("id",),
    creation_day,
)
COMMENTS = Table(
    "comments",
    columns(
        id=STRING,
        post_id=STRING,
        parent_id=STRING,
        author_id=LONG,
        body=STRING,
        created_at=TIMESTAMP,
        raw_json=STRING,
        first_seen=POSITION_SCHEMA,
    ),
    ("id",),
    creation_day,
)

# Counters change with every scraper run while text is immutable, so they are stored in separate narrow tables.
_OBSERVATION_COLUMNS = {
    "id": STRING,
    "created_at": TIMESTAMP,
    "first_seen": POSITION_SCHEMA,
    "last_seen": POSITION_SCHEMA,
}
POST_VOTES = Table(
    "post_votes",
    columns(**_OBSERVATION_COLUMNS, score=LONG, num_comments=LONG),
    ("id",),
    creation_day,
)
COMMENT_VOTES = Table(
    "comment_votes", columns(**_OBSERVATION_COLUMNS, score=LONG), ("id",), creation_day
)

POST_TICKERS = Table(
    "post_tickers",
    columns(post_id=STRING, ticker_id=LONG, first_batch_id=LONG),
    ("post_id", "ticker_id"),
)
COMMENT_TICKERS = Table(
    "comment_tickers",
    columns(comment_id=STRING, ticker_id=LONG, first_batch_id=LONG),
    ("comment_id", "ticker_id"),
)

POST_SCORES, COMMENT_SCORES = (
    Table(
        name,
        StructType([*INPUT_SCHEMAS[name], *columns(item_date=DATE)]),
        (INPUT_SCHEMAS[name].names[0],),
        score_period,
    )
    for name in ("post_scores", "comment_scores")
)

# `run` identifies the rollup that last wrote the row. Rollups are numbered from 1.
DAILY_SENTIMENT = Table(
    "daily_sentiment",
    columns(
        ticker=STRING, date=DATE, sentiment=DOUBLE, count=LONG, weight_sum=LONG, run=INT
    ),
    ("ticker", "date"),
    calendar_month,
)

SCORED_MENTIONS = Table(
    "scored_mentions",
    columns(
        kind=STRING,
        id=STRING,
        ticker=STRING,
        date=DATE,
        s=DOUBLE,
        weight=LONG,
        scorer=STRING,
    ),
    ("kind", "id", "ticker"),
    calendar_month,
)
AUTHOR_SKETCHES = Table(
    "author_sketches",
    columns(ticker=STRING, date=DATE, mentions=LONG, sketch=BINARY),
    ("ticker", "date"),
    calendar_month,
)
TRAINED_CLASSIFIER = Table(
    "trained_classifier", INPUT_SCHEMAS["classifier_weights"], ("token", "label")
)
LEARNED_LEXICON = Table(
    "learned_lexicon",
    columns(
        token=STRING, comments=LONG, learned_valence=DOUBLE, lexicon_valence=DOUBLE
    ),
    ("token",),
)
ARCHIVE_POSTS = Table(
    "archive_posts",
    columns(
        line_id=LONG,
        id=STRING,
        community=STRING,
        author=STRING,
        title=STRING,
        selftext=STRING,
        url=STRING,
        permalink=STRING,
        score=LONG,
        num_comments=LONG,
        created_at=TIMESTAMP,
    ),
    ("line_id",),
)
THREAD_COMMENTS = Table(
    "thread_comments",
    columns(
        batch_id=LONG,
        post_id=STRING,
        id=STRING,
        parent_id=STRING,
        depth=INT,
        author=STRING,
        body=STRING,
        score=LONG,
        created_at=TIMESTAMP,
    ),
)

QUARANTINED_LINES = Table(
    "quarantined_lines",
    columns(line_id=LONG, line=STRING, outcome=STRING, id=STRING),
    ("line_id", "line"),
)
QUARANTINED_THREADS = Table(
    "quarantined_threads",
    columns(batch_id=LONG, post_id=STRING, replies=STRING, problem=STRING),
)
QUARANTINED_ROWS = Table(
    "quarantined_rows",
    columns(table_name=STRING, rule=STRING, batch_id=LONG, seq=LONG, row_json=STRING),
)

FORUM_TABLES = (
    COMMUNITIES,
    AUTHORS,
    TICKERS,
    POSTS,
    COMMENTS,
    POST_TICKERS,
    COMMENT_TICKERS,
)
CORE_TABLES = (
    *FORUM_TABLES,
    POST_VOTES,
    COMMENT_VOTES,
    POST_SCORES,
    COMMENT_SCORES,
    DAILY_SENTIMENT,
)


@dataclass(frozen=True)
class ItemKind:
    """Tables and columns specific to posts or comments, so jobs can use one code path for both."""

    name: str
    items: Table
    votes: Table
    links: Table
    scores: Table
    counters: tuple[str, ...]
    text: Callable[[], Column]

    @property
    def id_column(self) -> str:
        """The name of the item id column in the link and score tables."""
        return f"{self.name}_id"


POST = ItemKind(
    "post",
    POSTS,
    POST_VOTES,
    POST_TICKERS,
    POST_SCORES,
    ("score", "num_comments"),
    post_text,
)
COMMENT = ItemKind(
    "comment",
    COMMENTS,
    COMMENT_VOTES,
    COMMENT_TICKERS,
    COMMENT_SCORES,
    ("score",),
    lambda: col("body"),
)
ITEM_KINDS = (POST, COMMENT)


def get_item_kind(name: str) -> ItemKind:
    """Return the item kind named `post` or `comment`. Raises ValueError for any other name."""
    for kind in ITEM_KINDS:
        if kind.name == name:
            return kind
    raise ValueError(f"Unknown item kind {name!r}; expected 'post' or 'comment'")
