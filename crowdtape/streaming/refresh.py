"""Incrementally refresh all tables from a landing directory of scraper runs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from crowdtape.jobs.refresh import apply_delivery
from crowdtape.operators.classifier import Scorer
from crowdtape.operators.mentions import ALL_SYMBOLS, SymbolFilter
from crowdtape.sources.schemas import RAW_COMMENTS_SCHEMA, RAW_POSTS_SCHEMA, columns
from crowdtape.storage.files import COMPRESSION_OPTIONS, Location, WorkFolder
from crowdtape.storage.warehouse import Transaction
from crowdtape.streaming.runner import StreamJob

# Each row of a delivery holds either a post or a comment, so that a run's comments arrive with its posts.
DELIVERY_SCHEMA = columns(post=RAW_POSTS_SCHEMA, comment=RAW_COMMENTS_SCHEMA)


def land_delivery(
    raw_posts: DataFrame, raw_comments: DataFrame, landing_dir: str, name: str
) -> None:
    """Write complete scraper runs to the landing directory, using an atomic rename to prevent partial reads."""
    landing = Location(raw_posts.sparkSession, landing_dir)
    posts = raw_posts.select(struct(*RAW_POSTS_SCHEMA.names).alias("post"))
    comments = raw_comments.select(struct(*RAW_COMMENTS_SCHEMA.names).alias("comment"))
    staging_dir = WorkFolder(landing, "draft")
    try:
        posts.unionByName(comments, allowMissingColumns=True).write.options(
            **COMPRESSION_OPTIONS
        ).parquet(staging_dir.path)
        staging_dir.move_to(landing / f"delivery-{name}")
    finally:
        staging_dir.remove()


def read_deliveries(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read deliveries as a stream. Each micro-batch takes all pending files, so no delivery is split."""
    return spark.readStream.schema(DELIVERY_SCHEMA).parquet(f"{landing_dir}/delivery-*")


def refresh_job(
    deliveries: DataFrame,
    scorer: Scorer,
    clock: Callable[[], datetime] = lambda: datetime.now(timezone.utc),
    listings: Sequence[str] | None = None,
    limit: int | None = None,
    symbols: SymbolFilter = ALL_SYMBOLS,
) -> StreamJob:
    """Build a job that merges each delivery, scores its unscored items and updates the affected daily aggregates."""

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        posts, comments = (
            batch_df.filter(col(f"{kind}.id").isNotNull()).select(f"{kind}.*")
            for kind in DELIVERY_SCHEMA.names
        )
        apply_delivery(
            transaction, posts, comments, scorer, clock(), listings, limit, symbols
        )

    return StreamJob("refresh", deliveries, process_batch)
