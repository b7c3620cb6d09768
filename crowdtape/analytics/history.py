"""Per-item change history across scraper runs: the vote changes and edits that the stored tables do not retain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    count,
    count_if,
    explode,
    lit,
    sort_array,
    struct,
    when,
)

from crowdtape.functions.fields import OBSERVATION_ORDER
from crowdtape.functions.text import tickers_in
from crowdtape.functions.times import SECONDS_PER_HOUR, seconds_between
from crowdtape.operators.mentions import ITEM_KEY
from crowdtape.operators.ordered import Timeline, apply_ordered_by_group, run_chunk


def _summarize_votes(rows: DataFrame, timeline: Timeline) -> DataFrame:
    observation = struct(*OBSERVATION_ORDER, "score", "fetched_at")
    return (
        timeline.with_running_max(rows.distinct(), "score")
        .groupBy(ITEM_KEY)
        .agg(
            count("*").alias("observations"),
            F.min(observation).alias("first"),
            F.max(observation).alias("last"),
            F.min(
                struct(-col("score"), *OBSERVATION_ORDER, "score", "fetched_at")
            ).alias("peak"),
            F.max(col("running_max") - col("score")).alias("max_drawdown"),
        )
    )


def summarize_vote_history(observations: DataFrame) -> DataFrame:
    """Return first, last and peak score, max drawdown and votes per hour for items with at least two non-null scores."""
    vote_observations = observations.dropna(subset="score").select(
        *ITEM_KEY, *OBSERVATION_ORDER, "score", "fetched_at"
    )
    vote_stats = apply_ordered_by_group(
        vote_observations, ITEM_KEY, OBSERVATION_ORDER, run_chunk(), _summarize_votes
    )
    elapsed_hours = (
        seconds_between("first.fetched_at", "last.fetched_at") / SECONDS_PER_HOUR
    )
    return vote_stats.filter(col("observations") >= 2).select(
        "kind",
        "id",
        "observations",
        col("first.score").alias("first_score"),
        col("last.score").alias("last_score"),
        col("peak.score").alias("peak_score"),
        col("peak.fetched_at").alias("peak_at"),
        "max_drawdown",
        when(
            elapsed_hours > 0, (col("last.score") - col("first.score")) / elapsed_hours
        ).alias("votes_per_hour"),
    )


def _build_text_versions(rows: DataFrame, timeline: Timeline) -> DataFrame:
    is_edit = ~col("text").eqNullSafe(col("previous.text"))
    edit = struct(
        "fetched_at", "text", tickers_in("previous.text").alias("earlier_tickers")
    )
    flagged_rows = timeline.with_previous(rows.distinct(), "text").select(
        *ITEM_KEY,
        *OBSERVATION_ORDER,
        is_edit.cast("int").alias("edits"),
        when(is_edit, edit).alias("edit"),
    )
    # The observation that starts a version also ends the previous one, so explode it into both versions.
    closes_previous_version = (col("edits") == 1) & (col("running_total") > 1)
    belongs_to_version = col("back") == 0
    return (
        timeline.with_running_total(flagged_rows, "edits")
        .withColumn(
            "back",
            explode(when(closes_previous_version, lit([0, 1])).otherwise(lit([0]))),
        )
        .groupBy(
            *ITEM_KEY, (col("running_total") - col("back")).cast("int").alias("version")
        )
        .agg(
            F.max(when(belongs_to_version, col("edit"))).alias("edit"),
            F.max(when(~belongs_to_version, col("edit.fetched_at"))).alias("valid_to"),
            count_if(belongs_to_version).alias("observations"),
        )
    )


def build_edit_history(observations: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of item text, with each version's validity interval and added and removed tickers."""
    texts = observations.select(*ITEM_KEY, *OBSERVATION_ORDER, "fetched_at", "text")
    versions = apply_ordered_by_group(
        texts, ITEM_KEY, OBSERVATION_ORDER, run_chunk(), _build_text_versions
    )
    return versions.withColumn("tickers", tickers_in("edit.text")).select(
        "kind",
        "id",
        "version",
        "edit.text",
        col("edit.fetched_at").alias("valid_from"),
        "valid_to",
        "observations",
        sort_array(array_except("tickers", "edit.earlier_tickers")).alias("added"),
        sort_array(array_except("edit.earlier_tickers", "tickers")).alias("removed"),
    )
