"""Run data quality checks on raw posts and comments before they are loaded."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    inline,
    lit,
    struct,
    to_json,
    when,
)

from crowdtape.functions.fields import author_or_null, null_to_zero
from crowdtape.functions.text import or_empty
from crowdtape.operators.joins import skew_safe_join, union_all
from crowdtape.session import run_concurrently
from crowdtape.sources.folder import DataFolder
from crowdtape.storage.merge import overwrite
from crowdtape.storage.scratch import materialize
from crowdtape.storage.tables import QUARANTINED_ROWS
from crowdtape.storage.warehouse import Warehouse

ROW_KEY = ["batch_id", "seq"]


def _deduplicate_row_flags(
    df: DataFrame, text_is_missing: Column, *extra_columns: Column | str
) -> DataFrame:
    """Deduplicate rows and count their duplicates, projecting to flags first to avoid shuffling text."""
    flags = df.select(
        *ROW_KEY,
        *extra_columns,
        author_or_null().isNull().alias("missing_author"),
        col("score").isNull().alias("missing_score"),
        text_is_missing.alias("missing_text"),
    )
    return flags.groupBy(flags.columns).agg((count("*") - 1).alias("repeated_row"))


def check_post_rules(raw_posts: DataFrame) -> DataFrame:
    """Return violation counts, with one row per distinct post row and one column per rule."""
    flags = _deduplicate_row_flags(
        raw_posts, (or_empty("title") == "") & (or_empty("selftext") == "")
    )
    return flags.select(*(col(name).cast("long") for name in flags.columns))


def check_comment_rules(raw_comments: DataFrame, raw_posts: DataFrame) -> DataFrame:
    """Like `check_post_rules`, for comments. Rules that do not apply to placeholder rows are null for those rows."""
    is_comment = col("kind") == "comment"
    missing_time = col("created_utc").isNull().alias("missing_time")
    flags = _deduplicate_row_flags(
        raw_comments,
        or_empty("body") == "",
        "kind",
        "post_id",
        "parent_id",
        missing_time,
    )
    posts = raw_posts.select(
        col("id").alias("post_id"), lit(True).alias("has_post")
    ).distinct()
    parents = raw_comments.filter(is_comment).select(
        concat(lit("t1_"), "id").alias("parent_id"), lit(True).alias("has_parent")
    )
    rules = {
        **{
            name: col(name)
            for name in (
                "missing_author",
                "missing_score",
                "missing_text",
                "missing_time",
            )
        },
        "unknown_post": col("has_post").isNull(),
        "unknown_parent": col("parent_id").startswith("t1_")
        & col("has_parent").isNull(),
    }
    return skew_safe_join(
        skew_safe_join(flags, posts, "post_id", "left"),
        parents.distinct(),
        "parent_id",
        "left",
    ).select(
        *ROW_KEY,
        "repeated_row",
        (~is_comment).cast("long").alias("placeholder"),
        *(
            when(is_comment, is_violated.cast("long")).alias(rule)
            for rule, is_violated in rules.items()
        ),
    )


def _summarize_findings(findings: DataFrame) -> DataFrame:
    def summarize_rule(rule: str) -> Column:
        bad_count = null_to_zero(F.sum(rule))
        # Only repeated_row also checks the dropped duplicates. Each one is a violation, so add them back.
        checked_count = (
            count(rule) + bad_count if rule == "repeated_row" else count(rule)
        )
        return struct(
            lit(rule).alias("rule"),
            checked_count.alias("checked_rows"),
            bad_count.alias("bad_rows"),
        )

    totals = map(summarize_rule, findings.drop(*ROW_KEY).columns)
    return findings.agg(array(*totals).alias("totals")).select(inline("totals"))


def _get_invalid_rows(df: DataFrame, findings: DataFrame) -> DataFrame:
    violations = materialize(
        findings.unpivot(ROW_KEY, None, "rule", "offences").filter(col("offences") > 0)
    )
    row_json = to_json(
        struct(*df.columns), {"ignoreNullFields": "false", "timeZone": "UTC"}
    )
    # Group by columns other than the join key so Spark can still split join partitions skewed by duplicates.
    grouped = df.join(violations, ROW_KEY).groupBy("rule", row_json.alias("row_json"))
    return grouped.agg(*(F.min(name).alias(name) for name in ROW_KEY))


def _union_with_table_name(dfs_by_table: dict[str, DataFrame]) -> DataFrame:
    return union_all(
        df.select(lit(name).alias("table_name"), "*")
        for name, df in dfs_by_table.items()
    )


def validate_landing(warehouse: Warehouse, landing: DataFolder) -> DataFrame:
    """Validate the landing data and return `checked_rows` and `bad_rows` counts per `table_name` and `rule`.

    Raises SchemaMismatch if the files do not have the declared columns. Overwrites `quarantined_rows` with
    this run's invalid rows, each tagged with the rule it violates.
    """
    raw_dfs = {
        name: landing.read_checked(name) for name in ("raw_posts", "raw_comments")
    }
    checks = [
        check_post_rules(raw_dfs["raw_posts"]),
        check_comment_rules(raw_dfs["raw_comments"], raw_dfs["raw_posts"]),
    ]
    findings = dict(
        zip(
            raw_dfs,
            run_concurrently(
                warehouse.spark, *(partial(materialize, df) for df in checks)
            ),
        )
    )
    with warehouse.transaction() as transaction:
        invalid_df = _union_with_table_name(
            {
                name: _get_invalid_rows(df, findings[name])
                for name, df in raw_dfs.items()
            }
        )
        overwrite(transaction, QUARANTINED_ROWS, invalid_df)
    return _union_with_table_name(
        {name: _summarize_findings(df) for name, df in findings.items()}
    )
