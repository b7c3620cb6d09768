"""Test that physical plans and partitioning scale to large, skewed data."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import (
    col,
    floor,
    input_file_name,
    lit,
    lpad,
    md5,
    repeat,
    spark_partition_id,
    sqrt,
    timestamp_seconds,
    when,
)

from crowdtape.operators import observations
from crowdtape.operators.joins import broadcast_if_small, skew_safe_join
from crowdtape.operators.observations import select_landed
from crowdtape.operators.ordered import (
    HOT_GROUP_ROWS_KEY,
    TASK_BYTES_KEY,
    apply_ordered_by_group,
    top_n,
)
from crowdtape.operators.rollup import roll_up_sentiment
from crowdtape.plans import loading, quality, scoring
from crowdtape.plans.inputs import ForumDataset
from crowdtape.storage.id_ranges import (
    MAX_RANGES,
    compute_id_ranges,
    build_id_range_filter,
)
from tests.support import get_physical_plan, collect_tuples

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
TINY_PARTITIONS = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


@pytest.fixture
def one_hot_thread(spark, configure):
    """Return skewed comments, a third of which belong to one post."""
    configure(NO_BROADCASTS | TINY_PARTITIONS)
    row_id = col("id")
    return spark.range(60_000, numPartitions=8).select(
        row_id.cast("string"),
        when(row_id % 3 == 0, 0).otherwise(row_id).cast("string").alias("post_id"),
        lit("comment").alias("kind"),
        (row_id * 0).alias("batch_id"),
        sqrt(row_id).alias("created_utc"),
    )


def test_rollup_scans_each_table_once_and_does_not_shuffle_text(
    spark, sample_dir, configure
):
    configure(NO_BROADCASTS | {"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_physical_plan(
        roll_up_sentiment(
            ForumDataset(spark, sample_dir).scored_mentions(), "ticker", "date"
        )
    )
    assert plan.count("FileScan") == 4 and count_shuffles(plan) == 3
    assert "EqualTo(kind,comment)" in plan and "partial_sum" in plan
    assert not re.search(r"ReadSchema.*(author|permalink|lex_pos)|min_by\(text", plan)


def test_lexicon_scoring_uses_broadcast_and_tokenizes_once_in_jvm(
    spark, sample_dir, configure
):
    configure(NO_BROADCASTS)
    plan = get_physical_plan(scoring.lexicon_sentiment(spark, sample_dir))
    assert plan.count("regexp_extract_all") == 1 and count_shuffles(plan) == 1
    assert "SortMergeJoin" not in plan and "Python" not in plan


@pytest.mark.parametrize("query", [quality.text_versions, quality.vote_trajectories])
def test_history_queries_shuffle_once_without_skew(spark, sample_dir, query):
    assert count_shuffles(get_physical_plan(query(spark, sample_dir))) == 1


def test_table_is_broadcast_only_if_measured_size_is_within_limit(spark, configure):
    configure(NO_BROADCASTS)
    words = spark.range(100).withColumn("word", repeat(lit("x"), 1000))
    assert "BroadcastHashJoin" in get_physical_plan(
        spark.range(10).join(broadcast_if_small(words, 200_000), "id")
    )
    assert "BroadcastHashJoin" not in get_physical_plan(
        spark.range(10).join(broadcast_if_small(words, 100_000), "id")
    )


def test_skew_join_splits_hot_key_when_other_side_is_aggregated(one_hot_thread):
    joined = skew_safe_join(
        one_hot_thread, one_hot_thread.groupBy("post_id").count(), "post_id", "left"
    )
    assert joined.toArrow().num_rows == 60_000
    assert "skew=true" in get_physical_plan(joined)


def test_select_landed_uses_skew_join_for_hot_thread(one_hot_thread, monkeypatch):
    # Simulate too many posts to broadcast, and skip materialization so the join plan can be inspected.
    monkeypatch.setattr(observations, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(observations, "materialize", lambda df: df)
    posts = one_hot_thread.withColumns(
        {"seq": col("id").cast("long"), "listing": lit("stocks")}
    )
    _, selected = select_landed(posts, one_hot_thread, None, None)
    assert selected.toArrow().num_rows == 60_000
    assert "skew=true" in get_physical_plan(selected)


def run_on_skewed_thread(transform, skewed_df, configure):
    # Disable AQE coalescing: the group is under a megabyte, so Spark would merge its partitions again.
    configure(
        {
            HOT_GROUP_ROWS_KEY: "1000",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    df = skewed_df.withColumn("one", lit(1)).repartition("post_id")
    result = apply_ordered_by_group(
        df, ["post_id"], ["created_utc"], floor("created_utc"), transform
    )
    return result.toPandas().query("post_id == '0'").sort_values("created_utc")


def test_hot_group_running_total_is_distributed_across_tasks(one_hot_thread, configure):
    def add_running_total(df, timeline):
        return timeline.with_running_total(df, "one").withColumn(
            "task", spark_partition_id()
        )

    hot_group = run_on_skewed_thread(add_running_total, one_hot_thread, configure)
    assert hot_group.running_total.tolist() == list(range(1, 20_001))
    assert hot_group.task.value_counts().max() < 3000


def test_hot_group_lag_is_distributed_across_tasks(one_hot_thread, configure):
    def add_previous_id(df, timeline):
        lagged_df = timeline.with_previous(df, "id")
        return lagged_df.withColumns(
            {"previous": col("previous.id"), "task_file": input_file_name()}
        )

    hot_group = run_on_skewed_thread(add_previous_id, one_hot_thread, configure)
    assert hot_group.previous.tolist() == [None, *hot_group.id[:-1]]
    assert hot_group.task_file.value_counts().max() < 3000


@pytest.mark.parametrize(("count", "width"), [(1000, 1000), (4000, 1000), (1000, 4000)])
def test_bytes_per_task_stay_bounded_as_group_count_or_row_width_grows(
    spark, configure, count, width
):
    def add_previous_id(df, timeline):
        return timeline.with_previous(df, "id").select(
            "id", col("previous.id").alias("before"), partition_id
        )

    configure({TASK_BYTES_KEY: "100000"})
    partition_id = spark_partition_id().alias("task")
    df = spark.range(count).withColumns(
        {"item": floor(col("id") / 2), "text": repeat(lit("x"), width)}
    )
    actual = collect_tuples(
        apply_ordered_by_group(df, ["item"], ["id"], col("id"), add_previous_id)
    )
    assert [row[:2] for row in actual] == [
        (i, i - 1 if i % 2 else None) for i in range(count)
    ]
    assert max(Counter(row[2] for row in actual).values()) * width < 250_000


def test_id_range_filter_is_pushed_down_to_scan(spark, sample_dir):
    items = ForumDataset(spark, sample_dir, "comment").items()
    target_items = items.where(col("date").isin("2024-01-05", "2024-02-20"))
    scores = (
        ForumDataset(spark, sample_dir)
        .read("comment_scores")
        .where(build_id_range_filter(target_items, "comment_id"))
    )
    assert re.search(
        r"PushedFilters: \[.*GreaterThanOrEqual\(comment_id", get_physical_plan(scores)
    )


@pytest.mark.parametrize("ids_follow_time", [True, False])
def test_id_ranges_cover_all_target_ids_regardless_of_id_order(spark, ids_follow_time):
    row_index = col("number")
    items = (
        spark.range(4000)
        .toDF("number")
        .withColumn("created_at", timestamp_seconds(row_index * 8640))
    )
    items = items.withColumn(
        "id",
        lpad(row_index, 4, "0") if ids_follow_time else md5(row_index.cast("string")),
    )
    target_items = items.where(row_index % 100 < 10)
    range_filter = build_id_range_filter(target_items, "id")
    assert (
        target_items.where(range_filter).count() == 400
        and len(compute_id_ranges(target_items)) <= MAX_RANGES
    )
    assert (items.where(range_filter).count() < 2500) == ids_follow_time


def test_ranking_limit_is_applied_before_shuffle(spark, sample_dir):
    assert re.search(
        r"WindowGroupLimit.*Partial",
        get_physical_plan(loading.top_posts_per_listing(spark, sample_dir)),
    )


def test_large_top_n_is_salted_and_exact(spark):
    ranked = top_n(
        spark.range(20_000).withColumn("parity", col("id") % 2),
        ["parity"],
        ["id"],
        1500,
    )
    assert collect_tuples(ranked, "id", "rank") == [
        (i, i // 2 + 1) for i in range(3000)
    ]
    assert "xxhash64" in get_physical_plan(ranked)
