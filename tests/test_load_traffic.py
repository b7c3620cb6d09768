"""Tests that incremental loads shuffle little text data, regardless of the number of incoming keys."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit, nullif, when

from crowdtape.jobs.ingest import upsert_posts
from crowdtape.operators import observations
from crowdtape.operators.key_filter import KeyFilter
from crowdtape.storage import merge, tables
from tests.support import make_input_df, get_physical_plan, make_post, collect_tuples


@pytest.fixture
def text_writes(monkeypatch):
    """Capture the physical plan of every Parquet write that includes the `raw_json` audit column."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path):
        if "raw_json" in writer._df.columns:
            plans.append(get_physical_plan(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return plans


def assert_earlier_observation_replaces_one_text(spark, warehouse):
    later_batch = [
        make_post(2, 1, "p1", "edited", score=5),
        make_post(2, 2, "p2", "untouched", score=6),
    ]
    for rows in (
        later_batch,
        [
            make_post(1, 1, "p1", "original", score=1),
            make_post(1, 2, "p3", "new", score=7),
        ],
    ):
        with warehouse.transaction() as transaction:
            upsert_posts(transaction, make_input_df(spark, "raw_posts", rows))
    assert collect_tuples(warehouse.read(tables.POSTS), "id", "title") == [
        ("p1", "original"),
        ("p2", "untouched"),
        ("p3", "new"),
    ]
    assert collect_tuples(warehouse.read(tables.POST_VOTES), "id", "score") == [
        ("p1", 5),
        ("p2", 6),
        ("p3", 7),
    ]


def test_upsert_does_not_shuffle_stored_text_or_raw_json(spark, warehouse, text_writes):
    assert_earlier_observation_replaces_one_text(spark, warehouse)
    first_insert_plan, rewrite_plan, second_insert_plan = text_writes
    assert "Exchange hashpartitioning" not in rewrite_plan
    assert all(
        plan.index("AS raw_json") < plan.index("REBALANCE")
        for plan in (first_insert_plan, second_insert_plan)
    )


def test_rewrites_are_correct_when_keys_exceed_broadcast_limit(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(merge, "MAX_BROADCAST_BYTES", 0)
    assert_earlier_observation_replaces_one_text(spark, warehouse)


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000).withColumn("id", nullif("id", lit(1)))
    keys_df = spark.range(0, 20_000, 2).select(col("id").cast("int"))
    candidates, non_matches = (
        collect_tuples(split_df) for split_df in KeyFilter(keys_df, 10_000).split(df)
    )
    assert set(collect_tuples(keys_df)) <= set(candidates) and len(candidates) < 10_600
    assert len(candidates + non_matches) == len({*candidates, *non_matches}) == 20_000


def test_comments_are_filtered_exactly_without_shuffle_when_post_keys_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(observations, "MAX_BROADCAST_BYTES", 50_000)
    id_col = col("id")
    df = spark.range(4000).select(
        id_col.cast("string"),
        id_col.cast("string").alias("post_id"),
        id_col.alias("seq"),
        (id_col % 7).alias("batch_id"),
        when(id_col % 2 == 0, "stocks").alias("listing"),
        lit("comment").alias("kind"),
        lit(0.0).alias("created_utc"),
    )
    _, selected_df = observations.select_landed(df, df, ["stocks"], None)
    assert collect_tuples(selected_df, "seq") == [(seq,) for seq in range(0, 4000, 2)]
    assert "Range (0, 4000" in get_physical_plan(
        selected_df
    ) and "Exchange hashpartitioning" not in get_physical_plan(selected_df)
