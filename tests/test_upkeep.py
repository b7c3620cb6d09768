"""Tests that routine updates to a populated warehouse read and rewrite as little data as possible."""

import re
import shutil

import pytest

from crowdtape.jobs import erasure, votes
from crowdtape.jobs.daily import read_daily, refresh_daily
from crowdtape.jobs.ingest import ingest
from crowdtape.jobs.refresh import apply_delivery, full_refresh
from crowdtape.jobs.scoring import ScoringConfig, score_items
from crowdtape.operators.classifier import Scorer
from crowdtape.operators.mentions import SymbolFilter
from crowdtape.plans import daily, steps
from crowdtape.storage import tables
from crowdtape.storage.warehouse import Transaction, Warehouse
from tests.odd_rows import LEXICON
from tests.support import (
    DAY,
    JAN_2,
    assert_rows_equal,
    utc_datetime,
    make_comment,
    make_input_df,
    get_physical_plan,
    make_post,
    collect_tuples,
)

CLOCK = utc_datetime(JAN_2 + 61 * DAY)
POSTS = [
    make_post(1, 1, "p1", "AI ZQX good", score=1),
    make_post(1, 2, "p2", "ZQY bad", score=2, created_utc=JAN_2 + 60 * DAY),
]
COMMENTS = [make_comment(1, 1, "p1", "ZQX bad", score=3, author="ann")]


@pytest.fixture(scope="module")
def scorer(spark):
    return Scorer(make_input_df(spark, "lexicon_words", LEXICON))


def landed(spark, posts, comments=()):
    return make_input_df(spark, "raw_posts", posts), make_input_df(
        spark, "raw_comments", comments
    )


@pytest.fixture(scope="module")
def original(spark, scorer, tmp_path_factory):
    warehouse_dir = tmp_path_factory.mktemp("filled")
    full_refresh(
        Warehouse(spark, str(warehouse_dir)),
        *landed(spark, POSTS, COMMENTS),
        scorer,
        CLOCK
    )
    return warehouse_dir


@pytest.fixture
def filled(spark, original, tmp_path):
    return Warehouse(spark, str(shutil.copytree(original, tmp_path / "warehouse")))


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of the latest write to each table, keyed by table name."""
    plans, original_write = {}, Transaction.write

    def capture_plan_and_write(transaction, table, df, **options):
        plans[table.name] = get_physical_plan(df)
        return original_write(transaction, table, df, **options)

    monkeypatch.setattr(Transaction, "write", capture_plan_and_write)
    return plans


def get_rewritten_tables(before, warehouse):
    return {
        table.name
        for table in tables.CORE_TABLES
        if warehouse.snapshot().paths(table) != before.paths(table)
    }


def test_streamed_vote_update_skips_text_rewrite_and_preserves_filtered_rows(
    spark, filled, scorer, written_plans
):
    before = filled.snapshot()
    symbol_filter = SymbolFilter(
        stop_list=spark.createDataFrame([("AI",)], "symbol string")
    )
    delivery = landed(spark, [{**POSTS[0], "batch_id": 2, "score": 7}])
    with filled.transaction() as transaction:
        apply_delivery(transaction, *delivery, scorer, CLOCK, symbols=symbol_filter)
    assert get_rewritten_tables(before, filled) == {"post_votes", "daily_sentiment"}
    assert (
        len(re.findall("BroadcastHashJoin .* LeftSemi", written_plans["authors"])) == 2
    )

    streamed_rows = collect_tuples(read_daily(filled))
    assert [(row[0], row[-1]) for row in streamed_rows] == [
        ("AI", 1),
        ("ZQX", 10),
        ("ZQY", 2),
    ]
    refresh_daily(filled, symbol_filter)
    assert_rows_equal(collect_tuples(read_daily(filled)), streamed_rows)


def test_vote_refresh_ignores_unknown_items_and_is_idempotent(spark, filled):
    before = filled.snapshot()
    delivery = landed(
        spark,
        [
            make_post(2, 1, "p1", "NEW text", score=None),
            make_post(2, 2, "unknown", "ZQX", score=5),
        ],
    )
    assert collect_tuples(
        votes.refresh_votes(filled, *delivery), "ticker", "items"
    ) == [("AI", 1), ("ZQX", 1)]
    assert get_rewritten_tables(before, filled) == {"post_votes", "daily_sentiment"}
    assert collect_tuples(read_daily(filled), "ticker", "weight_sum") == [
        ("AI", 0),
        ("ZQX", 3),
        ("ZQY", 2),
    ]
    assert (
        votes.refresh_votes(filled, *delivery).isEmpty()
        and filled.snapshot().version == before.version + 1
    )


def test_erasure_is_atomic_and_preserves_other_kind_with_same_id(
    spark, filled, monkeypatch
):
    version = filled.snapshot().version
    erasure_keys_df = spark.createDataFrame(
        [("post", "p1")] * 2, "kind string, id string"
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(erasure, "revise_rows", lambda *_: 1 / 0)
        erasure.erase_items(filled, erasure_keys_df)
    assert filled.snapshot().version == version

    removed_counts = {
        name: count
        for name, count in erasure.erase_items(filled, erasure_keys_df).removed.items()
        if count
    }
    assert removed_counts == {
        "posts": 1,
        "post_votes": 1,
        "post_tickers": 2,
        "post_scores": 1,
    }
    assert collect_tuples(read_daily(filled), "ticker", "count") == [
        ("ZQX", 1),
        ("ZQY", 1),
    ]
    assert (
        not any(erasure.erase_items(filled, erasure_keys_df).removed.values())
        and filled.snapshot().version == version + 1
    )


def test_scoring_reads_text_only_from_partitions_with_pending_items(
    spark, filled, scorer, monkeypatch
):
    ingest(
        filled, *landed(spark, [make_post(2, 1, "p3", "good", created_utc=JAN_2 + DAY)])
    )
    input_files = []
    monkeypatch.setattr(
        ScoringConfig,
        "store",
        lambda self, transaction, kind, pending_df: input_files.extend(
            pending_df.inputFiles()
        ),
    )
    score_items(filled, "post", scorer, CLOCK)
    assert re.findall(r"/posts/\S*period=([\d-]+)", " ".join(input_files)) == [
        "2024-01-03"
    ]


def test_rescore_does_not_rewrite_old_score_partitions(filled, scorer):
    paths_before = filled.snapshot().paths(tables.POST_SCORES, ["2024-01-01"])
    assert score_items(filled, "post", scorer, CLOCK, "rescore") == {"post_scores": 1}
    assert (
        filled.snapshot().paths(tables.POST_SCORES, ["2024-01-01"])
        == paths_before
        != []
    )


def test_finding_items_to_score_shuffles_raw_text_once(spark, sample_dir, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert (
        get_physical_plan(steps.unscored_comments(spark, sample_dir)).count("Exchange ")
        == 2
    )
    assert re.search(
        r"CASE WHEN .*>= .* END AS text",
        get_physical_plan(steps.rescore_window(spark, sample_dir)),
    )


def test_daily_query_joins_scores_before_exploding_tickers(
    spark, sample_dir, configure, written_plans
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    daily.daily_sentiment(spark, sample_dir)
    plan = written_plans["daily_sentiment"]
    assert (
        plan.count("FileScan") == 4
        and plan.count("Exchange ") == 3
        and "min_by(text" not in plan
    )
    assert plan.index("Generate explode(tickers") < plan.index("SortMergeJoin")
