"""Tests that streaming jobs match batch results regardless of delivery order and recover from crashes and restarts."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from crowdtape.plans import streams
from crowdtape.plans.catalog import get_duckdb_sql
from crowdtape.sources.folder import DataFolder
from crowdtape.storage import tables
from crowdtape.storage.warehouse import Transaction, Warehouse
from crowdtape.streaming import intake, signals
from crowdtape.streaming.refresh import land_delivery
from tests import scenario
from tests.odd_rows import LEXICON, generate_edge_case_tables
from tests.support import (
    DAY,
    JAN_2,
    assert_matches_sql,
    assert_rows_equal,
    utc_datetime,
    make_comment,
    make_input_df,
    write_input_tables,
    make_post,
    collect_tuples,
)

WEIGHTS = [
    {"token": token, "label": label, "weight": weight}
    for token, label, weight in [
        ("[bias]", "neutral", 0.5),
        ("good", "Positive", 1.0),
        ("bad", "NEGATIVE", 1.0),
    ]
]


@pytest.mark.parametrize(
    "name",
    [
        "stream_archive_intake",
        "stream_comments_upsert",
        "stream_ticker_links",
        "stream_score_comments",
        "stream_comment_post_join",
        "stream_hourly_mentions",
        "stream_sliding_sentiment",
        "stream_ticker_bursts",
    ],
)
def test_out_of_order_deliveries_with_restarts_match_batch_result(
    spark, tmp_path, name
):
    rows_by_table = generate_edge_case_tables()
    data_dir = write_input_tables(
        tmp_path / "in",
        comment_scores=rows_by_table["comment_scores"],
        classifier_weights=WEIGHTS,
    )
    stream_inputs = {
        table: rows_by_table[table]
        for table in ("raw_posts", "raw_comments", "archive_lines")
    }
    for table_rows in stream_inputs.values():
        random.Random(1).shuffle(table_rows)
    for delivery_index in range(2):
        write_input_tables(
            data_dir,
            **{table: rows[delivery_index::2] for table, rows in stream_inputs.items()},
        )
        result_df = getattr(streams, name)(spark, data_dir, f"{tmp_path}/out")
    assert assert_matches_sql(result_df, data_dir, get_duckdb_sql(name)) > 0


def test_vote_jumps_persist_state_across_restarts_and_ignore_replayed_batches(
    spark, tmp_path
):
    posts = generate_edge_case_tables()["raw_posts"]
    for batch_ids in (range(3), range(2, 10)):
        data_dir = write_input_tables(
            tmp_path / "in",
            raw_posts=[row for row in posts if row["batch_id"] in batch_ids],
        )
        alerts_df = streams.stream_vote_jumps(spark, data_dir, f"{tmp_path}/out")
    assert (
        assert_matches_sql(alerts_df, data_dir, get_duckdb_sql("stream_vote_jumps")) > 0
    )


def test_late_mention_merges_two_bursts_across_week_boundary(spark, tmp_path):
    monday = JAN_2 + 6 * DAY

    def process_mentions(*offsets):
        rows = [
            make_comment(
                1, int(4 * offset), f"c{offset}", "ZQX", created_utc=monday + offset
            )
            for offset in offsets
        ]
        bursts_df = streams.stream_ticker_bursts(
            spark,
            write_input_tables(tmp_path / "in", raw_comments=rows),
            f"{tmp_path}/out",
        )
        return collect_tuples(bursts_df, "started_at", "ended_at", "mentions")

    assert len(process_mentions(-1000, 2600, 4400.25)) == 3
    assert process_mentions(800) == [
        (utc_datetime(monday - 1000), utc_datetime(monday + 2600), 3),
        (utc_datetime(monday + 4400.25), utc_datetime(monday + 4400.25), 1),
    ]


@pytest.mark.parametrize("published", [False, True])
def test_writes_exactly_once_despite_crash_before_or_after_publish(
    spark, warehouse, tmp_path, monkeypatch, published
):
    folder = DataFolder(
        spark,
        write_input_tables(
            tmp_path / "in", raw_posts=[make_post(1, 1, "p1", "ZQX")], raw_comments=[]
        ),
    )
    job = intake.link_log_job(folder.stream("raw_posts"), folder.stream("raw_comments"))
    original_publish = Transaction.publish

    def simulate_crash(transaction):
        if published:
            original_publish(transaction)
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Transaction, "publish", simulate_crash)
        job.catch_up(warehouse)
    assert warehouse.read(intake.LINK_LOG).count() == published

    write_input_tables(folder.path, raw_posts=[make_post(2, 1, "p1", "ZQX ZQY")])
    job.catch_up(warehouse)
    assert collect_tuples(warehouse.read(intake.LINK_LOG), "ticker") == [
        ("ZQX",),
        ("ZQY",),
    ]


def test_running_stream_deduplicates_links_across_micro_batches(
    spark, warehouse, tmp_path
):
    for batch_id, title in enumerate(["ZQX", "ZQX ZQY", "ZQY"]):
        folder = DataFolder(
            spark,
            write_input_tables(
                tmp_path / "in",
                raw_posts=[make_post(batch_id, 1, "p1", title)],
                raw_comments=[],
            ),
        )
    job = intake.link_log_job(
        folder.stream("raw_posts", maxFilesPerTrigger="1"),
        folder.stream("raw_comments"),
    )
    query = job.start(warehouse, every="0 seconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_tuples(warehouse.read(intake.LINK_LOG), "ticker") == [
        ("ZQX",),
        ("ZQY",),
    ]


def test_incremental_refresh_recomputes_only_affected_days(spark, tmp_path):
    scores = {
        "post_scores": scenario.POST_SCORES,
        "comment_scores": scenario.COMMENT_SCORES,
    }
    data_dir = write_input_tables(tmp_path / "in", lexicon_words=LEXICON, **scores)
    warehouse = Warehouse(spark, f"{tmp_path}/out")

    def land_and_refresh(name, posts, comments):
        land_delivery(
            make_input_df(spark, "raw_posts", posts),
            make_input_df(spark, "raw_comments", comments),
            f"{tmp_path}/landing",
            name,
        )
        return collect_tuples(
            streams.incremental_refresh(
                spark, data_dir, f"{tmp_path}/landing", warehouse.root.path
            )
        )

    misdated_post = make_post(
        1, 9, "p9", "ZQX is good", score=2, created_utc=JAN_2 + 40 * DAY
    )
    first_result = land_and_refresh(
        "first", [*scenario.POSTS[1], misdated_post], scenario.COMMENTS[1]
    )
    assert_rows_equal(
        first_result,
        [
            *scenario.EXPECTED_DAILY_AFTER_BATCH[1],
            ("ZQX", utc_datetime(JAN_2 + 40 * DAY).date(), 2 / 19**0.5, 1, 2),
        ],
    )

    second_result = land_and_refresh(
        "second and first again", scenario.ALL_POSTS, scenario.ALL_COMMENTS
    )
    assert_rows_equal(
        second_result, [*scenario.EXPECTED_DAILY_AFTER_BATCH[2], first_result[-1]]
    )

    january_paths = warehouse.snapshot().paths(
        tables.POSTS, ["2024-01-01", "2024-01-02"]
    )
    third_result = land_and_refresh(
        "older", [{**misdated_post, "batch_id": 0, "created_utc": JAN_2 + 5 * DAY}], []
    )
    assert_rows_equal(
        third_result,
        [
            *scenario.EXPECTED_DAILY_AFTER_BATCH[2],
            ("ZQX", utc_datetime(JAN_2 + 5 * DAY).date(), 2 / 19**0.5, 1, 2),
        ],
    )
    assert (
        warehouse.snapshot().paths(tables.POSTS, ["2024-01-01", "2024-01-02"])
        == january_paths
    )
    assert collect_tuples(
        warehouse.read(tables.DAILY_SENTIMENT).filter("run = 3"), "ticker"
    ) == [("ZQX",)]


def test_late_mention_rewrites_only_affected_weekly_partition(
    spark, warehouse, tmp_path
):
    def process_comments(*rows):
        folder = DataFolder(
            spark, write_input_tables(tmp_path / "in", raw_comments=rows)
        )
        signals.bursts_job(folder.stream("raw_comments")).catch_up(warehouse)
        return warehouse.snapshot().paths(signals.BURSTS)

    paths_before = process_comments(
        *(
            make_comment(1, day, f"c{day}", "ZQX ZQY", created_utc=JAN_2 + DAY * day)
            for day in (0, 7, 14)
        )
    )
    paths_after = process_comments(
        make_comment(2, 1, "late", "ZQX", created_utc=JAN_2 + 60)
    )
    assert paths_after[0] != paths_before[0] and paths_after[1:] == paths_before[1:]
    assert collect_tuples(warehouse.read(signals.BURSTS), "mentions") == [(1,)] * 5 + [
        (2,)
    ]
