"""Tests for the command-line interface."""

import pytest

from crowdtape.cli import main
from crowdtape.jobs.daily import read_daily
from crowdtape.storage.tables import POSTS
from tests import scenario
from tests.odd_rows import LEXICON
from tests.support import (
    assert_rows_equal,
    write_input_tables,
    make_post,
    collect_tuples,
)


@pytest.fixture
def data_dir(tmp_path):
    return write_input_tables(
        tmp_path / "in",
        raw_posts=scenario.ALL_POSTS,
        raw_comments=scenario.ALL_COMMENTS,
        post_scores=scenario.POST_SCORES,
        comment_scores=scenario.COMMENT_SCORES,
        known_authors=[{"author_id": 7, "username": "u_ann"}],
        lexicon_words=LEXICON,
    )


def test_builds_filtered_daily_table_from_symbol_feeds_and_raw_data(
    warehouse, data_dir, tmp_path, capsys
):
    (tmp_path / "listed.txt").write_text("Symbol|ETF\nAAPL|N\nI|N\nSPY|Y\n")
    path_args = ["--data", data_dir, "--warehouse", warehouse.root.path]
    main(
        [
            "whitelist",
            "--feeds",
            f"{tmp_path}/listed.txt",
            "--output",
            f"{tmp_path}/listed.csv",
        ]
    )
    main(["adopt", *path_args])
    main(
        [
            "refresh",
            *path_args,
            "--whitelist",
            f"{tmp_path}/listed.csv",
            "--stop-list",
            "basic",
        ]
    )
    assert_rows_equal(
        collect_tuples(read_daily(warehouse)),
        scenario.EXPECTED_DAILY_AFTER_BATCH[2][:1],
    )

    main(["status", "--warehouse", warehouse.root.path])
    assert "|comment_scores |4" in capsys.readouterr().out


def test_stream_loads_landed_delivery_into_daily_table(warehouse, data_dir, tmp_path):
    landing_args = ["--data", data_dir, "--landing", f"{tmp_path}/landing"]
    main(["land", *landing_args, "--name", "monday"])
    with pytest.raises(FileExistsError):
        main(["land", *landing_args, "--name", "monday"])
    main(
        [
            "follow",
            *landing_args,
            "--warehouse",
            warehouse.root.path,
            "--listings",
            "wallstreetbets",
        ]
    )
    assert set(collect_tuples(read_daily(warehouse), "ticker")) == {("GME",), ("I",)}


def test_named_query_can_be_listed_and_saved(spark, data_dir, tmp_path, capsys):
    main(["queries"])
    assert "run_counts: What each scraper run contributed" in capsys.readouterr().out
    main(["query", "run_counts", "--data", data_dir, "--save", f"{tmp_path}/counts"])
    assert spark.read.parquet(f"{tmp_path}/counts").count() == 4


def test_query_reports_missing_directory_argument(data_dir):
    with pytest.raises(SystemExit, match="model_dir"):
        main(["query", "pretrained_model_sentiment", "--data", data_dir])


def test_stream_ingests_all_posts_from_all_listings_by_default(warehouse, tmp_path):
    posts = [make_post(1, seq, f"p{seq}", listing="options") for seq in range(250)]
    data_dir = write_input_tables(
        tmp_path / "in", raw_posts=posts, raw_comments=[], lexicon_words=LEXICON
    )
    landing_args = ["--data", data_dir, "--landing", f"{tmp_path}/landing"]
    main(["land", *landing_args, "--name", "monday"])
    main(["follow", *landing_args, "--warehouse", warehouse.root.path])
    assert warehouse.read(POSTS).count() == 250
