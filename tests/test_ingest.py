"""Tests for post and comment ingestion."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crowdtape.jobs.daily import read_daily, refresh_daily
from crowdtape.jobs.ingest import ingest, ingest_by_listing
from crowdtape.jobs.scoring import import_scores
from crowdtape.jobs.validation import validate_landing
from crowdtape.operators.observations import select_landed
from crowdtape.operators.records import merge_records, build_post_records
from crowdtape.plans import loading
from crowdtape.sources.folder import DataFolder
from crowdtape.sources.schemas import SchemaMismatchError
from crowdtape.storage import tables, views
from tests import scenario
from tests.support import (
    JAN_2,
    query_duckdb,
    assert_rows_equal,
    utc_datetime,
    make_comment,
    make_input_df,
    write_input_tables,
    make_post,
    collect_dicts,
    collect_tuples,
)


def run(spark, batch_id):
    return make_input_df(spark, "raw_posts", scenario.POSTS[batch_id]), make_input_df(
        spark, "raw_comments", scenario.COMMENTS[batch_id]
    )


def counts(warehouse):
    row_counts = dict(
        collect_tuples(
            views.count_table_rows(warehouse.snapshot(), tables.FORUM_TABLES)
        )
    )
    return [row_counts[table.name] for table in tables.FORUM_TABLES]


def test_second_batch_updates_votes_and_adds_links_but_keeps_original_text(
    spark, warehouse
):
    score_dfs = make_input_df(
        spark, "post_scores", scenario.POST_SCORES
    ), make_input_df(spark, "comment_scores", scenario.COMMENT_SCORES)
    import_scores(warehouse, *score_dfs)
    for batch_id in (1, 2):
        ingest(warehouse, *run(spark, batch_id))
        refresh_daily(warehouse)
        assert_rows_equal(
            collect_tuples(read_daily(warehouse)),
            scenario.EXPECTED_DAILY_AFTER_BATCH[batch_id],
        )

    items = collect_tuples(views.read_denormalized_items(warehouse.snapshot()))
    original_text = "AAPL is good AAPL and MSFT"
    created_at = utc_datetime(JAN_2 - 14 * 3600)
    assert (
        "post",
        "p1",
        "stocks",
        "u_ann",
        original_text,
        created_at,
        30,
        3,
        ["AAPL", "MSFT", "TSLA"],
    ) in items
    assert (
        "comment",
        "c1",
        "p1",
        "u_bo",
        "AAPL is bad",
        utc_datetime(JAN_2 - 13 * 3600),
        10,
        None,
        ["AAPL"],
    ) in items
    assert counts(warehouse) == [3, 4, 8, 4, 4, 8, 2]

    before = [collect_tuples(warehouse.read(table)) for table in tables.FORUM_TABLES]
    ingest(warehouse, *run(spark, 1))
    assert [
        collect_tuples(warehouse.read(table)) for table in tables.FORUM_TABLES
    ] == before


def test_failed_listing_is_not_committed_and_restart_skips_completed_listings(
    spark, warehouse
):
    def fail_in_second_listing(table, change):
        if table is tables.POSTS and warehouse.snapshot().version == 1:
            raise OSError("disk full")

    listings = ["stocks", "wallstreetbets"]
    with pytest.raises(OSError, match="disk full"):
        ingest_by_listing(
            warehouse,
            *run(spark, 1),
            "monday",
            listings,
            progress=fail_in_second_listing,
        )
    assert counts(warehouse) == [1, 2, 2, 2, 2, 2, 1]

    assert ingest_by_listing(
        warehouse, *run(spark, 1), "monday", [*listings, "empty"]
    ) == ["wallstreetbets", "empty"]
    assert counts(warehouse) == [3, 3, 4, 3, 3, 4, 2]


def test_limit_counts_distinct_rows_and_comments_are_filtered_to_selected_posts(spark):
    posts = [
        make_post(1, 5, "a"),
        make_post(1, 5, "a"),
        make_post(1, 7, "b"),
        make_post(1, 9, "c"),
        make_post(2, 1, "c"),
    ]
    posts += [make_post(1, 1, "d", listing="Stocks")]
    comments = [
        make_comment(batch_id, 1, f"on {post_id} in {batch_id}", post_id=post_id)
        for batch_id, post_id in [(1, "c"), (2, "c"), (3, "a")]
    ]
    landed_dfs = make_input_df(spark, "raw_posts", posts), make_input_df(
        spark, "raw_comments", comments
    )
    selected_posts_df, selected_comments_df = select_landed(*landed_dfs, ["stocks"], 2)

    assert set(collect_tuples(selected_posts_df, "batch_id", "id")) == {
        (1, "a"),
        (1, "b"),
        (2, "c"),
    }
    assert collect_tuples(selected_comments_df, "id") == [("on c in 2",)]


OBSERVATION = st.tuples(
    st.sampled_from("abc"),
    st.sampled_from([None, "", "x", "y"]),
    st.none() | st.integers(-2, 9),
)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(OBSERVATION, st.sampled_from([{0}, {1}, {0, 1}])),
        min_size=8,
        max_size=20,
    )
)
def test_merging_overlapping_loads_matches_single_load(spark, observations):
    def build_records(*load_ids):
        selected = [
            (seq, row)
            for seq, (row, assigned_loads) in enumerate(observations)
            if assigned_loads & set(load_ids)
        ]
        rows = [
            make_post(seq % 3, seq, id, title, score=score)
            for seq, (id, title, score) in selected
        ]
        return build_post_records(make_input_df(spark, "raw_posts", rows))

    single_load_df = build_records(0, 1)
    merged_df = merge_records(build_records(1), build_records(0), tables.POST.counters)
    assert collect_tuples(merged_df, *single_load_df.columns) == collect_tuples(
        single_load_df
    )


def test_raw_json_preserves_first_observation_without_defaults(spark, forum_dir):
    audit_rows = {
        (row["kind"], row["id"]): row
        for row in collect_dicts(loading.raw_json_audit(spark, forum_dir))
    }
    columns_by_kind = {
        "post": "r.id, community, title, selftext, url, permalink, r.score, r.num_comments",
        "comment": "r.id, post_id, body, r.score, r.created_utc",
    }
    for kind, columns in columns_by_kind.items():
        first_rows_sql = (
            f"{kind}_rows r JOIN items i USING (batch_id, seq) WHERE i.kind = '{kind}'"
        )
        for expected in query_duckdb(
            forum_dir,
            f"SELECT {columns}, coalesce(r.author, 'None') AS author FROM {first_rows_sql}",
        ):
            row = audit_rows.pop((kind, expected["id"]))
            assert json.loads(row["raw_json"]) == expected
            assert (row["json_author"], row["json_score"]) == (
                expected["author"],
                expected["score"],
            )
            assert row["json_text"] == expected.get("selftext", expected.get("body"))
    assert not audit_rows


def test_author_upsert_preserves_known_ids_and_is_idempotent(
    spark, forum_dir, tmp_path
):
    merged = collect_tuples(loading.authors_upsert(spark, forum_dir, str(tmp_path)))
    expected = query_duckdb(
        forum_dir,
        """SELECT username, author_id FROM known_authors FULL JOIN (
               SELECT DISTINCT 'u_' || coalesce(nullif(author, ''), 'deleted') AS username
               FROM (SELECT author FROM raw_posts UNION SELECT author FROM raw_comments WHERE kind = 'comment')
           ) USING (username)""",
    )
    assert_rows_equal(
        [(username, known_id) for username, _, known_id, _ in merged],
        [tuple(row.values()) for row in expected],
    )
    assert all(
        is_new == (known_id is None) and known_id in (None, author_id)
        for _, author_id, known_id, is_new in merged
    )
    assert len({author_id for _, author_id, _, _ in merged} - {None}) == len(merged)
    assert (
        collect_tuples(loading.authors_upsert(spark, forum_dir, str(tmp_path)))
        == merged
    )


def test_validation_quarantines_each_invalid_row_with_its_rule(
    spark, warehouse, tmp_path
):
    valid_fields = {"author": "ann", "score": 1}
    posts = [make_post(1, 1, "p1", " ", **valid_fields)] * 3 + [
        make_post(1, 2, "p2", "", score=0)
    ]
    comments = [
        make_comment(1, 1, "c1", "hi", "gone", parent_id="t1_m1", **valid_fields),
        make_comment(1, 2, "m1", kind="more"),
    ]
    validate_landing(
        warehouse,
        DataFolder(
            spark,
            write_input_tables(tmp_path / "in", raw_posts=posts, raw_comments=comments),
        ),
    )

    quarantined = collect_tuples(
        warehouse.read(tables.QUARANTINED_ROWS), "rule", "row_json"
    )
    assert [(rule, json.loads(row_json)["id"]) for rule, row_json in quarantined] == [
        ("missing_author", "p2"),
        ("missing_text", "p2"),
        ("placeholder", "m1"),
        ("repeated_row", "p1"),
        ("unknown_parent", "c1"),
        ("unknown_post", "c1"),
    ]


def test_validation_rejects_schema_mismatch(spark, warehouse, tmp_path):
    posts_df = make_input_df(spark, "raw_posts", scenario.ALL_POSTS)
    posts_df.withColumn("score", posts_df.score.cast("string")).drop(
        "title"
    ).write.parquet(f"{tmp_path}/raw_posts.parquet")
    with pytest.raises(
        SchemaMismatchError, match="title is missing.*score is string, expected bigint"
    ):
        validate_landing(warehouse, DataFolder(spark, str(tmp_path)))


def test_json_lines_input_round_trips(spark, tmp_path):
    posts_df = make_input_df(spark, "raw_posts", scenario.ALL_POSTS)
    posts_df.write.json(f"{tmp_path}/raw_posts.json")
    assert collect_tuples(
        DataFolder(spark, str(tmp_path), "json").read_checked("raw_posts")
    ) == collect_tuples(posts_df)
