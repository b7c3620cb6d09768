"""Tests for bulk archives and nested comment trees. All documents, including malformed ones, are synthetic."""

import json

from crowdtape.jobs import archives
from crowdtape.jobs.ingest import upsert_comments, upsert_posts
from crowdtape.plans import loading
from crowdtape.sources.threads import flatten_threads
from crowdtape.storage import tables, views
from crowdtape.storage.warehouse import Warehouse
from tests.odd_rows import make_comment_node
from tests.support import (
    JAN_2,
    utc_datetime,
    make_comment,
    make_input_df,
    write_input_tables,
    make_post,
    collect_tuples,
)


def make_archive_df(spark, *lines):
    return make_input_df(
        spark,
        "archive_lines",
        [{"line_id": line_id, "line": line} for line_id, line in enumerate(lines)],
    )


def make_archive_line(id, **fields):
    return json.dumps({"id": id, "created_utc": JAN_2, **fields})


def make_thread(replies, batch_id=1, post_id="p1"):
    return {"batch_id": batch_id, "post_id": post_id, "replies": replies}


def test_invalid_lines_are_quarantined_unchanged_with_a_reason(spark, warehouse):
    invalid_lines = [
        make_archive_line("a", score=float("nan")),
        make_archive_line(""),
        make_archive_line("b", created_utc=None),
        make_archive_line("c", score=1.5),
    ]
    archives.scan_archive(
        warehouse,
        make_archive_df(
            spark,
            *invalid_lines,
            make_archive_line("d", community="x"),
            make_archive_line("e", community="y"),
        ),
        ["y"],
    )

    reasons = ["malformed", "bad_id", "bad_time", "bad_counter"]
    quarantined = collect_tuples(
        warehouse.read(tables.QUARANTINED_LINES), "line_id", "line", "outcome"
    )
    assert quarantined == list(zip(range(4), invalid_lines, reasons))
    assert collect_tuples(
        warehouse.read(tables.ARCHIVE_POSTS), "id", "title", "score"
    ) == [("e", "", 0)]


def test_backfill_is_idempotent_and_later_batches_still_update_posts(spark, warehouse):
    def ingest_posts(*posts):
        with warehouse.transaction() as transaction:
            upsert_posts(transaction, make_input_df(spark, "raw_posts", posts))

    def read_stored_posts():
        return collect_tuples(
            views.read_enriched_posts(warehouse.snapshot()),
            "id",
            "community",
            "title",
            "score",
        )

    ingest_posts(make_post(5, 1, "p1", "first", score=1))
    for _ in range(2):
        archives.backfill_posts(
            warehouse,
            make_archive_df(
                spark,
                make_archive_line("p1", title="ZQX", score=7),
                make_archive_line("p2"),
                "oops",
            ),
        )
        assert read_stored_posts() == [
            ("p1", "stocks", "first", 7),
            ("p2", None, "", 0),
        ]
        assert warehouse.read(tables.QUARANTINED_LINES).count() == 1
    assert collect_tuples(
        views.read_ticker_links(warehouse.snapshot()), "id", "ticker"
    ) == [("p1", "ZQX")]

    ingest_posts(make_post(6, 0, "p1", "edited", score=9))
    assert read_stored_posts()[0] == ("p1", "stocks", "first", 9)


def test_trees_are_flattened_to_any_depth(spark):
    depth = 20_000
    nested_json = (
        "".join(
            f'[{{"kind":"comment","id":"n{level}","replies":' for level in range(depth)
        )
        + "[]"
        + "}]" * depth
    )
    rows = collect_tuples(
        flatten_threads(
            make_input_df(spark, "raw_threads", [make_thread(nested_json)])
        ),
        "depth",
        "id",
        "parent_id",
    )
    assert len(rows) == depth
    assert (rows[0], rows[-1]) == (
        (1, "n0", "t3_p1"),
        (depth, f"n{depth - 1}", f"t1_n{depth - 2}"),
    )


def test_unpaired_surrogate_becomes_replacement_character(spark):
    threads_df = make_input_df(
        spark,
        "raw_threads",
        [make_thread(json.dumps([make_comment_node("a", body="cut \ud83d")]))],
    )
    assert collect_tuples(flatten_threads(threads_df), "body") == [
        ("cut \N{REPLACEMENT CHARACTER}",)
    ]


def test_nested_comments_are_merged_like_flat_comments_and_invalid_threads_are_quarantined(
    spark, tmp_path
):
    original = make_comment_node(
        "a",
        make_comment_node("b", body="no time"),
        author="ann",
        body="ZQX up",
        score=1,
        created_utc=JAN_2 + 0.25,
    )
    edited = {**original, "author": None, "body": "ZQY now", "score": 8}
    threads = [
        make_thread(json.dumps([original])),
        make_thread(json.dumps([edited]), 2),
        make_thread(json.dumps([original]), 3, "gone"),
    ]
    threads += [
        make_thread(invalid_replies) for invalid_replies in (None, "{}", "[NaN]")
    ]
    data_dir = write_input_tables(
        tmp_path / "in", raw_posts=[make_post(1, 1, "p1")], raw_threads=threads
    )

    stored_comments = collect_tuples(
        loading.ingest_threads(spark, data_dir, f"{tmp_path}/out")
    )
    assert stored_comments == [
        ("a", "p1", "u_ann", "ZQX up", utc_datetime(JAN_2 + 0.25), 8, ["ZQX", "ZQY"])
    ]
    quarantined_df = Warehouse(spark, f"{tmp_path}/out").read(
        tables.QUARANTINED_THREADS
    )
    assert collect_tuples(quarantined_df, "problem", "replies") == [
        ("malformed", "[NaN]"),
        ("missing", None),
        ("not_an_array", "{}"),
    ]


def test_thread_updates_votes_but_keeps_flat_comment_text_from_same_batch(
    spark, warehouse
):
    flat_comments = [
        make_comment(1, seq, f"c{seq}", "first text", score=1) for seq in range(100)
    ]
    with warehouse.transaction() as transaction:
        upsert_comments(
            transaction, make_input_df(spark, "raw_comments", flat_comments)
        )
    nodes = [
        make_comment_node(row["id"], body="[removed]", score=9, created_utc=JAN_2)
        for row in flat_comments
    ]
    threads_df = make_input_df(
        spark, "raw_threads", [make_thread(json.dumps(nodes), 1)]
    )
    archives.unpack_threads(
        warehouse,
        threads_df,
        make_input_df(spark, "raw_posts", [make_post(1, 1, "p1")]),
    )
    archives.load_flattened_threads(warehouse)
    assert (
        collect_tuples(
            views.read_enriched_comments(warehouse.snapshot()), "body", "score"
        )
        == [("first text", 9)] * 100
    )


def test_refetched_threads_only_overwrite_text_first_seen_in_a_later_batch(
    spark, sample_dir, warehouse
):
    def read_sample_table(name):
        return spark.read.parquet(f"{sample_dir}/{name}.parquet")

    def read_comments_by_id():
        rows = collect_tuples(
            warehouse.read(tables.COMMENTS), "id", "first_seen.batch_id", "body"
        )
        return {id: first_seen for id, *first_seen in rows}

    with warehouse.transaction() as transaction:
        upsert_comments(transaction, read_sample_table("raw_comments"))
    before = read_comments_by_id()
    archives.unpack_threads(
        warehouse,
        read_sample_table("refetched_threads"),
        read_sample_table("raw_posts"),
    )
    archives.load_flattened_threads(warehouse)
    after = read_comments_by_id()
    assert (
        warehouse.read(tables.COMMENTS).count()
        == warehouse.read(tables.COMMENT_VOTES).count()
        == len(after)
    )
    assert all(
        after[id] == first_seen or after[id][0] < first_seen[0]
        for id, first_seen in before.items()
    )
