"""Tests that deliveries are compressed when landed and staged, and that scoring shuffles only the texts it needs."""

import re
from urllib.parse import urlparse

import pyarrow.parquet as pq

from crowdtape.jobs.ingest import upsert_posts
from crowdtape.jobs.scoring import read_item_texts
from crowdtape.storage import tables
from crowdtape.storage.scratch import staged
from crowdtape.storage.views import read_weighted_items
from crowdtape.streaming.refresh import land_delivery
from tests.support import (
    make_comment,
    make_input_df,
    get_physical_plan,
    make_post,
    collect_tuples,
)


def get_compression_codecs(df):
    footers = (pq.read_metadata(urlparse(path).path) for path in df.inputFiles())
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def test_landed_and_staged_files_use_zstd_compression(spark, tmp_path):
    posts_df = make_input_df(spark, "raw_posts", [make_post(1, 1, "p1", "title")])
    land_delivery(
        posts_df,
        make_input_df(spark, "raw_comments", [make_comment(1, 1, "c1", "body")]),
        str(tmp_path),
        "first",
    )
    landed_df = spark.read.parquet(f"{tmp_path}/delivery-first")
    with staged(spark, landed_df) as staged_df:
        assert (
            get_compression_codecs(landed_df)
            == get_compression_codecs(staged_df)
            == {"ZSTD"}
            and staged_df.count() == 2
        )


def test_unrequested_texts_are_filtered_before_shuffle(spark, warehouse, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    posts_df = make_input_df(
        spark,
        "raw_posts",
        [make_post(1, seq, f"p{seq}", f"title {seq}") for seq in range(50)],
    )
    with warehouse.transaction() as transaction:
        upsert_posts(transaction, posts_df)
    snapshot = warehouse.snapshot()
    texts_df = read_item_texts(
        snapshot,
        tables.POST,
        read_weighted_items(snapshot, tables.POST).filter("id = 'p7'"),
    )
    assert re.search(
        r"Exchange hashpartitioning\(id.*Filter.*BroadcastHashJoin.*title",
        get_physical_plan(texts_df),
        re.DOTALL,
    )
    assert collect_tuples(texts_df, "id", "text") == [("p7", "title 7 ")]
