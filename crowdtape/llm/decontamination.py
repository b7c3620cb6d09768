"""Detect benchmark contamination in a training corpus using a positional inverted index.

The index is partitioned by document, as in a search engine: each row is a segment holding all posting lists for
a few megabytes of text. This spreads common words across all segments, and neither indexing nor searching needs
a shuffle. A persisted index can be queried for any later benchmark without the original texts.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat_ws,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from crowdtape.llm.arrays import rebatch_by_bytes
from crowdtape.llm.postings import (
    SEGMENT_SCHEMA,
    Phrases,
    PostingLists,
    build_inverted_segment,
    find_passages,
)
from crowdtape.llm.tasks import (
    LARGE_ROW_WRITE_OPTIONS,
    filter_by_doc_id,
    select_id_and_text,
    map_batches,
)
from crowdtape.operators.joins import union_all
from crowdtape.storage.scratch import materialize, materialize_and_clean_up

MATCHES_SCHEMA = (
    "segment long, place int, doc_id long, item_id string, start long, stop long"
)
SEGMENT_BYTES = 2**21
ITEM_BLOCK_BYTES = 2**21


def _build_index_segments(
    batches: Iterator[pa.RecordBatch], segment_bytes: int
) -> Iterator[list]:
    for batch in rebatch_by_bytes(batches, "text", segment_bytes):
        yield build_inverted_segment(batch["doc_id"], batch["text"])


def build_index(
    docs: DataFrame, path: str | None = None, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Build a positional index over `text` and write it to a new `path`, or to scratch space by default."""
    segments = map_batches(
        select_id_and_text(docs), _build_index_segments, SEGMENT_SCHEMA, segment_bytes
    )
    segments = segments.withColumn("segment", monotonically_increasing_id())
    if path is None:
        return materialize(segments, LARGE_ROW_WRITE_OPTIONS)
    segments.write.options(**LARGE_ROW_WRITE_OPTIONS).parquet(path)
    return docs.sparkSession.read.parquet(path)


def _search_segments(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, slop: int
) -> Iterator[list]:
    phrases = shared.value
    for batch in batches:
        for segment in batch.to_struct_array():
            postings = PostingLists(segment, phrases.terms)
            for item_indices, first_positions, last_positions in find_passages(
                postings, phrases, slop
            ):
                doc_indices = postings.document_at(first_positions)
                yield [
                    np.full(len(doc_indices), segment["segment"].as_py()),
                    doc_indices,
                    segment["doc_ids"].values.take(doc_indices),
                    phrases.item_ids.take(item_indices),
                    first_positions - postings.doc_bounds[doc_indices],
                    last_positions + 1 - postings.doc_bounds[doc_indices],
                ]


def _iter_item_blocks(items: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Yield the distinct items in blocks of about `block_bytes`, collecting one block at a time to the driver."""
    items = materialize(
        items.select(
            col("item_id").cast("string"), col("text").cast("string")
        ).distinct()
    )
    (total_bytes,) = items.agg(
        F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    ).first()
    num_blocks = max(1, math.ceil((total_bytes or 0) / block_bytes))
    for block_id in range(num_blocks):
        yield items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
        ).toArrow()


def find_matches(
    index: DataFrame,
    items: DataFrame,
    window_words: int = 10,
    slop: int = 0,
    block_bytes: int = ITEM_BLOCK_BYTES,
) -> DataFrame:
    """Return the word spans [`start`, `stop`) in each document that match the `text` of benchmark item `item_id`.

    A match is `window_words` consecutive words of the item, or all of a shorter item, in order. `slop` is the
    total number of intervening words allowed. Overlapping matches of an item are usually, but not always, merged.
    `segment` and `place` distinguish rows that share a `doc_id`. Items are broadcast block by block.
    """
    sc = index.sparkSession.sparkContext
    match_dfs = []
    for block in _iter_item_blocks(items, block_bytes):
        phrases = Phrases.of(
            block["item_id"].combine_chunks(),
            block["text"].combine_chunks(),
            window_words,
        )
        match_dfs.append(
            map_batches(
                index, _search_segments, MATCHES_SCHEMA, sc.broadcast(phrases), slop
            )
        )
    return union_all(match_dfs)


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by the union of sorted (start, stop) spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        stop = greatest(acc.stop, span.stop)
        return struct(
            (acc.words + stop - greatest(acc.stop, span.start)).alias("words"),
            stop.alias("stop"),
        )

    zero = lit(0).cast("long")
    return aggregate(
        spans, struct(zero.alias("words"), zero.alias("stop")), merge_span
    ).words


def compute_contamination(index: DataFrame, matches: DataFrame) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit` (matched word count) and the sorted, distinct `item_ids` per indexed row.

    Null or empty documents have no words or hits, and null or empty items match nothing. Texts are not truncated.
    Rows with duplicate or null ids each get their own result. Items with a null id count towards `n_hit` but are
    omitted from `item_ids`. Other document and item columns are ignored. With no documents the result is empty;
    with no items every document has zero hits.
    """
    hits = matches.groupBy("segment", "place").agg(
        _count_covered_words(sort_array(collect_set(struct("start", "stop")))).alias(
            "n_hit"
        ),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    docs = index.select(
        "segment", posexplode(arrays_zip("doc_ids", "n_words")).alias("place", "doc")
    )
    return docs.join(hits, ["segment", "place"], "left").select(
        col("doc.doc_ids").alias("doc_id"),
        "doc.n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Drop documents that match any benchmark item. Rows sharing an id, including null, are dropped together."""
    contaminated_ids = materialize_and_clean_up(
        lambda: find_matches(build_index(docs), items, window_words, slop)
        .select("doc_id")
        .distinct()
    )
    return filter_by_doc_id(docs, contaminated_ids, "left_anti")
