"""Read and write a tokenized corpus as Huffman-encoded binary blocks, sorted by ascending `doc_id`.

A corpus directory contains three tables. Parquet is only the container format: it lets Spark commit the files on
any file system and split them for reading.

- `code`: one row with each token id's code length, which defines the canonical code, and the checkpoint stride.
- `blocks`: one file per shard. Each row is an independently decodable block of consecutive encoded documents.
- `shards`: the starting token offset of each shard. It is written last and marks the corpus as complete.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, crc32, lit, percentile_approx

from crowdtape.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    rebatch_by_bytes,
    flatten_bytes,
    to_list_array,
)
from crowdtape.llm.huffman import HuffmanCode, compute_code_lengths
from crowdtape.llm.tasks import LARGE_ROW_WRITE_OPTIONS, select_id_and_text, map_batches
from crowdtape.llm.tokenizing import load_encoder
from crowdtape.storage.scratch import Checkpoint, scratch_scope

CODE_SCHEMA = "lengths binary, stride int"
SHARDS_SCHEMA = "shard int, start long"
BLOCKS_SCHEMA = (
    "start_in_shard long, block_tokens long, doc_ids array<long>, n_tokens array<long>, n_bytes array<long>, "
    "checkpoints binary, payload binary, shard int"
)
TOKENIZED_SCHEMA = "doc_id long, n_tokens long, ids binary"
ENCODED_SCHEMA = (
    "shard int, doc_id long, n_tokens long, checkpoints binary, payload binary"
)
DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"

BLOCK_BYTES = 2**18
MAX_SHARDS = 2**17
NULL_ID = -(2**63)


def _tokenize(
    batches: Iterator[pa.RecordBatch], tokenizer_path: str, end_id: int
) -> Iterator[list]:
    for batch in rebatch_by_bytes(batches, "text"):
        encoder = load_encoder(tokenizer_path)
        token_ids, offsets = encoder.ids(batch["text"], end_id)
        downcast_ids = token_ids.astype(
            np.min_scalar_type(max(encoder.vocabulary_size - 1, end_id))
        )
        yield [
            batch["doc_id"],
            np.diff(offsets),
            to_binary_array(downcast_ids, offsets),
        ]


def _unpack_token_ids(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    data = flatten_bytes(batch["ids"])[0]
    offsets = sizes_to_offsets(batch["n_tokens"].to_numpy())
    return data.view(f"u{len(data) // offsets[-1]}"), offsets


def _count_token_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    totals = np.zeros(0, np.int64)
    for batch in rebatch_by_bytes(batches, "ids"):
        counts = np.bincount(_unpack_token_ids(batch)[0], minlength=len(totals))
        counts[: len(totals)] += totals
        totals = counts
    yield [np.flatnonzero(totals), totals[totals > 0]]


def _collect_token_counts(tokenized: DataFrame) -> np.ndarray:
    """Return each token id's corpus frequency. Collects at most one row per vocabulary entry to the driver."""
    count_table = (
        map_batches(tokenized, _count_token_ids, "id long, n long")
        .groupBy("id")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    token_ids = count_table["id"].to_numpy()
    counts = np.zeros(token_ids.max(initial=0) + 1, np.int64)
    counts[token_ids] = count_table["n"].to_numpy()
    return counts


def _compute_shard_boundaries(tokenized: DataFrame, n_shards: int) -> np.ndarray:
    """Return the inclusive upper `doc_id` bound of each shard but the last. An id that fills several shards repeats."""
    if n_shards == 1:
        return np.zeros(0, np.int64)
    quantiles = lit(np.arange(1, n_shards) / n_shards)
    doc_ids = coalesce("doc_id", lit(NULL_ID))
    (shard_limits,) = tokenized.agg(
        percentile_approx(doc_ids, quantiles, max(1000, 4 * n_shards))
    ).first()
    return np.array(shard_limits or [], np.int64)


def _assign_shards(
    doc_ids: pa.Array,
    payload: np.ndarray,
    byte_offsets: np.ndarray,
    shard_limits: np.ndarray,
) -> np.ndarray:
    """Return each document's shard. Rows whose `doc_id` spans several shards are range-partitioned by payload CRC-32."""
    keys = doc_ids.fill_null(NULL_ID).to_numpy()
    first_shard = np.searchsorted(shard_limits, keys, "left")
    last_shard = np.searchsorted(shard_limits, keys, "right")
    checksums = np.zeros(len(keys), np.int64)
    multi_shard_rows = np.flatnonzero(last_shard > first_shard)
    checksums[multi_shard_rows] = [
        zlib.crc32(payload[byte_offsets[row] : byte_offsets[row + 1]])
        for row in multi_shard_rows
    ]
    return first_shard + (checksums * (last_shard - first_shard + 1) >> 32)


def _encode(
    batches: Iterator[pa.RecordBatch], code: HuffmanCode, shard_limits: np.ndarray
) -> Iterator[list]:
    for batch in rebatch_by_bytes(batches, "ids", BLOCK_BYTES):
        token_ids, offsets = _unpack_token_ids(batch)
        payload, byte_offsets, checkpoints = code.encode(token_ids, offsets)
        yield [
            _assign_shards(batch["doc_id"], payload, byte_offsets, shard_limits),
            batch["doc_id"],
            batch["n_tokens"],
            to_binary_array(
                checkpoints, sizes_to_offsets(code.checkpoint_counts(np.diff(offsets)))
            ),
            to_binary_array(payload, byte_offsets),
        ]


def _assemble_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Concatenate encoded documents into blocks. The input must be sorted by shard and `doc_id`."""
    tokens_written: dict[int, int] = {}
    for batch in rebatch_by_bytes(batches, "payload", BLOCK_BYTES):
        for shard, first_row, n_rows in zip(
            *np.unique(batch["shard"].to_numpy(), return_index=True, return_counts=True)
        ):
            block, list_offsets = batch.slice(first_row, n_rows), sizes_to_offsets(
                [n_rows]
            )
            payload, byte_offsets = flatten_bytes(block["payload"])
            start = tokens_written.get(shard, 0)
            block_tokens = int(block["n_tokens"].to_numpy().sum())
            tokens_written[shard] = start + block_tokens
            yield [
                [start],
                [block_tokens],
                *(
                    to_list_array(column, list_offsets)
                    for column in (
                        block["doc_id"],
                        block["n_tokens"],
                        np.diff(byte_offsets),
                    )
                ),
                [flatten_bytes(block["checkpoints"])[0].tobytes()],
                [payload.tobytes()],
                [shard],
            ]


def write_token_files(
    docs: DataFrame,
    corpus_dir: str,
    tokenizer_path: str,
    end_id: int,
    max_code_length: int = 20,
    stride: int = 256,
    shard_tokens: int = 2**27,
) -> None:
    """Tokenize each `text` in full, append `end_id`, and write the encoded tokens to a new corpus directory.

    Texts are tokenized once. The Huffman code is built from corpus-wide token frequencies, and documents are
    encoded before sorting, so the single shuffle moves compressed bytes. Each shard holds about `shard_tokens`
    tokens, or fewer if that would leave shuffle partitions unused.

    A null or empty text produces only `end_id`, and a very long text gets its own block. Every row is written.
    Null `doc_id` values sort first. Rows with the same `doc_id` are ordered by the CRC-32 of their encoded bytes,
    and a skewed `doc_id` can span several shards. Other columns are ignored. Empty input produces an empty corpus.
    """
    spark = docs.sparkSession
    with scratch_scope():
        tokenized = Checkpoint(
            map_batches(
                select_id_and_text(docs),
                _tokenize,
                TOKENIZED_SCHEMA,
                tokenizer_path,
                end_id,
            ),
            {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"},
            tokens=F.sum("n_tokens"),
        )
        code = HuffmanCode(
            compute_code_lengths(
                _collect_token_counts(tokenized.rows), max_code_length
            ),
            stride,
        )
        header = pa.table({"lengths": [code.lengths.tobytes()], "stride": [stride]})
        spark.createDataFrame(header, CODE_SCHEMA).write.parquet(f"{corpus_dir}/code")

        min_shards = math.ceil((tokenized.measures["tokens"] or 0) / shard_tokens)
        n_shards = min(
            max(min_shards, int(spark.conf.get("spark.sql.shuffle.partitions"))),
            MAX_SHARDS,
        )
        encoded = map_batches(
            tokenized.rows,
            _encode,
            ENCODED_SCHEMA,
            code,
            _compute_shard_boundaries(tokenized.rows, n_shards),
        )
        sort_keys = ["shard", "doc_id", crc32("payload"), "payload"]
        sorted_docs = encoded.repartitionById(n_shards, "shard").sortWithinPartitions(
            *sort_keys
        )
        writer = map_batches(
            sorted_docs, _assemble_blocks, BLOCKS_SCHEMA
        ).write.options(compression="none", **LARGE_ROW_WRITE_OPTIONS)
        writer.parquet(f"{corpus_dir}/blocks")

    shard_sizes = sorted(
        spark.read.schema(BLOCKS_SCHEMA)
        .parquet(f"{corpus_dir}/blocks")
        .groupBy("shard")
        .sum("block_tokens")
        .collect()
    )
    shard_starts = [0, *accumulate(size for _, size in shard_sizes)][:-1]
    shard_index = pa.table(
        {
            "shard": pa.array([shard for shard, _ in shard_sizes], "int32"),
            "start": pa.array(shard_starts, "int64"),
        }
    )
    spark.createDataFrame(shard_index, SHARDS_SCHEMA).coalesce(1).write.parquet(
        f"{corpus_dir}/shards"
    )


def _decode_blocks(
    batches: Iterator[pa.RecordBatch], code: HuffmanCode, shard_starts: dict[int, int]
) -> Iterator[list]:
    for batch in batches:
        for block in batch.to_struct_array():
            n_tokens = block["n_tokens"].values.to_numpy()
            n_bytes = block["n_bytes"].values.to_numpy()
            checkpoints = np.frombuffer(block["checkpoints"].as_buffer(), "<u4")
            token_ids = code.decode(
                np.frombuffer(block["payload"].as_buffer(), np.uint8),
                n_bytes,
                n_tokens,
                checkpoints,
            )
            start = (
                shard_starts[block["shard"].as_py()] + block["start_in_shard"].as_py()
            )
            offsets = sizes_to_offsets(n_tokens)
            yield [
                block["doc_ids"].values,
                start + offsets[:-1],
                n_tokens,
                to_binary_array(token_ids, offsets),
            ]


def read_token_files(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (global token offset), `n_tokens` and `ids` (little-endian uint32)."""
    header = spark.read.schema(CODE_SCHEMA).parquet(f"{corpus_dir}/code").first()
    shard_starts = dict(
        spark.read.schema(SHARDS_SCHEMA).parquet(f"{corpus_dir}/shards").collect()
    )
    code = HuffmanCode(np.frombuffer(header.lengths, np.uint8), header.stride)
    return map_batches(
        spark.read.schema(BLOCKS_SCHEMA).parquet(f"{corpus_dir}/blocks"),
        _decode_blocks,
        DOCUMENTS_SCHEMA,
        code,
        shard_starts,
    )
