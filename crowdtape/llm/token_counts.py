"""Exact token counts for budgeting a training run and finding documents that exceed the context window."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, octet_length

from crowdtape.llm.arrays import BATCH_BYTES, slice_by_size, byte_lengths
from crowdtape.llm.tasks import prepare_workers
from crowdtape.llm.tokenizing import load_encoder


def with_token_counts(
    docs: DataFrame, tokenizer_path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Add `n_bytes` and `n_tokens` for the full `text`, excluding BOS and EOS tokens. Requires no shuffle.

    An Arrow UDF tokenizes batches of about `batch_bytes`, regardless of row count, and returns only the counts.
    Longer texts are split across batches at boundaries that no token can span.

    A null or empty text counts as 0. All rows are preserved, including duplicates, and empty input produces empty
    output. Other columns pass through, and existing `n_bytes` or `n_tokens` columns are overwritten.
    """
    prepare_workers(docs.sparkSession)

    @arrow_udf("long")
    def count_tokens(texts: pa.Array) -> pa.Array:
        encoder = load_encoder(tokenizer_path)
        counts = np.zeros(len(texts), np.int64)
        for chunk in slice_by_size(byte_lengths(texts), batch_bytes):
            counts[chunk] = encoder.lengths(texts[chunk], batch_bytes)
        return pa.array(counts)

    text = coalesce(col("text").cast("string"), lit(""))
    return docs.withColumns(
        {"n_bytes": octet_length(text).cast("long"), "n_tokens": count_tokens(text)}
    )
