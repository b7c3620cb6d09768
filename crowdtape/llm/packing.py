"""Pack documents into training sequences with sum-of-squares online bin packing (Csirik et al., JACM 2006).

The algorithm balances the number of open windows across fill levels, so the next document is likely to fill
one of them exactly, whatever its length.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, monotonically_increasing_id

from crowdtape.llm.arrays import to_binary_array, sizes_to_offsets, rebatch_by_bytes
from crowdtape.llm.tasks import select_id_and_text, map_batches
from crowdtape.llm.tokenizing import load_encoder

SEQUENCES_SCHEMA = "ids binary, pieces array<struct<doc_id long, start long, length long, doc_tokens long, offset long>>"
ID_BYTES = 4
OUTPUT_BATCH_TOKENS = 2**19


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids, beginning at token offset `start`."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def split(self, size: int) -> tuple[Piece, Piece]:
        """Split the piece into its first `size` tokens and the remainder."""
        return self._replace(ids=self.ids[:size]), self._replace(
            start=self.start + size, ids=self.ids[size:]
        )


class OpenWindows:
    """One task's partially filled windows. `counts[level]` is the number holding exactly `level` tokens."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int32)
        self.tokens = 0
        self._windows: list[list[list[Piece]]] = [[] for _ in range(capacity)]

    def best_level(self, size: int) -> int:
        """Return the fill level at which adding `size` tokens minimizes the sum of squared counts.

        Ties go to the highest level, and level 0 means a new window. Empty and full windows are not counted.
        """
        max_level = self.capacity - size
        level_counts = self.counts[: max_level + 1]
        cost_delta = 2 * (self.counts[size:] - level_counts) + 2
        cost_delta[0] -= 1
        cost_delta[max_level] -= 1
        cost_delta[1:][level_counts[1:] == 0] = np.iinfo(np.int32).max
        return max_level - int(cost_delta[::-1].argmin())

    def place(self, piece: Piece) -> list[Piece] | None:
        """Add a piece to the best window, and return that window if it is now full."""
        level = self.best_level(len(piece.ids))
        window = [*(self._take(level) if level else ()), piece]
        level += len(piece.ids)
        if level == self.capacity:
            return window
        self._windows[level].append(window)
        self.counts[level] += 1
        self.tokens += level
        return None

    def close(self, min_gap: int) -> Iterator[list[Piece]]:
        """Flush all windows, splitting the emptiest to fill gaps of at least `min_gap` tokens in the others."""
        pending = deque(
            self._take(level)
            for level in range(self.capacity)
            for _ in range(self.counts[level])
        )
        while pending:
            window = pending.pop()
            gap = self.capacity - sum(len(piece.ids) for piece in window)
            while pending and gap >= min_gap:
                head, remainder = pending[0].pop().split(gap)
                window.append(head)
                gap -= len(head.ids)
                if len(remainder.ids):
                    pending[0].append(remainder)
                elif not pending[0]:
                    pending.popleft()
            yield window

    def _take(self, level: int) -> list[Piece]:
        self.counts[level] -= 1
        self.tokens -= level
        return self._windows[level].pop()


def fill_windows(
    docs: Iterable[Piece], capacity: int, min_gap: int, max_open_tokens: int
) -> Iterator[list[Piece]]:
    """Pack a stream of whole documents into windows of at most `capacity` tokens."""
    windows = OpenWindows(capacity)
    for remainder in docs:
        while len(remainder.ids) > capacity:
            head, remainder = remainder.split(capacity)
            yield [head]
        # Copy the ids so that an open window does not keep their source batch in memory.
        if full_window := windows.place(remainder._replace(ids=remainder.ids.copy())):
            yield full_window
        if windows.tokens > max_open_tokens:
            yield from windows.close(min_gap)
    yield from windows.close(min_gap)


def _tokenize_documents(
    batches: Iterator[pa.RecordBatch], tokenizer_path: str, end_id: int
) -> Iterator[Piece]:
    for batch in rebatch_by_bytes(batches, "text"):
        token_ids, offsets = load_encoder(tokenizer_path).ids(batch["text"], end_id)
        for doc_id, doc_token_ids in zip(
            batch["doc_id"].to_pylist(), np.split(token_ids, offsets[1:-1])
        ):
            yield Piece(doc_id, 0, len(doc_token_ids), doc_token_ids)


def _get_piece_layout(window: list[Piece]) -> list[tuple]:
    rows, offset = [], 0
    for piece in window:
        rows.append(
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
        )
        offset += len(piece.ids)
    return rows


def _pack_batches(
    batches: Iterator[pa.RecordBatch],
    path: str,
    end_id: int,
    capacity: int,
    *limits: int,
) -> Iterator[list]:
    window_iter = fill_windows(
        _tokenize_documents(batches, path, end_id), capacity, *limits
    )
    while windows := list(islice(window_iter, OUTPUT_BATCH_TOKENS // capacity + 1)):
        token_ids = np.concatenate(
            [piece.ids for window in windows for piece in window], dtype="<u4"
        )
        sizes = [sum(len(piece.ids) for piece in window) for window in windows]
        yield [
            to_binary_array(token_ids, sizes_to_offsets(sizes)),
            [_get_piece_layout(window) for window in windows],
        ]


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    min_gap: int = 8,
    max_open_tokens: int = 2**23,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most `capacity` tokens.

    Returns one row per sequence: `sequence_id`, `ids` (little-endian uint32, unpadded) and `pieces`.

    Each document is its tokenized `text` followed by `end_id`. A document longer than `capacity` fills whole
    sequences first, and its remainder is packed like a short document. Each partition is packed as it is read,
    with no shuffle. At the end of a partition, or once its open windows exceed `max_open_tokens`, the emptiest
    windows are split to fill gaps in the others. Gaps smaller than `min_gap` are left unfilled, so
    `min_gap=capacity` never splits a document that fits in one sequence.

    A null or empty text produces only `end_id`. Every row is packed, including duplicates and rows with a null
    `doc_id`. Other columns are ignored, and empty input produces no sequences. Sequence ids are unique but not
    consecutive.
    """
    if capacity < 1 or min_gap < 1:
        raise ValueError("capacity and min_gap must be positive")
    texts = select_id_and_text(docs)
    packed = map_batches(
        texts,
        _pack_batches,
        SEQUENCES_SCHEMA,
        tokenizer_path,
        end_id,
        capacity,
        min_gap,
        max_open_tokens,
    )
    return packed.select(
        monotonically_increasing_id().alias("sequence_id"), "ids", "pieces"
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece: `sequence_id`, `doc_id`, `start`, `length`, `doc_tokens`, `offset` and its `ids`."""
    piece_token_ids = col("ids").substr(
        col("offset") * ID_BYTES + 1, col("length") * ID_BYTES
    )
    return sequences.select("sequence_id", inline("pieces"), "ids").withColumn(
        "ids", piece_token_ids
    )
