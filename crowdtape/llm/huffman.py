"""Vectorized canonical, length-limited Huffman coding of token ids."""

from __future__ import annotations

from functools import cached_property

import numpy as np

from crowdtape.llm.arrays import (
    sliding_byte_view,
    sizes_to_offsets,
    concat_ranges,
    find_run_starts,
)

# A code must fit in a 32-bit read that starts up to seven bits before it.
MAX_CODE_LENGTH = 24
LENGTH_BITS = 5


def compute_code_lengths(counts: np.ndarray, max_length: int) -> np.ndarray:
    """Compute the optimal code length for each id, limited to `max_length`. Ids that never occur get 0.

    Uses the package-merge algorithm of Larmore and Hirschberg (JACM 1990). When frequencies tie, the
    smaller id never gets the shorter code.
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_length <= MAX_CODE_LENGTH or len(used_ids) > 2**max_length:
        raise ValueError(
            f"Cannot code {len(used_ids)} ids in up to {max_length} bits (the most is {MAX_CODE_LENGTH})"
        )
    ids_by_frequency = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[ids_by_frequency].astype(np.int64)
    weights, leaf_masks = leaves[:0], []
    for _ in range(max_length):
        merged = np.concatenate([leaves, weights[:-1:2] + weights[1::2]])
        order = np.argsort(merged, kind="stable")
        weights = merged[order]
        leaf_masks.append(order < len(leaves))

    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(leaves) - 2, 1)
    for leaf_mask in reversed(leaf_masks):
        n_selected_leaves = int(leaf_mask[:n_selected].sum())
        lengths[ids_by_frequency[:n_selected_leaves]] += 1
        n_selected = 2 * (n_selected - n_selected_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code built from `lengths`, with codes ordered by length and then by id.

    Documents are byte-aligned and written most significant bit first. Every `stride` ids, a checkpoint records
    the bit offset from the document's start, so the segments between checkpoints can be decoded independently.
    """

    def __init__(self, lengths: np.ndarray, stride: int):
        self.lengths, self.stride = lengths, stride
        self._width = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        self._ids = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        self._spans = 1 << (self._width - lengths[self._ids].astype(np.int64))

    @cached_property
    def _patterns(self) -> np.ndarray:
        """The code for each id, left-aligned in a 64-bit word."""
        patterns = np.zeros(len(self.lengths), np.uint64)
        patterns[self._ids] = sizes_to_offsets(self._spans)[:-1].astype(
            np.uint64
        ) << np.uint64(64 - self._width)
        return patterns

    @cached_property
    def _table(self) -> np.ndarray:
        """The decoding table, which maps the next `_width` bits to the first encoded id and its code length."""
        return np.repeat(
            (self._ids << LENGTH_BITS | self.lengths[self._ids]).astype(np.uint32),
            self._spans,
        )

    def checkpoint_counts(self, n_tokens: np.ndarray) -> np.ndarray:
        """Return the number of checkpoints for each document, given its token count."""
        return -(-n_tokens // self.stride)

    def encode(
        self, ids: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode non-empty documents and return the bytes, the documents' byte boundaries and all checkpoints."""
        ids = ids.astype(np.intp)
        n_tokens = np.diff(bounds)
        unpadded_offsets = sizes_to_offsets(self.lengths.take(ids))
        byte_bounds = sizes_to_offsets((np.diff(unpadded_offsets[bounds]) + 7) // 8)
        bit_offsets = unpadded_offsets[:-1] + np.repeat(
            8 * byte_bounds[:-1] - unpadded_offsets[bounds[:-1]], n_tokens
        )

        # Merge the codes that start in the same 32-bit word; they may overflow into the next word.
        word_indices = bit_offsets >> 5
        run_starts = find_run_starts(word_indices)
        merged = np.bitwise_or.reduceat(
            self._patterns.take(ids) >> (bit_offsets & 31).view(np.uint64), run_starts
        )
        words = np.zeros(byte_bounds[-1] // 4 + 2, np.uint32)
        filled_indices = word_indices[run_starts]
        words[filled_indices] = merged >> np.uint64(32)
        words[filled_indices + 1] |= merged.astype(np.uint32)

        counts = self.checkpoint_counts(n_tokens)
        document_start = np.repeat(bounds[:-1], counts)
        checkpoints = (
            bit_offsets[document_start + self.stride * concat_ranges(0, counts)]
            - bit_offsets[document_start]
        )
        return (
            words.astype(">u4").view(np.uint8)[: byte_bounds[-1]],
            byte_bounds,
            checkpoints.astype("<u4"),
        )

    def decode(
        self,
        data: np.ndarray,
        n_bytes: np.ndarray,
        n_tokens: np.ndarray,
        offsets: np.ndarray,
    ) -> np.ndarray:
        """Decode documents to token ids from all checkpoint `offsets` at once, using one table lookup per id."""
        counts = self.checkpoint_counts(n_tokens)
        bit_offsets = np.repeat(8 * sizes_to_offsets(n_bytes)[:-1], counts) + offsets
        lookahead = sliding_byte_view(data, ">u4").astype(np.uint32)
        entries = np.empty((self.stride, len(bit_offsets)), np.uint32)
        for entry in entries:
            window = lookahead.take(bit_offsets >> 3, mode="clip") << (
                bit_offsets.astype(np.uint32) & 7
            )
            self._table.take(window >> (32 - self._width), out=entry, mode="clip")
            bit_offsets += entry & (2**LENGTH_BITS - 1)
        remaining = np.repeat(n_tokens, counts) - self.stride * concat_ranges(0, counts)
        return entries.T[np.arange(self.stride) < remaining[:, None]] >> LENGTH_BITS
