"""Vectorized word tokenization and hashing for batches of texts, without creating a Python object per word."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa

from crowdtape.llm.arrays import (
    sliding_byte_view,
    to_binary_array,
    sizes_to_offsets,
    byte_lengths,
    concat_ranges,
)

LOW_BYTE_MASKS = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_byte_class_table(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching `pattern` to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


NOT_SPACE = build_byte_class_table(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = build_byte_class_table(rb"[0-9A-Za-z\x80-\xFF]")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class TokenizedTexts:
    """A batch of ASCII-lowercased texts split into words: runs of bytes in `word_byte_table`. Null texts have no words.

    `data` holds the concatenated texts with a newline on both sides of each. Word `i` spans `sizes[i]` bytes from
    offset `starts[i]`, and text `j` spans `counts[j]` words from index `bounds[j]`.
    """

    def __init__(self, texts: pa.Array, word_byte_table: bytes):
        self._word_bytes = word_byte_table
        self._raw = b"\n".join(
            [b"", *texts.cast(pa.large_binary()).fill_null(b"").to_pylist(), b""]
        ).lower()
        self.data = np.frombuffer(self._raw, np.uint8)
        is_word_byte = np.frombuffer(self._raw.translate(word_byte_table), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self.starts = boundaries[::2] + 1
        self.sizes = boundaries[1::2] - boundaries[::2]
        self.bounds = np.searchsorted(
            self.starts, sizes_to_offsets(byte_lengths(texts) + 1)
        )
        self.counts = np.diff(self.bounds)

    def strings(self) -> pa.Array:
        """Return all words in order as a binary array."""
        delimiters = bytes(byte for byte in range(256) if not self._word_bytes[byte])
        return to_binary_array(
            np.frombuffer(self._raw.translate(None, delimiters), np.uint8),
            sizes_to_offsets(self.sizes),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        uint64_view = sliding_byte_view(self.data, "<u8")
        hashes = mix64(
            uint64_view[self.starts] & LOW_BYTE_MASKS.take(self.sizes, mode="clip")
        )
        hashes += self.sizes.view(np.uint64) * HASH_MULTIPLIER
        long_word_indices = np.flatnonzero(self.sizes > 8)
        tail_chunk_counts = (self.sizes[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, tail_chunk_counts)
        chunk_offsets = 8 * concat_ranges(1, tail_chunk_counts)
        tail_chunks = uint64_view[
            self.starts[word_indices] + chunk_offsets
        ] & LOW_BYTE_MASKS.take(self.sizes[word_indices] - chunk_offsets, mode="clip")
        hashes[long_word_indices] += np.add.reduceat(
            mix64(mix64(tail_chunks) + chunk_offsets.view(np.uint64)),
            sizes_to_offsets(tail_chunk_counts)[:-1],
        )
        return mix64(hashes)
