"""Document-level statistics that separate prose from low-quality text, transformed to be approximately normal."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from crowdtape.llm.arrays import distinct, flatten_bytes, parent_indices, segment_sums
from crowdtape.llm.words import NOT_SPACE, TokenizedTexts, build_byte_class_table, mix64

BYTE_CLASSES = {
    "capitals": build_byte_class_table(rb"[A-Z]"),
    "digits": build_byte_class_table(rb"[0-9]"),
    "stops": build_byte_class_table(rb"[.,;?]"),
    "symbols": build_byte_class_table(rb"[^\sA-Za-z0-9\x80-\xFF.,;?:'\"()-]"),
}
READABLE_BYTES = build_byte_class_table(rb"[A-Za-z0-9\x80-\xFF]")
NON_NEWLINE_BYTES = build_byte_class_table(rb"[^\n]")
SHORT_WORD_BYTES = 3

STATISTICS = (
    "words",
    "word_length",
    *BYTE_CLASSES,
    "short_words",
    "unreadable_words",
    "words_ending_in_symbols",
    "doubled_words",
    "repeated_words",
    "repeated_pairs",
    "repeated_lines",
)


def _byte_class_mask(data: np.ndarray, class_table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(class_table), bool)


def _count_repeats(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Count duplicate hashes within each text, excluding first occurrences."""
    keys = distinct(
        parent_indices(counts) << 40 | (hashes >> np.uint64(24)).view(np.int64)
    )
    return counts - np.bincount(keys >> 40, minlength=len(counts))


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of STATISTICS per text, treating null as empty.

    Sizes use a log1p transform, and ratios use an arcsine square root transform.
    """
    data, offsets = flatten_bytes(texts)
    words = TokenizedTexts(texts, NOT_SPACE)
    lines = TokenizedTexts(texts, NON_NEWLINE_BYTES)
    hashes = words.hashes()
    previous_hashes = np.roll(hashes, 1)
    previous_hashes[words.bounds[:-1][words.counts > 0]] = 0

    byte_class_counts = [
        segment_sums(_byte_class_mask(data, class_table), offsets)
        for class_table in BYTE_CLASSES.values()
    ]
    word_feature_counts = [
        segment_sums(words.sizes <= SHORT_WORD_BYTES, words.bounds),
        segment_sums(
            ~_byte_class_mask(words.data[words.starts], READABLE_BYTES), words.bounds
        ),
        segment_sums(
            _byte_class_mask(
                words.data[words.starts + words.sizes - 1], BYTE_CLASSES["symbols"]
            ),
            words.bounds,
        ),
        segment_sums(hashes == previous_hashes, words.bounds),
        _count_repeats(hashes, words.counts),
        _count_repeats(mix64(previous_hashes) + hashes, words.counts),
    ]
    n_words = np.maximum(words.counts, 1)
    ratios = [
        *(count / np.maximum(np.diff(offsets), 1) for count in byte_class_counts),
        *(count / n_words for count in word_feature_counts),
        _count_repeats(lines.hashes(), lines.counts) / np.maximum(lines.counts, 1),
    ]
    sizes = [words.counts, segment_sums(words.sizes, words.bounds) / n_words]
    return np.column_stack([*np.log1p(sizes), *np.arcsin(np.sqrt(ratios))])
