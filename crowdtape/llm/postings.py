"""Build a positional inverted index segment and run phrase searches against it."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crowdtape.llm.arrays import (
    slice_by_size,
    sizes_to_offsets,
    to_list_array,
    parent_indices,
    concat_ranges,
)
from crowdtape.llm.words import ALPHANUMERIC, TokenizedTexts

SEGMENT_SCHEMA = "doc_ids array<long>, n_words array<long>, terms binary, frequencies binary, positions binary"
NO_TERM = -1
CANDIDATE_BATCH_SIZE = 2**19


def build_inverted_segment(doc_ids: pa.Array, texts: pa.Array) -> list:
    """Build the columns of one index segment. Word positions run consecutively across its documents.

    `terms` is space-delimited. `positions` concatenates each term's sorted posting list, and `frequencies` holds
    the length of each list.
    """
    words = TokenizedTexts(texts, ALPHANUMERIC)
    encoded = words.strings().dictionary_encode()
    term_ids = encoded.indices.to_numpy().astype(np.int64)
    postings = np.sort(term_ids << 32 | np.arange(len(term_ids)))
    list_offsets = sizes_to_offsets([len(texts)])
    return [
        to_list_array(doc_ids, list_offsets),
        to_list_array(words.counts, list_offsets),
        pc.binary_join(
            to_list_array(
                encoded.dictionary, sizes_to_offsets([len(encoded.dictionary)])
            ),
            b" ",
        ),
        [np.bincount(term_ids).astype("<u4").tobytes()],
        [postings.astype("<u4").tobytes()],
    ]


@dataclass(frozen=True)
class Phrases:
    """Distinct word windows (n-grams) of benchmark items, stored as rows of term ids padded with NO_TERM.

    Window `w` belongs to the items `item_ids[items[item_bounds[w]:item_bounds[w + 1]]]`.
    """

    terms: pa.Array
    windows: np.ndarray
    item_ids: pa.Array
    items: np.ndarray
    item_bounds: np.ndarray

    @classmethod
    def of(cls, item_ids: pa.Array, texts: pa.Array, window_words: int) -> Phrases:
        """Extract sliding windows of `window_words` words. A shorter text yields one window unless it has no words."""
        words = TokenizedTexts(texts, ALPHANUMERIC)
        encoded = words.strings().dictionary_encode()
        window_counts = np.where(
            words.counts > 0, np.maximum(words.counts - window_words + 1, 1), 0
        )
        item_idx = parent_indices(window_counts)
        positions = concat_ranges(words.bounds[:-1], window_counts)[
            :, None
        ] + np.arange(window_words)
        padded = np.append(encoded.indices.to_numpy(), NO_TERM)
        all_windows = padded[
            np.where(positions < words.bounds[item_idx + 1, None], positions, -1)
        ]
        windows, window_idx = np.unique(all_windows, axis=0, return_inverse=True)
        pairs = np.unique(window_idx.ravel() << 32 | item_idx)
        return cls(
            encoded.dictionary,
            windows,
            item_ids,
            pairs & 0xFFFFFFFF,
            sizes_to_offsets(np.bincount(pairs >> 32)),
        )


class PostingLists:
    """A segment's posting lists for the query terms, stored as one sorted array of `term_id << 32 | position`."""

    def __init__(self, segment: pa.StructScalar, terms: pa.Array):
        self.doc_bounds = sizes_to_offsets(segment["n_words"].values.to_numpy())
        frequencies = np.frombuffer(segment["frequencies"].as_buffer(), "<u4")
        segment_terms = pc.split_pattern(segment["terms"], b" ").values
        query_idx = (
            pc.index_in(segment_terms, value_set=terms).fill_null(NO_TERM).to_numpy()
        )
        matched = np.flatnonzero(query_idx != NO_TERM)
        starts, self._counts = np.zeros((2, len(terms)), np.int64)
        starts[query_idx[matched]], self._counts[query_idx[matched]] = (
            sizes_to_offsets(frequencies)[matched],
            frequencies[matched],
        )
        positions = np.frombuffer(segment["positions"].as_buffer(), "<u4")[
            concat_ranges(starts, self._counts)
        ]
        # The trailing sentinel key handles searches that run past either end of the array.
        self._keys = np.append(parent_indices(self._counts) << 32 | positions, 2**62)
        self._starts = sizes_to_offsets(self._counts)

    def _next(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after its position, or a value far past the segment if none."""
        return self._keys[np.searchsorted(self._keys, (term_ids << 32) + positions)] - (
            term_ids << 32
        )

    def _previous(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's last occurrence before its position, or -1 if none."""
        previous_keys = self._keys[
            np.searchsorted(self._keys, (term_ids << 32) + positions) - 1
        ]
        return np.where(previous_keys >> 32 == term_ids, previous_keys & 0xFFFFFFFF, -1)

    def occurrences(
        self, windows: np.ndarray, slop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield arrays of (window index, first position, last position) for phrase matches.

        A match has the window's terms in order within one document, with at most `slop` extra words between them.

        Candidates come from each window's rarest term. The other posting lists, offset by their distance from that
        term, filter the candidates in ascending frequency order, so a common word's list is probed but never scanned.
        """
        frequencies = np.where(
            windows == NO_TERM, 2**62, self._counts.take(windows, mode="clip")
        )
        eligible_idx = np.flatnonzero(frequencies.min(axis=1) > 0)
        windows = windows[eligible_idx]
        rarest_first = np.argsort(frequencies[eligible_idx], axis=1, kind="stable")
        anchor_terms = windows[np.arange(len(windows)), rarest_first[:, 0]]
        for chunk in slice_by_size(self._counts[anchor_terms], CANDIDATE_BATCH_SIZE):
            counts = self._counts[anchor_terms[chunk]]
            window_idx = chunk.start + parent_indices(counts)
            positions = (
                self._keys[concat_ranges(self._starts[anchor_terms[chunk]], counts)]
                & 0xFFFFFFFF
            )
            for rank in range(1, windows.shape[1]):
                offsets = rarest_first[window_idx, rank]
                term_ids = windows[window_idx, offsets]
                expected = positions + offsets - rarest_first[window_idx, 0]
                is_candidate = (term_ids == NO_TERM) | (
                    self._next(term_ids, expected - slop) <= expected + slop
                )
                window_idx = window_idx[is_candidate]
                positions = positions[is_candidate]
            first, last = self._tightest_span(
                windows, window_idx, rarest_first[window_idx, 0], positions
            )
            is_match = (first >= 0) & (
                last - first < (windows != NO_TERM).sum(axis=1)[window_idx] + slop
            )
            is_match &= self.document_at(first) == self.document_at(last)
            yield eligible_idx[window_idx[is_match]], first[is_match], last[is_match]

    def _tightest_span(
        self,
        windows: np.ndarray,
        window_idx: np.ndarray,
        anchor_offsets: np.ndarray,
        positions: np.ndarray,
    ):
        """Find the shortest span by expanding from the anchor term to the nearest occurrence of each remaining term."""
        first, last = positions.copy(), positions.copy()
        for offset in range(windows.shape[1]):
            after = (
                (offset > anchor_offsets)
                & (windows[window_idx, offset] != NO_TERM)
                & (last < 2**31)
            )
            last[after] = self._next(
                windows[window_idx[after], offset], last[after] + 1
            )
        for offset in reversed(range(windows.shape[1])):
            before = offset < anchor_offsets
            first[before] = self._previous(
                windows[window_idx[before], offset], first[before]
            )
        return first, last

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the segment-local index of the document containing each position."""
        return np.searchsorted(self.doc_bounds, positions, "right") - 1


def find_passages(
    postings: PostingLists, phrases: Phrases, slop: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Merge each item's overlapping matches into passages, yielding (item index, first position, last position) arrays."""
    for window_idx, first, last in postings.occurrences(phrases.windows, slop):
        item_counts = np.diff(phrases.item_bounds)[window_idx]
        for chunk in slice_by_size(item_counts, CANDIDATE_BATCH_SIZE):
            item_keys = (
                phrases.items[
                    concat_ranges(
                        phrases.item_bounds[window_idx[chunk]], item_counts[chunk]
                    )
                ]
                << 32
            )
            starts, ends = (
                np.sort(item_keys | np.repeat(endpoint[chunk], item_counts[chunk]))
                for endpoint in (first, last)
            )
            is_disjoint = starts[1:] > ends[:-1]
            starts = starts[np.append(True, is_disjoint)]
            ends = ends[np.append(is_disjoint, True)]
            yield starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF
