"""Build shingle sets and bottom-k sketches, and compare a bounded tile of them within a single task."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from crowdtape.llm.arrays import sizes_to_offsets, distinct, concat_ranges, segment_sums
from crowdtape.llm.words import NOT_SPACE, TokenizedTexts, mix64


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two texts are near-duplicates if their sets of `shingle_words`-word shingles have a Jaccard similarity of at
    least `percent` percent.

    A set's sketch is its `sketch_size` smallest hashes. Sketches are only used to prune candidate pairs, with a
    false negative rate of at most `miss_rate` for a pair exactly at the threshold.
    """

    percent: int = 80
    shingle_words: int = 5
    sketch_size: int = 64
    miss_rate: float = 1e-9

    def __post_init__(self):
        if (
            not 0 < self.percent <= 100
            or self.shingle_words < 1
            or self.slack >= self.sketch_size
        ):
            raise ValueError(
                "percent must be 1 to 100, and the sketch large enough for it and the miss rate"
            )

    @cached_property
    def slack(self) -> int:
        """Maximum number of unshared values in the union sketch of two near-duplicates, from a binomial tail bound."""
        size = self.sketch_size
        mismatch_prob = 1 - self.percent / 100
        tail_prob = 0.0
        for count in range(size, 0, -1):
            tail_prob += (
                math.comb(size, count)
                * mismatch_prob**count
                * (1 - mismatch_prob) ** (size - count)
            )
            if tail_prob > self.miss_rate:
                return count
        return 0

    @cached_property
    def least_overlaps(self) -> np.ndarray:
        """Minimum sketch overlap required of a near-duplicate, indexed by set size.

        The last entry applies to all larger sets. Small sets get less slack because they can differ from a
        near-duplicate by only a few shingles in total.
        """
        sizes = np.arange(
            max(
                self.sketch_size,
                self.slack * self.percent // max(100 - self.percent, 1),
            )
            + 2
        )
        slack = np.minimum(self.slack, sizes * (100 - self.percent) // self.percent)
        return np.maximum(np.minimum(sizes, self.sketch_size) - slack, 1)


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes. A text shorter than a shingle counts as one."""
    words = TokenizedTexts(texts, NOT_SPACE)
    hashes = words.hashes()
    hashes_by_width = [hashes]
    for width in range(1, shingle_words):
        hashes_by_width.append(
            mix64(hashes_by_width[-1][:-1] * np.uint64(3) + hashes[width:])
        )

    shingle_sets = []
    for start, count in zip(words.bounds.tolist(), words.counts.tolist()):
        width = max(min(count, shingle_words), 1)
        shingle_sets.append(
            distinct(
                hashes_by_width[width - 1][start : start + count - width + 1].view(
                    np.int64
                )
            )
        )
    return shingle_sets


class Tile:
    """A batch of sorted, non-empty sets, dictionary-encoded for one-to-many comparison."""

    def __init__(
        self, values: np.ndarray, sizes: np.ndarray, similarity: SimilarityConfig
    ):
        unique_values, self._values, frequencies = np.unique(
            values, return_inverse=True, return_counts=True
        )
        self._sharable = segment_sums(
            frequencies[self._values] > 1, sizes_to_offsets(sizes)
        )
        self._sizes = sizes
        self._starts = sizes_to_offsets(sizes)[:-1]
        self._similarity = similarity
        self._places = np.arange(similarity.sketch_size, dtype=np.int32)
        bottom_k = self._values.take(self._starts[:, None] + self._places, mode="clip")
        self._sketches = np.where(
            self._places < sizes[:, None], bottom_k, len(unique_values)
        )
        self._least_overlap = similarity.least_overlaps.take(sizes, mode="clip")
        self._rank_in_probe = np.full(len(unique_values) + 1, -1, np.int32)

    def near_copies(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates that are near-duplicates of `probe`.

        Candidates are pruned by an upper bound on their overlap (the number of values that also occur in other
        sets) and then by their sketches. The rest are verified against the full sets.
        """
        probe_size = self._sizes[probe]
        candidate_sizes = self._sizes[candidates]
        percent = self._similarity.percent
        probe_values = self._values[self._starts[probe] :][:probe_size]
        self._rank_in_probe[probe_values] = np.arange(probe_size)
        max_overlap = np.minimum(self._sharable[probe], self._sharable[candidates])
        candidates = candidates[
            100 * max_overlap >= percent * (probe_size + candidate_sizes - max_overlap)
        ]
        min_sketch_overlap = np.maximum(
            self._least_overlap[probe], self._least_overlap[candidates]
        )
        candidates = candidates[
            self._shared_in_union_sketch(candidates) >= min_sketch_overlap
        ]
        overlap = self._shared_in_full(candidates)
        self._rank_in_probe[probe_values] = -1
        return candidates[
            100 * overlap >= percent * (probe_size + self._sizes[candidates] - overlap)
        ]

    def _shared_in_union_sketch(self, candidates: np.ndarray) -> np.ndarray:
        """Count the shared values among the k smallest of each union. Dividing by k estimates Jaccard similarity."""
        ranks = self._rank_in_probe.take(self._sketches[candidates])
        is_shared = ranks >= 0
        union_ranks = (
            ranks + self._places - (is_shared.cumsum(axis=1, dtype=np.int32) - 1)
        )
        return (is_shared & (union_ranks < len(self._places))).sum(axis=1)

    def _shared_in_full(self, candidates: np.ndarray) -> np.ndarray:
        values = self._values.take(
            concat_ranges(self._starts[candidates], self._sizes[candidates])
        )
        return segment_sums(
            self._rank_in_probe.take(values) >= 0,
            sizes_to_offsets(self._sizes[candidates]),
        )

    def spanning_links(
        self, probe_mask: np.ndarray, target_mask: np.ndarray, labels: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield spanning forest edges that connect each probe to its near-duplicates among the targets.

        Sets with the same label are already in one connected component and are not compared, so there are fewer
        edges than sets.
        """
        labels = labels.copy()
        target_mask = target_mask.copy()
        for probe in np.flatnonzero(probe_mask):
            target_mask[probe] = False
            if len(
                candidates := np.flatnonzero(target_mask & (labels != labels[probe]))
            ):
                duplicates = self.near_copies(probe, candidates)
                merged_labels, first_idx = np.unique(
                    labels[duplicates], return_index=True
                )
                labels[np.isin(labels, merged_labels)] = labels[probe]
                yield from ((probe, duplicate) for duplicate in duplicates[first_idx])
