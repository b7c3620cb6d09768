"""Memory-bounded longest common subsequence (LCS) of two arbitrarily long lists of line hashes."""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator, Sequence

import numpy as np

from crowdtape.llm.arrays import sizes_to_offsets

MAX_ALIGNMENT_CELLS = 2**26


def _iter_lcs_bit_rows(left: Sequence[int], right: Sequence[int]) -> Iterator[int]:
    """Yield a bit vector per line of `right`, where bit `i` is 0 if including `left[i]` extends the LCS so far.

    Uses the bit-parallel recurrence of Crochemore et al. (2001).
    """
    positions: dict[int, list[int]] = defaultdict(list)
    for i, line in enumerate(left):
        positions[line].append(i)
    frequent_masks = {
        line: sum(1 << i for i in indices)
        for line, indices in positions.items()
        if len(indices) > 16
    }
    row = full_mask = (1 << len(left)) - 1
    for line in right:
        matched = row & (
            frequent_masks.get(line) or sum(1 << i for i in positions[line])
        )
        row = ((row + matched) | (row - matched)) & full_mask
        yield row


def _compute_lcs_lengths(left: Sequence[int], right: Sequence[int]) -> np.ndarray:
    """Return the LCS length between `right` and each prefix of `left`."""
    (row,) = deque(_iter_lcs_bit_rows(left, right), maxlen=1)
    bits = np.unpackbits(
        np.frombuffer(row.to_bytes(len(left) // 8 + 1, "little"), np.uint8),
        bitorder="little",
    )
    return sizes_to_offsets(bits[: len(left)] == 0)


def find_lcs_indices(
    left: Sequence[int], right: Sequence[int], max_cells: int = MAX_ALIGNMENT_CELLS
) -> list[int]:
    """Return the indices in `left` of an LCS with `right`. Large inputs are split recursively (Hirschberg, 1975)."""
    if len(right) > 1 and len(left) * len(right) > max_cells:
        head = right[: len(right) // 2]
        tail = right[len(right) // 2 :]
        split = int(
            np.argmax(
                _compute_lcs_lengths(left, head)
                + _compute_lcs_lengths(left[::-1], tail[::-1])[::-1]
            )
        )
        return find_lcs_indices(left[:split], head, max_cells) + [
            split + i for i in find_lcs_indices(left[split:], tail, max_cells)
        ]
    indices, end = [], len(left)
    for line, row in zip(right[::-1], list(_iter_lcs_bit_rows(left, right))[::-1]):
        end = (~row & ((1 << end) - 1)).bit_length()
        if end and left[end - 1] == line:
            end -= 1
            indices.append(end)
    return indices[::-1]
