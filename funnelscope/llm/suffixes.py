"""In-memory suffix, LCP and longest previous factor (LPF) arrays for aligned byte strings.

``lcp[i]`` is always the length of the longest common prefix of suffixes ``i - 1`` and ``i`` in
sorted order, and ``lcp[0]`` is 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from funnelscope.llm.arrays import change_mask


def column_suffix_arrays(
    matrix: np.ndarray, buckets: np.ndarray, last_column: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (column, suffix array, LCP array) for each column from ``last_column`` down to 0.

    Suffixes are sorted within buckets. Only those starting at ``last_column`` are compared in full.
    Each earlier column's order is induced from the next column's by a stable sort on a single byte.
    """
    suffixes = np.ascontiguousarray(matrix[:, last_column:])
    order = np.argsort(suffixes.view(f"S{suffixes.shape[1]}").ravel(), kind="stable")
    order = order[np.argsort(buckets[order], kind="stable")]
    mismatches = suffixes[order[1:]] != suffixes[order[:-1]]
    lcp = np.append(
        0,
        np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), suffixes.shape[1]),
    )
    lcp = (lcp * ~change_mask(buckets[order])).astype(np.int32)
    yield last_column, order, lcp

    columns = np.ascontiguousarray(matrix[:, :last_column].T)
    bucket_keys = buckets[order] << 8
    for column in reversed(range(last_column)):
        keys = bucket_keys | columns[column].take(order)
        sort_idx = np.argsort(keys, kind="stable")
        order = order.take(sort_idx)
        lcp = (lcp_between(lcp, sort_idx) + 1) * ~change_mask(keys.take(sort_idx))
        yield column, order, lcp


def lcp_between(lcp: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return the LCP of each suffix in ``ranks`` with the previous one. Valid where ranks ascend."""
    zero = np.zeros(1, lcp.dtype)
    return np.concatenate(
        [zero, np.minimum.reduceat(np.concatenate([lcp, zero]), ranks + 1)[:-1]]
    )


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sorted suffix's LPF length and the rank of the earlier suffix it matches.

    The best earlier match is the nearest suffix with a smaller position on either side in suffix
    order (Crochemore and Ilie, "Computing Longest Previous Factor in Linear Time and
    Applications", 2008). The rank is undefined where the length is 0.
    """
    prev_lcp, prev_ranks = _previous_smaller(positions, lcp)
    next_lcp, next_ranks = _previous_smaller(
        positions[::-1].copy(), np.append(lcp[:1], lcp[:0:-1])
    )
    next_lcp = next_lcp[::-1]
    next_ranks = len(positions) - 1 - next_ranks[::-1]
    return np.maximum(prev_lcp, next_lcp), np.where(
        prev_lcp >= next_lcp, prev_ranks, next_ranks
    )


def _previous_smaller(
    positions: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find the nearest preceding suffix with a smaller position and return its LCP and rank."""
    lengths = lcp.copy()
    ranks = np.arange(-1, len(positions) - 1)
    pending = np.flatnonzero((lcp[1:] > 0) & (positions[:-1] >= positions[1:])) + 1
    if not len(pending):
        return lengths, ranks

    # Sparse table: minimum position and LCP over the 1, 2, 4, ... suffixes ending at each rank.
    levels = []
    block = np.stack([positions, lcp])
    size = 1
    while block[1].any():
        levels.append((size, block))
        block = block.copy()
        np.minimum(block[:, size:], levels[-1][1][:, :-size], out=block[:, size:])
        size *= 2

    query_position = positions[pending]
    cursor = ranks[pending]
    match_length = lengths[pending]
    for size, (min_position, min_lcp) in reversed(levels):
        block_lcp = min_lcp.take(cursor)
        skip_idx = np.flatnonzero(
            (block_lcp > 0) & (min_position.take(cursor) >= query_position)
        )
        match_length[skip_idx] = np.minimum(match_length[skip_idx], block_lcp[skip_idx])
        cursor[skip_idx] -= size
    lengths[pending], ranks[pending] = (
        match_length * (positions[cursor] < query_position),
        cursor,
    )
    return lengths, ranks
