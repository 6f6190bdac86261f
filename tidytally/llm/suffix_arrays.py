"""Suffix array and LCP array construction for a shard, and merging of sorted windows across shards."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable

import numpy as np

from tidytally.llm.arrays import sliding_uint64, run_starts

# Kasai's algorithm is vectorized across chunks of this many positions.
_STRETCH = 32


def build_suffix_array(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and each suffix's rank, using prefix doubling (Larsson and Sadakane, 2007).

    Suffixes are first grouped by their leading bytes. Each pass then sorts the suffixes that are still tied
    by the group of the suffix ``depth`` bytes ahead, which doubles the sorted prefix length.
    Singleton groups are already sorted and are skipped, so later passes only process repeated substrings.
    """
    size = len(data)
    index_bits = len(data).bit_length()
    depth = (61 - index_bits) // 8
    suffix_array = np.arange(size)
    tied = np.arange(size)
    # Include the unpadded length in the key so a suffix sorts before a longer one that continues with zero bytes.
    prefixes = sliding_uint64(data)[:size].byteswap() >> np.uint64(64 - 8 * depth)
    keys = prefixes.view(np.int64) << 3 | np.minimum(size - suffix_array, depth)
    key_bits = 8 * depth + 3
    # A group's ID is its 1-based start position in the suffix array. The trailing empty suffix is group 0.
    suffix_groups = np.zeros(size + 1, np.int64)
    suffixes = suffix_array
    while len(tied):
        keys, suffixes = _sort_by_key(keys, suffixes, key_bits, index_bits)
        is_start = run_starts(keys)
        group_ids = np.maximum.accumulate(tied * is_start) + 1
        suffix_array[tied], suffix_groups[suffixes] = suffixes, group_ids

        still_tied = np.flatnonzero(~(is_start & np.append(is_start[1:], True)))
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = group_ids[still_tied] << index_bits | suffix_groups[suffixes + depth]
        key_bits = 2 * index_bits
        depth *= 2
    return suffix_array, suffix_groups[:size] - 1


def _sort_by_key(
    keys: np.ndarray, values: np.ndarray, key_bits: int, value_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort both arrays by key. Pairs that fit in 64 bits are packed before sorting, which is much faster."""
    if key_bits + value_bits > 64:
        order = np.argsort(keys)
        return keys[order], values[order]
    packed = (keys << value_bits | values).view(np.uint64)
    packed.sort()
    return (
        packed >> np.uint64(value_bits),
        packed.view(np.int64) & (1 << value_bits) - 1,
    )


def build_lcp_array(
    data: bytes, suffix_array: np.ndarray, ranks: np.ndarray, max_length: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted suffix and its predecessor, up to ``max_length``.

    Follows Kasai et al. (2001): in text order, the LCP drops by at most one byte from one suffix to the next,
    so each comparison resumes from the previous LCP minus one.
    """
    size, blocks = len(data), sliding_uint64(data)
    predecessors = np.append(size, suffix_array)[ranks]
    lcp_by_position = np.zeros(size, np.int64)
    lcp = lcp_by_position[::_STRETCH].copy()
    for step in range(min(_STRETCH, size)):
        starts = np.arange(step, size, _STRETCH)
        prev_starts = predecessors[step::_STRETCH]
        max_lcp = np.minimum(size - np.maximum(starts, prev_starts), max_length)
        lcp = np.maximum(lcp[: len(starts)] - 1, 0)
        active = np.flatnonzero(lcp < max_lcp)
        while len(active):
            n_matched = lcp[active]
            diff_bits = (
                blocks[starts[active] + n_matched]
                ^ blocks[prev_starts[active] + n_matched]
            )
            lcp[active] = n_matched + (
                np.bitwise_count(~diff_bits & diff_bits - np.uint64(1)) >> 3
            )
            active = active[(diff_bits == 0) & (n_matched + 8 < max_lcp[active])]
        lcp_by_position[step::_STRETCH] = lcp = np.minimum(lcp, max_lcp)
    return lcp_by_position[suffix_array]


def merge_windows(
    runs: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge runs of sorted, distinct windows and their owner IDs, keeping the minimum owner ID per window.

    Runs are merged pairwise, using binary search to locate the windows of one run in the other.
    """
    queue = deque(runs)
    while len(queue) > 1:
        (windows, owners), (other_windows, other_owners) = (
            queue.popleft(),
            queue.popleft(),
        )
        positions = np.searchsorted(windows, other_windows)
        found = windows[np.minimum(positions, len(windows) - 1)] == other_windows
        owners = owners.copy()
        owners[positions[found]] = np.minimum(
            owners[positions[found]], other_owners[found]
        )
        insert_at = positions[~found]
        queue.append(
            (
                np.insert(windows, insert_at, other_windows[~found]),
                np.insert(owners, insert_at, other_owners[~found]),
            )
        )
    return queue[0]
