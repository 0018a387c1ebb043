"""Depth-limited suffix sorting, and hashing for partitioning suffixes across tasks."""

import numpy as np

from farelake.llm import texts as tx

# Number of positions processed at a time, small enough to fit in the CPU cache.
STRIDE = 1 << 15


def group_equal_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group suffixes by their first ``depth`` bytes using an MSD radix sort.

    Returns the indices into ``starts`` of suffixes that share that prefix with another, in suffix
    order, and the group bounds. Each radix digit is eight bytes. A pass sorts only the groups whose
    members differ in the next digit, and singleton groups are pruned.
    """
    windows = tx.uint64_windows(data, ">").astype(np.uint64)
    indices = np.arange(len(starts))
    starts = starts.copy()
    # Marks the first suffix of each group, plus an end sentinel.
    is_boundary = np.zeros(len(starts) + 1, bool)
    is_boundary[[0, -1]] = True
    for offset in range(0, depth, 8):
        digits = windows[offset:].take(starts) >> 8 * max(offset + 8 - depth, 0)
        bounds = np.flatnonzero(is_boundary)
        mismatches = np.flatnonzero((digits[1:] != digits[:-1]) & ~is_boundary[1:-1])
        groups_to_sort = np.flatnonzero(np.diff(np.searchsorted(mismatches, bounds)))
        sizes = np.diff(bounds)[groups_to_sort]
        members = tx.concat_ranges(bounds[groups_to_sort], sizes)
        sorted_members = members[_argsort_within_groups(digits[members], sizes)]
        indices[members], starts[members] = (
            indices[sorted_members],
            starts[sorted_members],
        )
        is_boundary[members[tx.run_bounds(digits[sorted_members])[:-1]]] = True

        is_unique = is_boundary[:-1] & is_boundary[1:]
        # Compaction costs an extra pass, so defer it until singletons are common or the sort ends.
        if is_unique.sum() * 4 > len(is_unique) or offset + 8 >= depth:
            indices = indices[~is_unique]
            starts = starts[~is_unique]
            is_boundary = is_boundary[np.append(~is_unique, True)]
    return indices, np.flatnonzero(is_boundary)


def _argsort_within_groups(digits: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return indices that sort each contiguous group, by sorting on digit, then stably on group."""
    order = np.argsort(digits)
    if len(sizes) < 2:
        return order
    ranks = np.repeat(np.arange(len(sizes)) << 32, sizes)[order] + np.arange(len(order))
    return order[np.sort(ranks) & 0xFFFFFFFF]


def window_hashes(
    data: np.ndarray, width: int, starts: np.ndarray | None = None
) -> np.ndarray:
    """Hash the ``width``-byte windows at ``starts``, or every full window by default."""
    windows = tx.uint64_windows(data).copy()
    hashes = np.uint64(0)
    positions = slice(len(data) - width + 1) if starts is None else starts
    for offset in range(0, width, 8):
        hashes += windows[offset:][positions] << 8 * max(offset + 8 - width, 0)
        hashes ^= hashes >> 29
        hashes *= tx.GOLDEN_RATIO
    return hashes


def compute_anchors(data: np.ndarray, depth: int) -> np.ndarray:
    """Return each ``depth``-byte window's minimizer: the minimum hash of its roughly half-length substrings.

    Equal windows have equal anchors, and about ``depth / 4`` consecutive windows share an anchor.
    """
    width = min(depth, 8 * max(1, depth // 16))
    num_substrings = depth - width + 1
    anchor_chunks = []
    for start in range(0, len(data) - depth + 1, STRIDE):
        min_hashes = window_hashes(data[start : start + STRIDE + depth - 1], width)
        covered = 1
        while covered < num_substrings:
            step = min(covered, num_substrings - covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        anchor_chunks.append(min_hashes)
    return np.concatenate(anchor_chunks)
