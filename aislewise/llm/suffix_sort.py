"""Deep-shallow suffix sorting to a fixed depth, vectorised across all groups in a batch.

Multikey quicksort separates most suffixes within their first bytes. The remaining ties share long
prefixes, which would cost quicksort one pass per key, so they are sorted with blind tries instead.
See Manzini and Ferragina, "Engineering a lightweight suffix array construction algorithm", 2004.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from aislewise.llm.batches import (
    sliding_uint64,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)

_COMPARISON_BATCH_SIZE = 1 << 13


def sort_suffixes(
    data: bytes,
    starts: np.ndarray,
    groups: np.ndarray,
    depth: int,
    shallow_depth: int = 16,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort `starts` by group, then by the `depth` bytes of `data` at each offset.

    Return the suffix array and the start index of each run of equal suffixes within it.
    """
    by_group = np.argsort(groups, kind="stable")
    suffix_array = starts[by_group]
    is_run_start = np.zeros(len(starts), dtype=bool)
    group_starts = run_starts(groups[by_group])
    is_run_start[group_starts] = True
    shallow_depth = min(shallow_depth, depth - 1) // 8 * 8
    tied_ranges = _quicksort(
        data,
        suffix_array,
        is_run_start,
        group_starts,
        np.diff(group_starts, append=len(suffix_array)),
        shallow_depth,
    )
    _blind_trie_sort(
        data, suffix_array, is_run_start, *tied_ranges, shallow_depth, depth
    )
    return suffix_array, np.flatnonzero(is_run_start)


def _quicksort(
    data: bytes,
    suffix_array: np.ndarray,
    is_run_start: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    depth: int,
) -> np.ndarray:
    """Sort ranges of `suffix_array` in place by 8-byte keys; return those still tied at `depth`."""
    words = sliding_uint64(data, ">")
    prefix_lengths = np.zeros_like(starts)
    tied_ranges = []
    while True:
        tied_ranges.append(
            np.stack([starts, sizes])[:, (sizes > 1) & (prefix_lengths == depth)]
        )
        unsorted = (sizes > 1) & (prefix_lengths < depth)
        starts = starts[unsorted]
        sizes = sizes[unsorted]
        prefix_lengths = prefix_lengths[unsorted]
        if not len(starts):
            return np.concatenate(tied_ranges, axis=1)

        indices = concat_ranges(starts, sizes)
        group_ids = np.repeat(np.arange(len(starts)), sizes)
        suffixes = suffix_array[indices]
        offsets = lengths_to_offsets(sizes)[:-1]
        keys = words[suffixes + prefix_lengths[group_ids]].astype(np.uint64)
        a = keys[offsets]
        b = keys[offsets + sizes // 2]
        c = keys[offsets + sizes - 1]
        pivots = np.maximum(np.minimum(a, b), np.minimum(np.maximum(a, b), c))[
            group_ids
        ]
        partition_ids = 3 * group_ids + (keys >= pivots) + (keys > pivots)
        suffix_array[indices] = suffixes[np.argsort(partition_ids, kind="stable")]

        partition_sizes = np.bincount(partition_ids)
        partitions = np.flatnonzero(partition_sizes)
        sizes = partition_sizes[partitions]
        starts = indices[lengths_to_offsets(sizes)[:-1]]
        prefix_lengths = prefix_lengths[partitions // 3] + 8 * (partitions % 3 == 1)
        is_run_start[starts] = True


def _blind_trie_sort(
    data: bytes,
    suffix_array: np.ndarray,
    is_run_start: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    prefix_length: int,
    depth: int,
) -> None:
    """Sort, in place, ranges of `suffix_array` that share their first `prefix_length` bytes.

    A blind trie stores only the depth and outgoing byte of each branch. Each iteration adds one
    path to every trie and compares each suffix with just that path's leaf to find where it
    diverges. Suffixes that diverge along the same edge form a subtrie for the next iteration.
    """
    tails = np.frombuffer(data, np.uint8)[prefix_length:]
    width = depth - prefix_length
    while len(starts):
        indices = concat_ranges(starts, sizes)
        trie_ids = np.repeat(np.arange(len(starts)), sizes)
        suffixes = suffix_array[indices]
        leaves = suffix_array[starts + sizes // 2][trie_ids]
        branch_depth = _first_mismatch(
            sliding_window_view(tails, width), suffixes, leaves
        )
        byte = tails[suffixes + branch_depth]
        leaf_byte = tails[leaves + branch_depth]

        # In-order traversal visits smaller branches on the way down and larger ones on the way up.
        rank = np.select(
            [byte < leaf_byte, byte > leaf_byte],
            [branch_depth, 2 * width - branch_depth],
            width,
        )
        edge_keys = (trie_ids * (2 * width + 1) + rank) * 256 + byte
        order = np.argsort(edge_keys, kind="stable")
        suffix_array[indices] = suffixes[order]

        edge_starts = run_starts(edge_keys[order])
        is_run_start[indices[edge_starts]] = True
        sizes = np.diff(edge_starts, append=len(indices))
        unsorted = (sizes > 1) & (rank[order[edge_starts]] != width)
        starts = indices[edge_starts[unsorted]]
        sizes = sizes[unsorted]


def _first_mismatch(
    rows: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the first column where each pair of rows differs, or zero if they are equal."""
    mismatch = np.zeros_like(left)
    distinct = np.flatnonzero(left != right)
    for start in range(0, len(distinct), _COMPARISON_BATCH_SIZE):
        batch = distinct[start : start + _COMPARISON_BATCH_SIZE]
        mismatch[batch] = (rows[left[batch]] != rows[right[batch]]).argmax(axis=1)
    return mismatch
