"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) within a single partition.

Multikey quicksort orders most suffixes by their first few bytes. Groups still tied at that depth
have long common prefixes, on which quicksort is slow, so they are sorted with blind tries instead.
Each step is vectorized across all groups.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm.arrays import lengths_to_offsets, sliding_uint64, find_run_offsets

SHALLOW_BYTES = 16
_COMPARISON_CHUNK_SIZE = 4096


def suffix_ranks(
    data: np.ndarray, starts: np.ndarray, buckets: np.ndarray, length: int
) -> np.ndarray:
    """Rank suffixes by bucket and then by their first ``length`` bytes.

    A rank is the number of strictly smaller suffixes, so ties share a rank and sorting by rank
    gives the suffix array. Every suffix must have at least ``length`` bytes.
    """
    sizes = np.bincount(buckets)
    ranks = lengths_to_offsets(sizes)[buckets]
    # Each group's last element is its pivot, so randomize to avoid the worst case on sorted input.
    tied = np.random.default_rng(0).permutation(np.flatnonzero(sizes[buckets] > 1))
    shallow_depth = min(SHALLOW_BYTES, length // 8 * 8)
    if shallow_depth:
        tied = _multikey_quicksort(
            data, starts, ranks, tied, buckets[tied], shallow_depth
        )
    if shallow_depth < length and len(tied):
        _blind_trie_sort(
            data, starts + shallow_depth, ranks, tied, length - shallow_depth
        )
    return ranks


def _multikey_quicksort(
    data: np.ndarray,
    starts: np.ndarray,
    ranks: np.ndarray,
    active: np.ndarray,
    groups: np.ndarray,
    max_depth: int,
) -> np.ndarray:
    """Refine ``ranks`` in place up to ``max_depth`` bytes and return the suffixes still tied.

    Each group is partitioned three ways around an eight-byte pivot. Only the partition equal to the
    pivot advances to the next eight bytes.
    """
    keys_at = sliding_uint64(data, ">")
    depths = np.zeros(len(active), np.int8)
    deep_ties = [active[:0]]
    while len(active):
        keys = keys_at[starts[active] + depths].astype(np.uint64)
        pivots = np.empty(groups.max() + 1, np.uint64)
        pivots[groups] = keys
        pivot_keys = pivots[groups]
        is_equal = keys == pivot_keys
        is_greater = keys > pivot_keys
        partitions = 3 * groups + (is_equal + 2 * is_greater.view(np.int8))
        sizes = np.bincount(partitions, minlength=3 * len(pivots))
        rank_offsets = np.zeros_like(sizes)
        rank_offsets[1::3], rank_offsets[2::3] = sizes[::3], sizes[::3] + sizes[1::3]
        ranks[active] += rank_offsets[partitions]
        depths += 8 * is_equal.view(np.int8)

        has_ties = sizes > 1
        is_tied = has_ties[partitions]
        deep_ties.append(active[is_tied & (depths == max_depth)])
        pending = np.flatnonzero(is_tied & (depths < max_depth))
        active = active[pending]
        depths = depths[pending]
        groups = np.cumsum(has_ties)[partitions[pending]] - 1
    return np.concatenate(deep_ties)


def _blind_trie_sort(
    data: np.ndarray,
    starts: np.ndarray,
    ranks: np.ndarray,
    pending: np.ndarray,
    length: int,
) -> None:
    """Refine the ranks of tied suffixes in place by building a blind trie for each group.

    A branch stores only the depth and byte at which it diverges from its parent. One suffix becomes
    the leaf of each new branch. The other suffixes on that branch skip directly to the leaf, and a
    single comparison with it finds where they diverge. Branches are numbered in traversal order, so
    the ranks are final once no suffixes are pending.
    """
    windows = sliding_window_view(data, length)
    leaves = np.empty(len(ranks), np.int64)
    while len(pending):
        nodes = ranks[pending]
        suffix_starts = starts[pending]
        leaves[nodes] = suffix_starts
        leaf_starts = leaves[nodes]
        depths = np.zeros(len(pending), np.int64)
        non_leaves = np.flatnonzero(leaf_starts != suffix_starts)
        for start in range(0, len(non_leaves), _COMPARISON_CHUNK_SIZE):
            chunk = non_leaves[start : start + _COMPARISON_CHUNK_SIZE]
            depths[chunk] = (
                windows[suffix_starts[chunk]] != windows[leaf_starts[chunk]]
            ).argmax(axis=1)
        suffix_byte = data[suffix_starts + depths]
        leaf_byte = data[leaf_starts + depths]

        # Traversal visits smaller branches on the way down to the leaf, larger ones on the way up.
        steps = np.where(suffix_byte < leaf_byte, depths, 2 * length - depths)
        steps[suffix_byte == leaf_byte] = length
        branches = (nodes * (2 * length + 1) + steps) * 256 + suffix_byte
        order = branches.argsort()
        node_offsets = find_run_offsets(nodes[order])
        branch_offsets = find_run_offsets(branches[order])
        sizes = np.diff(branch_offsets)
        pending = pending[order]
        node_starts = np.repeat(node_offsets[:-1], np.diff(node_offsets))
        ranks[pending] += np.repeat(branch_offsets[:-1], sizes) - node_starts
        pending = pending[np.repeat(sizes > 1, sizes) & (steps[order] != length)]
