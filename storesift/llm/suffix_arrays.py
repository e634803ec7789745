"""Build suffix and longest common prefix (LCP) arrays, and merge sorted runs across shards."""

from collections.abc import Iterator

import numpy as np

from storesift.llm.arrays import uint64_windows, lengths_to_offsets, concat_ranges, runs

_INITIAL_DEPTH = 7
_LANE_LENGTH = 31


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Build the suffix array of a byte buffer using Larsson-Sadakane prefix doubling.

    Suffixes are first grouped by their leading bytes. Each pass doubles the prefix length by
    sorting every group on the rank of the suffix after its shared prefix. Singleton groups are
    already sorted and are skipped.
    """
    positions = suffixes = np.arange(len(data))
    suffix_array = np.empty_like(positions)
    rank = np.zeros(len(data) + 1, np.int64)
    # Store the length in the low byte so a short suffix sorts before one that continues with zeros.
    lengths = np.minimum(len(data) - positions, _INITIAL_DEPTH).view(np.uint64)
    keys = (uint64_windows(data)[:-1] << 8).byteswap() << 8 | lengths
    prefix_length = _INITIAL_DEPTH
    while len(positions):
        order = np.argsort(keys)
        suffix_array[positions] = suffixes = suffixes[order]
        group_starts, group_sizes = runs(keys[order])
        rank[suffixes] = group_ranks = np.repeat(
            positions[group_starts] + 1, group_sizes
        )
        tied = np.flatnonzero(np.repeat(group_sizes > 1, group_sizes))
        positions = positions[tied]
        suffixes = suffixes[tied]
        keys = group_ranks[tied] << 32 | rank[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, limit: int
) -> np.ndarray:
    """Return each suffix's LCP with its predecessor in `suffix_array`, capped at `limit` bytes.

    Kasai's algorithm visits suffixes in text order, where the LCP drops by at most one per step.
    This version is vectorised by splitting the text into lanes that advance in lockstep.
    """
    size, blocks = len(data), uint64_windows(data)
    predecessors = np.empty(size, np.int32)
    predecessors[suffix_array] = np.append(size, suffix_array)[:-1]
    permuted_lcp = np.empty(size, np.int32)
    length = np.zeros(size, np.int64)
    for step in range(_LANE_LENGTH):
        current = np.arange(step, size, _LANE_LENGTH)
        previous = predecessors[step::_LANE_LENGTH].copy()
        max_length = np.minimum(size - np.maximum(current, previous), limit)
        length = np.maximum(length[: len(current)] - 1, 0)
        active = np.flatnonzero(length < max_length)
        while len(active):
            n_matched = length[active]
            diff_bits = (
                blocks[current[active] + n_matched]
                ^ blocks[previous[active] + n_matched]
            )
            length[active] = n_matched = n_matched + (
                np.bitwise_count((diff_bits & -diff_bits) - 1) >> 3
            )
            active = active[(diff_bits == 0) & (n_matched < max_length[active])]
        permuted_lcp[step::_LANE_LENGTH] = length = np.minimum(length, max_length)
    return permuted_lcp[suffix_array]


def merge_runs(
    strings: np.ndarray, run_lengths: np.ndarray, runs_per_group: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merge each group's sorted runs, yielding the rows that duplicate a row of an earlier run.

    `strings` has one row of bytes per string, ordered by group and then by run. Each pass merges
    adjacent pairs of runs by binary search, across all groups at once. It yields the indices of
    the duplicate rows it dropped and the indices of the rows they match.
    """
    first_run = np.repeat(
        np.repeat(lengths_to_offsets(runs_per_group)[:-1], runs_per_group), run_lengths
    )
    last_run_idx = np.repeat(np.repeat(runs_per_group - 1, runs_per_group), run_lengths)
    run_idx = np.repeat(concat_ranges(0, runs_per_group), run_lengths)
    # Prefix each string with its run pair id so that a single search covers all pairs.
    prefixed = np.empty(
        len(strings), [("pair", ">u4"), ("bytes", np.uint8, strings.shape[1:])]
    )
    prefixed["bytes"] = strings
    keys = prefixed.view(f"S{prefixed.itemsize}")

    merged = np.arange(len(strings))
    for level in range(int(last_run_idx.max(initial=0)).bit_length()):
        merged = merged[last_run_idx[merged] >> level > 0]
        run = run_idx[merged] >> level
        prefixed["pair"][merged] = first_run[merged] + (run >> 1)
        left = merged[run & 1 == 0]
        right = merged[run & 1 == 1]
        search_keys = keys[right]
        insertion_points = np.searchsorted(keys[left], search_keys)
        candidates = left[np.minimum(insertion_points, len(left) - 1)]
        is_match = keys[candidates] == search_keys
        yield right[is_match], candidates[is_match]
        merged = np.insert(left, insertion_points[~is_match], right[~is_match])
