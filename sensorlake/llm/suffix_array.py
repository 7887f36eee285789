"""Suffix array construction by two-stage sorting (Itoh and Tanaka, 1999; Ko and Aluru, 2003).

Only S-type suffixes (those smaller than their successors) are sorted directly. A single scan over
the first-byte buckets then induces the order of the remaining, L-type suffixes.
"""

import numpy as np

from sensorlake.llm.arrays import (
    counts_to_offsets,
    key_change_mask,
    uint64_windows,
    run_starts,
)

# A rank, a sort key and a suffix index are packed into one 64-bit word.
FIELD_BITS = 21
MAX_BYTES = (1 << FIELD_BITS) - 1


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return suffix start offsets in lexicographic byte order, with prefixes sorting first."""
    if len(data) > MAX_BYTES:
        raise ValueError(f"One suffix array holds at most {MAX_BYTES} bytes")
    if not len(data):
        return np.zeros(0, np.int64)
    is_s_type = _is_smaller_than_successor(data)
    return _induced_sort(
        data, is_s_type, _sort_directly(data, np.flatnonzero(is_s_type))
    )


def adjacent_common_prefixes(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted suffix and the previous one.

    If two adjacent suffixes stay adjacent after dropping a shared first byte, their LCP decreases
    by one. Only the other pairs are compared (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    size = len(data)
    byte_windows = uint64_windows(data)
    previous_suffix = np.empty(size, np.int64)
    previous_suffix[order] = np.append(size, order)[:-1]
    is_reducible = np.zeros(size, bool)
    is_reducible[1:] = (np.diff(previous_suffix) == 1) & (
        data[:-1] == data.take(previous_suffix[:-1], mode="clip")
    )

    match_end = np.zeros(size, np.int64)
    starts = np.flatnonzero(~is_reducible)
    left, right = starts, previous_suffix[starts]
    while len(starts):
        diff_bits = byte_windows[left] ^ byte_windows[right]
        matched_bytes = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        matched_bytes = np.minimum(matched_bytes, size - np.maximum(left, right))
        match_end[starts] = left + matched_bytes
        active = np.flatnonzero(matched_bytes == 8)
        starts = starts[active]
        left = left[active] + 8
        right = right[active] + 8
    return np.maximum.accumulate(match_end)[order] - order


def _is_smaller_than_successor(data: np.ndarray) -> np.ndarray:
    """Return the S-type mask. A run of equal bytes is all S-type if the next byte is larger."""
    starts = run_starts(data)
    run_values = data[starts]
    return np.repeat(
        np.append(run_values[:-1] < run_values[1:], False),
        np.diff(starts, append=len(data)),
    )


def _sort_directly(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Stage one: sort the S-type suffixes by their leading bytes, then by prefix doubling.

    Once tied suffixes match up to their next S-type suffixes, those determine their order.
    """
    byte_windows = uint64_windows(data, ">")
    gaps = np.diff(starts, append=len(data))
    order = np.arange(len(starts))
    # Ranks are 1-based. The trailing 0 is a sentinel for any position past the last suffix.
    rank = np.zeros(len(starts) + 1, np.int64)

    def refine_ranks(
        positions: np.ndarray, suffix_ids: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Sort whole groups of tied `positions` by `keys` and return the positions still tied."""
        packed = (rank[suffix_ids] << FIELD_BITS | keys) << FIELD_BITS | suffix_ids
        packed.sort()
        order[positions] = suffix_ids = packed & MAX_BYTES
        is_group_start = key_change_mask(packed >> FIELD_BITS)
        rank[suffix_ids] = np.maximum.accumulate(positions * is_group_start) + 1
        return positions[
            np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        ]

    def refine_by_bytes(
        positions: np.ndarray, depth: int, num_bytes: int
    ) -> np.ndarray:
        suffix_ids = order[positions]
        leading_bytes = byte_windows[
            np.minimum(starts[suffix_ids] + depth, len(data))
        ] >> 8 * (8 - num_bytes)
        return refine_ranks(positions, suffix_ids, leading_bytes.astype(np.int64))

    depth = 5
    tied = unresolved = refine_by_bytes(np.arange(len(starts)), 0, depth)
    while len(unresolved):
        suffix_ids = order[unresolved]
        group_starts = run_starts(rank[suffix_ids])
        matched_bytes = np.minimum(
            np.minimum.reduceat(gaps[suffix_ids], group_starts), depth
        )
        is_unresolved = (
            np.maximum.reduceat(gaps[suffix_ids], group_starts) > matched_bytes
        )
        unresolved = unresolved[
            np.repeat(is_unresolved, np.diff(group_starts, append=len(suffix_ids)))
        ]
        unresolved, depth = refine_by_bytes(unresolved, depth, 2), depth + 2

    stride = 1
    while len(tied):
        suffix_ids = order[tied]
        tied = refine_ranks(
            tied, suffix_ids, rank.take(suffix_ids + stride, mode="clip")
        )
        stride = 2 * stride
    return starts[order]


def _induced_sort(
    data: np.ndarray, is_s_type: np.ndarray, sorted_s_suffixes: np.ndarray
) -> np.ndarray:
    """Stage two: scan the suffixes in order, appending each L-type predecessor to its bucket."""
    has_l_predecessor = np.append(False, ~is_s_type[:-1])
    bucket_offsets = np.searchsorted(data[sorted_s_suffixes], np.arange(257))
    queues: list[list[np.ndarray]] = [[] for _ in range(256)]
    queues[data[-1]].append(np.array([len(data) - 1]))
    sorted_chunks = []

    def scan(suffixes: np.ndarray) -> None:
        sorted_chunks.append(suffixes)
        predecessors = suffixes[np.flatnonzero(has_l_predecessor[suffixes])] - 1
        first_bytes = data[predecessors]
        predecessors = predecessors[np.argsort(first_bytes, kind="stable")]
        counts = np.bincount(first_bytes)
        offsets = counts_to_offsets(counts).tolist()
        for first_byte in np.flatnonzero(counts).tolist():
            queues[first_byte].append(
                predecessors[offsets[first_byte] : offsets[first_byte + 1]]
            )

    for byte in np.flatnonzero(np.bincount(data)).tolist():
        while queues[byte]:
            dequeued, queues[byte] = np.concatenate(queues[byte]), []
            scan(dequeued)
        scan(sorted_s_suffixes[bucket_offsets[byte] : bucket_offsets[byte + 1]])
    return np.concatenate(sorted_chunks)
