"""Task-local suffix array construction and longest previous factors for selected byte positions."""

import numpy as np

from quayside.llm.characters import HASH_BASE
from quayside.llm.ragged import is_run_start

_NOT_FOUND = -1


def build_uint64_prefixes(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each position, zero-padded at the end, as an order-preserving big-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,))


def prune_unique_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> np.ndarray:
    """Drop suffixes whose ``depth``-byte prefix must be unique, based on a hash of its first and last eight bytes.

    This needs only one sort, whereas building the suffix array takes several.
    """
    prefixes = build_uint64_prefixes(data)
    index_bits = len(data).bit_length()
    hashes = (prefixes[starts] * HASH_BASE + prefixes[depth - 8 :][starts]) * HASH_BASE
    keys = hashes >> index_bits << index_bits | starts.view(np.uint64)
    keys.sort()
    is_group_start = is_run_start(keys >> index_bits)
    return keys[_is_tied(is_group_start)].view(np.int64) & ((1 << index_bits) - 1)


def _is_tied(is_group_start: np.ndarray) -> np.ndarray:
    return ~(is_group_start & np.roll(is_group_start, -1))


def build_suffix_array(data: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Return ``starts`` sorted by the first ``depth`` bytes of each suffix.

    Each round sorts only the suffixes that are still tied, using their next few bytes. The tie group ID, those
    bytes and the index within the group are packed into one integer key, since NumPy's ``sort`` is several times
    faster than ``argsort``.
    """
    prefixes = build_uint64_prefixes(data)
    suffix_array = starts.copy()
    tied_idx = np.arange(len(starts))
    is_group_start = tied_idx == 0
    bytes_compared = 0
    while bytes_compared < depth and len(tied_idx):
        group_starts = np.flatnonzero(is_group_start)
        group_sizes = np.diff(group_starts, append=len(tied_idx))
        index_bits = int(group_sizes.max()).bit_length()
        step = min(
            (64 - len(group_starts).bit_length() - index_bits) // 8,
            depth - bytes_compared,
        )
        suffixes = suffix_array[tied_idx]
        base_idx = np.repeat(group_starts, group_sizes)

        keys = prefixes[bytes_compared:][suffixes] >> (64 - 8 * step)
        keys |= np.repeat(
            np.arange(len(group_starts), dtype=np.uint64) << 8 * step, group_sizes
        )
        keys <<= index_bits
        keys |= (np.arange(len(tied_idx)) - base_idx).view(np.uint64)
        # After the first round the keys are nearly sorted, which the stable sort exploits.
        keys.sort(stable=bytes_compared > 0)
        suffix_array[tied_idx] = suffixes[
            base_idx + (keys & ((1 << index_bits) - 1)).view(np.int64)
        ]

        is_group_start = is_run_start(keys >> index_bits)
        still_tied = np.flatnonzero(_is_tied(is_group_start))
        tied_idx = tied_idx[still_tied]
        is_group_start = is_group_start[still_tied]
        bytes_compared += step
    return suffix_array


def find_previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of the nearest preceding strictly smaller value for each element, or -1 if there is none.

    Uses a vectorized search of a min segment tree: each query ascends until its left sibling contains a smaller
    value, then descends into that subtree.
    """
    levels = [values]
    while len(levels[-1]) > 1:
        levels.append(np.minimum(levels[-1][:-1:2], levels[-1][1::2]))

    previous_smaller = np.full(len(values), _NOT_FOUND)
    pending = np.arange(len(values))
    for height, minima in enumerate(levels):
        is_right_child = (pending >> height & 1).astype(bool)
        matched = pending[is_right_child]
        matched = matched[minima[(matched >> height) - 1] < values[matched]]
        node_idx = (matched >> height) - 1
        for child_minima in reversed(levels[:height]):
            node_idx = 2 * node_idx + (child_minima[2 * node_idx + 1] < values[matched])
        previous_smaller[matched] = node_idx
        pending = pending[previous_smaller[pending] == _NOT_FOUND]
    return previous_smaller


def _common_prefix_lengths(
    prefixes: np.ndarray, left: np.ndarray, right: np.ndarray, limit: int
) -> np.ndarray:
    lengths = np.zeros(len(left), np.int64)
    active = np.arange(len(left))
    for offset in range(0, limit, 8):
        differences = prefixes[left[active] + offset] ^ prefixes[right[active] + offset]
        lengths[active] += 8 - np.searchsorted(
            1 << np.arange(0, 64, 8, dtype=np.uint64), differences, side="right"
        )
        active = active[differences == 0]
    return np.minimum(lengths, limit)


def longest_previous_factors(
    data: np.ndarray, suffixes: np.ndarray, ordinals: np.ndarray, limit: int
) -> np.ndarray:
    """Return the length of the longest prefix that each suffix shares with an earlier one, capped at ``limit``.

    ``suffixes`` must be sorted, and a suffix is earlier if it has a smaller value in ``ordinals``. The best match
    is the nearest earlier suffix on either side in the suffix array
    (Crochemore and Ilie, "Computing longest previous factor in linear time and applications", 2008).
    """
    prefixes = build_uint64_prefixes(data)
    factors = np.zeros(len(suffixes), np.int64)
    for direction in (1, -1):
        suffix_view = suffixes[::direction]
        factor_view = factors[::direction]
        nearest = find_previous_smaller(ordinals[::direction])
        matched = np.flatnonzero(nearest != _NOT_FOUND)
        prefix_lengths = _common_prefix_lengths(
            prefixes, suffix_view[matched], suffix_view[nearest[matched]], limit
        )
        factor_view[matched] = np.maximum(factor_view[matched], prefix_lengths)
    return factors
