"""Task-local sliding-window SimHash and multi-index Hamming search over 64-bit fingerprints."""

from collections.abc import Iterator, Sequence

import numpy as np

from quayside.llm.ragged import members, lengths_to_offsets

_BLOCKS = 4
_BLOCK_VALUES = 1 << 16
_POSITIONS_PER_CHUNK = 1 << 14


def iter_window_fingerprints(
    features: np.ndarray, window_sizes: Sequence[int]
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Compute the SimHash of every sliding window, yielding (window size, chunk start, fingerprints) in chunks.

    Features are 64-bit hashes, and zeros are ignored. Using a per-bit prefix sum of ones minus zeros, each
    fingerprint takes a single comparison of two rows, regardless of window size.
    """
    for chunk_start in range(0, len(features), _POSITIONS_PER_CHUNK):
        chunk = np.insert(
            features[
                chunk_start : chunk_start + _POSITIONS_PER_CHUNK + max(window_sizes) - 1
            ],
            0,
            0,
        )
        counter_dtype = np.int16 if len(chunk) < 1 << 15 else np.int32
        bits = np.unpackbits(chunk.view(np.uint8)).reshape(-1, 64).astype(counter_dtype)
        # The counters cannot overflow, so several can be packed into one uint64 and summed at once.
        prefix_sums = np.cumsum(bits.view(np.uint64), axis=0).view(counter_dtype)
        prefix_sums += prefix_sums - np.cumsum(chunk != 0, dtype=counter_dtype)[:, None]
        for size in window_sizes:
            end_sums = prefix_sums[size : size + _POSITIONS_PER_CHUNK]
            yield size, chunk_start, np.packbits(
                end_sums > prefix_sums[: len(end_sums)]
            ).view(np.uint64)


class HammingIndex:
    """Multi-index hashing for exact Hamming radius search (Norouzi, Punjani and Fleet, CVPR 2012).

    Fingerprints within the radius differ by at most ``radius // 4`` bits in at least one of their four 16-bit blocks.
    Each block has a lookup table that indexes a fingerprint under every value within that distance of its own.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(_BLOCK_VALUES)) <= radius // _BLOCKS
        ).astype(np.uint16)
        for block in fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T:
            keys = (block[:, None] ^ flip_masks).ravel()
            counts = np.bincount(keys, minlength=_BLOCK_VALUES)
            postings = np.argsort(keys, kind="stable") // len(flip_masks)
            self._tables.append(
                (
                    counts > 0,
                    lengths_to_offsets(counts).astype(np.int32),
                    postings.astype(np.int32),
                )
            )

    def search(self, queries: np.ndarray) -> set[tuple[int, int]]:
        """Return all (query index, stored fingerprint index) pairs within the Hamming radius."""
        matches = set()
        blocks = queries.view(np.uint16).reshape(-1, _BLOCKS).T
        for keys, (has_postings, offsets, postings) in zip(
            blocks, self._tables, strict=True
        ):
            probe_ids = np.flatnonzero(has_postings.take(keys))
            probe_positions, posting_positions = members(
                offsets, keys[probe_ids].astype(np.intp)
            )
            query_ids = probe_ids[probe_positions]
            candidate_ids = postings[posting_positions]
            hits = np.flatnonzero(
                np.bitwise_count(
                    queries[query_ids] ^ self._fingerprints.take(candidate_ids)
                )
                <= self._radius
            )
            matches.update(
                zip(query_ids[hits].tolist(), candidate_ids[hits].tolist(), strict=True)
            )
        return matches
