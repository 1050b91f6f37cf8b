"""Task-local splitting of texts into pieces, so that suffixes with the same prefix land in the same bucket.

A suffix is partitioned by the minimum hash of the *anchors* (fixed-length substrings) in its first ``depth``
bytes (a minimizer; Roberts et al., 2004). Adjacent suffixes usually share a minimizer, so they are shuffled
together as one piece of text. A piece is a row of ``doc_id``, ``place`` (the position of its first byte) and
``data``, and represents each of its suffixes that is at least ``depth`` bytes long.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard

from quayside.llm.batches import iter_slices
from quayside.llm.characters import HASH_BASE
from quayside.llm.ragged import (
    from_byte_buffer,
    to_byte_buffer,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    is_run_start,
)
from quayside.llm.suffix_array import build_uint64_prefixes

SHUFFLE_BLOCK_SCHEMA = "bucket long, origins binary, data binary"


class PieceSplits(NamedTuple):
    """The source row, start offset within that row, suffix count and bucket of each new piece."""

    rows: np.ndarray
    offsets: np.ndarray
    suffixes: np.ndarray
    buckets: np.ndarray


@dataclass(frozen=True)
class SuffixPartitioner:
    """Partitions suffixes into ``buckets`` by the ``anchor``-byte minimizer of their first ``depth`` bytes.

    A task splits and packs ``batch_bytes`` of text at a time.
    """

    depth: int
    anchor: int
    buckets: int
    batch_bytes: int

    def _least_anchor_hashes(self, data: np.ndarray) -> np.ndarray:
        prefixes = build_uint64_prefixes(data).astype(np.uint64)
        hashes = np.zeros(len(data) - self.anchor + 1, np.uint64)
        for offset in (*range(0, self.anchor - 8, 8), self.anchor - 8):
            hashes ^= hashes >> 29
            hashes += prefixes[offset : offset + len(hashes)]
            hashes *= HASH_BASE
        covered, window = 1, self.depth - self.anchor + 1
        while covered < window:
            step = min(covered, window - covered)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered += step
        return hashes

    def cuts(self, texts: pa.Array) -> PieceSplits:
        """Compute the split points of each text. Every text must be at least ``depth`` bytes long."""
        data, offsets = to_byte_buffer(texts)
        minimizers = self._least_anchor_hashes(data)
        is_piece_start = is_run_start(minimizers)
        is_piece_start[offsets[:-1]] = True
        starts = np.flatnonzero(is_piece_start)
        rows = np.searchsorted(offsets, starts, side="right") - 1
        suffix_counts = (
            np.minimum(
                np.append(starts[1:], len(minimizers)),
                offsets[rows + 1] - self.depth + 1,
            )
            - starts
        )
        starts, rows, suffix_counts = (
            values[suffix_counts > 0] for values in (starts, rows, suffix_counts)
        )
        return PieceSplits(
            rows,
            starts - offsets[rows],
            suffix_counts,
            (mix64(minimizers[starts]) % self.buckets).astype(np.int64),
        )

    def pieces(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Split the input pieces so that each belongs to a single ``bucket``, preserving order."""
        output_batches = []
        for rows in iter_slices(batch["data"]):
            source = batch[rows]
            splits = self.cuts(source["data"])
            data, offsets = to_byte_buffer(source["data"])
            lengths = splits.suffixes + self.depth - 1
            columns = {
                "doc_id": source["doc_id"].take(splits.rows),
                "place": source["place"].to_numpy()[splits.rows] + splits.offsets,
                "data": from_byte_buffer(
                    data[concat_ranges(offsets[splits.rows] + splits.offsets, lengths)],
                    lengths_to_offsets(lengths),
                ),
                "bucket": splits.buckets,
            }
            output_batches.append(pa.record_batch(columns))
        return pa.concat_batches(output_batches)


def pack_shuffle_blocks(
    pieces: pa.RecordBatch, row_indices: np.ndarray
) -> Iterator[dict]:
    """Pack the selected pieces into one block per bucket, with stronger compression than Spark's shuffle uses."""
    pieces = pieces.take(
        row_indices[np.argsort(pieces["bucket"].to_numpy()[row_indices], kind="stable")]
    )
    data, offsets = to_byte_buffer(pieces["data"])
    buckets = pieces["bucket"].to_numpy()
    doc_ids = pieces["doc_id"].to_numpy()
    is_block_start = is_run_start(buckets)
    id_deltas = np.where(is_block_start, doc_ids, np.diff(doc_ids, prepend=0))
    origins = np.stack([id_deltas, pieces["place"], np.diff(offsets)], axis=1)
    compress = zstandard.ZstdCompressor(level=2).compress
    for start, end in pairwise([*np.flatnonzero(is_block_start).tolist(), len(pieces)]):
        yield {
            "bucket": buckets[start],
            # Transpose into byte planes for better compression, since the high bytes are nearly all zero.
            "origins": compress(origins[start:end].view(np.uint8).T.copy()),
            "data": compress(data[offsets[start] : offsets[end]]),
        }


def unpack_shuffle_blocks(blocks: pa.Table) -> pa.RecordBatch:
    """Decompress shuffle blocks into a single batch of pieces."""
    decompress = zstandard.ZstdDecompressor().decompress
    byte_planes = (
        np.frombuffer(decompress(payload), np.uint8).reshape(3 * 8, -1)
        for payload in blocks["origins"].to_pylist()
    )
    id_deltas, positions, lengths = zip(
        *(planes.T.copy().view(np.int64).T for planes in byte_planes), strict=True
    )
    data = np.frombuffer(
        b"".join(map(decompress, blocks["data"].to_pylist())), np.uint8
    )
    return pa.record_batch(
        {
            "doc_id": np.concatenate([deltas.cumsum() for deltas in id_deltas]),
            "place": np.concatenate(positions),
            "data": from_byte_buffer(data, lengths_to_offsets(np.concatenate(lengths))),
        }
    )
