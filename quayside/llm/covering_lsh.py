"""Match 64-bit fingerprints within a Hamming radius, with no false negatives (Pagh, "CoveringLSH", SODA 2016).

Each bit position is assigned a non-zero vector of radius + 1 bits. Each non-zero vector v defines a hash table whose
mask selects the positions that have an odd inner product with v. For any ``radius`` positions, some v is orthogonal
to all their vectors, so two fingerprints that differ only at those positions share a bucket in that table.
"""

import random
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    explode,
    lit,
    size,
    struct,
)

from quayside.llm.batches import iter_slices
from quayside.llm.components import find_local_roots
from quayside.llm.ragged import lengths_to_offsets
from quayside.operators.joining import join_lookup
from quayside.operators.shaping import union_all
from quayside.workspace import stage_as_parquet

# The number of hash tables doubles with each additional bit of radius.
MAX_RADIUS = 7
MAX_BUCKET_SIZE = 512
_MEMBERS_PER_SLICE = 1 << 15


def build_covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Build masks extending ``base_mask`` such that any ``radius`` free bits are all unset in at least one mask."""
    table_ids = range(1, 2 << radius)
    # Assign unit vectors first so that every mask gains at least one bit. Shuffle the rest to balance mask sizes.
    non_unit = [vector for vector in table_ids if vector.bit_count() > 1]
    vectors = [1 << bit for bit in range(radius + 1)] + random.Random(radius).sample(
        non_unit, len(non_unit)
    )
    free_bits = [bit for bit in range(64) if not base_mask >> bit & 1]
    vector_by_bit = {bit: vectors[i % len(vectors)] for i, bit in enumerate(free_bits)}
    return [
        base_mask
        | sum(1 << bit for bit in free_bits if (vector_by_bit[bit] & v).bit_count() % 2)
        for v in table_ids
    ]


def _to_signed_int64(masks: list[int]) -> list[int]:
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_buckets(fingerprints_df: DataFrame, masks: Column) -> DataFrame:
    """Assign each ``fingerprint`` to one ``bucket`` per mask in the ``masks`` array."""
    bucket = struct(
        "mask", col("fingerprint").bitwiseAND(col("mask")).alias("bits")
    ).alias("bucket")
    return fingerprints_df.select("fingerprint", explode(masks).alias("mask")).select(
        bucket, "fingerprint"
    )


def _split_overflow_buckets(
    overflow_df: DataFrame, masks: list[int], radius: int
) -> DataFrame:
    """Re-bucket each ``fingerprint`` on the bits outside its current ``mask``, which must be one of ``masks``."""
    refined_masks = [
        _to_signed_int64(build_covering_masks(radius, mask % (1 << 64)))
        for mask in masks
    ]
    mask_lookup_df = overflow_df.sparkSession.createDataFrame(
        pa.table({"mask": masks, "finer": refined_masks})
    )
    return _assign_buckets(
        overflow_df.join(broadcast(mask_lookup_df), "mask"), col("finer")
    )


def _find_spanning_edges(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare fingerprints pairwise within each bucket and emit only the edges needed to preserve connectivity."""
    for batch in batches:
        for row_slice in iter_slices(batch["members"], _MEMBERS_PER_SLICE):
            buckets = batch["members"][row_slice]
            fingerprints = buckets.flatten().to_numpy()
            sizes = buckets.value_lengths().to_numpy()
            bits = fingerprints.view(np.uint64)
            bucket_ends = np.repeat(lengths_to_offsets(sizes)[1:], sizes)
            candidates = np.arange(len(fingerprints))
            matched_pairs = []
            for offset in range(1, sizes.max()):
                candidates = candidates[candidates + offset < bucket_ends[candidates]]
                matches = candidates[
                    np.bitwise_count(bits[candidates] ^ bits[candidates + offset])
                    <= radius
                ]
                matched_pairs.append([matches, matches + offset])
            nodes, node_indices = np.unique(fingerprints, return_inverse=True)
            roots = nodes[
                find_local_roots(len(nodes), *node_indices[np.hstack(matched_pairs)])
            ]
            yield pa.record_batch({"one": nodes, "other": roots}).filter(nodes != roots)


def find_hamming_edges(
    fingerprints_df: DataFrame, radius: int, bucket_limit: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return edges (``one``, ``other``) with the same connectivity as all ``fingerprint`` pairs within ``radius``.

    No task holds a bucket of more than ``bucket_limit`` fingerprints. Fingerprints in an oversized bucket agree on
    its masked bits, so it is split recursively on the remaining bits, again with no false negatives. Each split
    roughly halves the free bits, and the number of masks is bounded by the radius alone.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"the radius must be between 0 and {MAX_RADIUS}")
    if bucket_limit < 1 << radius:
        raise ValueError("bucket_limit must be at least 2 to the power of the radius")

    entries_df = _assign_buckets(
        fingerprints_df, lit(_to_signed_int64(build_covering_masks(radius)))
    )
    bucket_dfs = []
    while True:
        sizes_df = entries_df.groupBy("bucket").agg(count("*").alias("size"))
        oversized_df = stage_as_parquet(
            sizes_df.filter(col("size") > bucket_limit), "crowded-buckets"
        )
        flagged_df = join_lookup(
            entries_df, oversized_df, "bucket", spread_by="fingerprint", how="left"
        )
        within_limit_df = flagged_df.filter(col("size").isNull())
        bucket_dfs.append(
            within_limit_df.groupBy("bucket").agg(
                collect_list("fingerprint").alias("members")
            )
        )
        masks = [
            row.mask for row in oversized_df.select("bucket.mask").distinct().collect()
        ]
        if not masks:
            break
        overflow_df = flagged_df.filter(col("size").isNotNull()).select(
            "fingerprint", "bucket.mask"
        )
        entries_df = _split_overflow_buckets(
            stage_as_parquet(overflow_df.distinct(), "crowded-members"), masks, radius
        )
    candidate_buckets_df = (
        union_all(bucket_dfs).select("members").filter(size("members") > 1)
    )
    return candidate_buckets_df.mapInArrow(
        partial(_find_spanning_edges, radius), "one long, other long"
    )
