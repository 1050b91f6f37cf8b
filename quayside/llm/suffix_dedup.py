"""Exact substring deduplication with suffix arrays and longest-previous-factor (LPF) arrays.

Every suffix of every text is assigned to a bucket based on its leading bytes (``suffix_routing``). Each bucket builds
its own suffix array, in which the previous and next suffixes from a document with a smaller id determine each
suffix's longest earlier match (``suffix_array``). Matches that reach the minimum length are removed, so only the
first occurrence of a passage is kept.

Bucket loads are computed up front to detect skew. A skewed bucket is salted across many tasks, and its pieces are
repartitioned with longer anchors, up to the full match length. Identical pieces are deduplicated before each
shuffle, so even a passage shared by a third of the documents is shuffled only about once per batch.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    lit,
    pmod,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from quayside.llm.batches import limit_arrow_batches, iter_slices
from quayside.llm.columns import null_to_empty
from quayside.llm.ragged import (
    from_byte_buffer,
    to_byte_buffer,
    lengths_to_offsets,
    concat_ranges,
    is_run_start,
)
from quayside.llm.suffix_array import (
    longest_previous_factors,
    build_suffix_array,
    prune_unique_suffixes,
)
from quayside.llm.suffix_routing import (
    SHUFFLE_BLOCK_SCHEMA,
    SuffixPartitioner,
    pack_shuffle_blocks,
    unpack_shuffle_blocks,
)
from quayside.operators.joining import join_lookup
from quayside.operators.shaping import create_empty_df, union_all
from quayside.workspace import shuffle_cleanup, stage_as_parquet

MIN_LENGTH = 50
SUFFIXES_PER_BUCKET = 1 << 20

# Short anchors produce long pieces and a small shuffle; long anchors separate the suffixes around a common phrase.
_ANCHOR_LENGTHS = (12, 32)
# A bucket is skewed if it exceeds this multiple of the target load.
_MAX_LOAD_FACTOR = 2
# Splitting this many buckets' worth of text uses about as much memory as searching one bucket.
_BUCKETS_PER_BATCH = 6

# The low bits of ``place`` hold a byte offset. The high bits distinguish texts that share an id.
_OFFSET_BITS = 32

# Output of one round: spans to remove (null data) and pieces deferred to the next round.
_OUTCOME_SCHEMA = "doc_id long, place long, n_bytes long, data binary"
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"
)


def _merge_spans(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge each span into the previous one if it is in the same group and extends it without a gap."""
    is_span_start = is_run_start(group_ids)
    is_span_start[1:] |= (
        (starts[1:] > ends[:-1]) | (starts[1:] < starts[:-1]) | (ends[1:] < ends[:-1])
    )
    return (
        group_ids[is_span_start],
        starts[is_span_start],
        ends[np.roll(is_span_start, -1)],
    )


def _build_removal_batch(
    doc_ids: np.ndarray, positions: np.ndarray, lengths: np.ndarray | int
) -> pa.RecordBatch:
    doc_ids, starts, ends = _merge_spans(doc_ids, positions, positions + lengths)
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "place": starts,
            "n_bytes": ends - starts,
            "data": pa.nulls(len(starts), pa.binary()),
        }
    )


def _deduplicate_pieces(pieces: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return removal spans for pieces that also occur in an earlier document, and the remaining row indices."""
    dict_encoded = pieces["data"].dictionary_encode()
    codes = dict_encoded.indices.to_numpy()
    doc_ids = pieces["doc_id"].to_numpy()
    min_doc_ids = np.full(len(dict_encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    is_duplicate = doc_ids > min_doc_ids[codes]
    lengths = pc.binary_length(pieces["data"]).to_numpy()
    return _build_removal_batch(
        doc_ids[is_duplicate],
        pieces["place"].to_numpy()[is_duplicate],
        lengths[is_duplicate],
    ), np.flatnonzero(~is_duplicate)


def _deduplicate_batches(
    batches: Iterator[pa.RecordBatch], batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Drop duplicate rows within each input batch and yield batches of bounded size."""
    for batch in batches:
        keys = np.stack([batch["doc_id"], batch["place"]], axis=1)
        first_indices = np.sort(np.unique(keys, axis=0, return_index=True)[1])
        # Spark ends a batch with the row that exceeds its limit. Allow headroom so that row doesn't get its own batch.
        for rows in iter_slices(batch["data"], batch_bytes * 9 // 8):
            if len(
                row_indices := first_indices[
                    (first_indices >= rows.start) & (first_indices < rows.stop)
                ]
            ):
                yield batch.take(row_indices)
                pa.default_memory_pool().release_unused()


def _count_bucket_loads(
    routing: SuffixPartitioner, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _deduplicate_batches(batches, routing.batch_bytes):
        splits = [
            routing.cuts(batch["data"][rows]) for rows in iter_slices(batch["data"])
        ]
        buckets, bucket_indices = np.unique(
            np.concatenate([split.buckets for split in splits]), return_inverse=True
        )
        loads = np.bincount(
            bucket_indices, np.concatenate([split.suffixes for split in splits])
        )
        yield pa.record_batch({"bucket": buckets, "load": loads.astype(np.int64)})


def _build_shuffle_blocks(
    routing: SuffixPartitioner, batch: pa.RecordBatch
) -> list[dict]:
    """Build one shuffle block per bucket, plus a null-bucket block of the spans found by map-side deduplication."""
    pieces = routing.pieces(batch)
    duplicate_spans, remaining_indices = _deduplicate_pieces(pieces)
    return [
        *pack_shuffle_blocks(pieces, remaining_indices),
        {"origins": duplicate_spans.serialize().to_pybytes()},
    ]


def _route_batches(
    routing: SuffixPartitioner, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _deduplicate_batches(batches, routing.batch_bytes):
        yield pa.RecordBatch.from_pylist(_build_shuffle_blocks(routing, batch))


def _search_bucket(pieces: pa.RecordBatch, min_length: int) -> pa.RecordBatch:
    """Return removal spans for suffixes whose longest previous factor reaches ``min_length``."""
    data, offsets = to_byte_buffer(pieces["data"])
    starts = prune_unique_suffixes(
        data, concat_ranges(offsets[:-1], np.diff(offsets) - min_length + 1), min_length
    )
    suffixes = build_suffix_array(data, starts, min_length)
    doc_ids = pieces["doc_id"].to_numpy()
    byte_to_piece = np.repeat(np.arange(len(doc_ids), dtype=np.int32), np.diff(offsets))
    lpf = longest_previous_factors(
        data, suffixes, doc_ids[byte_to_piece[suffixes]], min_length
    )
    match_starts = np.sort(suffixes[lpf == min_length])
    rows = byte_to_piece[match_starts]
    return _build_removal_batch(
        doc_ids[rows],
        pieces["place"].to_numpy()[rows] + match_starts - offsets[rows],
        min_length,
    )


def _process_shuffle_blocks(blocks: pa.Table, min_length: int) -> list[pa.RecordBatch]:
    """Process one group: a whole bucket, a salted part of a skewed bucket, or spans already found map-side."""
    schema = _build_removal_batch(*np.zeros((3, 0), np.int64)).schema
    if not blocks["bucket"][0].is_valid:
        return [
            pa.ipc.read_record_batch(spans.as_buffer(), schema)
            for spans in blocks["origins"]
        ]
    unpacked = unpack_shuffle_blocks(blocks)
    duplicate_spans, remaining_indices = _deduplicate_pieces(unpacked)
    pieces = unpacked.take(remaining_indices)
    if blocks["crowded_parts"][0].is_valid:
        return [
            duplicate_spans,
            pieces.add_column(2, "n_bytes", pc.binary_length(pieces["data"])).cast(
                schema
            ),
        ]
    return [duplicate_spans, _search_bucket(pieces, min_length)]


def _run_dedup_round(
    pieces: DataFrame, routing: SuffixPartitioner, max_load: int | None
) -> DataFrame:
    """Partition the pieces and search each bucket, deferring buckets above ``max_load`` to the next round."""
    blocks = pieces.mapInArrow(partial(_route_batches, routing), SHUFFLE_BLOCK_SCHEMA)
    if max_load is None:
        blocks = blocks.withColumn("crowded_parts", lit(None).cast("long"))
    else:
        loads = pieces.mapInArrow(
            partial(_count_bucket_loads, routing), "bucket long, load long"
        )
        salt_counts = loads.groupBy("bucket").agg(
            ceil(F.sum("load") / max_load).alias("crowded_parts")
        )
        skewed_buckets = stage_as_parquet(
            salt_counts.filter(col("crowded_parts") > 1), "crowded-buckets"
        )
        blocks = join_lookup(
            blocks,
            skewed_buckets,
            "bucket",
            spread_by="origins",
            how="left",
            among=loads,
        )

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches(_process_shuffle_blocks(group, routing.depth))

    # The salt is null for a non-skewed bucket, so all of its blocks land in the same group.
    block_hash = xxhash64("origins")
    salt = when(col("bucket").isNull(), block_hash).otherwise(
        pmod(block_hash, "crowded_parts")
    )
    return (
        blocks.withColumn("salt", salt)
        .groupBy("bucket", "salt")
        .applyInArrow(process_group, _OUTCOME_SCHEMA)
    )


def _find_repeated_spans(
    pieces: DataFrame, min_length: int, bucket_suffixes: int
) -> DataFrame:
    """Return ``doc_id``, ``place`` and ``n_bytes`` for each span to remove. Spans may overlap."""
    round_outputs = [create_empty_df(pieces.sparkSession, _OUTCOME_SCHEMA)]
    for anchor_length in (
        *[length for length in _ANCHOR_LENGTHS if length < min_length],
        min_length,
    ):
        num_suffixes = pieces.agg(F.sum(F.length("data") - min_length + 1)).first()[0]
        if not num_suffixes:
            break
        routing = SuffixPartitioner(
            min_length,
            anchor_length,
            -(-num_suffixes // bucket_suffixes),
            _BUCKETS_PER_BATCH * bucket_suffixes,
        )
        max_load = (
            _MAX_LOAD_FACTOR * bucket_suffixes if anchor_length < min_length else None
        )
        round_outputs.append(
            stage_as_parquet(
                _run_dedup_round(pieces, routing, max_load), "repeated-spans"
            )
        )
        pieces = round_outputs[-1].filter(col("data").isNotNull()).drop("n_bytes")
    return union_all(round_outputs).filter(col("data").isNull()).drop("data")


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each text's sorted spans and remove them from the text."""
    for input_batch in batches:
        for rows in iter_slices(input_batch["data"]):
            batch = input_batch[rows]
            data, offsets = to_byte_buffer(batch["data"])
            spans = batch["spans"].flatten()
            row_indices = np.repeat(
                np.arange(len(batch)), batch["spans"].value_lengths().fill_null(0)
            )
            starts, ends = (
                spans.field(name).to_numpy() + offsets[row_indices]
                for name in ("start", "end")
            )
            row_indices, starts, ends = _merge_spans(
                row_indices, starts, np.maximum.accumulate(ends)
            )

            span_offsets = lengths_to_offsets(
                np.bincount(row_indices, minlength=len(batch))
            )
            removed_spans = pa.StructArray.from_arrays(
                [starts - offsets[row_indices], ends - offsets[row_indices]],
                ["start", "end"],
            )
            lengths = ends - starts
            kept_bytes = from_byte_buffer(
                np.delete(data, concat_ranges(starts, lengths)),
                offsets - lengths_to_offsets(lengths)[span_offsets],
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": np.diff(offsets),
                    "removed": pa.ListArray.from_arrays(span_offsets, removed_spans),
                    "kept": kept_bytes.cast(pa.binary()),
                }
            )


def _base_position(docs: DataFrame, data: Column) -> Column:
    """Return 0 if ids are unique, otherwise a text hash in the high bits, which adds about 10% to the shuffle."""
    if docs.groupBy("doc_id").count().filter(col("count") > 1).count() == 0:
        return lit(0).cast("long")
    return shiftleft(shiftright(xxhash64(data), _OFFSET_BITS), _OFFSET_BITS)


def remove_repeated_passages(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    bucket_suffixes: int = SUFFIXES_PER_BUCKET,
) -> DataFrame:
    """Remove repeated passages, returning ``doc_id``, ``n_bytes``, ``removed`` spans and ``kept`` bytes per row.

    A byte is removed if it is part of a substring of ``min_length`` UTF-8 bytes that also occurs in a document with a
    smaller id. Substrings are matched against the original input and never cross documents. ``removed`` lists the
    maximal spans by byte offset, end exclusive. A span can end mid-character, so ``kept`` is binary.

    Null text is treated as empty. Repeats within a document or among rows that share an id are kept, and duplicate
    rows get the same result. A row with a null id is unchanged and affects no others. Empty input returns no rows.

    ``bucket_suffixes`` does not affect the result. A task needs about 200 bytes of memory per suffix, or 100 per byte
    of the longest text, whichever is larger. On a large corpus, set it as high as memory allows: doubling it makes
    shuffle blocks four times as large, and larger blocks compress better.
    """
    if min_length < 8:
        raise ValueError("min_length must be at least 8")
    limit_arrow_batches(
        docs.sparkSession,
        _BUCKETS_PER_BATCH * max(bucket_suffixes, SUFFIXES_PER_BUCKET),
    )
    data = null_to_empty("text").cast("binary")
    texts = docs.select(
        col("doc_id").cast("long"),
        _base_position(docs, data).alias("place"),
        data.alias("data"),
    )

    offset = pmod("place", lit(1 << _OFFSET_BITS))
    span = struct(
        offset.cast("int").alias("start"),
        (offset + col("n_bytes")).cast("int").alias("end"),
    )
    with shuffle_cleanup(docs.sparkSession):
        eligible_texts = texts.filter(
            col("doc_id").isNotNull() & (F.length("data") >= min_length)
        )
        spans_by_text = _find_repeated_spans(
            eligible_texts, min_length, bucket_suffixes
        ).groupBy("doc_id", (col("place") - offset).alias("first_place"))
        spans = stage_as_parquet(
            spans_by_text.agg(sort_array(collect_set(span)).alias("spans")),
            "spans-by-text",
        )
    joined = texts.join(
        spans.withColumnRenamed("first_place", "place"), ["doc_id", "place"], "left"
    )
    return joined.mapInArrow(_remove_spans, _RESULT_SCHEMA)
