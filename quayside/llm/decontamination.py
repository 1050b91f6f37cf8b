"""Detect benchmark contamination in documents using sliding-window SimHash.

A window slides over each document one word at a time, for every window size that the benchmark items require. Each
window's fingerprint, computed over word bigrams, is looked up in a multi-index of item fingerprints, which returns
all matches within the Hamming radius. Each candidate is then verified against an item-length span of the document,
using the exact cosine similarity of their five-word shingles, weighted by frequency and character count.

Words are case-insensitive alphanumeric runs, so punctuation and formatting do not affect matching. Each task
builds its own copy of the index, so there is no shuffle unless the benchmark needs multiple shards.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from quayside.llm.batches import map_slices
from quayside.llm.characters import (
    HASH_BASE,
    classify_code_points,
    to_normalized_code_points,
    find_true_runs,
    hash_spans,
)
from quayside.llm.columns import DOCUMENT_KEY, document_key, null_to_empty
from quayside.llm.hamming_index import HammingIndex, iter_window_fingerprints
from quayside.llm.ragged import lengths_to_offsets, concat_ranges, mix64
from quayside.operators.shaping import create_empty_df, union_all
from quayside.workspace import stage_as_parquet

# Byte budget for the item text in one index. Larger benchmarks are split into multiple shards.
MAX_INDEX_BYTES = 16 << 20

_LEAKS_ARROW_TYPE = pa.list_(
    pa.struct(
        [("item_id", pa.int64()), ("start", pa.int64()), ("similarity", pa.float64())]
    )
)
_LEAKS_SQL_TYPE = "array<struct<item_id:long,start:long,similarity:double>>"
_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching a document window to a benchmark item.

    An exact copy always has Hamming distance 0. Changing one word in forty flips about 7 fingerprint bits, and
    unrelated text has a distance of about 32.
    """

    radius: int = 11
    shingle_words: int = 5
    min_similarity: float = 0.8
    size_digits: int = 3

    def window_size(self, num_bigrams: int) -> int:
        """Return an item's window size: its bigram count, rounded down to ``size_digits`` significant bits.

        With three bits, the window covers over 80% of the item, and there are four sizes per doubling of item length.
        """
        dropped_bits = max(num_bigrams.bit_length() - self.size_digits, 0)
        return num_bigrams >> dropped_bits << dropped_bits


class _TokenizedTexts:
    """A batch of texts, tokenized into a flat array of word hashes."""

    def __init__(self, texts: pa.Array) -> None:
        code_points, text_bounds = to_normalized_code_points(texts)
        starts, ends = find_true_runs(
            classify_code_points(code_points, np.strings.isalnum)
        )
        self.hashes = hash_spans(code_points, starts, ends)
        self.letters_before = lengths_to_offsets(ends - starts)
        self.bounds = np.searchsorted(starts, text_bounds)

    def shingles(
        self, shingle_size: int, start: int = 0, end: int | None = None
    ) -> np.ndarray:
        """Return the hash of each shingle in the word range ``[start, end)``."""
        hashes = self.hashes[start:end]
        combined = np.zeros(max(len(hashes) - shingle_size + 1, 0), np.uint64)
        for offset in range(shingle_size):
            combined = combined * HASH_BASE + hashes[offset : offset + len(combined)]
        return mix64(combined)

    def weighted_shingles(
        self, shingle_size: int, start: int, end: int
    ) -> dict[int, int]:
        """Map each distinct shingle in ``[start, end)`` to its character count, summed over all occurrences."""
        char_offsets = self.letters_before[start : end + 1]
        lengths = char_offsets[shingle_size:] - char_offsets[:-shingle_size]
        weights = defaultdict(int)
        for shingle, length in zip(
            self.shingles(shingle_size, start, end).tolist(),
            lengths.tolist(),
            strict=True,
        ):
            weights[shingle] += length
        return weights


def _cosine_similarity(left: dict[int, int], right: dict[int, int]) -> float:
    dot_product = sum(
        weight * right.get(shingle, 0) for shingle, weight in left.items()
    )
    squared_norms = [
        sum(weight * weight for weight in vector.values()) for vector in (left, right)
    ]
    return (
        dot_product / math.sqrt(squared_norms[0] * squared_norms[1])
        if dot_product
        else 0.0
    )


class _BenchmarkIndex:
    """Per-task index of a benchmark shard. Call it with a batch of texts to get the leaks in each text."""

    def __init__(self, items: pa.Table, matching: MatchConfig) -> None:
        self._matching = matching
        self._item_ids = items["item_id"].to_pylist()
        self._items = _TokenizedTexts(items["text"].combine_chunks())
        # Maps window size to (item index, word offset of the window within the item) pairs.
        self._entries: dict[int, list[tuple[int, int]]] = defaultdict(list)
        fingerprints_by_size = defaultdict(list)
        for item_idx, length in enumerate(np.diff(self._items.bounds).tolist()):
            if length >= max(matching.shingle_words, 2):
                size = matching.window_size(length - 1)
                window_offset = (length - 1 - size) // 2
                start = self._items.bounds[item_idx] + window_offset
                _, _, fingerprint = next(
                    iter_window_fingerprints(
                        self._items.shingles(2, start, start + size + 1), [size]
                    )
                )
                self._entries[size].append((item_idx, window_offset))
                fingerprints_by_size[size].append(fingerprint)
        self._indexes = {
            size: HammingIndex(np.concatenate(arrays), matching.radius)
            for size, arrays in fingerprints_by_size.items()
        }

    def _candidates(self, tokens: _TokenizedTexts) -> Iterator[tuple[int, int, int]]:
        """Yield (row, item index, estimated start word in the text) for each fingerprint match within the radius."""
        bigram_counts = np.maximum(np.diff(tokens.bounds) - 1, 0)
        # Pad short texts with zeros, which SimHash ignores, so that an item can match a slightly shorter copy.
        bounds = lengths_to_offsets(
            np.clip(max(self._indexes), bigram_counts, 2 * bigram_counts)
        )
        features = np.zeros(bounds[-1], np.uint64)
        features[concat_ranges(bounds[:-1], bigram_counts)] = tokens.shingles(2)[
            concat_ranges(tokens.bounds[:-1], bigram_counts)
        ]
        for size, chunk_start, fingerprints in iter_window_fingerprints(
            features, list(self._indexes)
        ):
            for window_idx, entry_idx in self._indexes[size].search(fingerprints):
                row = (
                    int(np.searchsorted(bounds, chunk_start + window_idx, side="right"))
                    - 1
                )
                if chunk_start + window_idx + size <= bounds[row + 1]:
                    item_idx, window_offset = self._entries[size][entry_idx]
                    yield row, item_idx, int(
                        chunk_start + window_idx - bounds[row]
                    ) - window_offset

    def _best_window(
        self, tokens: _TokenizedTexts, row: int, item_idx: int, starts: set[int]
    ) -> tuple[int, float]:
        """Return the start and similarity of the best-matching item-length window, breaking ties by earliest start.

        A fingerprint match can be off by a few words, so starts aligned on shared shingles are also evaluated.
        """
        shingle_size = self._matching.shingle_words
        item_start, item_end = self._items.bounds[item_idx : item_idx + 2].tolist()
        text_start, text_end = tokens.bounds[row : row + 2].tolist()
        item_weights = self._items.weighted_shingles(shingle_size, item_start, item_end)
        item_positions = {
            shingle: pos
            for pos, shingle in enumerate(
                self._items.shingles(shingle_size, item_start, item_end)
            )
        }

        def get_window_bounds(start: int) -> tuple[int, int]:
            return text_start + max(start, 0), min(
                text_start + start + item_end - item_start, text_end
            )

        def score_window(start: int) -> float:
            return _cosine_similarity(
                item_weights,
                tokens.weighted_shingles(shingle_size, *get_window_bounds(start)),
            )

        aligned_starts = {
            pos - item_positions[shingle]
            for start in starts
            for pos, shingle in enumerate(
                tokens.shingles(shingle_size, *get_window_bounds(start)).tolist(),
                max(start, 0),
            )
            if shingle in item_positions
        }
        best_start = max(sorted(starts | aligned_starts), key=score_window)
        return max(best_start, 0), score_window(best_start)

    def __call__(self, texts: pa.Array) -> pa.Array:
        tokens = _TokenizedTexts(texts)
        candidate_starts = defaultdict(set)
        for row, item_idx, start in self._candidates(tokens) if self._indexes else ():
            candidate_starts[row, item_idx].add(start)
        leaks = [[] for _ in range(len(texts))]
        for row, item_idx in candidate_starts:
            start, similarity = self._best_window(
                tokens, row, item_idx, candidate_starts[row, item_idx]
            )
            if similarity >= self._matching.min_similarity:
                leaks[row].append((self._item_ids[item_idx], start, similarity))
        return pa.array(leaks, _LEAKS_ARROW_TYPE)


def _build_shard_searches(
    benchmark: DataFrame, matching: MatchConfig, max_index_bytes: int
) -> Iterator[Column]:
    """Yield one column expression per benchmark shard that finds the leaks in ``text``. Always yields at least one."""
    items = benchmark.select(
        col("item_id").cast("long"), null_to_empty("text").alias("text")
    ).distinct()
    num_shards = math.ceil(
        (items.agg(F.sum(octet_length("text"))).first()[0] or 1) / max_index_bytes
    )
    for shard in range(num_shards):
        shard_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard
        ).toArrow()
        yield map_slices(
            null_to_empty("text"),
            partial(_BenchmarkIndex, shard_items, matching),
            _LEAKS_SQL_TYPE,
            _SLICE_BYTES,
        )


def _find_additional_leaks(docs: DataFrame, searches: Iterator[Column]) -> DataFrame:
    """Aggregate the given shards' leaks into ``further``, by document ``key``. Scans ``docs`` once per shard."""
    shard_results = [
        create_empty_df(
            docs.sparkSession, f"key {DOCUMENT_KEY}, leaks {_LEAKS_SQL_TYPE}"
        )
    ]
    for leaks in searches:
        shard_results.append(
            stage_as_parquet(
                docs.select(
                    document_key("doc_id", "text").alias("key"), leaks.alias("leaks")
                ),
                "leaks",
            )
        )
    exploded = union_all(shard_results).select("key", explode("leaks").alias("leak"))
    return exploded.groupBy("key").agg(collect_set("leak").alias("further"))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Return ``doc_id`` and ``leaks`` for each row, with one leak per matched benchmark item, sorted by item id.

    ``benchmark`` must have an integer ``item_id`` and a ``text`` column. Each leak has the ``item_id`` and the
    best window's ``similarity`` and ``start`` (a zero-based word offset). Ties are broken by earliest start.

    Null text is treated as empty. Items shorter than one shingle are skipped because they could match by chance.
    Items are deduplicated, and ids may be null in either input. Each row is searched independently and in full.
    An empty benchmark produces no leaks, and empty ``docs`` produces no rows.
    """
    searches = _build_shard_searches(benchmark, matching, max_index_bytes)
    first_shard_leaks = docs.select(
        "doc_id",
        document_key("doc_id", "text").alias("key"),
        next(searches).alias("first"),
    )
    leaks = sort_array(concat("first", coalesce("further", array())))
    return first_shard_leaks.join(
        _find_additional_leaks(docs, searches), "key", "left"
    ).select("doc_id", leaks.alias("leaks"))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Return the rows for which ``find_contamination`` reports no leaks."""
    searches = _build_shard_searches(benchmark, matching, max_index_bytes)
    prefiltered = docs.filter(F.size(next(searches)) == 0)
    keyed = prefiltered.select(
        struct("*").alias("row"), document_key("doc_id", "text").alias("key")
    )
    return keyed.join(
        _find_additional_leaks(docs, searches), "key", "left_anti"
    ).select("row.*")
