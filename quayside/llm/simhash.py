"""Near-duplicate detection using SimHash (Charikar, STOC 2002) and covering locality-sensitive hashing.

Text is lowercased (A-Z only) and split on ASCII whitespace. Shingles are space-joined word trigrams, including
duplicates; a shorter text forms a single shingle. A fingerprint bit is 1 if it is set in the XXH64 hash of more
than half the shingles. Documents whose fingerprints are within Hamming distance 3 are linked, and each connected
component forms a cluster. Null text and text without words get fingerprint 0 and are clustered like any other
document.
"""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, row_number, struct

from quayside.llm.batches import map_slices
from quayside.llm.columns import document_key, null_to_empty, row_hash
from quayside.llm.components import connected_components
from quayside.llm.covering_lsh import find_hamming_edges
from quayside.operators.joining import join_lookup
from quayside.workspace import shuffle_cleanup, stage_as_parquet

SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 3


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*[words[shift:] for shift in range(min(shingle_words, len(words)))]),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def _fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    return pa.array(
        [_compute_fingerprint(text, shingle_words) for text in texts.to_pylist()],
        pa.int64(),
    )


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text column as a long."""
    return map_slices(
        null_to_empty(text).cast("binary"),
        lambda: partial(_fingerprints, shingle_words),
        "long",
    )


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``key`` and ``fingerprint``, and each fingerprint's cluster ``root`` and ``first`` document.

    Fingerprints are deduplicated before comparison, so exact duplicates add no comparison cost.
    """
    key = document_key("doc_id", "text")
    fingerprint = simhash("text", shingle_words)
    with shuffle_cleanup(docs.sparkSession):
        hashed_docs = stage_as_parquet(
            docs.select(key.alias("key"), fingerprint.alias("fingerprint")),
            "fingerprints",
        )
        first_doc = F.min(struct(col("key.doc_id").isNull().alias("lacks_id"), "key"))
        distinct = stage_as_parquet(
            hashed_docs.groupBy("fingerprint").agg(first_doc.alias("first")),
            "distinct-fingerprints",
        )
        components = connected_components(find_hamming_edges(distinct, max_distance))
    clusters = distinct.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return hashed_docs, clusters.withColumn("root", coalesce("root", "fingerprint"))


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (a long) and ``component_id`` (the smallest ID in its cluster).

    Duplicate rows get identical results. Rows with a null ID are clustered normally, and ``component_id`` is null
    only if every ID in the cluster is null. Empty input returns no rows. Text is read once and never shuffled.
    """
    hashed_docs, clusters = _cluster_fingerprints(docs, shingle_words, max_distance)
    clusters = stage_as_parquet(
        clusters.select("fingerprint", "root", "first.key.doc_id"), "fingerprint-groups"
    )
    component_ids = clusters.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    labels = join_lookup(
        clusters, component_ids, "root", spread_by="fingerprint"
    ).select("fingerprint", "component_id")
    labeled_docs = join_lookup(hashed_docs, labels, "fingerprint", spread_by="key")
    return labeled_docs.select("key.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster: the one with the smallest ID, with nulls sorted last.

    Ties are broken by hashes of the text and the full row, so the result is deterministic.
    """
    _, clusters = _cluster_fingerprints(docs, shingle_words, max_distance)
    canonical_keys = clusters.groupBy("root").agg(F.min("first")["key"].alias("key"))
    dedup_window = Window.partitionBy("key").orderBy(row_hash("row"))
    return (
        docs.select(
            struct("*").alias("row"), document_key("doc_id", "text").alias("key")
        )
        .withColumn("place", row_number().over(dedup_window))
        .filter(col("place") == 1)
        .join(canonical_keys, "key", "left_semi")
        .select("row.*")
    )
