"""Skew-aware exact deduplication using only DataFrame operations.

Texts are duplicates if they are identical after lowercasing A-Z; null is treated as empty. The row with the largest
id in each group is kept. A Misra-Gries summary finds candidate hot keys (frequent digests) and an exact count
verifies them. The id to keep for each hot key is broadcast, so its duplicates are resolved map-side without a
shuffle. All other digests go through a regular shuffle, in which no group exceeds ``hot_share`` of the rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    row_number,
    sha2,
    struct,
)

from quayside.llm.columns import lower_ascii, row_hash
from quayside.workspace import stage_as_parquet

# Minimum support that ``freqItems`` accepts. It keeps 1 / support counters, which bounds the size of both broadcasts.
HOT_KEY_SHARE = 1e-4


def text_digest(text: Column | str) -> Column:
    """Return the SHA-256 of the text after lowercasing A-Z, as lowercase hex."""
    return sha2(lower_ascii(text), 256)


def heavy_hitters(digests: DataFrame, hot_share: float = HOT_KEY_SHARE) -> DataFrame:
    """Return ``keep_id`` and ``group_size`` for each duplicated ``text_sha256`` in over ``hot_share`` of the rows."""
    # ``freqItems`` builds a Misra-Gries summary per task and merges them in one task, so coalesce to one task per core.
    num_cores = digests.sparkSession.sparkContext.defaultParallelism
    summary = digests.coalesce(num_cores).stat.freqItems(["text_sha256"], hot_share)
    candidates = summary.select(explode(summary[0]).alias("text_sha256"))
    return (
        digests.join(broadcast(candidates), "text_sha256", "left_semi")
        .groupBy("text_sha256")
        .agg(F.max("doc_id").alias("keep_id"), count("*").alias("group_size"))
        .filter(
            col("group_size")
            > greatest(lit(1), digests.agg(count("*")).scalar() * hot_share)
        )
    )


def _get_digests_and_heavy_hitters(
    docs: DataFrame, hot_share: float
) -> tuple[DataFrame, DataFrame]:
    digests = stage_as_parquet(
        docs.select("doc_id", text_digest("text").alias("text_sha256")), "text-digests"
    )
    return digests, broadcast(
        stage_as_parquet(heavy_hitters(digests, hot_share), "heavy-hitters")
    )


def find_exact_duplicates(
    docs: DataFrame, hot_share: float = HOT_KEY_SHARE
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Null ids rank lowest. Identical rows each count towards ``group_size`` and get the same result, so every copy
    of a retained row is marked ``kept``. Empty input returns no rows. Texts are read once and never shuffled.
    """
    digests, hot_keys = _get_digests_and_heavy_hitters(docs, hot_share)
    digest_window = Window.partitionBy("text_sha256")
    hot_rows = digests.join(hot_keys, "text_sha256")
    remaining_rows = digests.join(hot_keys, "text_sha256", "left_anti").withColumns(
        {
            "keep_id": F.max("doc_id").over(digest_window),
            "group_size": count("*").over(digest_window),
        }
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id"))
    return hot_rows.unionByName(remaining_rows).select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame, hot_share: float = HOT_KEY_SHARE
) -> DataFrame:
    """Deduplicate to exactly one row per text, keeping the largest id. Null ids rank lowest.

    Ties are broken by a hash of the whole row, so the result is deterministic.
    """
    _, hot_keys = _get_digests_and_heavy_hitters(docs, hot_share)
    candidates = (
        docs.select(struct("*").alias("row"), text_digest("text").alias("text_sha256"))
        .join(hot_keys, "text_sha256", "left")
        .filter(
            col("group_size").isNull() | col("row.doc_id").eqNullSafe(col("keep_id"))
        )
    )
    dedup_window = Window.partitionBy("text_sha256").orderBy(
        desc("row.doc_id"), row_hash("row")
    )
    return (
        candidates.withColumn("place", row_number().over(dedup_window))
        .filter(col("place") == 1)
        .select("row.*")
    )
