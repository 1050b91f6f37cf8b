"""A Parquet table bucketed by key, where a write rewrites only the buckets that contain changed keys.

Each bucket has two slots, and a manifest records which one is active. Changes are written to the inactive slots
and committed by the next manifest, so a partial write leaves the table unchanged.
"""

from collections.abc import Collection, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import StructType

from quayside.operators.shaping import get_latest_per_key, create_empty_df
from quayside.sources.alternating import NUM_SLOTS, read_latest_record
from quayside.sources.documents import write_document
from quayside.workspace import cached

DEFAULT_NUM_BUCKETS = 64


def _manifest_path(table_dir: str, version: int) -> str:
    return f"{table_dir}/manifest-{version % NUM_SLOTS}"


def _read_current_manifest(
    spark: SparkSession, table_dir: str
) -> dict[str, Any] | None:
    """Read the latest manifest: the ``version``, the ``schema``, and each bucket's active slot and row count."""
    return read_latest_record(
        spark, [_manifest_path(table_dir, slot) for slot in range(NUM_SLOTS)]
    )


def _read_buckets(
    spark: SparkSession,
    table_dir: str,
    manifest: dict[str, Any],
    buckets: Collection[int],
) -> DataFrame:
    schema = StructType.fromJson(manifest["schema"])
    slots = manifest["slots"]
    paths = [
        f"{table_dir}/rows/_bucket={bucket}/_slot={slots[bucket]}"
        for bucket in buckets
        if manifest["rows"][bucket]
    ]
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_empty_df(spark, schema)
    )


def read_snapshot(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """Return the current rows of a snapshot table, or None if it has never been written."""
    manifest = _read_current_manifest(spark, table_dir)
    return (
        None
        if manifest is None
        else _read_buckets(spark, table_dir, manifest, range(len(manifest["slots"])))
    )


class SnapshotTable:
    """A table that supports batch upserts and deletes by key, for results such as open alerts.

    The number of ``buckets`` is fixed by the table's first write. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_dir: str,
        schema: StructType,
        keys: Sequence[str],
        buckets: int = DEFAULT_NUM_BUCKETS,
    ) -> None:
        self._spark = spark
        self._folder = table_dir
        self._schema = schema
        self._keys = list(keys)
        self._unwritten = {
            "version": 0,
            "schema": schema.jsonValue(),
            "slots": [0] * buckets,
            "rows": [0] * buckets,
        }

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame before the first write."""
        snapshot = read_snapshot(self._spark, self._folder)
        return (
            create_empty_df(self._spark, self._schema) if snapshot is None else snapshot
        )

    def apply_changes(self, changes: DataFrame, keep: Column | bool = True) -> None:
        """Upsert each changed row if ``keep`` is true, else delete its key. Idempotent; expects one row per key."""
        manifest = _read_current_manifest(self._spark, self._folder) or self._unwritten
        slots = list(manifest["slots"])
        row_counts = list(manifest["rows"])
        bucket_column = pmod(F.hash(*self._keys), lit(len(slots))).alias("_bucket")

        def with_merge_columns(
            df: DataFrame, keep_condition: Column | bool, is_new: bool
        ) -> DataFrame:
            flags = lit(keep_condition).alias("_keep"), lit(is_new).alias("_is_new")
            return df.select(*self._schema.names, bucket_column, *flags)

        with cached(with_merge_columns(changes, keep, is_new=True)) as incoming:
            affected_buckets = [
                bucket for (bucket,) in incoming.select("_bucket").distinct().collect()
            ]
            existing = with_merge_columns(
                _read_buckets(self._spark, self._folder, manifest, affected_buckets),
                True,
                is_new=False,
            )
            merged = get_latest_per_key(
                incoming.unionByName(existing), self._keys, ["_is_new"]
            ).filter("_keep")
            with cached(
                merged.drop("_keep", "_is_new").hint("rebalance", "_bucket")
            ) as output_df:
                new_counts = dict(output_df.groupBy("_bucket").count().collect())
                for bucket in affected_buckets:
                    slots[bucket], row_counts[bucket] = (
                        slots[bucket] + 1
                    ) % NUM_SLOTS, new_counts.get(bucket, 0)
                writer = output_df.withColumn(
                    "_slot", lit(slots)[col("_bucket")]
                ).write.mode("overwrite")
                writer.option("partitionOverwriteMode", "dynamic").partitionBy(
                    "_bucket", "_slot"
                )
                writer.parquet(f"{self._folder}/rows")

        new_manifest = manifest | {
            "version": manifest["version"] + 1,
            "slots": slots,
            "rows": row_counts,
        }
        write_document(
            self._spark,
            _manifest_path(self._folder, new_manifest["version"]),
            new_manifest,
        )
