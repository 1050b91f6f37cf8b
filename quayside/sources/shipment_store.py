"""A merge-on-read shipments table that supports upserts and inserts without a full rewrite."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct, when
from pyspark.sql.types import StringType, StructField, StructType

from quayside import folders
from quayside.functions.dates import year_month
from quayside.operators.shaping import get_latest_per_key, union_all, deduplicate
from quayside.schemas import SHIPMENT_UPDATES, SHIPMENTS
from quayside.sources.alternating import NUM_SLOTS, read_latest_record
from quayside.sources.documents import write_document

# Columns that order the versions of a shipment. They are null for rows that did not come from an update.
VERSION_ORDER = ("updated_at", "update_id")

# Values of ``merge_action``, relative to the store's initial load.
UNCHANGED = "unchanged"
UPDATED = "updated"
INSERTED = "inserted"

_STORE_SCHEMA = StructType(
    [*SHIPMENT_UPDATES.fields, StructField("merge_action", StringType())]
)

# Relative to the base directory. The leading underscore excludes them from scans of the base table.
_CHANGE_LOG_PATH = "_log/changes"
_LOG_RECORD_PATH = "_log/record"


@dataclass(frozen=True)
class ShipmentStore:
    """Shipments stored as a base table (the initial load or last compaction) plus an append-only change log.

    A batch reads the stored IDs but writes only its own rows. The latest version of each shipment is
    resolved at read time, so batches can arrive out of order, be replayed, or be retried after a failed write.
    Concurrent writers are not supported.
    """

    spark: SparkSession
    folder: str

    def initialise(self, shipments: DataFrame) -> "ShipmentStore":
        """Load the deduplicated shipments, unless an earlier run has completed the initial load."""
        if self._record() is None:
            self._write_base(
                _with_null_version(
                    deduplicate(shipments, "shipment_id"), UNCHANGED
                ).write,
                version=0,
            )
        return self

    def compact(self) -> None:
        """Rewrite the store with one row per shipment, partitioned by ``ship_month`` and sorted by ``ship_date``.

        The new base overwrites the inactive base and its change log, and is committed only once fully written.
        Each row keeps its version, so stale updates are still ignored.
        """
        by_month = (
            self._current()
            .withColumn("ship_month", year_month("ship_date"))
            .hint("rebalance", "ship_month")
        )
        writer = by_month.sortWithinPartitions(
            "ship_month", "ship_date"
        ).write.partitionBy("ship_month")
        self._write_base(writer, self._version() + 1)

    def upsert(self, updates: DataFrame) -> None:
        """Upsert the latest update for each shipment, skipping any that is not newer than the stored version."""
        latest_updates = get_latest_per_key(updates, ["shipment_id"], VERSION_ORDER)
        joined = latest_updates.join(
            self._stored_versions(updates), "shipment_id", "left"
        )
        is_newer = col("stored_version").isNull() | (
            struct(*VERSION_ORDER) > col("stored_version")
        )
        merge_action = when(col("was_original"), UPDATED).otherwise(INSERTED)
        self._append(joined.filter(is_newer).withColumn("merge_action", merge_action))

    def insert(self, shipments: DataFrame) -> None:
        """Insert shipments whose IDs are not stored yet. The input must be unique by ``shipment_id``."""
        new_shipments = shipments.join(
            self._stored_versions(shipments), "shipment_id", "left_anti"
        )
        self._append(_with_null_version(new_shipments, INSERTED))

    def conflicts(self, shipments: DataFrame) -> DataFrame:
        """Return the IDs of incoming shipments that already exist but whose values match no stored version."""
        incoming = shipments.select(
            "shipment_id", struct(*SHIPMENTS.names).alias("offered")
        )
        grouped = (
            union_all(self._parts())
            .join(incoming, "shipment_id")
            .groupBy("shipment_id")
        )
        is_duplicate = bool_or(struct(*SHIPMENTS.names) == col("offered"))
        return (
            grouped.agg(is_duplicate.alias("is_repeat"))
            .filter(~col("is_repeat"))
            .select("shipment_id")
        )

    def read(self) -> DataFrame:
        """Return the current version of each shipment, with its ``merge_action`` and ``update_id``."""
        return self._current().select(*SHIPMENTS.names, "merge_action", "update_id")

    def _base_path(self, version: int) -> str:
        return f"{self.folder}/base-{version % NUM_SLOTS}"

    def _record(self) -> dict[str, int] | None:
        return read_latest_record(
            self.spark,
            [
                f"{self._base_path(slot)}/{_LOG_RECORD_PATH}"
                for slot in range(NUM_SLOTS)
            ],
        )

    def _version(self) -> int:
        if (record := self._record()) is None:
            raise FileNotFoundError(f"there is no shipment store at {self.folder}")
        return record["version"]

    def _write_base(self, writer: DataFrameWriter, version: int) -> None:
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            self._base_path(version)
        )
        write_document(
            self.spark,
            f"{self._base_path(version)}/{_LOG_RECORD_PATH}",
            {"version": version},
        )

    def _append(self, df: DataFrame) -> None:
        df.select(_STORE_SCHEMA.names).write.mode("append").parquet(
            f"{self._base_path(self._version())}/{_CHANGE_LOG_PATH}"
        )

    def _parts(self) -> list[DataFrame]:
        """Return the base table and, if it exists, the change log."""
        base_path = self._base_path(self._version())
        paths = [
            path
            for path in (base_path, f"{base_path}/{_CHANGE_LOG_PATH}")
            if folders.exists(self.spark, path)
        ]
        return [
            self.spark.read.schema(_STORE_SCHEMA)
            .parquet(path)
            .select(_STORE_SCHEMA.names)
            for path in paths
        ]

    def _current(self) -> DataFrame:
        df, *change_logs = self._parts()
        for changes in change_logs:
            latest_changes = get_latest_per_key(changes, ["shipment_id"], VERSION_ORDER)
            df = df.join(changes, "shipment_id", "left_anti").unionByName(
                latest_changes
            )
        return df

    def _stored_versions(self, batch: DataFrame) -> DataFrame:
        """For each stored ID in the batch, return its current version and whether it was in the initial load."""
        matched = union_all(self._parts()).join(
            batch.select("shipment_id").distinct(), "shipment_id", "left_semi"
        )
        return matched.groupBy("shipment_id").agg(
            F.max(struct(*VERSION_ORDER)).alias("stored_version"),
            bool_or(col("merge_action") != INSERTED).alias("was_original"),
        )


def _with_null_version(shipments: DataFrame, merge_action: str) -> DataFrame:
    null_version_columns = [
        lit(None).cast(_STORE_SCHEMA[name].dataType).alias(name)
        for name in VERSION_ORDER
    ]
    return shipments.select(
        *SHIPMENTS.names, *null_version_columns, lit(merge_action).alias("merge_action")
    )
