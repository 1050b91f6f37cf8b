"""Streaming sinks that maintain an output table. Batch writes are idempotent, so restarts are safe.

Each sink stores its table and checkpoint under one directory. Restarting with the same directory
resumes from the checkpoint.
"""

import threading
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from quayside import folders
from quayside.operators.shaping import create_empty_df
from quayside.session import session_settings
from quayside.sources.outputs import write_table
from quayside.sources.snapshots import DEFAULT_NUM_BUCKETS, SnapshotTable
from quayside.workspace import cached

# State holds every ID seen so far and does not fit on the heap. The session config can override these defaults.
ROCKSDB_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class LiveTable:
    """A running streaming ``query`` and a function to ``read`` the table that it maintains."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return the table."""
        self.query.awaitTermination()
        return self.read()


def _start_query(
    stream: DataFrame,
    mode: str,
    write_batch: Callable[[DataFrame, int], None],
    sink_dir: str,
    interval: str | None,
) -> StreamingQuery:
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{sink_dir}/progress"
    )
    # A query copies the session config when it starts.
    with _QUERY_START_LOCK:
        spark = stream.sparkSession
        with session_settings(
            spark,
            {
                name: spark.conf.get(name, value)
                for name, value in ROCKSDB_STATE_STORE_SETTINGS.items()
            },
        ):
            return writer.foreachBatch(write_batch).trigger(**trigger).start()


def upsert_stream(
    changes: DataFrame,
    sink_dir: str,
    keys: Sequence[str],
    keep_column: str | None = None,
    interval: str | None = None,
    buckets: int = DEFAULT_NUM_BUCKETS,
) -> LiveTable:
    """Upsert a streaming aggregation into ``<sink_dir>/table``, maintaining one row per key.

    ``keep_column`` names a boolean column that is not stored; a key is deleted unless it is true. With a trigger
    ``interval`` such as ``"1 minute"`` the query runs until stopped; without one, it processes the available data
    and terminates. A micro-batch rewrites only the affected ``buckets``; one is enough for a table that stays small.
    """
    output_df = changes if keep_column is None else changes.drop(keep_column)
    table = SnapshotTable(
        changes.sparkSession, f"{sink_dir}/table", output_df.schema, keys, buckets
    )

    def write_batch(batch: DataFrame, _batch_id: int) -> None:
        table.apply_changes(
            batch, keep=True if keep_column is None else col(keep_column)
        )

    return LiveTable(
        _start_query(changes, "update", write_batch, sink_dir, interval), table.read
    )


def append_stream(
    stream: DataFrame,
    sink_dir: str,
    extract_filters: Mapping[str, Column] | None = None,
    interval: str | None = None,
    transform_batch: Callable[[DataFrame], DataFrame] = lambda batch: batch,
) -> LiveTable:
    """Append a stream to ``<sink_dir>/table``, and the rows matching each named filter to ``<sink_dir>/<name>``.

    ``transform_batch`` is applied to each micro-batch before writing. It runs as a batch job, so it can do what a
    stream cannot, such as count join keys. Each micro-batch has its own partition, which a retry overwrites.
    """
    spark = stream.sparkSession
    table_path = f"{sink_dir}/table"
    schema = transform_batch(create_empty_df(spark, stream.schema)).schema

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            written_df = write_table(
                transform_batch(batch), f"{table_path}/batch={batch_id}"
            )
        for name, condition in (extract_filters or {}).items():
            write_table(
                written_df.filter(condition), f"{sink_dir}/{name}/batch={batch_id}"
            )

    def read_output() -> DataFrame:
        if not folders.exists(spark, table_path):
            return create_empty_df(spark, schema)
        return spark.read.schema(schema).parquet(table_path).drop("batch")

    return LiveTable(
        _start_query(stream, "append", write_batch, sink_dir, interval), read_output
    )
