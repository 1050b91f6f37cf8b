"""Materialize intermediate results on the cluster's shared storage so that they survive executor loss."""

import threading
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from quayside import folders
from quayside.session import session_settings

_SHARED_FOLDER_LOCK = threading.Lock()

# Directories written by ``stage_as_parquet`` in this process.
_staged_folders: list[str] = []


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, or under the warehouse where that is unset."""
    sc = spark.sparkContext
    with _SHARED_FOLDER_LOCK:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(
                spark.conf.get("spark.checkpoint.dir", None)
                or _get_warehouse_scratch_path(spark)
            )
        return sc.getCheckpointDir()


def _get_warehouse_scratch_path(spark: SparkSession) -> str:
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse_dir.startswith("file:") and not spark.sparkContext.master.startswith(
        "local"
    ):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"{warehouse_dir}/quayside-scratch"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_eagerly(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame so that several branches of a plan can use it without recomputation."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stage_as_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize a DataFrame as Parquet in a scratch directory and read it back.

    Preferable to a checkpoint for large or wide results, since readers can prune columns, and for lookup
    tables, since the optimizer gets accurate size statistics.
    """
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    _staged_folders.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def discarding_staged(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the data staged within this context. Write or collect any results before exiting."""
    initial_count = len(_staged_folders)
    try:
        yield
    finally:
        while len(_staged_folders) > initial_count:
            folders.delete_directory(spark, _staged_folders.pop())


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this context, delete a query's shuffle files when it ends instead of waiting for garbage collection.

    Intended for steps that stage their result, after which the shuffle files are no longer needed.
    """
    return session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within this context and unpersist it on exit. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
