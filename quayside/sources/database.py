"""Query a directory of Parquet tables as a database from any session, with no server or metastore."""

from pyspark.sql import SparkSession

from quayside import folders

_SUFFIX = ".parquet"


def open_database(spark: SparkSession, database_dir: str) -> list[str]:
    """Register each ``<name>.parquet`` in a directory as a temporary view, and return the view names."""
    names = [
        entry.removesuffix(_SUFFIX)
        for entry in folders.list_directory(spark, database_dir)
        if entry.endswith(_SUFFIX)
    ]
    for name in names:
        spark.read.parquet(f"{database_dir}/{name}{_SUFFIX}").createOrReplaceTempView(
            f"`{name}`"
        )
    return names
