"""Double buffering: table versions alternate between two slots, so a write never touches the version being read.

Version N overwrites version N - 2, so a table retains at most two versions regardless of how many runs update it.
"""

from typing import Any

from pyspark.sql import SparkSession

from quayside import folders
from quayside.sources.documents import read_document

NUM_SLOTS = 2


def read_latest_record(spark: SparkSession, paths: list[str]) -> dict[str, Any] | None:
    """Return the fully written document with the highest ``version`` among ``paths``, or ``None`` if there is none."""
    records = (
        read_document(spark, path)
        for path in paths
        if folders.is_write_complete(spark, path)
    )
    return max(records, key=lambda record: record["version"], default=None)
