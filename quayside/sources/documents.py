"""Read and write small JSON documents, such as fitted model statistics, on the same storage as the tables."""

import json
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit


def write_document(spark: SparkSession, path: str, document: dict[str, Any]) -> None:
    """Write a JSON document, overwriting any existing one at the path."""
    spark.range(1, numPartitions=1).select(lit(json.dumps(document))).write.mode(
        "overwrite"
    ).text(path)


def read_document(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a JSON document written by ``write_document``."""
    return json.loads(spark.read.text(path).first().value)
