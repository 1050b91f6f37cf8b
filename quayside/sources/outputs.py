"""Write job outputs as Parquet, CSV or JSON. Each write overwrites any existing table of the same name."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quayside import folders
from quayside.concurrency import map_concurrently
from quayside.workspace import new_scratch_path

logger = logging.getLogger(__name__)

# Use standard CSV quoting and preserve whitespace.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {
    "parquet": {},
    "csv": _CSV_DIALECT,
    "json": {"ignoreNullFields": False},
}
# With a nullValue that never occurs in the data, an empty field still reads as null but a quoted one as "".
_READ_OPTIONS = {
    "parquet": {},
    "csv": {**_CSV_DIALECT, "multiLine": True, "nullValue": "\0"},
    "json": {},
}

FORMATS = tuple(_WRITE_OPTIONS)

# The subdirectory of a training job's output directory that holds its model.
MODEL = "model"


def read_table(
    spark: SparkSession, path: str, schema: StructType | str, file_format: str
) -> DataFrame:
    """Read a table written by ``write_table``."""
    return (
        spark.read.schema(schema)
        .options(**_READ_OPTIONS[file_format])
        .format(file_format)
        .load(path)
    )


def write_table(df: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Overwrite the table at a path and return a DataFrame that reads it back."""
    df.write.mode("overwrite").options(**_WRITE_OPTIONS[file_format]).format(
        file_format
    ).save(path)
    return read_table(df.sparkSession, path, df.schema, file_format)


@dataclass(frozen=True)
class Output:
    """The output directory of a single job."""

    spark: SparkSession
    folder: str

    @classmethod
    def of(cls, spark: SparkSession, output_dir: str | None, job_name: str) -> "Output":
        """Create an output at ``<output_dir>/<job_name>``, using a new scratch path if ``output_dir`` is not set."""
        job_dir = f"{output_dir or new_scratch_path(spark, 'output')}/{job_name}"
        logger.info("%s keeps its results in %s", job_name, job_dir)
        return cls(spark, job_dir)

    def path(self, name: str) -> str:
        """Return the path of one of this job's tables or models."""
        return f"{self.folder}/{name}"

    def has(self, name: str) -> bool:
        """Return whether a table has been completely written."""
        return folders.is_write_complete(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        """Read a table that was written as Parquet."""
        return self.spark.read.parquet(self.path(name))

    def write(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Write one table and return a DataFrame that reads it back."""
        return write_table(df, self.path(name), file_format)

    def write_all(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and write several tables concurrently, and return the written tables by name."""
        written_dfs = map_concurrently(
            self.spark, lambda name: self.write(name, builders[name]()), builders
        )
        return dict(zip(builders, written_dfs, strict=True))

    def export(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table as Parquet for downstream jobs, with a copy in ``<name>.csv`` for external tools."""
        written_df = self.write(name, df)
        self.write(f"{name}.csv", written_df, "csv")
        return written_df
