"""Read the input tables at ``<folder>/<name>.parquet``, each a single file or a directory of files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quayside import folders
from quayside.schemas import SCHEMAS, STAR_SCHEMAS

# Maximum files per micro-batch, so that a failure while processing a backlog loses little work.
FILES_PER_BATCH = 5_000


@dataclass(frozen=True)
class Tables:
    """Reads tables by name with their declared schemas. Only the tables that are read need to exist."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        # Spark puts partition columns last; the select restores the declared column order.
        return (
            self.spark.read.schema(SCHEMAS[name])
            .parquet(self.path(name))
            .select(SCHEMAS[name].names)
        )

    def __contains__(self, name: str) -> bool:
        return folders.exists(self.spark, self.path(name))

    def star(self) -> dict[str, DataFrame]:
        """Return the six star schema tables, keyed by name."""
        return {name: self[name] for name in STAR_SCHEMAS}

    def stream(self, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Read a table as a stream that picks up newly added files."""
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxFilesPerTrigger", files_per_batch
        )
        # A file copied in with an old modification time is late data too, and must not be skipped.
        reader = reader.option("maxFileAge", "36500d")
        if folders.is_file(self.spark, self.path(name)):
            # The file source requires a directory or a glob pattern, so pass a single file as a glob.
            return reader.parquet(self.path("{" + name + "}"))
        return reader.parquet(self.path(name))
