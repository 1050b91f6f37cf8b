"""Read CSV exports whose column order differs from file to file.

Spark's CSV reader maps columns by position, so it cannot read such files together. Instead, the files are
read as text, which splits a large file across many tasks, and each line is joined to its file's header.
Multiline records are not supported: a quoted field may contain commas and doubled quotes, but no line break.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    col,
    concat,
    get,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    url_decode,
    when,
)
from pyspark.sql.types import DataType, StringType, StructType

from quayside import folders
from quayside.operators.shaping import create_empty_df
from quayside.workspace import stage_as_parquet

# Matches one field and its trailing comma. Possessive quantifiers avoid a stack overflow on long fields.
_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'

# Accepted formats for each data type; the first capture group is the value to cast.
_TYPE_PATTERNS = {
    "integer": r"^([+-]?\d+)(?:\.0)?\z",
    "long": r"^([+-]?\d+)(?:\.0)?\z",
    "double": r"^([+-]?\d+(?:\.\d+)?)\z",
    "date": r"^(\d{4}-\d{2}-\d{2})\z",
    "boolean": r"^(True|False)\z",
}

_LINE_SCHEMA = "file_path string, block bigint, arrival bigint, fields array<string>"


@dataclass(frozen=True)
class ParsedExport:
    """The typed ``rows`` of an export and its ``rejected`` lines, both with a ``file_name`` column."""

    rows: DataFrame
    rejected: DataFrame


def find_export(spark: SparkSession, source_dir: str, feed: str) -> list[str]:
    """Return a feed's existing paths: the directory ``<feed>``, the file ``<feed>.csv``, both or neither."""
    if not folders.exists(spark, source_dir):
        raise FileNotFoundError(f"there is no folder of exports at {source_dir}")
    candidates = (f"{source_dir}/{feed}", f"{source_dir}/{feed}.csv")
    return [path for path in candidates if folders.exists(spark, path)]


def read_export(
    spark: SparkSession,
    paths: list[str],
    schema: StructType,
    headings: Mapping[str, str] | None = None,
) -> ParsedExport:
    """Read CSV files into the given schema, matching columns by name against each file's header.

    Missing columns are null and extra ones are ignored. Empty or unparsable values become null, and
    strings are not trimmed. Empty lines are skipped. A line is rejected if its field count differs
    from its header's. ``headings`` maps schema column names to CSV header names where they differ.
    """
    headings = {name: (headings or {}).get(name, name) for name in schema.names}
    # Staging reads and splits the lines once, and materializes the line IDs that distinguish headers from records.
    lines = stage_as_parquet(_split_lines(spark, paths), "csv-lines")
    headers = stage_as_parquet(_resolve_block_headers(lines, headings), "csv-headers")
    records = (
        lines.filter(col("fields") != array(lit("")))
        .withColumn("found_fields", size("fields"))
        .join(headers, ["file_path", "block"])
        .filter(col("arrival") != col("header_arrival"))
    )
    # Avoid a direct equality, which the optimizer would turn into an extra join key.
    is_well_formed = col("found_fields") - col("expected_fields") == 0
    raw_values = records.filter(is_well_formed).select(
        "file_name",
        *[
            _unquote(get("fields", col("slots")[name])).alias(name)
            for name in schema.names
        ],
    )
    return ParsedExport(
        rows=raw_values.select(
            "file_name",
            *[
                _parse_value(col(field.name), field.dataType).alias(field.name)
                for field in schema
            ],
        ),
        rejected=records.filter(~is_well_formed).select(
            "file_name",
            array_join("fields", ",").alias("line"),
            "found_fields",
            "expected_fields",
        ),
    )


def _split_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Split each line into fields, adding its file path, block offset and a unique ID that increases per block."""
    if not paths:
        return create_empty_df(spark, _LINE_SCHEMA)
    raw_line = col("value")
    line = when(
        raw_line.endswith("\r"), left(raw_line, length(raw_line) - 1)
    ).otherwise(raw_line)
    return spark.read.text(paths, lineSep="\n", recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file_path"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("arrival"),
        _split_fields(line).alias("fields"),
    )


def _resolve_block_headers(lines: DataFrame, headings: Mapping[str, str]) -> DataFrame:
    """Return the file name, expected field count and column indexes (-1 if missing) for each file block.

    Joining by block avoids skew from a very large file when there are too many headers to broadcast.
    """
    header_lines = (
        lines.filter(col("block") == 0)
        .groupBy("file_path")
        .agg(
            F.min("arrival").alias("header_arrival"),
            min_by("fields", "arrival").alias("fields"),
        )
        .withColumn("names", transform("fields", _unquote))
    )
    # Paths are percent-encoded, but plus signs are literal and must not be decoded as spaces.
    encoded_name = replace(substring_index("file_path", "/", -1), lit("+"), lit("%2B"))
    indexes = [
        (array_position("names", heading) - 1).cast("int").alias(name)
        for name, heading in headings.items()
    ]
    return header_lines.join(
        lines.select("file_path", "block").distinct(), "file_path"
    ).select(
        "file_path",
        "block",
        "header_arrival",
        url_decode(encoded_name).alias("file_name"),
        size("names").alias("expected_fields"),
        struct(*indexes).alias("slots"),
    )


def _split_fields(line: Column) -> Column:
    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN), 1)
    return when(line.contains('"'), quoted_fields).otherwise(split(line, ","))


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    inner = field.substr(lit(2), length(field) - 2)
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)


def _parse_value(text: Column, data_type: DataType) -> Column:
    if not isinstance(data_type, StringType):
        text = regexp_extract(text, _TYPE_PATTERNS[data_type.typeName()], 1)
    return nullif(text, lit("")).try_cast(data_type)
