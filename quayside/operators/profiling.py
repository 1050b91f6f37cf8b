"""Data profiling: table sizes, date ranges, null counts and distinct counts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnull,
    lit,
    unix_date,
    when,
    xxhash64,
    year,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    StructField,
)

from quayside.concurrency import map_concurrently
from quayside.functions.arithmetic import null_to_zero, percent
from quayside.functions.stock import SERIES_KEYS
from quayside.operators.shaping import explode_records, create_literal_df, union_all
from quayside.schemas import DATE_COLUMNS


def table_census(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row and column counts per table, plus fact table date ranges and stock series counts."""
    return union_all(_summarize_table(name, df) for name, df in tables.items())


def _summarize_table(name: str, df: DataFrame) -> DataFrame:
    has_date = name in DATE_COLUMNS
    has_series = set(SERIES_KEYS) <= set(df.columns)
    date_col = col(DATE_COLUMNS[name]) if has_date else lit(None).cast("date")
    # Pre-aggregate so that the two distinct counts do not expand every input row.
    grouped_df = df.groupBy(
        year(date_col).alias("year"), *(SERIES_KEYS if has_series else [])
    ).agg(
        count("*").alias("rows"),
        F.min(date_col).alias("first"),
        F.max(date_col).alias("last"),
    )
    null_long = lit(None).cast("long")
    return grouped_df.agg(
        lit(name).alias("table_name"),
        null_to_zero(F.sum("rows")).alias("row_count"),
        lit(len(df.columns)).alias("column_count"),
        F.min("first").alias("first_date"),
        F.max("last").alias("last_date"),
        (count_distinct("year") if has_date else null_long).alias("distinct_years"),
        (count_distinct(*SERIES_KEYS) if has_series else null_long).alias(
            "series_count"
        ),
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's ``data_type`` and exact ``row_count``, ``null_count`` and ``distinct_values``."""
    column_metadata, unpivoted_dfs = [], []
    for table, df in tables.items():
        fields_by_index = dict(enumerate(df.schema, start=len(column_metadata)))
        unpivoted_dfs.append(
            df.select(
                explode_records(
                    {"slot": index, **_encode_value(field)}
                    for index, field in fields_by_index.items()
                )
            )
        )
        column_metadata += [
            {
                "slot": index,
                "table_name": table,
                "column_name": name,
                "data_type": data_type,
            }
            for index, (name, data_type) in zip(fields_by_index, df.dtypes, strict=True)
        ]
    is_null = col("number").isNull() & col("text").isNull()
    counts = (
        union_all(unpivoted_dfs)
        .groupBy("slot", "number", "text")
        .count()
        .groupBy("slot")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(is_null, col("count"))).alias("null_count"),
            count_if(~is_null).alias("distinct_values"),
        )
    )
    return (
        create_literal_df(counts.sparkSession, column_metadata)
        .join(counts, "slot", "left")
        .drop("slot")
        .fillna(0)
    )


def build_missing_value_report(
    tables: Mapping[str, DataFrame],
    columns_with_nulls: Mapping[str, list[str]] | None = None,
) -> DataFrame:
    """Profile the columns that contain nulls.

    Unless ``columns_with_nulls`` lists them per table, an initial scan finds them without shuffling input rows.
    This excludes ID columns, which are never null and by far the most expensive, from the exact distinct count.
    """
    if columns_with_nulls is None:
        spark = next(iter(tables.values())).sparkSession
        columns_with_nulls = dict(
            zip(
                tables,
                map_concurrently(spark, _find_columns_with_nulls, tables.values()),
                strict=True,
            )
        )
    pruned_tables = {
        name: (
            df.select(columns_with_nulls[name])
            if columns_with_nulls[name]
            else df.filter(lit(False))
        )
        for name, df in tables.items()
    }
    profile = profile_columns(pruned_tables).filter(col("null_count") > 0)
    return profile.select(
        "table_name",
        "column_name",
        col("null_count").alias("missing_count"),
        percent("null_count", "row_count").alias("missing_pct"),
        "data_type",
        col("distinct_values").alias("unique_values"),
    )


def _find_columns_with_nulls(df: DataFrame) -> list[str]:
    has_null = df.agg(
        *[bool_or(isnull(name)).alias(name) for name in df.columns]
    ).first()
    return [name for name in df.columns if has_null[name]]


def _encode_value(field: StructField) -> dict[str, Column]:
    """Encode a field as ``number`` if its type converts losslessly to double, otherwise as ``text``."""
    value = (
        unix_date(field.name)
        if isinstance(field.dataType, DateType)
        else col(field.name)
    )
    if isinstance(field.dataType, (BooleanType, DateType, DoubleType, IntegerType)):
        return {"number": value.cast("double"), "text": lit(None).cast("string")}
    return {"number": lit(None).cast("double"), "text": value.cast("string")}


def approx_profile_columns(
    tables: Mapping[str, DataFrame], log2_registers: int = 14
) -> DataFrame:
    """Compute exact null counts and approximate distinct counts in one pass, shuffling only HyperLogLog sketches.

    The default of 16,384 registers gives a standard error below 1%.
    """

    def profile_column(table: str, column: str) -> dict[str, Column | str]:
        # Hash values first because HLL sketches support only some types and ignore empty strings.
        value_hash = when(col(column).isNotNull(), xxhash64(column))
        return {
            "table_name": table,
            "column_name": column,
            "row_count": count("*"),
            "null_count": count_if(isnull(column)),
            "approx_distinct": hll_sketch_estimate(
                hll_sketch_agg(value_hash, log2_registers)
            ),
        }

    return union_all(
        df.select(
            explode_records(profile_column(table, column) for column in df.columns)
        )
        for table, df in tables.items()
    )
