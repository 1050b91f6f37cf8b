"""Generic DataFrame transformations shared by the reports."""

from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    desc,
    explode,
    inline,
    lit,
    row_number,
    struct,
)
from pyspark.sql.types import StructType

from quayside.workspace import checkpoint_eagerly


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All inputs must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def deduplicate(df: DataFrame, key: str) -> DataFrame:
    """Drop duplicate records. Select only the required columns first, as all columns are shuffled.

    Records that share a key are exact duplicates, so batch input can use ``distinct``, which uses hash
    aggregation where ``dropDuplicates`` would sort, and allows predicate pushdown. Streaming input keeps
    only the keys as state, with no watermark, since a duplicate may arrive at any time.
    """
    if not df.isStreaming:
        return df.distinct()

    # Streaming dropDuplicates shuffles every row, so all duplicates of a hot key would go to one task.
    # Deduplicate within each Arrow batch first to reduce the skew.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), value_set=batch[key]))

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates([key])


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_cols``, treating nulls as oldest. Supports batch and streaming.

    In both modes, each task keeps one row per key before the shuffle, so hot keys do not cause skew.
    """
    if df.isStreaming:
        value_cols = [
            name for name in df.columns if name not in keys and name not in order_cols
        ]
        latest = df.groupBy(*keys).agg(
            F.max(struct(*order_cols, *value_cols)).alias("_newest")
        )
        return latest.select(*keys, "_newest.*").select(df.columns)
    recency_window = Window.partitionBy(*keys).orderBy(
        *[desc(name) for name in order_cols]
    )
    return (
        df.withColumn("_age", row_number().over(recency_window))
        .filter(col("_age") == 1)
        .drop("_age")
    )


def with_global_aggregates(
    df: DataFrame, source: DataFrame | None = None, /, **aggregates: Column
) -> DataFrame:
    """Add aggregates computed over all of ``source`` (``df`` by default) to every row of ``df``.

    Uses one scalar subquery to avoid moving all rows to a single partition. This scans the input
    a second time, so checkpoint it first if it is expensive to compute.
    """
    agg_struct = struct(
        *[aggregate.alias(name) for name, aggregate in aggregates.items()]
    )
    subquery = (df if source is None else source).agg(agg_struct).scalar()
    return df.withColumn("_overall", subquery).select(*df.columns, "_overall.*")


def explode_records(records: Iterable[Mapping[str, Any]]) -> Column:
    """Return a generator column for ``select`` that emits one row per record. Values are columns or literals."""
    structs = [
        struct(*[lit(value).alias(name) for name, value in row.items()])
        for row in records
    ]
    return inline(array(*structs))


def create_literal_df(
    spark: SparkSession, records: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Create a small DataFrame from literal records without using a Python worker."""
    return spark.range(1, numPartitions=1).select(explode_records(records))


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).filter(lit(False))


def fill_missing_labels(
    df: DataFrame, column: str, labels: Iterable[str], count_cols: Sequence[str]
) -> DataFrame:
    """Return one row per label. Labels missing from ``df`` get 0 in ``count_cols`` and null in other columns."""
    labels_df = create_literal_df(
        df.sparkSession, ({column: label} for label in labels)
    )
    return labels_df.join(df, column, "left").fillna(0, subset=list(count_cols))


def fill_missing_cells(cells: DataFrame, row_key: str, column_key: str) -> DataFrame:
    """Add a row with null measures for each missing combination of ``row_key`` and ``column_key``.

    Expects at most one row per combination. ``column_key`` must be a low-cardinality dimension that does
    not grow with the data, such as region or warehouse.
    """
    cells = checkpoint_eagerly(cells)
    values = cells.agg(collect_set(column_key)).scalar()
    grid = (
        cells.select(row_key)
        .distinct()
        .withColumn(column_key, values)
        .withColumn(column_key, explode(column_key))
    )
    return grid.join(cells, [row_key, column_key], "left")


def apply_filters(df: DataFrame, **filters: Collection[Any] | None) -> DataFrame:
    """Filter rows by the allowed values for each column. None skips a filter; an empty list matches no rows."""
    for column, allowed_values in filters.items():
        if allowed_values is not None:
            df = df.filter(
                col(column).isin(list(allowed_values))
                if len(allowed_values)
                else lit(False)
            )
    return df
