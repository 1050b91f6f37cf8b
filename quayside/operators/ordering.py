"""Distributed running totals, row numbers and ranks that avoid sorting an entire table or group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    floor,
    lit,
    spark_partition_id,
    struct,
    try_divide,
    when,
)

from quayside.functions.arithmetic import null_to_zero
from quayside.workspace import checkpoint_eagerly


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_<name>`` and ``overall_<name>`` totals for each measure within each ``by`` group.

    ``order_by`` must be unique within a group, and measures must be non-null. Rows are range-partitioned to
    distribute large groups across tasks. Cumulative sums are computed within each partition, then offset by
    the totals of the preceding partitions.
    """
    # Range boundaries are sampled, so checkpoint to give both branches below the same partitioning.
    partitioned_df = checkpoint_eagerly(
        df.repartitionByRange(*by, *order_by).withColumn("_range", spark_partition_id())
    )
    partitioned_df = partitioned_df.withColumn("_slice", struct("_range", *by))

    group_window = Window.partitionBy(*[col("_slice")[name] for name in by])
    preceding_window = group_window.orderBy("_slice._range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned_df.groupBy("_slice")
        .agg(*[F.sum(measure).alias(name) for name, measure in measures.items()])
        .select(
            "_slice",
            struct(
                *[
                    null_to_zero(F.sum(name).over(preceding_window)).alias(name)
                    for name in measures
                ]
            ).alias("_before"),
            *[
                F.sum(name).over(group_window).alias(f"overall_{name}")
                for name in measures
            ],
        )
    )

    cumulative_window = (
        Window.partitionBy("_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"running_{name}": col("_before")[name] + F.sum(measure).over(cumulative_window)
        for name, measure in measures.items()
    }
    return (
        partitioned_df.join(offsets, "_slice")
        .withColumns(running_totals)
        .drop("_slice", "_range", "_before")
    )


def with_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's 1-based ``position`` in its group and the ``group_size``. ``order_by`` must be unique per group."""
    numbered_df = with_running_totals(df, order_by, {"rows": lit(1)}, by)
    return numbered_df.withColumnsRenamed(
        {"running_rows": "position", "overall_rows": "group_size"}
    )


def with_rank(
    df: DataFrame,
    output_col: str,
    value: Column,
    by: Sequence[str] = (),
    among: DataFrame | None = None,
) -> DataFrame:
    """Add a 1-based rank by ascending ``value``, with nulls last. Ties share a rank and leave gaps.

    Only the distinct values are sorted in a single task, so ``value`` must have low, bounded cardinality, such
    as a rounded percentage or a number of days. Value counts come from a second scan of ``df``, or from
    ``among`` if given as a cheaper source of the same rows.
    """
    rank_key = struct(*by, value.alias("value"))
    preceding_window = (
        Window.partitionBy(*[col("_level")[column] for column in by])
        .orderBy(asc_nulls_last("_level.value"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    value_counts = (
        (df if among is None else among).groupBy(rank_key.alias("_level")).count()
    )
    ranks = value_counts.select(
        "_level",
        (null_to_zero(F.sum("count").over(preceding_window)) + 1).alias(output_col),
    )
    return df.withColumn("_level", rank_key).join(ranks, "_level").drop("_level")


def ntile_from_position(
    position: Column, group_size: Column, num_buckets: int
) -> Column:
    """Compute SQL ``ntile`` from a row number. Bucket sizes differ by at most one row, with larger buckets first."""
    base_size = floor(group_size / num_buckets)
    num_large_buckets = group_size % num_buckets
    return (
        when(
            position <= num_large_buckets * (base_size + 1),
            ceil(position / (base_size + 1)),
        )
        .otherwise(ceil(try_divide(position - num_large_buckets, base_size)))
        .cast("int")
    )
