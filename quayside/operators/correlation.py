"""Pairwise correlation of nullable columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    sqrt,
    try_divide,
    when,
)

from quayside.functions.arithmetic import sum_columns


def cross_product_sums(columns: Sequence[str]) -> Column:
    """Return an aggregate for the matrix of cross-product sums. Each symmetric pair is summed only once."""
    return array(
        *[
            array(*[F.sum(col(min(a, b)) * col(max(a, b))) for b in columns])
            for a in columns
        ]
    )


def _center_on_median(df: DataFrame, like: DataFrame) -> DataFrame:
    medians = like.agg(
        *[percentile_approx(name, 0.5, 20).alias(name) for name in like.columns]
    ).first()
    return df.withColumns(
        {name: col(name) - (median or 0) for name, median in medians.asDict().items()}
    )


def correlation_matrix(df: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Compute the Pearson correlation of every ordered pair of double columns, over rows where both are non-null.

    The result is null if either column is constant. Calling ``corr`` per pair would need too many aggregation
    buffers for codegen, and fails on a constant column. Instead, rows are grouped by null pattern, each group
    keeps raw sums, and each pair combines the groups where both of its columns are non-null. Raw sums lose
    precision when the spread is tiny relative to the mean, so each column of the reference DataFrame ``like``
    (``df`` by default) is first centered on its approximate median in ``like``.
    """
    df = _center_on_median(df, df if like is None else like)
    columns = df.columns
    non_null_mask = sum_columns(
        isnotnull(name).cast("long") * 2**bit for bit, name in enumerate(columns)
    )
    group_stats = df.groupBy(non_null_mask).agg(
        count("*").alias("rows"),
        array(*map(F.sum, columns)).alias("sums"),
        array(*map(F.min, columns)).alias("least"),
        array(*map(F.max, columns)).alias("greatest"),
        cross_product_sums(columns).alias("products"),
    )

    def explode_column_pairs(pairs_df: DataFrame) -> DataFrame:
        for side in "ab":
            pairs_df = pairs_df.select(
                "*", posexplode(lit(columns)).alias(side, f"feature_{side}")
            )
        return pairs_df

    def co_moment(i: Column, j: Column) -> Column:
        return F.sum(col("products")[i][j]) - F.sum(col("sums")[i]) * F.sum(
            col("sums")[j]
        ) / F.sum("rows")

    def has_variance(i: Column) -> Column:
        return F.min(col("least")[i]) < F.max(col("greatest")[i])

    a, b = col("a"), col("b")
    pearson = try_divide(co_moment(a, b), sqrt(co_moment(a, a) * co_moment(b, b)))
    correlations = (
        explode_column_pairs(group_stats)
        .filter(col("products")[a][b].isNotNull())
        .groupBy(a, b)
        .agg(when(has_variance(a) & has_variance(b), pearson).alias("correlation"))
    )
    all_pairs = explode_column_pairs(df.sparkSession.range(1, numPartitions=1))
    return all_pairs.join(correlations, ["a", "b"], "left").select(
        "feature_a", "feature_b", "correlation"
    )
