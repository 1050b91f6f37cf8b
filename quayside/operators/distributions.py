"""Histograms, value counts, box-plot statistics and exact quantiles. All pre-aggregate counts before shuffling.

The optional ``weight`` argument names a frequency column holding the number of rows that each row represents.
"""

import math
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    first,
    least,
    lit,
    map_from_entries,
    percentile,
    percentile_approx,
    sequence,
    struct,
    try_element_at,
    when,
    width_bucket,
)

from quayside.concurrency import map_column_groups
from quayside.functions.arithmetic import null_to_zero, percent
from quayside.operators.ordering import with_running_totals
from quayside.operators.shaping import explode_records, with_global_aggregates

# Maximum whisker length, as a multiple of the interquartile range (IQR).
WHISKER_REACH = 1.5

# Accuracy of the quantile sketch. Its relative rank error is at most 1 / accuracy.
_SKETCH_ACCURACY = 1000

# Approximate sample size for the sketch. The sketch only narrows the search range; all rows are then counted.
_SKETCHED_ROWS = 100_000
_BRACKET_MARGIN = 0.008


def _row_count(weight: str | None) -> Column:
    return F.count("*") if weight is None else F.sum(weight)


def histogram(
    df: DataFrame,
    column: str,
    num_bins: int,
    by: Sequence[str] = (),
    weight: str | None = None,
    extremes: DataFrame | None = None,
) -> DataFrame:
    """Count a column's values in equal-width bins from its minimum to its maximum, including empty bins.

    A value on an edge falls in the upper bin, and the maximum in the last. A constant column gets a range of
    0.5 on either side. All ``by`` groups share the same edges, so they can be overlaid. Computing the edges
    takes a second scan of ``df``, unless ``extremes`` provides a smaller DataFrame with the column's min and max.
    """
    value = col(column).cast("double")
    non_null_df = df.filter(value.isNotNull())
    min_value = col("least")
    max_value = col("greatest")
    is_constant = min_value == max_value
    bin_number = when(is_constant, num_bins // 2 + 1).otherwise(
        least(width_bucket(value, min_value, max_value, num_bins), lit(num_bins))
    )
    bin_counts = (
        with_global_aggregates(
            non_null_df, extremes, least=F.min(value), greatest=F.max(value)
        )
        .groupBy(*by, "least", "greatest", bin_number.cast("int").alias("bin"))
        .agg(_row_count(weight).alias("count"))
        .groupBy(*by, "least", "greatest")
        .agg(map_from_entries(collect_list(struct("bin", "count"))).alias("counts"))
    )
    margin = when(is_constant, 0.5).otherwise(0.0)
    lower_bound = min_value - margin
    span = max_value - min_value + 2 * margin
    return bin_counts.withColumn(
        "bin", explode(sequence(lit(1), lit(num_bins)))
    ).select(
        *by,
        "bin",
        (lower_bound + span * (col("bin") - 1) / num_bins).alias("lower_edge"),
        (lower_bound + span * col("bin") / num_bins).alias("upper_edge"),
        null_to_zero(try_element_at("counts", col("bin"))).alias("row_count"),
    )


def value_counts(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Compute the count and percentage of each non-null value in the given categorical columns, in one pass."""
    unpivoted = explode_records(
        {"column_name": name, "category_value": col(name).cast("string")}
        for name in columns
    )
    return (
        df.select("*", unpivoted)
        .filter(col("category_value").isNotNull())
        .groupBy("column_name", "category_value")
        .agg(_row_count(weight).alias("row_count"))
        .withColumn(
            "share_pct",
            percent(
                "row_count", F.sum("row_count").over(Window.partitionBy("column_name"))
            ),
        )
    )


def distribution_summary(
    df: DataFrame, column: str, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Compute a column's count, min, max, mean, exact quartiles and box-plot whiskers per group.

    Intended for low-cardinality columns, such as days or rounded scores: a group's distinct values,
    though not its rows, are processed in a single task. Use ``exact_quantiles`` for anything else.
    """
    value, count = col("value"), col("count")
    frequencies = df.groupBy(*by, col(column).alias("value")).agg(
        _row_count(weight).alias("count")
    )
    quartiles = percentile(value, [0.25, 0.5, 0.75], count).over(
        Window.partitionBy(*by)
    )
    q1, median, q3 = (col("quartiles")[index] for index in range(3))
    max_whisker_length = (q3 - q1) * WHISKER_REACH
    inlier_value = when(
        value.between(q1 - max_whisker_length, q3 + max_whisker_length), value
    )
    return (
        frequencies.filter(value.isNotNull())
        .withColumn("quartiles", quartiles)
        .groupBy(*by)
        .agg(
            null_to_zero(F.sum(count)).alias("row_count"),
            F.min(value).alias("minimum"),
            F.max(value).alias("maximum"),
            (F.sum(value.cast("double") * count) / F.sum(count)).alias("mean"),
            first(q1).alias("q1"),
            first(median).alias("median"),
            first(q3).alias("q3"),
            F.min(inlier_value).alias("whisker_low"),
            F.max(inlier_value).alias("whisker_high"),
        )
    )


def exact_quantiles(
    df: DataFrame, probabilities: Mapping[str, float]
) -> dict[str, float | None]:
    """Return one exact, linearly interpolated quantile per column, or None for a column with no non-null values.

    Spark's ``percentile`` collects all distinct values of a column in one task. Instead, a sketch brackets each
    quantile, splitting its column into five intervals. Counting all rows identifies the interval containing each
    of the two values to interpolate between, and only those intervals are sorted. ``df`` is scanned a few columns
    at a time, so it should be a materialized table.
    """
    numeric_df = df.select([col(name).cast("double") for name in probabilities])
    sample_df = numeric_df.sample(
        _SKETCHED_ROWS / max(numeric_df.count(), _SKETCHED_ROWS), seed=0
    )

    def estimate_bounds(name: str) -> Column:
        prob_range = [
            max(probabilities[name] - _BRACKET_MARGIN, 0.0),
            min(probabilities[name] + _BRACKET_MARGIN, 1.0),
        ]
        return coalesce(
            percentile_approx(name, prob_range, _SKETCH_ACCURACY), lit([0.0, 0.0])
        ).alias(name)

    bounds = sample_df.agg(*map(estimate_bounds, probabilities)).first().asDict()

    def get_cumulative_counts(names: Sequence[str]) -> dict[str, list[int]]:
        counts = [
            array(
                *map(count_if, _cumulative_interval_conditions(name, bounds[name]))
            ).alias(name)
            for name in names
        ]
        return numeric_df.agg(*counts).first().asDict()

    positions, values_by_rank, target_ranks = {}, {}, {}
    for name, cum_counts in map_column_groups(
        df.sparkSession, get_cumulative_counts, list(probabilities)
    ).items():
        if not cum_counts[-1]:
            continue
        # Round off floating-point error, so a quantile that falls on a row returns exactly that row's value.
        positions[name] = round(probabilities[name] * (cum_counts[-1] - 1), 9)
        for rank in {math.floor(positions[name]), math.ceil(positions[name])}:
            interval = bisect_right(cum_counts, rank)
            if interval % 2:
                values_by_rank[name, rank] = bounds[name][interval // 2]
            else:
                target_ranks[name, rank] = interval, rank - [0, *cum_counts][interval]
    values_by_rank |= _select_values_by_rank(numeric_df, bounds, target_ranks)

    def interpolate(name: str, position: float) -> float:
        lower = values_by_rank[name, math.floor(position)]
        upper = values_by_rank[name, math.ceil(position)]
        return lower + (upper - lower) * (position - math.floor(position))

    return dict.fromkeys(probabilities) | {
        name: interpolate(name, position) for name, position in positions.items()
    }


def _cumulative_interval_conditions(name: str, bounds: Sequence[float]) -> list[Column]:
    """Return one condition per interval, matching values in that interval or an earlier one.

    The five intervals are: below the lower bound, at it, between the bounds, at the upper bound and above it.
    """
    (low, high), value = bounds, col(name)
    return [
        value < low,
        value <= low,
        (value <= low) | (value < high),
        value <= high,
        value.isNotNull(),
    ]


def _select_values_by_rank(
    df: DataFrame,
    bounds: Mapping[str, Sequence[float]],
    target_ranks: Mapping[tuple[str, int], tuple[int, int]],
) -> dict[tuple[str, int], float]:
    """Return the value for each (column, rank) in ``target_ranks``, given its interval and rank in that interval."""
    if not target_ranks:
        return {}

    def in_interval(name: str, interval: int) -> Column:
        conditions = [lit(False), *_cumulative_interval_conditions(name, bounds[name])]
        return conditions[interval + 1] & ~conditions[interval]

    def build_record(name: str, interval: int) -> dict[str, Column | str | int]:
        return {
            "name": name,
            "stretch": interval,
            "value": when(in_interval(name, interval), col(name)),
        }

    def get_value_at_rank(name: str, interval: int, rank: int) -> Column:
        reaches_rank = (
            (col("name") == name)
            & (col("stretch") == interval)
            & (col("running_rows") > rank)
        )
        return F.min(when(reaches_rank, col("value")))

    interval_keys = sorted(
        {(name, interval) for (name, _), (interval, _) in target_ranks.items()}
    )
    frequencies = (
        df.filter(reduce(or_, (in_interval(*key) for key in interval_keys)))
        .select(explode_records(build_record(*key) for key in interval_keys))
        .filter(col("value").isNotNull())
        .groupBy("name", "stretch", "value")
        .count()
    )
    cum_counts = with_running_totals(
        frequencies, ["value"], {"rows": col("count")}, by=["name", "stretch"]
    )
    row = cum_counts.agg(
        *[
            get_value_at_rank(name, *location)
            for (name, _), location in target_ranks.items()
        ]
    ).first()
    return dict(zip(target_ranks, row, strict=True))
