"""Tests that compare the distributed ordering and statistics operators with single-node implementations."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    desc_nulls_last,
    lit,
    ntile,
    rank,
    spark_partition_id,
)

from quayside.operators.correlation import correlation_matrix
from quayside.operators.distributions import (
    distribution_summary,
    exact_quantiles,
    histogram,
)
from quayside.operators.ordering import (
    ntile_from_position,
    with_row_numbers,
    with_rank,
    with_running_totals,
)
from quayside.operators.shaping import (
    apply_filters,
    fill_missing_cells,
    get_latest_per_key,
)
from tests.building import make_df, values
from tests.comparing import assert_same_table

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(3)
    groups = ["hot"] * 6 + ["a", "b", None]
    rows = [
        (n, rng.choice(groups), rng.choice([None, *range(5)]), rng.randrange(-9, 99))
        for n in range(600)
    ]
    return make_df(spark, "id int, g string, level int, amount int", rows)


@pytest.mark.parametrize("by", [[], ["g"]])
def test_running_totals_match_window_sum(skewed, by):
    order_by = [desc("level"), "id"]
    expected_df = skewed.select(
        "*",
        F.sum("amount").over(Window.partitionBy(*by)).alias("overall_x"),
        F.sum("amount")
        .over(Window.partitionBy(*by).orderBy(*order_by))
        .alias("running_x"),
    )
    assert_same_table(
        with_running_totals(skewed, order_by, {"x": col("amount")}, by), expected_df
    )


def test_row_numbering_spreads_large_group_across_partitions(spark):
    numbered_df = with_row_numbers(
        spark.range(4000).withColumn("g", lit("hot")), ["id"], by=["g"]
    )
    assert numbered_df.where(
        (col("position") != col("id") + 1) | (col("group_size") != 4000)
    ).isEmpty()
    assert (
        len(numbered_df.groupBy(spark_partition_id()).agg(F.max("position")).collect())
        > 1
    )


@pytest.mark.parametrize("by", [[], ["g"]])
def test_rank_matches_window_rank(skewed, by):
    expected_rank = (
        rank()
        .over(Window.partitionBy(*by).orderBy(desc_nulls_last("level")))
        .cast("long")
    )
    assert_same_table(
        with_rank(skewed, "rank", -col("level"), by),
        skewed.withColumn("rank", expected_rank),
    )


def test_ntile_from_position_matches_window_ntile_for_small_groups(spark):
    df = make_df(
        spark,
        "size int, position int",
        [(size, n + 1) for size in range(1, 14) for n in range(size)],
    )
    expected_ntile = ntile(4).over(Window.partitionBy("size").orderBy("position"))
    assert_same_table(
        df.withColumn("q", ntile_from_position(col("position"), col("size"), 4)),
        df.withColumn("q", expected_ntile),
    )


@pytest.mark.parametrize("fraction", [0, 0.5, 0.85, 0.99, 1])
def test_exact_quantiles_match_numpy(spark, fraction):
    samples = np.random.default_rng(5).lognormal(size=500)
    rows = [(x, int(x), None) for x in samples.tolist()] + [(None, None, None)]
    df = make_df(spark, "x double, n int, void double", rows)
    quantiles = exact_quantiles(df, dict.fromkeys(df.columns, fraction))
    assert quantiles.pop("void") is None
    expected = {
        "x": np.quantile(samples, fraction),
        "n": np.quantile(samples.astype(int), fraction),
    }
    assert quantiles == pytest.approx(expected, rel=1e-12)


def test_histogram_bins_are_left_closed_and_last_bin_includes_max(spark):
    histogram_df = histogram(
        make_df(spark, "x int", [(0,), (2,), (8,), (None,)]), "x", 4
    )
    assert values(histogram_df, "bin", "lower_edge", "upper_edge", "row_count") == [
        (1, 0, 2, 1),
        (2, 2, 4, 1),
        (3, 4, 6, 0),
        (4, 6, 8, 1),
    ]


def test_histogram_uses_unit_range_for_constant_column(spark):
    histogram_df = histogram(make_df(spark, "x double", [(3.0,)] * 5), "x", 2)
    assert values(histogram_df, "lower_edge", "upper_edge", "row_count") == [
        (2.5, 3, 0),
        (3, 3.5, 5),
    ]


def test_grouped_histograms_share_bin_edges(spark):
    histogram_df = histogram(
        make_df(spark, "g string, x int", [("a", 0), ("b", 10)]), "x", 2, by=["g"]
    )
    assert values(histogram_df, "g", "lower_edge", "row_count") == [
        ("a", 0, 1),
        ("a", 5, 0),
        ("b", 0, 0),
        ("b", 5, 1),
    ]


def test_whiskers_end_at_most_extreme_non_outliers(spark):
    summary = distribution_summary(
        make_df(spark, "x int", [(x,) for x in (1, 2, 2, 3, 4, 7, 50)]), "x"
    ).first()
    assert (summary.q1, summary.median, summary.q3) == (2, 3, 5.5)
    assert (summary.whisker_low, summary.whisker_high, summary.maximum) == (1, 7, 50)


def test_correlations_match_pandas_with_nulls_and_constants(spark):
    rng = np.random.default_rng(2)
    input_pdf = pd.DataFrame({"a": rng.normal(50, 5, 300), "flat": 0.1, "rare": np.nan})
    input_pdf["b"] = (rng.normal(size=300) - input_pdf["a"] / 5).mask(
        rng.random(300) < 0.3
    )
    input_pdf.loc[0, "rare"] = 1.0
    rows = [
        tuple(None if np.isnan(x) else x for x in row)
        for row in input_pdf.to_numpy().tolist()
    ]

    correlations_pdf = correlation_matrix(
        make_df(spark, "a double, flat double, rare double, b double", rows)
    ).toPandas()
    matrix_pdf = correlations_pdf.pivot(
        index="feature_a", columns="feature_b", values="correlation"
    )
    np.testing.assert_allclose(
        matrix_pdf.loc[["a", "b"], ["a", "b"]], input_pdf[["a", "b"]].corr(), rtol=1e-10
    )
    assert len(correlations_pdf) == 16
    assert correlations_pdf["correlation"].count() == 4


def test_latest_per_key_returns_entire_row_including_nulls(spark):
    df = make_df(
        spark,
        "k string, at int, note string",
        [("a", 1, "old"), ("a", 2, None), ("a", None, "?")] * 2,
    )
    assert values(get_latest_per_key(df, ["k"], ["at"]), "k", "at", "note") == [
        ("a", 2, None)
    ]


def test_fill_missing_cells_returns_all_key_combinations(spark):
    sparse_df = make_df(
        spark, "r string, c string, n int", [("a", "x", 1), ("b", "y", 2)]
    )
    assert values(fill_missing_cells(sparse_df, "r", "c"), "r", "c", "n") == [
        ("a", "x", 1),
        ("a", "y", None),
        ("b", "x", None),
        ("b", "y", 2),
    ]


def test_none_filter_matches_all_rows_and_empty_filter_matches_no_rows(skewed):
    assert apply_filters(skewed, g=None).count() == 600
    assert apply_filters(skewed, g=[]).isEmpty()
    assert set(values(apply_filters(skewed, g={"a"}, level=[1, 2]), "g", "level")) == {
        ("a", 1),
        ("a", 2),
    }
