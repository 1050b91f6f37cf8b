"""Tests for the numerical stability of statistics computed across multiple partitions."""

import numpy as np
import pytest
from pyspark.sql.functions import col, when
from quayside.operators.correlation import correlation_matrix
from quayside.operators.distributions import exact_quantiles
from quayside.operators.root_cause import run_disruption_stockout_ttest
from quayside.plans.causes import delay_correlations
from tests.building import (
    make_df,
    make_product,
    make_shipment,
    supplier,
    values,
    warehouse,
    write_tables,
)


def test_t_statistic_is_null_for_zero_variance(spark):
    is_disrupted = col("id") % 3 == 0
    monthly_df = spark.range(23, numPartitions=5).withColumns(
        {
            "is_disruption_month": is_disrupted,
            "stockout_rate_pct": when(is_disrupted, 100 / 3).otherwise(0.1),
        }
    )
    assert values(
        run_disruption_stockout_ttest(monthly_df), "t_stat", "significant"
    ) == [(None, False)]


@pytest.mark.parametrize("offset", [1e7, 1e9])
def test_correlation_is_stable_with_small_variance_and_large_mean(
    spark, tmp_path, offset
):
    rng = np.random.default_rng(1)
    delayed = rng.random(400) < 0.3
    amounts = offset + delayed + rng.integers(0, 9, 400) / 100
    expected = pytest.approx([np.corrcoef(delayed, amounts)[0, 1]])

    df = make_df(
        spark, "a double, b double", np.column_stack([delayed, amounts]).tolist()
    ).repartition(4)
    assert (
        values(correlation_matrix(df).filter("feature_a < feature_b"), "correlation")
        == expected
    )

    rows = [
        make_shipment(is_delayed=flag, shipment_value_usd=value)
        for flag, value in zip(delayed.tolist(), amounts)
    ]
    dimensions = {
        "suppliers": [supplier()],
        "products": [make_product()],
        "warehouses": [warehouse("W1"), warehouse("W2")],
    }
    drivers_df = delay_correlations(
        spark, write_tables(tmp_path, shipments=rows, **dimensions)
    )
    assert values(drivers_df.filter("driver_rank = 1"), "correlation") == expected


@pytest.mark.parametrize("rows", [1, 2, 3, 10, 499, 1001, 30_000])
def test_quantiles_are_exact_despite_approximate_bounds(spark, rows):
    samples = np.random.default_rng(rows).lognormal(size=rows).round(3)
    probabilities = dict(
        zip("abcdefg", (0, 0.001, 0.25, 0.5, 0.85, 0.9995, 1), strict=True)
    )
    df = make_df(spark, "x double", samples[:, None].tolist()).repartition(5)
    actual = exact_quantiles(
        df.select([col("x").alias(name) for name in probabilities]), probabilities
    )
    assert actual == pytest.approx(
        {name: np.quantile(samples, p) for name, p in probabilities.items()}
    )
