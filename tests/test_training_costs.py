"""Tests that training optimisations for large tables are applied without changing results."""

import gc
import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quayside.functions import arithmetic
from quayside.operators import distributions
from tests.building import make_df, table, values


@pytest.mark.parametrize("sketched_rows", [1, 20, 2000])
def test_quantiles_are_exact_when_outside_sketch_bounds(
    spark, monkeypatch, sketched_rows
):
    monkeypatch.setattr(distributions, "_SKETCHED_ROWS", sketched_rows)
    samples = np.random.default_rng(1).lognormal(size=3000)
    df = make_df(
        spark,
        "x double, n int",
        [(x, int(x)) for x in samples.tolist()] + [(None, None)] * 500,
    )
    probabilities = {
        f"{name}{i}": p for name in "xn" for i, p in enumerate((0, 0.3, 0.5, 0.99, 1))
    }
    actual = distributions.exact_quantiles(
        df.select([col(name[0]).alias(name) for name in probabilities]), probabilities
    )
    columns = {"x": samples, "n": samples.astype(int)}
    expected = {
        name: np.quantile(columns[name[0]], p) for name, p in probabilities.items()
    }
    assert actual == pytest.approx(expected, rel=1e-12)


def test_round_double_matches_builtin_round(spark):
    edge_cases = [
        None,
        math.nan,
        math.inf,
        1e300,
        -1e-9,
        5e-7,
        -5e-7,
        1.0000005,
        2.4999994999,
        1234567.1234565,
    ]
    samples = np.random.default_rng(2).normal(size=3000) * 10.0 ** (
        np.arange(3000) % 15 - 5
    )
    df = make_df(
        spark,
        "x double",
        [(x,) for x in edge_cases + samples.tolist() + samples.round(7).tolist()],
    )
    actual = arithmetic.round_double(col("x"), 6)
    expected = F.round("x", 6)
    assert df.filter(
        ~actual.cast("string").eqNullSafe(expected.cast("string"))
    ).isEmpty()
