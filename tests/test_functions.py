"""Edge case tests for column expressions."""

import math
import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, struct

from quayside.functions import stock
from quayside.functions.arithmetic import (
    clip_lower,
    clip_upper,
    divide_if_nonzero,
    money_sum,
    percent,
    round_decimal,
)
from quayside.functions.dates import Period
from quayside.functions.statistics import student_t_p_value
from tests.building import make_df


def evaluate(spark, schema_ddl, rows, expression):
    return [
        row[0] for row in make_df(spark, schema_ddl, rows).select(expression).collect()
    ]


def test_round_decimal_matches_decimal_arithmetic(spark):
    rng = random.Random(1)
    pairs = [
        (rng.randrange(-3000, 3000), Decimal(rng.randrange(4_000_000)) / 1000)
        for _ in range(5000)
    ]
    expected = [
        float((units * cost).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for units, cost in pairs
    ]
    rows = [(units, float(cost)) for units, cost in pairs]
    assert (
        evaluate(spark, "n int, x double", rows, round_decimal(col("n") * col("x"), 2))
        == expected
    )


def test_round_decimal_handles_nulls_near_ties_and_negative_zero(spark):
    rounded = evaluate(
        spark,
        "x double",
        [(None,), (1.00499999,), (-0.001,)],
        round_decimal(col("x"), 2),
    )
    assert rounded == [None, 1.0, 0.0]
    assert math.copysign(1, rounded[2]) == 1


def test_money_sum_is_exact_under_any_partitioning(spark):
    amounts_df = make_df(
        spark, "x double", [(0.1,)] * 1005 + [(1e9,), (-1e9,), (None,)]
    )
    assert {
        amounts_df.repartition(num_partitions).agg(money_sum("x")).first()[0]
        for num_partitions in (1, 7)
    } == {100.5}


def test_money_sum_preserves_sub_cent_precision(spark):
    assert make_df(spark, "x double", [(0.004,)] * 10).agg(money_sum("x")).first()[
        0
    ] == pytest.approx(0.04)


def test_zero_divisors_and_null_operands(spark):
    x, y = col("x"), col("y")
    expression = struct(
        percent(x, y), divide_if_nonzero(x, y), clip_upper(x, 2), clip_lower(x, 4)
    )
    rows = evaluate(spark, "x int, y int", [(3, 0), (3, None), (None, 2)], expression)
    assert list(map(tuple, rows)) == [
        (None, 3.0, 2, 4),
        (None, None, 2, 4),
        (None, None, None, None),
    ]


def test_stock_health_classes(spark):
    rows = [(level, 20, 100) for level in (None, -1, 0, 19, 20, 150, 151)] + [
        (5, None, None)
    ]
    classes = evaluate(
        spark,
        "stock_level int, reorder_point int, optimal_stock_level int",
        rows,
        stock.stock_health(),
    )
    assert classes == [
        None,
        "Low",
        "Critical",
        "Low",
        "Healthy",
        "Healthy",
        "Overstock",
        "Healthy",
    ]


def test_days_until_stockout_rounds_half_to_even(spark):
    rows = [(2, 4), (20, 8), (7, 2), (9, 0), (9, None)]
    days = evaluate(
        spark,
        "stock_level int, daily_demand_units int",
        rows,
        stock.days_until_stockout(),
    )
    assert days == [0, 2, 4, 9, None]


def test_p_values_match_student_t_table(spark):
    critical_at_5_pct = [
        (12.7062, 1),
        (4.3027, 2),
        (-3.1824, 3),
        (2.7764, 4),
        (2.0796, 21),
        (2.0739, 22),
    ]
    p_value = student_t_p_value(col("t"), col("df"))
    assert evaluate(
        spark, "t double, df int", critical_at_5_pct, p_value
    ) == pytest.approx([0.05] * 6, abs=1e-5)
    assert evaluate(
        spark, "t double, df int", [(0.0, 5), (1e9, 8)], p_value
    ) == pytest.approx([1, 0])


def test_period_is_inclusive_and_rejects_end_before_start():
    assert Period.parse("2024-02-28/2024-03-01").days == 3
    with pytest.raises(ValueError, match="before its start"):
        Period(date(2024, 1, 2), date(2024, 1, 1))
