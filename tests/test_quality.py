"""Tests for data quality rules and column profiling."""

import pytest

from quayside.operators import quality
from quayside.plans.quality import approx_column_profile
from tests.building import day, make_product, make_shipment, supplier, table, values
from tests.comparing import run_sql


def scorecard(spark, records):
    dimensions = (
        table(spark, "suppliers", [supplier()]),
        table(spark, "products", [make_product()]),
    )
    return quality.build_quality_scorecard(
        table(spark, "shipments", records), *dimensions
    )


def test_valid_shipments_get_top_grade(spark):
    assert (
        values(
            scorecard(spark, [make_shipment(), make_shipment()]),
            "checks_passed",
            "grade",
        )
        == [(7, "A")] * 7
    )


def test_null_fields_fail_every_value_check(spark):
    null_row = {"shipment_id": "blank", "actual_delivery_date": day(3)}
    failures = dict(
        values(
            scorecard(spark, [make_shipment(), null_row, null_row]),
            "check_name",
            "failed_rows",
        )
    )
    assert failures.pop("unique_id") == 1
    assert list(failures.values()) == [2] * 6


@pytest.mark.parametrize("tables", ["awkward_dir", "medium_dir", "empty_dir"])
def test_approx_distinct_counts_are_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    profile = approx_column_profile(spark, data_dir).collect()
    assert len(profile) == 28
    for table_name, column, row_count, null_count, approx_distinct in profile:
        count_exprs = f"count(*) AS n, count({column}) AS filled, count(DISTINCT {column}) AS kinds"
        (exact,) = run_sql(
            f"SELECT {count_exprs} FROM {table_name}", data_dir
        ).to_pylist()
        assert (row_count, null_count) == (exact["n"], exact["n"] - exact["filled"])
        assert approx_distinct == pytest.approx(exact["kinds"], rel=0.05)
