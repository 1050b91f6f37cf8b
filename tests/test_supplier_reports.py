"""Tests for supplier reports against hand-calculated results."""

import pytest

from quayside.operators import suppliers
from quayside.plans import suppliers as jobs
from tests.building import (
    collect_by_key,
    make_df,
    make_delayed_shipment,
    make_shipment,
    supplier,
    table,
    values,
)
from tests.comparing import run_sql


def test_scorecard_ranks_unrated_suppliers_last(spark):
    supplier_rows = [
        supplier("A"),
        supplier("B"),
        supplier("C", reliability_score=None),
        supplier("D"),
        supplier("idle"),
    ]
    rows = [make_shipment(supplier_id=key) for key in "ABCD"] + [
        make_delayed_shipment(31, supplier_id="D")
    ]
    rows += [
        make_delayed_shipment(99, supplier_id="A", status=status)
        for status in ("Cancelled", None)
    ]
    scorecard_df = suppliers.build_supplier_scorecard(
        table(spark, "shipments", rows), table(spark, "suppliers", supplier_rows)
    )
    assert values(
        scorecard_df,
        "supplier_id",
        "composite_score",
        "performance_rank",
        "performance_tier",
        "action_flag",
    ) == [
        ("A", 96, 1, "STRATEGIC PARTNER", "MONITORING"),
        ("B", 96, 1, "STRATEGIC PARTNER", "MONITORING"),
        ("C", None, 4, "CRITICAL — ESCALATE", "MONITORING"),
        ("D", 66, 3, "APPROVED", "ACTION REQUIRED"),
    ]


def test_lead_time_buffer_and_p90_estimate(spark):
    shipments_df = table(
        spark,
        "shipments",
        [
            make_shipment(actual_transit_days=days)
            for days in (10, 10, 10, 10, 21, None)
        ],
    )
    report = suppliers.compute_lead_time_predictability(
        shipments_df, table(spark, "suppliers", [supplier()])
    ).first()
    assert (report.delivery_range_days, report.p90_estimate_days) == (11, 18)
    assert report.predictability_rating == "PREDICTABLE"
    assert (report.avg_lead_time_gap, report.recommended_buffer_days) == pytest.approx(
        (2.2, 4.95)
    )


def test_single_supplier_is_in_first_quartile(spark):
    report_df = suppliers.compute_supplier_risk_percentiles(
        table(spark, "shipments", [make_delayed_shipment(2)] * 5),
        table(spark, "suppliers", [supplier()]),
    )
    assert values(report_df, "delay_quartile", "worse_than_pct", "regional_rank") == [
        (1, 0, 1)
    ]


@pytest.mark.parametrize("tables", ["awkward_dir", "medium_dir"])
def test_transit_percentiles_are_observed_values_within_rank_error(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    query = """
        SELECT supplier_id, list(actual_transit_days) AS days FROM shipments JOIN suppliers USING (supplier_id)
        WHERE status = 'Delivered' AND actual_transit_days IS NOT NULL GROUP BY 1 HAVING count(*) >= 5
    """
    transit_days = {
        row["supplier_id"]: row["days"] for row in run_sql(query, data_dir).to_pylist()
    }
    estimates = collect_by_key(
        jobs.approx_transit_percentiles(spark, data_dir), "supplier_id"
    )

    assert estimates.keys() == transit_days.keys()
    for supplier_id, days in transit_days.items():
        _, count, *percentiles = estimates[supplier_id]
        assert count == len(days)
        for probability, estimate in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            assert estimate in days
            assert sum(x < estimate for x in days) / count <= probability + 0.01
            assert sum(x <= estimate for x in days) / count >= probability - 0.01


def test_portfolio_filters_by_tier_and_region(spark, awkward_dir):
    all_rows = jobs.supplier_portfolio(spark, awkward_dir).collect()
    tiers = ["Tier 1", "Tier 3"]
    filtered_rows = jobs.supplier_portfolio(
        spark, awkward_dir, tiers, regions=["Europe"]
    ).collect()
    expected = [
        row
        for row in all_rows
        if row.supplier_tier in tiers and row.supplier_region == "Europe"
    ]
    assert expected
    assert sorted(filtered_rows) == sorted(expected)
    assert jobs.supplier_portfolio(spark, awkward_dir, tiers=[]).isEmpty()


def test_comparison_matches_portfolio_metrics_and_keeps_unmatched_suppliers(
    spark, awkward_dir
):
    portfolio = collect_by_key(
        jobs.supplier_portfolio(spark, awkward_dir), "supplier_id"
    )
    pairs_df = make_df(
        spark, "supplier_a string, supplier_b string", [("S0", "S1"), ("S2", "nobody")]
    )
    results = collect_by_key(
        jobs.compare_suppliers(spark, awkward_dir, pairs_df), "supplier_a"
    )
    assert (results["S0"].otd_a, results["S0"].otd_b) == (
        portfolio["S0"].otd_rate_pct,
        portfolio["S1"].otd_rate_pct,
    )
    assert (results["S2"].shipments_a, results["S2"].shipments_b) == (
        portfolio["S2"].total_shipments,
        None,
    )
