"""Tests for the cost model, using a one-year example with 5,000 shipments, and for aggregating its inputs."""

import pytest

from quayside.operators import impact
from quayside.operators.shaping import create_literal_df
from quayside.plans.impact import cost_of_delay_by_supplier, impact_inputs
from tests.building import (
    collect_by_key,
    day,
    make_product,
    reading,
    make_shipment,
    supplier,
    values,
    warehouse,
    write_tables,
)


@pytest.fixture(scope="module")
def example(spark):
    totals = {
        "shipments": 5000,
        "total_value": 47_300_000.0,
        "avg_value": 9460.0,
        "avg_freight": 3840.0,
        "delay_rate": 0.298,
        "tier1_delay_rate": 0.132,
        "tier3_delay_rate": 0.384,
        "avg_delay_days": 12.2,
        "critical_value": 8_500_000.0,
        "critical_tier3_share": 0.32,
        "stockout_events": 1203,
        "avg_stock_value": 3_200_000.0,
    }
    return create_literal_df(spark, [totals])


def test_cost_of_delay_breakdown(example):
    cost = impact.cost_of_delay(example, by=[]).first()
    breakdown = (
        cost.holding_cost,
        cost.expedite_cost,
        cost.stockout_cost,
        cost.total_cost,
    )
    assert list(map(round, breakdown)) == [859_819, 3_604_608, 5_052_600, 9_517_027]


def test_remedy_roi_can_be_negative(example):
    remedies = collect_by_key(impact.remedy_returns(example, by=[]), "action")
    assert {
        action: (round(row.net_benefit), round(row.roi_pct))
        for action, row in remedies.items()
    } == {
        "monitoring": (-448_744, -628),
        "migration": (284_142, 610),
        "buffering": (3_623_724, 11_979),
        "total": (3_459_122, 2132),
    }
    assert round(remedies["monitoring"].payback_months, 1) == -2.3


def test_annual_benefit_per_scenario(example):
    scenarios = collect_by_key(impact.impact_scenarios(example, by=[]), "scenario")
    benefits = {name: round(row.annual_benefit) for name, row in scenarios.items()}
    assert benefits == {
        "Pessimistic": 2_075_473,
        "Base Case": 3_459_122,
        "Optimistic": 5_015_728,
    }


def test_assumptions_can_be_overridden(example):
    assumptions = impact.Assumptions.from_json(
        '{"cost_per_stockout": 0, "buffering": {"investment": 100, "low_factor": 1, "high_factor": 2}}'
    )
    buffering = collect_by_key(
        impact.remedy_returns(example, [], assumptions), "action"
    )["buffering"]
    assert (buffering.net_benefit, buffering.investment) == pytest.approx(
        (-115_200, 100)
    )


@pytest.mark.parametrize(
    ("segment", "expected"),
    [
        ("category", [("Tools", 2023, 2, 1, 30), ("Tools", 2024, 1, 0, 0)]),
        (
            "supplier_id",
            [("S1", 2023, 1, 0, 0), ("S2", 2023, 1, 1, 30), ("S2", 2024, 1, 0, 0)],
        ),
        (
            "region",
            [
                ("Europe", 2023, 1, 1, 20),
                ("Middle East", 2023, 1, 0, 20),
                ("Middle East", 2024, 1, 0, 0),
            ],
        ),
    ],
)
def test_segment_totals_count_stockout_in_start_year(
    spark, tmp_path, segment, expected
):
    data_dir = write_tables(
        tmp_path,
        suppliers=[supplier("S1"), supplier("S2")],
        products=[make_product(primary_supplier_id="S2")],
        warehouses=[warehouse("W1"), warehouse("W2", region="Middle East")],
        shipments=[
            make_shipment(destination_warehouse_id="W1"),
            make_shipment(supplier_id="S2"),
            make_shipment(supplier_id="S2", ship_date=day(365)),
        ],
        inventory=[
            reading(363, 4),
            reading(364, 0),
            reading(365, 0),
            reading(364, 2, warehouse_id="W2"),
        ],
    )
    totals_df = impact_inputs(spark, data_dir, segment)
    assert (
        values(
            totals_df,
            segment,
            "year",
            "shipments",
            "stockout_events",
            "avg_stock_value",
        )
        == expected
    )


def test_attributes_stockout_cost_to_supplier_in_year_without_shipments(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        suppliers=[supplier("S1"), supplier("idle")],
        products=[
            make_product(primary_supplier_id="idle"),
            make_product("P2", primary_supplier_id="unknown"),
        ],
        shipments=[make_shipment()],
        inventory=[
            reading(0, 0),
            reading(1, 5),
            reading(2, 0),
            reading(400, 5),
            reading(0, 0, product_id="P2"),
        ],
    )
    costs_df = cost_of_delay_by_supplier(spark, data_dir)
    assert values(costs_df, "supplier_id", "year", "total_cost") == [
        ("S1", 2023, 0),
        ("idle", 2023, 8400),
    ]
