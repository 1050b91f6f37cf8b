"""End-to-end job tests on a small dataset with hand-calculated results."""

import pytest

from quayside.cli import JOBS
from quayside.sources.outputs import Output
from tests.building import (
    collect_by_key,
    day,
    make_delayed_shipment,
    make_product,
    reading,
    make_series,
    make_shipment,
    supplier,
    values,
    warehouse,
    write_tables,
)


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    duplicate = make_delayed_shipment(4, supplier_id="weak", freight_cost_usd=30.0)
    data_dir = write_tables(
        tmp_path_factory.mktemp("example"),
        suppliers=[
            supplier("good"),
            supplier("weak", tier="Tier 3", reliability_score=0.6),
        ],
        products=[
            make_product("P1", is_critical=True),
            make_product("P2", category="Paint", primary_supplier_id="gone"),
        ],
        warehouses=[warehouse("W1"), warehouse("W2", region="Asia-Pacific")],
        disruption_events=[],
        shipments=[
            *(make_shipment(supplier_id=key) for key in ["good"] * 3 + ["weak"] * 2),
            duplicate,
            duplicate,
        ],
        inventory=[
            *make_series(10, 5, 0, 0, 7, 0),
            reading(0, 60, product_id="P2"),
            reading(0, 50, product_id="P2"),
            reading(2, 40, product_id="P2"),
        ],
    )
    return lambda job, *args: JOBS[job](spark, data_dir, *args)


def test_table_census(run):
    table_stats = collect_by_key(run("table_census"), "table_name")
    assert [
        table_stats[name].row_count
        for name in ("suppliers", "disruption_events", "shipments")
    ] == [2, 0, 7]
    assert tuple(table_stats["inventory"])[1:] == (9, 9, day(0), day(5), 1, 2)


def test_constraint_violations(run):
    violations_df = run("constraint_violations").filter("violations > 0")
    assert values(violations_df, *violations_df.columns) == [
        ("products", "primary_supplier_id", "references", 1),
        ("shipments", "shipment_id", "primary_key", 1),
    ]


def test_filter_options(run):
    options = {value for row in run("filter_options").collect() for value in row}
    assert {
        "2023",
        "Europe",
        "Delivered",
        "Rail",
        "Hub W1",
        "Tools",
        "Paint",
    } <= options
    assert not {"2024", "Asia-Pacific", "Hub W2"} & options


def test_supplier_heuristic_risk(run):
    good, weak = values(
        run("supplier_heuristic_risk"),
        "risk_score",
        "avg_delay_days",
        "total_shipments",
        "delay_rate",
    )
    assert (good, weak) == (pytest.approx((10, 0, 3, 0)), pytest.approx((42, 2, 4, 50)))


def test_supplier_radar(run):
    good, weak = values(
        run("supplier_radar"), "volume_axis", "cost_axis", "reliability_axis"
    )
    assert (good, weak) == (pytest.approx((0, 0, 80)), pytest.approx((100, 50, 20)))


def test_critical_sourcing_exposure(run):
    assert run("critical_sourcing_exposure").collect() == [
        ("P1", "Tools", 7, 2, 4, 4 / 7, 400, 0.5, "good", 0)
    ]


def test_stockout_impact(run):
    (row,) = run("stockout_impact").collect()
    assert (row.product_id, row.product_priority, *row[-6:]) == (
        "P1",
        "CRITICAL",
        2,
        3,
        2,
        0.3,
        0.4,
        1,
    )


def test_inventory_health_snapshot(run):
    metric_cols = (
        "critical_sku_count",
        "avg_days_of_supply",
        "inventory_value_usd",
        "pct_of_warehouse_inventory",
    )
    health_rows = values(run("inventory_health_snapshot"), "stock_health", *metric_cols)
    assert health_rows == [("Critical", 1, 0, 0, 50), ("Healthy", 0, 4, 400, 50)]


def test_reconcile_inventory(spark, run, tmp_path):
    balances_df = run("reconcile_inventory", str(tmp_path))
    assert sorted(balances_df.collect()) == [
        ("P1", "W1", 6, 0, 0, 5, 2, 2, 7, -50),
        ("P2", "W1", 2, 1, 1, 0, 0, 0, 0, 0),
    ]
    exceptions_df = Output.of(spark, str(tmp_path), "reconcile_inventory").read(
        "exceptions"
    )
    assert values(exceptions_df, "snapshot_date", "stock_level", "expected_stock") == [
        (day(4), 7, 0),
        (day(5), 0, 2),
    ]


def test_series_drilldown(run):
    chart_rows = values(
        run("series_drilldown", "P2", "W1"),
        "stock_date",
        "kind",
        "stock",
        "days_of_supply",
    )
    assert chart_rows == [(day(0), "actual", 50, 8), (day(2), "actual", 40, 8)]


def test_cost_of_delay_by_region(run):
    asia, europe = values(
        run("cost_of_delay_by_region"),
        "stockout_events",
        "delayed_shipments",
        "total_cost",
    )
    assert (asia, europe) == (
        pytest.approx((0, 2, 2 * 2 + 2 * 0.35 * 110 / 7 * 1.8)),
        (2, 0, 8400),
    )
