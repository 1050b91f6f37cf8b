"""Tests for dashboard page filters and operations reports."""

import pytest

from quayside.functions.dates import Period
from quayside.plans import dashboards
from quayside.sources.outputs import Output
from tests.building import (
    day,
    make_df,
    make_delayed_shipment,
    make_product,
    reading,
    make_shipment,
    supplier,
    values,
    warehouse,
    write_tables,
)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    duplicate_shipment = make_shipment(shipment_id="low")
    return write_tables(
        tmp_path_factory.mktemp("desk"),
        suppliers=[supplier(), supplier("S2", supplier_name="North FOUNDRY")],
        products=[
            make_product(),
            make_product("P2", category="Paint", is_critical=True),
        ],
        warehouses=[warehouse("W1"), warehouse("W2", region="Asia-Pacific")],
        disruption_events=[],
        inventory=[
            reading(0, 0),
            reading(0, 50, product_id="P2"),
            reading(0, 5, warehouse_id="W2"),
        ],
        shipments=[
            duplicate_shipment,
            duplicate_shipment,
            make_delayed_shipment(
                3,
                shipment_id="edge",
                supplier_id="S2",
                transport_mode="Road",
                ship_date=day(400),
            ),
            make_delayed_shipment(
                9, shipment_id="critical", status="In Transit", origin_warehouse_id="W2"
            ),
            make_shipment(shipment_id="unscored", carrier_name="Other"),
            make_shipment(shipment_id="cancelled", status="Cancelled"),
        ],
    )


@pytest.fixture(scope="module")
def scores(spark):
    rows = [
        ("low", 0.1),
        ("edge", 0.4),
        ("critical", 0.9),
        ("cancelled", 0.95),
        ("elsewhere", 0.5),
    ]
    return make_df(spark, "shipment_id string, delay_probability double", rows)


@pytest.mark.parametrize(
    ("filters", "expected"),
    [
        ({}, ["critical", "edge", "low", "unscored"]),
        ({"statuses": ["Cancelled"]}, ["cancelled"]),
        ({"modes": ["Road"]}, ["edge"]),
        ({"levels": ["MEDIUM"]}, ["edge", "unscored"]),
        ({"levels": []}, []),
        ({"shipped": Period(day(400), day(400))}, ["edge"]),
        ({"pattern": "foundry|^asia|^LOW$"}, ["critical", "edge", "low"]),
    ],
)
def test_risk_monitor_applies_filters_and_search_pattern(
    spark, data_dir, scores, filters, expected
):
    matches_df = dashboards.shipment_risk_monitor(spark, data_dir, scores, **filters)
    assert values(matches_df, "shipment_id", "total_matches") == [
        (shipment_id, len(expected)) for shipment_id in expected
    ]


def test_unscored_shipments_default_to_medium_risk_and_are_not_flagged(
    spark, data_dir, scores, tmp_path
):
    summary_df = dashboards.risk_level_summary(spark, data_dir, scores, str(tmp_path))
    assert values(summary_df, "risk_level", "shipments", "flagged") == [
        ("CRITICAL", 1, 1),
        ("HIGH", 0, 0),
        ("LOW", 1, 0),
        ("MEDIUM", 2, 1),
        ("TOTAL", 4, 2),
    ]
    histogram_df = Output.of(spark, str(tmp_path), "risk_level_summary").read(
        "score_histogram"
    )
    assert histogram_df.count() == 60
    assert values(histogram_df.filter("row_count > 0"), "bin", "risk_level") == [
        (1, "LOW"),
        (8, "MEDIUM"),
        (20, "CRITICAL"),
    ]


def test_network_average_weights_carriers_equally(spark, data_dir, scores):
    ranking_df = dashboards.carrier_risk_ranking(spark, data_dir, scores)
    assert values(
        ranking_df,
        "carrier_name",
        "delay_rate_pct",
        "avg_risk_score",
        "network_avg_pct",
    ) == [
        ("Carrier", 66.7, pytest.approx(140 / 3), 33.35),
        ("Other", 0, None, 33.35),
    ]


def test_executive_overview_applies_filters(spark, data_dir, tmp_path):
    kpis_df = dashboards.executive_overview(
        spark, data_dir, str(tmp_path), years=[2024], regions=["Europe"]
    )
    assert values(kpis_df, "total_shipments") == [1] * 4
    assert values(
        Output.of(spark, str(tmp_path), "executive_overview").read("modes"),
        "transport_mode",
    ) == ["Road"]
    assert dashboards.executive_overview(spark, data_dir, years=[]).isEmpty()


def test_stock_health_overview_applies_filters(spark, data_dir, tmp_path):
    filters = {"warehouses": ["Hub W1"], "categories": ["Tools"]}
    counts_df = dashboards.stock_health_overview(
        spark, data_dir, str(tmp_path), **filters
    )
    assert values(counts_df.filter("series_count > 0"), "scope", "stock_health") == [
        ("all", "Critical")
    ]
    alerts_df = Output.of(spark, str(tmp_path), "stock_health_overview").read(
        "reorder_alerts"
    )
    assert values(alerts_df, "product_id", "warehouse_id") == [("P1", "W1")]


@pytest.mark.parametrize(
    ("filters", "listed", "bins"),
    [
        (
            {},
            ["critical", "edge", "low", "unscored"],
            [("CRITICAL", 20), ("LOW", 1), ("MEDIUM", 8)],
        ),
        (
            {"modes": ["Rail"], "levels": ["MEDIUM", "CRITICAL"]},
            ["critical", "unscored"],
            [("CRITICAL", 20)],
        ),
        ({"statuses": []}, [], []),
    ],
)
def test_operations_page_applies_same_filters_to_all_panels(
    spark, data_dir, scores, tmp_path, filters, listed, bins
):
    panels_df = dashboards.operations_page(
        spark, data_dir, scores, str(tmp_path), **filters
    )
    assert (
        values(
            Output.of(spark, str(tmp_path), "operations_page").read("shipments"),
            "shipment_id",
        )
        == listed
    )
    assert values(panels_df.filter("label = 'TOTAL'"), "shipments") == [len(listed)]
    assert sum(values(panels_df.filter("panel = 'carriers'"), "shipments")) == len(
        listed
    )
    assert values(panels_df.filter("panel = 'histogram'"), "label", "bin") == bins
