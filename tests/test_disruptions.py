"""Tests for the disruption event catalog and for matching events to shipments and inventory."""

from datetime import date

from quayside.operators import disruptions
from tests.building import (
    day,
    make_dispatch,
    event,
    make_delayed_shipment,
    reading,
    table,
    values,
    warehouse,
)

WAREHOUSE_ROWS = [warehouse("W1"), warehouse("W2", region="Asia-Pacific")]


def get_disruption_tags(spark, dispatches, events):
    tagged_df = disruptions.tag_disruptions(
        table(spark, "dispatches", dispatches),
        table(spark, "warehouses", WAREHOUSE_ROWS),
        table(spark, "disruption_events", events),
    )
    return values(tagged_df, "ship_date", "event_id", "delay_multiplier")


def test_event_catalog_derived_columns(spark):
    events = [
        event(
            "E1",
            start_date=date(2023, 2, 1),
            end_date=date(2023, 2, 28),
            delay_multiplier=3.5,
        ),
        event(
            "E2", event_name="Hurricane Crisis", end_date=None, delay_multiplier=None
        ),
        event("E3", event_name="Strike Season", delay_multiplier=9.0),
    ]
    catalog_df = disruptions.build_event_catalog(
        table(spark, "disruption_events", events)
    )
    assert values(
        catalog_df,
        "position",
        "duration_days",
        "severity_score",
        "event_type",
        "resolution_status",
    ) == [
        (1, 10, 10.0, "Labor Action", "Resolved"),
        (2, 27, 8.5, "Operational", "Resolved"),
        (3, None, None, "Geopolitical", "Ongoing"),
    ]


def test_event_date_range_is_inclusive(spark):
    tags = get_disruption_tags(
        spark, [make_dispatch(ship_date=day(n)) for n in (9, 10, 20, 21)], [event()]
    )
    assert tags == [
        (day(9), None, 1),
        (day(10), "E1", 2),
        (day(20), "E1", 2),
        (day(21), None, 1),
    ]


def test_selects_lowest_event_id_across_origin_and_destination_matches(spark):
    events = [
        event("E2"),
        event("E1", affected_routes="Mars → Asia-Pacific ", delay_multiplier=None),
    ]
    assert get_disruption_tags(spark, [make_dispatch(ship_date=day(15))], events) == [
        (day(15), "E1", None)
    ]


def test_matches_on_one_known_warehouse_and_ignores_incomplete_events(spark):
    events = [
        event("E1", start_date=None),
        event("E2", end_date=None),
        event("E3", affected_routes=None),
        event("E4"),
    ]
    dispatches = [
        make_dispatch(ship_date=day(15), destination_warehouse_id="unknown"),
        make_dispatch(ship_date=None),
    ]
    assert get_disruption_tags(spark, dispatches, events) == [
        (None, None, 1),
        (day(15), "E4", 2),
    ]


def test_impact_counts_only_attributed_shipments_within_event_window(spark):
    events = [
        event(event_id, estimated_cost_impact_usd=400.0) for event_id in ("E1", "E2")
    ]
    shipments = [
        make_delayed_shipment(4, ship_date=day(n), disruption_cause="Event E1")
        for n in (20, 21)
    ] + [make_delayed_shipment(9, ship_date=day(15))]
    impact_df = disruptions.disruption_impact(
        table(spark, "disruption_events", events), table(spark, "shipments", shipments)
    )
    assert values(
        impact_df,
        "impact_rank",
        "delayed_in_window",
        "delay_rate_during_event",
        "estimation_accuracy_pct",
    ) == [
        (1, 1, 100, -75),
        (2, 0, None, -100),
    ]


def test_duplicate_region_does_not_double_count_readings(spark):
    events_df = table(
        spark,
        "disruption_events",
        [event(affected_routes="Europe→Europe, Europe→Mars")],
    )
    europe_readings = [reading(10, 0), reading(11, 5), reading(21, 0)]
    inventory_df = table(
        spark, "inventory", [*europe_readings, reading(12, 5, warehouse_id="W2")]
    )
    report_df = disruptions.stockouts_by_disruption(
        inventory_df, table(spark, "warehouses", WAREHOUSE_ROWS), events_df
    )
    assert values(report_df, *report_df.columns) == [("E1", 2, 50, 1, 0)]
