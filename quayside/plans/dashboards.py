"""Jobs that build the data for each dashboard page from a set of filters.

A filter set to None matches all rows, and an empty list matches none. The operations page takes ``scores``,
a DataFrame of ``shipment_id`` and ``delay_probability``, such as the output of ``delay_risk_scoring``.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import year

from quayside.functions.dates import Period
from quayside.functions.stock import SERIES_KEYS
from quayside.operators import (
    delivery,
    disruptions,
    facets,
    monitoring,
    stock_history,
    stock_status,
    transport,
)
from quayside.operators.joining import join_lookup
from quayside.operators.monitoring import MONITORED_STATUSES
from quayside.operators.shaping import apply_filters
from quayside.plans.inputs import Inputs
from quayside.sources.outputs import Output
from quayside.workspace import checkpoint_eagerly, stage_as_parquet


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available values and date range for the dashboard filters."""
    inputs = Inputs(spark, data_dir)
    series = inputs.with_series_context(
        inputs["inventory"].select(SERIES_KEYS).distinct()
    )
    return facets.filter_options(
        inputs.enriched_shipments(), inputs["suppliers"], series
    )


def executive_overview(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Collection[int] | None = None,
    regions: Collection[str] | None = None,
) -> DataFrame:
    """Write the executive page panels and return KPIs by selected year and origin region, including totals."""
    inputs = Inputs(spark, data_dir)
    totals = inputs.shipment_totals(
        "transport_mode", "origin_region", "destination_region"
    )
    filtered = apply_filters(
        totals.withColumn("year", year("ship_date")), year=years, origin_region=regions
    )
    panels = {
        "kpis": lambda: delivery.executive_kpis_by_year_and_region(filtered),
        "monthly_trend": lambda: delivery.monthly_otd_trend(filtered),
        "route_heatmap": lambda: transport.build_region_route_heatmap(filtered),
        "modes": lambda: transport.mode_cost_tradeoff(filtered),
        "events": lambda: disruptions.build_event_catalog(inputs["disruption_events"]),
    }
    return Output.of(spark, output_dir, "executive_overview").write_all(panels)["kpis"]


def stock_health_overview(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    warehouses: Collection[str] | None = None,
    categories: Collection[str] | None = None,
) -> DataFrame:
    """Write the warehouse page panels and return series counts by health class. ``warehouses`` filters by name."""
    current_stock = Inputs(spark, data_dir).current_stock()
    filtered = checkpoint_eagerly(
        apply_filters(current_stock, warehouse_name=warehouses, category=categories)
    )
    panels = {
        "health_counts": lambda: stock_status.stock_health_counts(filtered),
        "health_heatmap": lambda: stock_status.healthy_stock_heatmap(filtered),
        "reorder_alerts": lambda: stock_status.reorder_alerts(filtered),
    }
    return Output.of(spark, output_dir, "stock_health_overview").write_all(panels)[
        "health_counts"
    ]


def _get_scored_shipments(
    inputs: Inputs, scores: DataFrame, *columns: str
) -> DataFrame:
    return monitoring.attach_risk_scores(
        inputs.unique_shipments("status", "transport_mode", *columns), scores
    )


def shipment_risk_monitor(
    spark: SparkSession,
    data_dir: str,
    scores: DataFrame,
    pattern: str = "",
    statuses: Collection[str] | None = MONITORED_STATUSES,
    modes: Collection[str] | None = None,
    levels: Collection[str] | None = None,
    shipped: Period | None = None,
) -> DataFrame:
    """Return the highest-risk shipments matching the filters and search pattern, for the operations page."""
    detail_cols = (
        "carrier_name",
        "planned_delivery_date",
        "delay_days",
        "shipment_value_usd",
        "disruption_cause",
    )
    inputs = Inputs(spark, data_dir)
    filtered = monitoring.filter_shipments(
        _get_scored_shipments(inputs, scores), statuses, modes, levels, shipped
    )
    return monitoring.search_shipments(
        filtered, pattern, detailed=_get_scored_shipments(inputs, scores, *detail_cols)
    )


def risk_level_summary(
    spark: SparkSession,
    data_dir: str,
    scores: DataFrame,
    output_dir: str | None = None,
    statuses: Collection[str] | None = MONITORED_STATUSES,
    modes: Collection[str] | None = None,
    levels: Collection[str] | None = None,
    shipped: Period | None = None,
) -> DataFrame:
    """Write the risk score histogram and shipment counts by risk level, and return the counts."""
    scored = _get_scored_shipments(Inputs(spark, data_dir), scores)
    filtered = monitoring.filter_shipments(scored, statuses, modes, levels, shipped)
    counts = checkpoint_eagerly(monitoring.count_shipments_by_risk(filtered))
    panels = {
        "risk_levels": lambda: monitoring.risk_level_summary(counts),
        "score_histogram": lambda: monitoring.risk_score_histogram(counts),
    }
    return Output.of(spark, output_dir, "risk_level_summary").write_all(panels)[
        "risk_levels"
    ]


def carrier_risk_ranking(
    spark: SparkSession,
    data_dir: str,
    scores: DataFrame,
    statuses: Collection[str] | None = MONITORED_STATUSES,
    modes: Collection[str] | None = None,
    levels: Collection[str] | None = None,
    shipped: Period | None = None,
) -> DataFrame:
    """Return the observed delay rate and mean predicted risk for each carrier."""
    scored = _get_scored_shipments(
        Inputs(spark, data_dir), scores, "carrier_name", "is_delayed"
    )
    return monitoring.carrier_risk_ranking(
        monitoring.filter_shipments(scored, statuses, modes, levels, shipped)
    )


def operations_page(
    spark: SparkSession,
    data_dir: str,
    scores: DataFrame,
    output_dir: str | None = None,
    pattern: str = "",
    statuses: Collection[str] | None = MONITORED_STATUSES,
    modes: Collection[str] | None = None,
    levels: Collection[str] | None = None,
    shipped: Period | None = None,
) -> DataFrame:
    """Build the full operations page for one set of filters.

    Write ``shipments`` (the result of ``shipment_risk_monitor``) and ``panels`` (the risk tiles, score
    histogram and carrier table), and return the panels.
    """
    filters = (statuses, modes, levels, shipped)
    scored = _get_scored_shipments(
        Inputs(spark, data_dir), scores, "carrier_name", "is_delayed"
    )
    counts = monitoring.count_shipments_by_risk(
        monitoring.filter_shipments(scored, *filters), "carrier_name", "is_delayed"
    )
    reports = {
        "panels": lambda: monitoring.operations_panels(checkpoint_eagerly(counts)),
        "shipments": lambda: shipment_risk_monitor(
            spark, data_dir, scores, pattern, *filters
        ),
    }
    return Output.of(spark, output_dir, "operations_page").write_all(reports)["panels"]


def inventory_drilldown(
    spark: SparkSession, data_dir: str, requests: DataFrame
) -> DataFrame:
    """Return warehouse page chart data and supply metrics for each requested ``product_id`` and ``warehouse_id``."""
    inputs = Inputs(spark, data_dir)
    # Stage the keys so Spark has size statistics and can filter the readings in the scan stage when possible.
    requested_keys = stage_as_parquet(
        requests.select(SERIES_KEYS).distinct(), "requested-series"
    )
    return _build_drilldown(
        inputs,
        join_lookup(inputs["inventory"], requested_keys, SERIES_KEYS, "record_id"),
    )


def series_drilldown(
    spark: SparkSession, data_dir: str, product_id: str, warehouse_id: str
) -> DataFrame:
    """Return warehouse page chart data and supply metrics for one product in one warehouse."""
    inputs = Inputs(spark, data_dir)
    return _build_drilldown(
        inputs,
        apply_filters(
            inputs["inventory"], product_id=[product_id], warehouse_id=[warehouse_id]
        ),
    )


def _build_drilldown(inputs: Inputs, inventory: DataFrame) -> DataFrame:
    return stock_history.build_drilldown(
        stock_history.get_daily_readings(inventory),
        inputs["products"],
        inputs["warehouses"],
    )
