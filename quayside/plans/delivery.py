"""Delivery performance reporting jobs."""

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import delivery, transport
from quayside.plans.inputs import Inputs
from quayside.sources.outputs import Output


def quarterly_otd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarterly on-time delivery (OTD) rate, its quarter-over-quarter change and the value at risk."""
    return delivery.quarterly_otd(Inputs(spark, data_dir).shipments_in_period())


def executive_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of network-wide delivery performance."""
    return delivery.executive_scorecard(Inputs(spark, data_dir)["shipments"])


def monthly_delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly delay rate with its three-month rolling average and month-over-month change."""
    return delivery.monthly_delay_trend(Inputs(spark, data_dir).shipments_in_period())


def monthly_otd_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly OTD rate against target, with a three-month rolling average."""
    return delivery.monthly_otd_trend(Inputs(spark, data_dir).enriched_shipments())


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare OTD rate, average delay and freight spend in the reporting period's final year with the prior year."""
    inputs = Inputs(spark, data_dir)
    year = inputs.settings.period.end.year
    return delivery.year_over_year(inputs["shipments"], year - 1, year)


def kpi_deep_dive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the executive KPIs and quarterly OTD against target, and return the quarterly report."""
    monthly_totals = Inputs(spark, data_dir).shipment_totals()
    reports = {
        "quarterly_otd": lambda: delivery.quarterly_otd_vs_target(monthly_totals),
        "headline_cards": lambda: delivery.executive_kpis(monthly_totals),
    }
    return Output.of(spark, output_dir, "kpi_deep_dive").write_all(reports)[
        "quarterly_otd"
    ]


def mode_delay_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank transport modes by delay rate."""
    return transport.rank_modes_by_delay(Inputs(spark, data_dir)["shipments"])


def mode_cost_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify transport modes into quadrants by freight cost and delay rate."""
    return transport.mode_cost_tradeoff(Inputs(spark, data_dir).enriched_shipments())


def route_risk_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delay risk for each hub-to-hub route and transport mode."""
    inputs = Inputs(spark, data_dir)
    return transport.build_route_risk_matrix(inputs["shipments"], inputs["warehouses"])


def region_route_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delay rate for each combination of origin and destination region."""
    return transport.build_region_route_heatmap(
        Inputs(spark, data_dir).enriched_shipments()
    )


def carrier_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each carrier's delay rate with the network-wide rate."""
    return transport.benchmark_carriers(Inputs(spark, data_dir)["shipments"])


def worst_delays(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the ``top`` longest delays across all dates, with dimension attributes and estimated cost."""
    inputs = Inputs(spark, data_dir)
    unused_cols = (
        "quantity_units",
        "freight_cost_usd",
        "planned_transit_days",
        "actual_transit_days",
        "status",
    )
    return transport.get_longest_delays(
        inputs.enrich_once(inputs["shipments"].filter("is_delayed").drop(*unused_cols)),
        top,
    )
