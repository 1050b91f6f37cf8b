"""Jobs for disruption impact and delay root-cause analysis."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import disruptions, root_cause, transport
from quayside.plans.inputs import Inputs
from quayside.sources.outputs import Output


def event_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return disruption events with their duration, severity, type and resolution status."""
    return disruptions.build_event_catalog(Inputs(spark, data_dir)["disruption_events"])


def disruption_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each event's delay metrics and compare its value at risk with its estimated cost."""
    inputs = Inputs(spark, data_dir)
    return disruptions.disruption_impact(
        inputs["disruption_events"], inputs["shipments"]
    )


def stockouts_by_disruption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stockout rate during each event for affected and unaffected regions."""
    inputs = Inputs(spark, data_dir)
    return disruptions.stockouts_by_disruption(
        inputs.readings(), inputs["warehouses"], inputs["disruption_events"]
    )


def tier_region_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay rate for every combination of supplier tier and origin region."""
    return root_cause.tier_region_heatmap(Inputs(spark, data_dir).enriched_shipments())


def delay_severity_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delay duration statistics by cause."""
    return root_cause.delay_severity_by_cause(
        Inputs(spark, data_dir).enriched_shipments()
    )


def delay_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Pareto analysis of total delay days by cause."""
    return root_cause.delay_pareto(Inputs(spark, data_dir).enriched_shipments())


def delay_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of nine shipment features and rank them by absolute correlation with delay."""
    inputs = Inputs(spark, data_dir)
    return root_cause.compute_delay_correlations(
        inputs.enriched_shipments(), like=inputs.shipments_in_period()
    )


def monthly_inventory_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly stockout and overstock rates, flagging months in which a disruption began."""
    inputs = Inputs(spark, data_dir)
    totals = inputs.known_series(
        root_cause.aggregate_monthly_stock(inputs["inventory"])
    )
    return root_cause.monthly_inventory_health(totals, inputs["disruption_events"])


def disruption_stockout_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a two-sided t-test comparing stockout rates in months when a disruption began with other months."""
    return root_cause.run_disruption_stockout_ttest(
        monthly_inventory_health(spark, data_dir)
    )


def delay_exploration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write delay reports by month, mode, tier and cause, and return the monthly report."""
    inputs = Inputs(spark, data_dir)
    output = Output.of(spark, output_dir, "delay_exploration")
    grain = (
        "transport_mode",
        "supplier_tier",
        "origin_region",
        "disruption_cause",
        "delay_days",
    )
    totals = inputs.shipment_totals(*grain)
    reports = {
        "monthly_delays": lambda: root_cause.compute_monthly_volume_and_delay(
            totals, inputs["disruption_events"]
        ),
        "mode_cost_tradeoff": lambda: transport.mode_cost_tradeoff(totals),
        "tier_region_heatmap": lambda: root_cause.tier_region_heatmap(totals),
        "delay_severity_by_cause": lambda: root_cause.delay_severity_by_cause(totals),
    }
    return output.write_all(reports)["monthly_delays"]


def root_cause_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    analysis_date: date | None = None,
) -> DataFrame:
    """Write the root-cause analysis tables and a single-record JSON summary, and return the summary.

    ``analysis_date`` defaults to the day after the reporting period ends.
    """
    inputs = Inputs(spark, data_dir)
    output = Output.of(spark, output_dir, "root_cause_summary")
    report_date = analysis_date or inputs.settings.period.end + timedelta(days=1)
    totals = inputs.shipment_totals("disruption_cause", "delay_days")
    base_reports = {
        "delay_pareto": lambda: root_cause.delay_pareto(totals),
        "monthly_inventory_health": lambda: monthly_inventory_health(spark, data_dir),
        "correlations": lambda: delay_correlations(spark, data_dir),
    }
    pareto, stock_health, correlations = output.write_all(base_reports).values()
    derived_reports = {
        "stockout_ttest": lambda: root_cause.run_disruption_stockout_ttest(
            stock_health
        ),
        "delay_drivers": lambda: root_cause.delay_drivers(correlations),
    }
    output.write_all(derived_reports)
    return output.write(
        "summary.json",
        root_cause.build_analysis_summary(totals, pareto, report_date),
        "json",
    )
