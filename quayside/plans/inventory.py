"""Inventory reporting jobs. A series is the stock history of one product in one warehouse."""

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import (
    bookings,
    reconciliation,
    stock_history,
    stock_status,
    views,
)
from quayside.plans.inputs import Inputs
from quayside.sources.outputs import Output
from quayside.workspace import stage_as_parquet


def inventory_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inventory rows enriched with stock health and product and warehouse attributes."""
    inputs = Inputs(spark, data_dir)
    return views.build_inventory_view(
        inputs["inventory"], inputs["products"], inputs["warehouses"]
    )


def latest_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each product and warehouse."""
    return stock_history.get_latest_readings(Inputs(spark, data_dir)["inventory"])


def stock_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily balances, floored at zero, for series tracked only through stock movements."""
    return bookings.build_stock_ledger(Inputs(spark, data_dir)["stock_movements"])


def stockout_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the runs of consecutive out-of-stock readings in each series."""
    inputs = Inputs(spark, data_dir)
    return inputs.known_series(stock_history.find_stockout_streaks(inputs.readings()))


def stockout_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank series by total stockout days and estimate the lost value."""
    inputs = Inputs(spark, data_dir)
    streaks = stock_history.find_stockout_streaks(inputs.readings())
    return stock_history.stockout_impact(
        streaks, inputs["products"], inputs["warehouses"]
    )


def inventory_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recent stock history for each series."""
    inputs = Inputs(spark, data_dir)
    return inputs.known_series(stock_history.build_inventory_trend(inputs.readings()))


def linear_stock_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast stock 30 days ahead by extrapolating each series' recent linear trend."""
    inputs = Inputs(spark, data_dir)
    return stock_history.extrapolate_trends(
        inputs.known_series(stock_history.fit_trend_lines(inputs.readings()))
    )


def days_of_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the days of supply for each series from its recent demand."""
    inputs = Inputs(spark, data_dir)
    return inputs.known_series(stock_history.days_of_supply(inputs.readings()))


def inventory_health_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current SKU count, days of supply and stock value per warehouse and stock health class."""
    return stock_status.inventory_health_snapshot(
        Inputs(spark, data_dir).current_stock()
    )


def healthy_stock_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of healthy series for each combination of warehouse and product category."""
    return stock_status.healthy_stock_heatmap(Inputs(spark, data_dir).current_stock())


def reorder_alerts(spark: SparkSession, data_dir: str, top: int = 8) -> DataFrame:
    """Return the ``top`` most urgent reorder alerts with a count of the remaining alerts."""
    return stock_status.reorder_alerts(Inputs(spark, data_dir).current_stock(), top)


def reconcile_inventory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize missing days, recounts and unexplained losses per series, and write the mismatched readings."""
    inputs = Inputs(spark, data_dir)
    findings = stage_as_parquet(
        reconciliation.balance_findings(inputs["inventory"]), "balance-findings"
    )
    output = Output.of(spark, output_dir, "reconcile_inventory")
    output.write("exceptions", reconciliation.get_mismatched_readings(findings))
    return reconciliation.summarize_series_balances(findings, inputs["products"])
