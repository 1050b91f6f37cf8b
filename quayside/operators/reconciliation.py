"""Reconcile stock counts against the expected daily balance: max(previous day's stock - demand + receipts, 0)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_diff, lag, struct, when

from quayside.functions.arithmetic import clip_lower, null_to_zero
from quayside.functions.stock import SERIES_KEYS
from quayside.operators.stock_history import filter_valid_readings


def _compute_expected_stock(inventory: DataFrame) -> DataFrame:
    """Deduplicate to the latest reading per series and day, flag recounts and add ``expected_stock`` where known."""
    reading = struct(
        "record_id", "stock_level", "daily_demand_units", "daily_receipt_units"
    )
    daily_groups = filter_valid_readings(inventory).groupBy(
        *SERIES_KEYS, "snapshot_date"
    )
    latest_readings = daily_groups.agg(
        F.max(reading).alias("reading"), F.min("record_id").alias("first_record")
    )

    series_window = Window.partitionBy(SERIES_KEYS).orderBy("snapshot_date")
    is_consecutive_day = (
        date_diff("snapshot_date", lag("snapshot_date").over(series_window)) == 1
    )
    prev_day_stock = when(
        is_consecutive_day, lag("stock_level").over(series_window)
    ).cast("long")
    return latest_readings.select("*", "reading.*").withColumns(
        {
            "was_recounted": col("first_record") != col("record_id"),
            "expected_stock": clip_lower(
                prev_day_stock - col("daily_demand_units") + col("daily_receipt_units"),
                0,
            ),
        }
    )


def balance_findings(inventory: DataFrame) -> DataFrame:
    """Return one ``mismatch`` row per reading that fails reconciliation and one summary row per series for the rest."""
    mismatch = struct("snapshot_date", "record_id", "stock_level", "expected_stock")
    is_mismatch = col("stock_level") != col("expected_stock")
    return (
        _compute_expected_stock(inventory)
        .groupBy(*SERIES_KEYS, when(is_mismatch, mismatch).alias("mismatch"))
        .agg(
            count("*").alias("readings"),
            F.min("snapshot_date").alias("first_date"),
            F.max("snapshot_date").alias("last_date"),
            count_if("was_recounted").alias("recounted_days"),
            count("expected_stock").alias("checked_days"),
        )
    )


def get_mismatched_readings(findings: DataFrame) -> DataFrame:
    """Return the mismatched readings and their expected stock from ``balance_findings`` output."""
    return findings.filter(col("mismatch").isNotNull()).select(
        *SERIES_KEYS, "mismatch.*"
    )


def summarize_series_balances(findings: DataFrame, products: DataFrame) -> DataFrame:
    """Summarize missing days, recounts and stock discrepancies per series from ``balance_findings`` output.

    Net loss is valued at unit cost and is null for unknown products.
    """
    surplus = col("mismatch.stock_level") - col("mismatch.expected_stock")
    series_totals = findings.groupBy(SERIES_KEYS).agg(
        F.sum("readings").alias("readings"),
        (
            date_diff(F.max("last_date"), F.min("first_date")) + 1 - F.sum("readings")
        ).alias("missing_days"),
        F.sum("recounted_days").alias("recounted_days"),
        F.sum("checked_days").alias("checked_days"),
        count("mismatch").alias("mismatched_days"),
        null_to_zero(F.sum(clip_lower(-surplus, 0))).alias("units_lost"),
        null_to_zero(F.sum(clip_lower(surplus, 0))).alias("units_found"),
    )
    net_loss = (col("units_lost") - col("units_found")) * col("unit_cost_usd")
    return series_totals.join(products, "product_id", "left").select(
        *series_totals.columns, net_loss.alias("net_loss_usd")
    )
