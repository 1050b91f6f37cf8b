"""Aggregate scanned stock movements into daily flows and running balances."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    explode,
    lead,
    least,
    lit,
    sequence,
    to_date,
    when,
)

from quayside.functions.stock import SERIES_KEYS
from quayside.operators.shaping import deduplicate

# Movement types that affect stock. An opening movement is a starting balance.
OPENING = "opening"
DEMAND = "demand"
RECEIPT = "receipt"


def _get_valid_movements(movements: DataFrame, *movement_types: str) -> DataFrame:
    """Filter to the given movement types, drop rows with nulls and deduplicate by ``movement_id``."""
    return deduplicate(
        movements.filter(col("movement_type").isin(*movement_types)).dropna(),
        "movement_id",
    )


def _units(type_name: str) -> Column:
    return F.sum(
        when(col("movement_type") == type_name, col("units")).otherwise(0)
    ).alias(f"{type_name}_units")


def daily_stock_flow(movements: DataFrame) -> DataFrame:
    """Aggregate demand and receipts per warehouse and day. Supports streaming DataFrames."""
    return (
        _get_valid_movements(movements, DEMAND, RECEIPT)
        .groupBy("warehouse_id", to_date("moved_at").alias("flow_date"))
        .agg(count("*").alias("movements"), _units(DEMAND), _units(RECEIPT))
        .withColumn("net_units", col("receipt_units") - col("demand_units"))
    )


def build_stock_ledger(movements: DataFrame) -> DataFrame:
    """Compute the daily balance of each stock series from its first movement to its last.

    Unmet demand is lost, so the balance never goes below zero. This needs no iteration over days:
    cumulative lost demand equals the largest deficit that the unclamped balance has reached so far.
    """
    daily_movements = (
        _get_valid_movements(movements, OPENING, DEMAND, RECEIPT)
        .groupBy(*SERIES_KEYS, to_date("moved_at").alias("day"))
        .agg(_units(OPENING), _units(DEMAND), _units(RECEIPT))
    )
    series_window = Window.partitionBy(SERIES_KEYS).orderBy("day")
    running_window = series_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    net_units = col("receipt_units") - col("demand_units")
    balances = daily_movements.withColumns(
        {
            "unchecked": F.sum("opening_units").over(full_window)
            + F.sum(net_units).over(running_window),
            "held_until": coalesce(date_sub(lead("day").over(series_window), 1), "day"),
        }
    ).withColumn(
        "stock_level",
        col("unchecked") - least(F.min("unchecked").over(running_window), lit(0)),
    )

    # Forward-fill days without movements last: their balance is unchanged, so they can skip the window functions.
    has_movements = col("ledger_date") == col("day")
    return balances.withColumn(
        "ledger_date", explode(sequence("day", "held_until"))
    ).select(
        *SERIES_KEYS,
        "ledger_date",
        *[
            when(has_movements, col(name)).otherwise(0).alias(name)
            for name in ("demand_units", "receipt_units")
        ],
        "stock_level",
    )
