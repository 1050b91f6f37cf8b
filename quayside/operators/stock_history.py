"""Inventory time series: daily readings, stockout streaks, recent trends and days of supply.

``readings`` is the output of ``get_daily_readings``, with one row per series and day. Each window partition
is therefore bounded by the number of days in the series, regardless of its raw row count.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    desc,
    explode,
    first,
    greatest,
    lit,
    min_by,
    regr_intercept,
    regr_slope,
    row_number,
    sequence,
    try_divide,
    when,
)

from quayside.functions import stock
from quayside.functions.arithmetic import THOUSAND, clip_upper, percent
from quayside.functions.stock import SERIES_KEYS
from quayside.operators.ordering import with_rank
from quayside.operators.shaping import get_latest_per_key
from quayside.operators.views import with_series_context
from quayside.workspace import checkpoint_eagerly

# Default lookback per series, in number of readings.
RECENT_READINGS = 180

# Cap on reported days of supply, and the threshold above which a series is healthy.
MAX_DAYS_OF_SUPPLY = 90
HEALTHY_DAYS_OF_SUPPLY = 30

# Demand is floored at one unit per this many days.
SLOWEST_DEMAND_DAYS = 10


def filter_valid_readings(inventory: DataFrame) -> DataFrame:
    """Keep inventory rows with non-null series keys, snapshot date and stock level."""
    # Unlike dropna, per-column null filters are pushed down to the scan.
    for column in (*SERIES_KEYS, "snapshot_date", "stock_level"):
        inventory = inventory.filter(col(column).isNotNull())
    return inventory


def get_daily_readings(inventory: DataFrame) -> DataFrame:
    """Deduplicate to one reading per series and day, keeping the highest ``record_id`` (the latest recount).

    Each task deduplicates before the shuffle, and including the date in the key spreads a series across partitions.
    """
    return get_latest_per_key(
        filter_valid_readings(inventory), [*SERIES_KEYS, "snapshot_date"], ["record_id"]
    )


def get_latest_readings(inventory: DataFrame) -> DataFrame:
    """Return the latest reading for each series, regardless of its age. Supports batch and streaming."""
    return get_latest_per_key(
        filter_valid_readings(inventory), SERIES_KEYS, ["snapshot_date", "record_id"]
    )


def _get_recent_readings(readings: DataFrame, lookback: int) -> DataFrame:
    """Return the latest ``lookback`` readings per series, numbered by ``age`` (1 is the latest)."""
    recency_window = Window.partitionBy(SERIES_KEYS).orderBy(desc("snapshot_date"))
    return readings.withColumn("age", row_number().over(recency_window)).filter(
        col("age") <= lookback
    )


def find_stockout_streaks(readings: DataFrame) -> DataFrame:
    """Find all streaks of consecutive stockout readings. A day without a reading does not end a streak."""
    running_window = (
        Window.partitionBy(SERIES_KEYS)
        .orderBy("snapshot_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Gaps and islands: the running count of in-stock readings is constant within a streak.
    return (
        readings.withColumn("run", count_if(~stock.is_stockout()).over(running_window))
        .filter(stock.is_stockout())
        .groupBy(*SERIES_KEYS, "run")
        .agg(
            F.min("snapshot_date").alias("stockout_start"),
            F.max("snapshot_date").alias("stockout_end"),
            count("*").alias("stockout_days"),
        )
        .drop("run")
    )


def stockout_impact(
    streaks: DataFrame,
    products: DataFrame,
    warehouses: DataFrame,
    lost_units_per_day: int = 10,
    period_days: int = 730,
) -> DataFrame:
    """Rank series by total stockout days and estimate lost value, assuming constant daily demand."""
    stockout_days = col("total_stockout_days")
    totals = streaks.groupBy(SERIES_KEYS).agg(
        count("*").alias("total_stockout_events"),
        F.sum("stockout_days").alias("total_stockout_days"),
        F.max("stockout_days").alias("longest_stockout_days"),
    )
    impact = with_series_context(totals, products, warehouses).select(
        *SERIES_KEYS,
        "product_name",
        "category",
        when(col("is_critical"), "CRITICAL")
        .otherwise("Standard")
        .alias("product_priority"),
        "warehouse_name",
        "region",
        "total_stockout_events",
        stockout_days,
        "longest_stockout_days",
        (stockout_days * lost_units_per_day * col("unit_cost_usd") / THOUSAND).alias(
            "lost_value_thousands"
        ),
        F.round(percent(stockout_days, lit(period_days)), 1).alias("stockout_rate_pct"),
    )
    return with_rank(checkpoint_eagerly(impact), "severity_rank", -stockout_days)


def build_inventory_trend(
    readings: DataFrame, lookback: int = RECENT_READINGS
) -> DataFrame:
    """Return recent readings per series with a stockout flag and the latest reorder point and optimal level."""
    recency_window = Window.partitionBy(SERIES_KEYS).orderBy(desc("snapshot_date"))
    return _get_recent_readings(readings, lookback).select(
        *SERIES_KEYS,
        "snapshot_date",
        "stock_level",
        stock.is_stockout().alias("is_stockout"),
        first("reorder_point").over(recency_window).alias("latest_reorder_point"),
        first("optimal_stock_level").over(recency_window).alias("latest_optimal_level"),
    )


def fit_trend_lines(readings: DataFrame, lookback: int = 30) -> DataFrame:
    """Fit a least-squares line to the latest ``lookback`` readings per series, skipping series with fewer."""
    # The latest reading is at step 0, so the intercept is the fitted stock level on that day.
    step = 1 - col("age")
    return (
        _get_recent_readings(readings, lookback)
        .groupBy(SERIES_KEYS)
        .agg(
            count("*").alias("readings"),
            F.max("snapshot_date").alias("latest_date"),
            regr_intercept("stock_level", step).alias("level"),
            regr_slope("stock_level", step).alias("slope"),
        )
        .filter(col("readings") == lookback)
    )


def extrapolate_trends(trend_lines: DataFrame, horizon_days: int = 30) -> DataFrame:
    """Forecast daily stock levels from the output of ``fit_trend_lines``, floored at zero."""
    forecast = greatest(col("level") + col("slope") * col("horizon"), lit(0.0))
    return (
        trend_lines.withColumn("horizon", explode(sequence(lit(1), lit(horizon_days))))
        .withColumn("forecast_stock", F.round(forecast, 6))
        .select(
            *SERIES_KEYS,
            "horizon",
            date_add("latest_date", col("horizon")).alias("forecast_date"),
            "forecast_stock",
            *stock.forecast_band("forecast_stock"),
        )
    )


def days_of_supply(readings: DataFrame, lookback: int = RECENT_READINGS) -> DataFrame:
    """Compute days of supply per series from its current stock and recent mean daily demand."""
    series_stats = (
        _get_recent_readings(readings, lookback)
        .groupBy(SERIES_KEYS)
        .agg(
            min_by("stock_level", "age").alias("current_stock"),
            F.sum("daily_demand_units").alias("demand"),
            count("daily_demand_units").alias("demand_days"),
            count_if(stock.is_stockout()).alias("stockout_days"),
        )
    )
    on_hand = col("current_stock").cast("long")
    demand = col("demand")
    demand_days = col("demand_days")
    # Divide by total demand rather than mean demand to avoid floating-point error in whole-number results.
    supply_days = when(
        demand * SLOWEST_DEMAND_DAYS <= demand_days, on_hand * SLOWEST_DEMAND_DAYS
    ).otherwise(try_divide(on_hand * demand_days, demand))
    return series_stats.select(
        *SERIES_KEYS,
        "current_stock",
        try_divide(demand, demand_days).alias("avg_daily_demand"),
        "stockout_days",
        clip_upper(supply_days, MAX_DAYS_OF_SUPPLY).cast("int").alias("days_of_supply"),
        when(supply_days > HEALTHY_DAYS_OF_SUPPLY, "Healthy")
        .when(supply_days.isNotNull(), "Low")
        .alias("supply_status"),
    )


def build_drilldown(
    readings: DataFrame, products: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Build chart data for each known series: recent ``actual`` stock, ``forecast`` stock and supply metrics."""
    recent = checkpoint_eagerly(
        _get_recent_readings(readings, RECENT_READINGS).drop(
            "age", "record_id", "daily_receipt_units"
        )
    )
    trend = build_inventory_trend(recent)
    supply = days_of_supply(recent)
    threshold_cols = ["latest_reorder_point", "latest_optimal_level"]
    metrics = supply.join(
        trend.select(*SERIES_KEYS, *threshold_cols).distinct(), SERIES_KEYS
    )

    actual = trend.drop(*threshold_cols).withColumnsRenamed(
        {"snapshot_date": "stock_date", "stock_level": "stock"}
    )
    forecast = extrapolate_trends(fit_trend_lines(recent))
    forecast = forecast.withColumnsRenamed(
        {"forecast_date": "stock_date", "forecast_stock": "stock"}
    )
    points = actual.withColumn("kind", lit("actual")).unionByName(
        forecast.withColumn("kind", lit("forecast")), allowMissingColumns=True
    )
    return points.join(
        with_series_context(metrics, products, warehouses), SERIES_KEYS
    ).select(
        *SERIES_KEYS,
        "stock_date",
        "kind",
        "product_name",
        "warehouse_name",
        "stock",
        "is_stockout",
        *stock.FORECAST_BAND,
        *threshold_cols,
        *supply.drop(*SERIES_KEYS).columns,
    )
