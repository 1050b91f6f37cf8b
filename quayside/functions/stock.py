"""Row-level expressions for stock readings. Thresholds come from the same row, and null thresholds never match."""

from pyspark.sql import Column
from pyspark.sql.functions import col, rint, when

from quayside.functions.arithmetic import divide_if_nonzero, null_to_false

# Each product and warehouse pair identifies one time series.
SERIES_KEYS = ["product_id", "warehouse_id"]

# Health classes, most urgent first.
HEALTH_CLASSES = ("Critical", "Low", "Healthy", "Overstock")

# Stock above this multiple of the optimal level is overstock.
OVERSTOCK_FACTOR = 1.5

# Multipliers for the lower and upper bounds of the stock forecast band.
FORECAST_BAND = {"band_low": 0.9, "band_high": 1.1}


def is_stockout() -> Column:
    """Check whether stock is exactly zero. Negative stock is a counting error, not a stockout."""
    return col("stock_level") == 0


def is_overstock() -> Column:
    """Check whether stock exceeds the overstock threshold. The result is null only if ``stock_level`` is null."""
    stock = col("stock_level")
    return when(
        stock.isNotNull(),
        null_to_false(stock > col("optimal_stock_level") * OVERSTOCK_FACTOR),
    )


def stock_health() -> Column:
    """Return the stock health class, or null if ``stock_level`` is null."""
    return (
        when(is_stockout(), "Critical")
        .when(col("stock_level") < col("reorder_point"), "Low")
        .when(is_overstock(), "Overstock")
        .when(col("stock_level").isNotNull(), "Healthy")
    )


def needs_reorder() -> Column:
    """Check whether stock is zero or below the reorder point."""
    return stock_health().isin("Critical", "Low")


def days_until_stockout() -> Column:
    """Return the days of supply at the row's daily demand, rounded to whole days (half to even)."""
    return rint(divide_if_nonzero("stock_level", "daily_demand_units"))


def forecast_band(forecast_col: str) -> list[Column]:
    """Return the ``band_low`` and ``band_high`` columns for a forecast."""
    return [
        (col(forecast_col) * factor).alias(name)
        for name, factor in FORECAST_BAND.items()
    ]
