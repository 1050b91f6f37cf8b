"""Fact tables enriched with their dimensions. All joins are inner, so rows with unmatched foreign keys are dropped.

Spark broadcasts a dimension when it is small enough. Otherwise, fact rows with a skewed product or supplier key
are distributed across tasks by ``row_id``; see ``joining.join_lookup``, which also documents ``among``.
Pre-aggregated rows do not need a ``row_id``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, quarter, year

from quayside.functions import dates, stock
from quayside.functions.arithmetic import round_decimal
from quayside.functions.bands import label_at_least
from quayside.functions.shipments import route
from quayside.operators.joining import join_lookup

# Minimum delay in days for each risk level.
DELAY_LEVELS = {"HIGH": 15, "MEDIUM": 5, "LOW": 1}


def with_hubs(shipments: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Add the hub name, region and country for the origin and destination warehouses."""
    for prefix in ("origin", "destination"):
        hubs = warehouses.select(
            col("warehouse_id").alias(f"{prefix}_warehouse_id"),
            col("warehouse_name").alias(f"{prefix}_hub"),
            col("region").alias(f"{prefix}_region"),
            col("country").alias(f"{prefix}_country"),
        )
        shipments = shipments.join(hubs, f"{prefix}_warehouse_id")
    return shipments


def with_product(
    df: DataFrame,
    products: DataFrame,
    row_id: str | None = None,
    among: DataFrame | None = None,
) -> DataFrame:
    """Join the product dimension, renaming its thresholds to ``prod_reorder_point`` and ``prod_optimal``."""
    rename_map = {
        "reorder_point": "prod_reorder_point",
        "optimal_stock_level": "prod_optimal",
    }
    return join_lookup(
        df, products.withColumnsRenamed(rename_map), "product_id", row_id, among=among
    )


def with_supplier(
    df: DataFrame,
    suppliers: DataFrame,
    row_id: str | None = None,
    among: DataFrame | None = None,
) -> DataFrame:
    """Join the supplier dimension, prefixing its tier, region and country columns with ``supplier_``."""
    rename_map = {name: f"supplier_{name}" for name in ("tier", "region", "country")}
    return join_lookup(
        df, suppliers.withColumnsRenamed(rename_map), "supplier_id", row_id, among=among
    )


def with_shipment_context(
    shipments: DataFrame,
    suppliers: DataFrame,
    products: DataFrame,
    warehouses: DataFrame,
    among: DataFrame | None = None,
) -> DataFrame:
    """Join shipments to their hubs, product and supplier to build the ``enriched`` input used by many reports."""
    among = shipments if among is None else among
    joined = with_product(
        with_hubs(shipments, warehouses), products, "shipment_id", among
    )
    return with_supplier(joined, suppliers, "shipment_id", among)


def with_series_context(
    df: DataFrame, products: DataFrame, warehouses: DataFrame, row_id: str | None = None
) -> DataFrame:
    """Enrich stock series rows with product attributes and the warehouse name and region."""
    hubs = warehouses.select("warehouse_id", "warehouse_name", "region")
    return with_product(df.join(hubs, "warehouse_id"), products, row_id, among=df)


def shipment_view(enriched: DataFrame) -> DataFrame:
    """Build the denormalised dashboard view, with amounts rounded to cents, calendar labels and a delay level."""
    return enriched.select(
        "shipment_id",
        "status",
        "transport_mode",
        "carrier_name",
        "ship_date",
        "planned_delivery_date",
        "actual_delivery_date",
        "delay_days",
        "is_delayed",
        "disruption_cause",
        round_decimal(col("shipment_value_usd"), 2).alias("shipment_value_usd"),
        round_decimal(col("freight_cost_usd"), 2).alias("freight_cost_usd"),
        "quantity_units",
        "supplier_name",
        "supplier_tier",
        "supplier_region",
        "supplier_country",
        "product_name",
        "category",
        "is_critical",
        "origin_hub",
        "origin_region",
        "origin_country",
        "destination_hub",
        "destination_region",
        year("ship_date").alias("year"),
        quarter("ship_date").alias("quarter"),
        dates.month_name("ship_date").alias("month_name"),
        dates.fiscal_quarter("ship_date").alias("fiscal_quarter"),
        label_at_least("delay_days", DELAY_LEVELS, "NONE").alias("delay_risk_level"),
        dates.year_month("ship_date").alias("year_month"),
        route().alias("route"),
    )


def classify_stock(inventory: DataFrame) -> DataFrame:
    """Add ``stock_health``, ``is_stockout`` and ``is_overstock``."""
    return inventory.withColumns(
        {
            "stock_health": stock.stock_health(),
            "is_stockout": stock.is_stockout(),
            "is_overstock": stock.is_overstock(),
        }
    )


def build_inventory_view(
    inventory: DataFrame, products: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Add product, warehouse and stock health columns to inventory rows, keeping duplicates and recounts."""
    enriched = with_series_context(inventory, products, warehouses, "record_id").select(
        *inventory.columns,
        "product_name",
        "category",
        "is_critical",
        "prod_reorder_point",
        "prod_optimal",
        "warehouse_name",
        "region",
    )
    return classify_stock(enriched)
