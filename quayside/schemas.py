"""Explicit schemas for the input tables. The first column of each is its primary key."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SUPPLIERS = _schema(
    supplier_id=StringType(),
    supplier_name=StringType(),
    region=StringType(),
    country=StringType(),
    tier=StringType(),
    reliability_score=DoubleType(),
    avg_lead_time_days=IntegerType(),
    contract_start_date=DateType(),
    payment_terms_days=IntegerType(),
    is_active=BooleanType(),
)

PRODUCTS = _schema(
    product_id=StringType(),
    product_name=StringType(),
    category=StringType(),
    unit_cost_usd=DoubleType(),
    unit_weight_kg=DoubleType(),
    primary_supplier_id=StringType(),
    reorder_point=IntegerType(),
    optimal_stock_level=IntegerType(),
    lead_time_days=IntegerType(),
    is_critical=BooleanType(),
)

WAREHOUSES = _schema(
    warehouse_id=StringType(),
    warehouse_name=StringType(),
    city=StringType(),
    country=StringType(),
    region=StringType(),
    capacity_units=IntegerType(),
)

DISRUPTION_EVENTS = _schema(
    event_id=StringType(),
    event_name=StringType(),
    affected_routes=StringType(),
    start_date=DateType(),
    end_date=DateType(),
    delay_multiplier=DoubleType(),
    estimated_cost_impact_usd=DoubleType(),
)

SHIPMENTS = _schema(
    shipment_id=StringType(),
    product_id=StringType(),
    supplier_id=StringType(),
    origin_warehouse_id=StringType(),
    destination_warehouse_id=StringType(),
    ship_date=DateType(),
    transport_mode=StringType(),
    quantity_units=IntegerType(),
    shipment_value_usd=DoubleType(),
    freight_cost_usd=DoubleType(),
    carrier_name=StringType(),
    planned_transit_days=IntegerType(),
    actual_transit_days=IntegerType(),
    delay_days=IntegerType(),
    is_delayed=BooleanType(),
    status=StringType(),
    disruption_cause=StringType(),
    planned_delivery_date=DateType(),
    actual_delivery_date=DateType(),
)

INVENTORY = _schema(
    record_id=StringType(),
    product_id=StringType(),
    warehouse_id=StringType(),
    snapshot_date=DateType(),
    stock_level=IntegerType(),
    optimal_stock_level=IntegerType(),
    reorder_point=IntegerType(),
    daily_demand_units=IntegerType(),
    daily_receipt_units=IntegerType(),
)

DISPATCHES = _schema(
    shipment_id=StringType(),
    product_id=StringType(),
    supplier_id=StringType(),
    origin_warehouse_id=StringType(),
    destination_warehouse_id=StringType(),
    ship_date=DateType(),
    transport_mode=StringType(),
    quantity_units=IntegerType(),
    freight_cost_usd=DoubleType(),
    carrier_name=StringType(),
    planned_transit_days=IntegerType(),
    is_delayed=BooleanType(),
    status=StringType(),
    elapsed_days=IntegerType(),
    reported_slip_days=IntegerType(),
)

SHIPMENT_UPDATES = StructType(
    _schema(update_id=LongType(), updated_at=TimestampNTZType()).fields
    + SHIPMENTS.fields
)

STOCK_MOVEMENTS = _schema(
    movement_id=LongType(),
    moved_at=TimestampNTZType(),
    product_id=StringType(),
    warehouse_id=StringType(),
    movement_type=StringType(),
    units=IntegerType(),
)

# Star schema tables read by the reports.
STAR_SCHEMAS = {
    "suppliers": SUPPLIERS,
    "products": PRODUCTS,
    "warehouses": WAREHOUSES,
    "shipments": SHIPMENTS,
    "inventory": INVENTORY,
    "disruption_events": DISRUPTION_EVENTS,
}

# Star schema tables plus the feeds that update them.
SCHEMAS = {
    **STAR_SCHEMAS,
    "dispatches": DISPATCHES,
    "shipment_updates": SHIPMENT_UPDATES,
    "stock_movements": STOCK_MOVEMENTS,
}

# Event date column of each fact table.
DATE_COLUMNS = {"shipments": "ship_date", "inventory": "snapshot_date"}
