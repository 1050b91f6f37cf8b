"""DuckDB SQL equivalents of the streaming job results once all input has been processed."""

from quayside.plans.shared_sql import (
    CURRENT_STOCK,
    IN_PERIOD,
    DELAYED_VALUE,
    ON_TIME_COUNT,
)

STREAM_MONTHLY_OTD = f"""
SELECT strftime(ship_date, '%Y-%m') AS year_month, count(*) AS total, {ON_TIME_COUNT} AS on_time,
       100 * on_time / total AS otd_rate_pct, 100 * on_time >= 85 * total AS target_met,
       {DELAYED_VALUE}::DOUBLE AS value_at_risk_usd
FROM (SELECT DISTINCT * FROM shipments) WHERE status = 'Delivered' AND ship_date {IN_PERIOD} GROUP BY 1
"""

STREAM_DAILY_STOCK_FLOW = """
SELECT warehouse_id, moved_at::DATE AS flow_date, count(*) AS movements,
       coalesce(sum(units) FILTER (movement_type = 'demand'), 0)::BIGINT AS demand_units,
       coalesce(sum(units) FILTER (movement_type = 'receipt'), 0)::BIGINT AS receipt_units,
       receipt_units - demand_units AS net_units
FROM (SELECT DISTINCT * FROM stock_movements WHERE COLUMNS(*) IS NOT NULL)
WHERE movement_type IN ('demand', 'receipt') GROUP BY 1, 2
"""

STREAM_ACTIVE_ALERTS = """
SELECT shipment_id, update_id, supplier_id, carrier_name, destination_warehouse_id, planned_delivery_date,
       delay_days, shipment_value_usd
FROM shipment_updates
QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY updated_at DESC, update_id DESC) = 1
    AND status = 'In Transit' AND is_delayed
"""

STREAM_REORDER_ALERTS = f"""
SELECT product_id, warehouse_id, snapshot_date, stock_level, reorder_point, stock_health, is_critical
FROM {CURRENT_STOCK} WHERE stock_health IN ('Critical', 'Low')
"""
