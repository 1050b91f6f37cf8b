"""DuckDB SQL queries defining the expected output of the shipment update and dispatch jobs."""

from quayside.plans.shared_sql import (
    DELAYED_COUNT,
    DELIVERED_COUNT,
    EVENT_REGIONS,
    STATUSES,
    TOTAL_VALUE,
)

DERIVE_SHIPMENT_FIELDS = """
SELECT DISTINCT shipment_id, round(quantity_units * unit_cost_usd::DECIMAL(24, 9), 2)::DOUBLE AS shipment_value_usd,
       ship_date + planned_transit_days AS planned_delivery_date,
       CASE WHEN status = 'Delivered' THEN elapsed_days END AS actual_transit_days,
       ship_date + actual_transit_days AS actual_delivery_date,
       CASE WHEN is_delayed THEN reported_slip_days ELSE 0 END AS delay_days
FROM dispatches LEFT JOIN products USING (product_id)
"""

TAG_DISRUPTIONS = f"""
WITH hits AS (
    SELECT shipment_id, min(event_id) AS event_id
    FROM (SELECT *, unnest([origin_warehouse_id, destination_warehouse_id]) AS warehouse_id FROM dispatches)
    JOIN warehouses USING (warehouse_id) JOIN {EVENT_REGIONS} USING (region) JOIN disruption_events USING (event_id)
    WHERE ship_date BETWEEN start_date AND end_date GROUP BY 1
)
SELECT DISTINCT shipment_id, event_id, event_name AS disruption_cause,
       CASE WHEN event_id IS NULL THEN 1 ELSE delay_multiplier END AS delay_multiplier
FROM dispatches LEFT JOIN hits USING (shipment_id) LEFT JOIN disruption_events USING (event_id)
"""

MERGE_SHIPMENT_UPDATES = """
SELECT * EXCLUDE (update_id, updated_at),
       CASE WHEN shipment_id IN (SELECT shipment_id FROM shipments) THEN 'updated' ELSE 'inserted' END AS merge_action,
       update_id
FROM shipment_updates
QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY updated_at DESC, update_id DESC) = 1
UNION ALL
SELECT DISTINCT *, 'unchanged', NULL FROM shipments WHERE shipment_id NOT IN (SELECT shipment_id FROM shipment_updates)
"""

COMPACT_SHIPMENT_STORE = f"""
WITH versions AS (
    SELECT shipment_id, count(*) AS n
    FROM (SELECT shipment_id, update_id FROM shipment_updates UNION SELECT shipment_id, NULL FROM shipments) GROUP BY 1
)
SELECT coalesce(strftime(ship_date, '%Y-%m'), '(none)') AS ship_month, count(*) AS shipments,
       count(update_id) AS updated_shipments, sum(n - 1)::BIGINT AS superseded_versions, {DELIVERED_COUNT} AS delivered,
       {DELAYED_COUNT} AS delayed, {TOTAL_VALUE}::DOUBLE AS total_value_usd, max(update_id) AS last_update_id
FROM ({MERGE_SHIPMENT_UPDATES}) JOIN versions USING (shipment_id) GROUP BY 1
"""

INGEST_DISPATCHES = f"""
SELECT DISTINCT shipment_id,
       CASE WHEN shipment_id IN (SELECT shipment_id FROM shipments) THEN 'unique_id'
            WHEN delay_days < 0 OR delay_days IS NULL THEN 'delay_not_negative'
            WHEN actual_delivery_date < ship_date THEN 'delivery_after_ship'
            WHEN coalesce(shipment_value_usd, 0) <= 0 AND product_name IS NOT NULL THEN 'value_positive'
            WHEN supplier_name IS NULL THEN 'known_supplier'
            WHEN product_name IS NULL THEN 'known_product'
            WHEN status IN {STATUSES} THEN 'loaded' ELSE 'allowed_status' END AS outcome,
       shipment_value_usd, delay_days, actual_delivery_date, disruption_cause
FROM dispatches
JOIN ({DERIVE_SHIPMENT_FIELDS}) USING (shipment_id) JOIN ({TAG_DISRUPTIONS}) USING (shipment_id)
LEFT JOIN suppliers USING (supplier_id) LEFT JOIN products USING (product_id)
"""
