"""DuckDB reference queries for the dashboard jobs with no filters applied."""

from quayside.plans.shared_sql import (
    CURRENT_STOCK,
    DELIVERED_COUNT,
    ENRICHED,
    DELAYED_VALUE,
    ON_TIME_COUNT,
    TOTAL_VALUE,
    divide_half_even,
)

FILTER_OPTIONS = f"""
WITH shipped AS {ENRICHED},
stocked AS (FROM inventory JOIN products USING (product_id) JOIN warehouses USING (warehouse_id)),
options (facet, facet_value) AS (
    SELECT 'year', year(ship_date)::VARCHAR FROM shipped
    UNION SELECT 'origin_region', origin_region FROM shipped
    UNION SELECT 'status', status FROM shipped
    UNION SELECT 'transport_mode', transport_mode FROM shipped
    UNION SELECT 'ship_date_min', min(ship_date)::VARCHAR FROM shipped
    UNION SELECT 'ship_date_max', max(ship_date)::VARCHAR FROM shipped
    UNION SELECT 'supplier_region', region FROM suppliers
    UNION SELECT 'warehouse_name', warehouse_name FROM stocked
    UNION SELECT 'category', category FROM stocked
    UNION SELECT 'product_name', product_name FROM stocked
)
SELECT *, row_number() OVER (PARTITION BY facet ORDER BY facet_value) AS position
FROM options WHERE facet_value IS NOT NULL
"""

EXECUTIVE_OVERVIEW = f"""
SELECT coalesce(shipped_in, '(all)') AS year, coalesce(region, '(all)') AS origin_region, count(*) AS total_shipments,
       coalesce({divide_half_even(f"100 * {ON_TIME_COUNT}", f"nullif({DELIVERED_COUNT}, 0)", 1)}, 0) AS otd_rate,
       otd_rate >= 85 AS target_met, coalesce(avg(delay_days) FILTER (is_delayed), 0) AS avg_delay_days,
       {TOTAL_VALUE}::DOUBLE / 1e6 AS total_value_m, {DELAYED_VALUE}::DOUBLE / 1e6 AS delay_value_m,
       100 * delay_value_m / nullif(total_value_m, 0) AS at_risk_pct,
       100 * count(*) FILTER (status = 'Cancelled') / count(*) AS cancel_rate,
       100 * count(disruption_cause) / count(*) AS disruption_pct,
       count(*) FILTER (status = 'In Transit' AND is_delayed) AS active_alerts
FROM (SELECT *, year(ship_date)::VARCHAR AS shipped_in, origin_region AS region FROM {ENRICHED})
GROUP BY CUBE (shipped_in, region) HAVING count(*) > 0
"""

STOCK_HEALTH_OVERVIEW = f"""
WITH classes AS (SELECT unnest(['Critical', 'Low', 'Healthy', 'Overstock']) AS stock_health),
counts AS (
    SELECT stock_health, count(product_id) AS every, count(*) FILTER (is_critical) AS critical
    FROM classes LEFT JOIN {CURRENT_STOCK} USING (stock_health) GROUP BY 1
)
SELECT unnest(['all', 'critical']) AS scope, stock_health, unnest([every, critical]) AS series_count FROM counts
"""
