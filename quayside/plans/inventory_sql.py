"""DuckDB reference queries for the inventory jobs."""

from quayside.plans.shared_sql import (
    RANKED_READINGS,
    CURRENT_STOCK,
    KNOWN_SERIES,
    READINGS,
    STOCK_HEALTH,
    divide_half_up,
)

INVENTORY_VIEW = f"""
SELECT i.*, product_name, category, is_critical, p.reorder_point AS prod_reorder_point,
       p.optimal_stock_level AS prod_optimal, warehouse_name, region, {STOCK_HEALTH} AS stock_health,
       stock_level = 0 AS is_stockout,
       CASE WHEN stock_level IS NOT NULL THEN coalesce(stock_level > 1.5 * i.optimal_stock_level, false) END
           AS is_overstock
FROM inventory i JOIN products p USING (product_id) JOIN warehouses USING (warehouse_id)
"""

LATEST_INVENTORY = f"SELECT * EXCLUDE (age) FROM {RANKED_READINGS} WHERE age = 1"

STOCK_LEDGER = """
WITH RECURSIVE days AS (
    SELECT product_id, warehouse_id, moved_at::DATE AS day,
           sum(units) FILTER (movement_type = 'opening') AS opening,
           sum(units) FILTER (movement_type = 'demand') AS demand,
           sum(units) FILTER (movement_type = 'receipt') AS receipt
    FROM (SELECT DISTINCT * FROM stock_movements WHERE COLUMNS(*) IS NOT NULL)
    WHERE movement_type IN ('opening', 'demand', 'receipt')
    GROUP BY 1, 2, 3
),
ledger AS (
    SELECT product_id, warehouse_id, min(day) - 1 AS ledger_date, NULL::BIGINT AS demand_units,
           NULL::BIGINT AS receipt_units, coalesce(sum(opening), 0)::BIGINT AS stock_level, max(day) AS last_day
    FROM days GROUP BY 1, 2
    UNION ALL
    SELECT l.product_id, l.warehouse_id, ledger_date + 1, coalesce(demand, 0), coalesce(receipt, 0),
           greatest(0, stock_level - coalesce(demand, 0) + coalesce(receipt, 0)), last_day
    FROM ledger l
    LEFT JOIN days d ON d.product_id = l.product_id AND d.warehouse_id = l.warehouse_id AND day = ledger_date + 1
    WHERE ledger_date < last_day
)
SELECT * EXCLUDE (last_day) FROM ledger WHERE demand_units IS NOT NULL
"""

STOCKOUT_STREAKS = f"""
SELECT product_id, warehouse_id, min(snapshot_date) AS stockout_start, max(snapshot_date) AS stockout_end,
       count(*) AS stockout_days
FROM (
    SELECT *, age - row_number() OVER (PARTITION BY product_id, warehouse_id ORDER BY age) AS island
    FROM {RANKED_READINGS} WHERE stock_level = 0 AND {KNOWN_SERIES}
)
GROUP BY product_id, warehouse_id, island
"""

STOCKOUT_IMPACT = f"""
SELECT product_id, warehouse_id, product_name, category,
       CASE WHEN is_critical THEN 'CRITICAL' ELSE 'Standard' END AS product_priority, warehouse_name, region,
       count(*) AS total_stockout_events, sum(stockout_days)::BIGINT AS total_stockout_days,
       max(stockout_days) AS longest_stockout_days,
       total_stockout_days * 10 * max(unit_cost_usd) / 1000 AS lost_value_thousands,
       {divide_half_up("100 * total_stockout_days", "730", 1)} AS stockout_rate_pct,
       rank() OVER (ORDER BY sum(stockout_days) DESC) AS severity_rank
FROM ({STOCKOUT_STREAKS}) JOIN products USING (product_id) JOIN warehouses USING (warehouse_id)
GROUP BY 1, 2, 3, 4, 5, 6, 7
"""

INVENTORY_TREND = f"""
SELECT product_id, warehouse_id, r.snapshot_date, r.stock_level, r.stock_level = 0 AS is_stockout,
       c.reorder_point AS latest_reorder_point, c.optimal_stock_level AS latest_optimal_level
FROM {RANKED_READINGS} r JOIN {CURRENT_STOCK} c USING (product_id, warehouse_id)
WHERE r.age <= 180
"""

LINEAR_STOCK_FORECAST = f"""
WITH lines AS (
    SELECT product_id, warehouse_id, max(snapshot_date) AS latest, avg(stock_level) AS middle,
           sum((15.5 - age) * stock_level)::DOUBLE / sum((15.5 - age) * (15.5 - age))::DOUBLE AS slope
    FROM {RANKED_READINGS} WHERE age <= 30 AND {KNOWN_SERIES} GROUP BY 1, 2 HAVING count(*) = 30
)
SELECT product_id, warehouse_id, horizon, latest + horizon AS forecast_date,
       round(greatest(0, middle + slope * (14.5 + horizon)), 6) AS forecast_stock,
       0.9 * forecast_stock AS band_low, 1.1 * forecast_stock AS band_high
FROM (SELECT *, unnest(range(1, 31))::INT AS horizon FROM lines)
"""

DAYS_OF_SUPPLY = f"""
WITH series AS (
    SELECT product_id, warehouse_id, max(stock_level) FILTER (age = 1) AS current_stock,
           avg(daily_demand_units) AS avg_daily_demand, count(*) FILTER (stock_level = 0) AS stockout_days,
           10 * count(daily_demand_units) * current_stock AS above,
           nullif(greatest(10 * sum(daily_demand_units), count(daily_demand_units)), 0) AS below
    FROM {RANKED_READINGS} WHERE age <= 180 AND {KNOWN_SERIES} GROUP BY 1, 2
)
SELECT * EXCLUDE (above, below), (CASE WHEN above > 90 * below THEN 90 ELSE above // below END)::INT AS days_of_supply,
       CASE WHEN above > 30 * below THEN 'Healthy' WHEN below IS NOT NULL THEN 'Low' END AS supply_status
FROM series
"""

INVENTORY_HEALTH_SNAPSHOT = f"""
SELECT warehouse_id, stock_health, warehouse_name, region, count(*) AS sku_count,
       count(*) FILTER (is_critical) AS critical_sku_count,
       {divide_half_up(f"sum({divide_half_up('stock_level', '10', 0)})", "count(*)", 0)}::INT AS avg_days_of_supply,
       coalesce(sum(stock_level * unit_cost_usd), 0) AS inventory_value_usd,
       {divide_half_up("100 * count(*)", "sum(count(*)) OVER (PARTITION BY warehouse_id)", 1)} AS pct_of_warehouse_inventory
FROM {CURRENT_STOCK} GROUP BY 1, 2, 3, 4
"""

HEALTHY_STOCK_HEATMAP = f"""
WITH cells AS (
    SELECT warehouse_id, category, count(*) AS n, 100 * count(*) FILTER (stock_health = 'Healthy') / n AS pct
    FROM {CURRENT_STOCK} GROUP BY 1, 2
),
grid AS (SELECT DISTINCT warehouse_id, unnest((SELECT list(DISTINCT category) FROM cells)) AS category FROM cells)
SELECT warehouse_id, category, coalesce(n, 0) AS series_count, coalesce(pct, 0) AS healthy_pct
FROM grid LEFT JOIN cells USING (warehouse_id, category)
"""

REORDER_ALERTS = f"""
SELECT product_id, warehouse_id, (row_number() OVER (ORDER BY stock_level, product_id, warehouse_id))::INT AS position,
       product_name, warehouse_name, stock_level, reorder_point, stock_health,
       greatest(count(*) OVER () - 8, 0) AS more_alerts
FROM {CURRENT_STOCK} WHERE stock_health IN ('Critical', 'Low')
ORDER BY position LIMIT 8
"""

RECONCILE_INVENTORY = f"""
WITH checked AS (
    SELECT r.*, y.stock_level::BIGINT - r.daily_demand_units + r.daily_receipt_units AS balance,
           r.stock_level - if(balance < 0, 0, balance) AS surplus,
           (SELECT count(DISTINCT record_id) FROM inventory i
            WHERE i.product_id = r.product_id AND i.warehouse_id = r.warehouse_id
              AND i.snapshot_date = r.snapshot_date AND i.stock_level IS NOT NULL) AS records
    FROM {READINGS} r LEFT JOIN {READINGS} y
      ON y.product_id = r.product_id AND y.warehouse_id = r.warehouse_id AND y.snapshot_date = r.snapshot_date - 1
)
SELECT product_id, warehouse_id, count(*) AS readings,
       max(snapshot_date) - min(snapshot_date) + 1 - count(*) AS missing_days,
       count(*) FILTER (records > 1) AS recounted_days, count(surplus) AS checked_days,
       count(*) FILTER (surplus <> 0) AS mismatched_days,
       coalesce(-sum(surplus) FILTER (surplus < 0), 0)::BIGINT AS units_lost,
       coalesce(sum(surplus) FILTER (surplus > 0), 0)::BIGINT AS units_found,
       (units_lost - units_found) * max(unit_cost_usd) AS net_loss_usd
FROM checked LEFT JOIN products USING (product_id) GROUP BY 1, 2
"""
