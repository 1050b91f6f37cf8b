"""DuckDB reference queries for the delivery jobs."""

from quayside.plans.shared_sql import (
    AVG_DELAY_1DP,
    DELAY_RATE,
    DELAY_RATE_1DP,
    DELAYED_COUNT,
    DELIVERED_COUNT,
    ENRICHED,
    IN_PERIOD,
    JOINED_SHIPMENTS,
    DELAYED_VALUE,
    ON_TIME_COUNT,
    TOTAL_VALUE,
    to_millions,
    to_micros,
    divide_half_up,
)

_OTD_RATE_1DP = divide_half_up(f"100 * {ON_TIME_COUNT}", DELIVERED_COUNT, 1)
_TOTAL_FREIGHT = "sum(freight_cost_usd::DECIMAL(28, 6))"
_AVG_FREIGHT_0DP = divide_half_up(
    to_micros(_TOTAL_FREIGHT), "1000000 * count(freight_cost_usd)", 0
)

QUARTERLY_OTD = f"""
SELECT fiscal_quarter, total_deliveries, on_time_deliveries, delayed_deliveries, otd_rate_pct,
       round(otd_rate_pct - lag(otd_rate_pct) OVER (ORDER BY fiscal_quarter), 1) AS otd_change_vs_prev_quarter,
       total_value_millions, at_risk_value_millions
FROM (
    SELECT 'FY' || year(ship_date) || '-Q' || quarter(ship_date) AS fiscal_quarter,
           count(*) AS total_deliveries, {ON_TIME_COUNT} AS on_time_deliveries, {DELAYED_COUNT} AS delayed_deliveries,
           {_OTD_RATE_1DP} AS otd_rate_pct,
           {to_millions(f"round({TOTAL_VALUE})")} AS total_value_millions,
           {to_millions(f"round({DELAYED_VALUE})")} AS at_risk_value_millions
    FROM shipments
    WHERE status = 'Delivered' AND ship_date {IN_PERIOD}
    GROUP BY 1
)
"""

EXECUTIVE_SCORECARD = f"""
SELECT {_OTD_RATE_1DP} AS overall_otd_rate_pct, {AVG_DELAY_1DP} AS avg_delay_days, count(*) AS total_shipments,
       count(disruption_cause) AS disruption_linked_delays,
       {to_millions(DELAYED_VALUE)} AS total_delay_value_million_usd,
       {divide_half_up("100 * count(*) FILTER (status = 'Cancelled')", "count(*)", 2)} AS cancellation_rate_pct
FROM shipments
"""

MONTHLY_DELAY_TREND = f"""
SELECT *, avg(monthly_delay_rate) OVER (ORDER BY year_month ROWS 2 PRECEDING) AS rolling_3m_delay_rate,
       round(monthly_delay_rate - lag(monthly_delay_rate) OVER (ORDER BY year_month), 1) AS mom_change_pct,
       (sum(delayed_count) OVER (PARTITION BY year ORDER BY year_month))::BIGINT AS ytd_delayed_shipments
FROM (
    SELECT strftime(ship_date, '%Y-%m') AS year_month, monthname(ship_date) AS month_name,
           year(ship_date)::INT AS year, count(*) AS total_shipments, {DELAYED_COUNT} AS delayed_count,
           {DELAY_RATE_1DP} AS monthly_delay_rate, {AVG_DELAY_1DP} AS avg_delay_days
    FROM shipments
    WHERE status <> 'Cancelled' AND ship_date {IN_PERIOD}
    GROUP BY 1, 2, 3
)
"""

MONTHLY_OTD_TREND = f"""
SELECT *, avg(otd_rate_pct) OVER (ORDER BY year_month ROWS 2 PRECEDING) AS rolling_avg,
       otd_rate_pct >= 85 AS target_met
FROM (
    SELECT strftime(ship_date, '%Y-%m') AS year_month, count(*) AS total, {ON_TIME_COUNT} AS on_time,
           100 * on_time / total AS otd_rate_pct
    FROM {ENRICHED} WHERE status = 'Delivered' GROUP BY 1
)
"""

YEAR_OVER_YEAR = f"""
WITH years AS (
    SELECT year(ship_date) AS year, {_OTD_RATE_1DP} AS otd, {AVG_DELAY_1DP} AS delay, {to_millions(_TOTAL_FREIGHT)} AS freight
    FROM shipments GROUP BY 1
)
SELECT '2023 vs 2024 Comparison' AS report_title,
       max(otd) FILTER (year = 2023) AS otd_2023, max(otd) FILTER (year = 2024) AS otd_2024,
       round(otd_2024 - otd_2023, 1) AS otd_yoy_change,
       max(delay) FILTER (year = 2023) AS avg_delay_2023, max(delay) FILTER (year = 2024) AS avg_delay_2024,
       max(freight) FILTER (year = 2023) AS freight_m_2023, max(freight) FILTER (year = 2024) AS freight_m_2024,
       round(freight_m_2024 - freight_m_2023, 2) AS freight_yoy_change_millions
FROM years
"""

KPI_DEEP_DIVE = f"""
SELECT year(ship_date) || '-Q' || quarter(ship_date) AS quarter_label, count(*) AS total, {ON_TIME_COUNT} AS on_time,
       100 * on_time / total AS otd_rate_pct, 100 * on_time >= 85 * total AS target_met
FROM {ENRICHED} WHERE status = 'Delivered' GROUP BY 1
"""

_COST_PER_DELAY_DAY = divide_half_up(
    f"{to_micros(_TOTAL_FREIGHT)} * count(delay_days) FILTER (is_delayed)",
    "1000000 * count(freight_cost_usd) * sum(delay_days) FILTER (is_delayed)",
    0,
)

MODE_DELAY_RANKING = f"""
SELECT transport_mode, count(*) AS total_shipments, {DELAYED_COUNT} AS delayed_count, {DELAY_RATE_1DP} AS delay_rate_pct,
       {AVG_DELAY_1DP} AS avg_delay_days, {_AVG_FREIGHT_0DP} AS avg_freight_cost_usd,
       {_COST_PER_DELAY_DAY} AS cost_per_delay_day_usd,
       (rank() OVER (ORDER BY {DELAY_RATE} DESC))::INT AS delay_rank
FROM shipments GROUP BY 1
"""

MODE_COST_TRADEOFF = f"""
SELECT *, avg(delay_rate_pct) OVER () AS baseline_rate_pct,
       delay_rate_pct > median(delay_rate_pct) OVER () AS high_delay,
       avg_freight_cost > median(avg_freight_cost) OVER () AS high_cost
FROM (
    SELECT transport_mode, count(*) AS total_shipments, {DELAY_RATE} AS delay_rate_pct,
           CASE WHEN delay_rate_pct > 30 THEN 'HIGH' WHEN delay_rate_pct > 20 THEN 'MEDIUM' ELSE 'LOW' END
               AS delay_band,
           avg(delay_days) FILTER (delay_days > 0) AS avg_positive_delay_days,
           avg(freight_cost_usd) AS avg_freight_cost, {TOTAL_VALUE}::DOUBLE AS total_value
    FROM {ENRICHED} WHERE transport_mode IS NOT NULL GROUP BY 1
)
"""

ROUTE_RISK_MATRIX = f"""
SELECT *, CASE WHEN delay_rate_pct >= 40 THEN 'CRITICAL' WHEN delay_rate_pct >= 25 THEN 'HIGH'
               WHEN delay_rate_pct >= 10 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level,
       (rank() OVER (PARTITION BY transport_mode ORDER BY delay_rate_pct DESC))::INT AS rank_within_mode
FROM (
    SELECT origin_warehouse_id, destination_warehouse_id, transport_mode, o.region || ' → ' || d.region AS route,
           o.warehouse_name AS origin_hub, d.warehouse_name AS destination_hub, count(*) AS total_shipments,
           {DELAY_RATE_1DP} AS delay_rate_pct, {AVG_DELAY_1DP} AS avg_delay_days,
           coalesce(sum(freight_cost_usd), 0) / 1000 AS freight_cost_thousands,
           {DELAYED_VALUE}::DOUBLE / 1000 AS value_at_risk_thousands
    FROM shipments
    JOIN warehouses o ON o.warehouse_id = origin_warehouse_id
    JOIN warehouses d ON d.warehouse_id = destination_warehouse_id
    GROUP BY 1, 2, 3, 4, 5, 6 HAVING count(*) >= 10
)
"""

REGION_ROUTE_HEATMAP = f"""
WITH cells AS (
    SELECT origin_region, destination_region, {DELAY_RATE} AS rate
    FROM {ENRICHED} GROUP BY 1, 2 HAVING count(*) >= 10
),
grid AS (
    SELECT DISTINCT origin_region, unnest((SELECT list(destination_region) FROM cells)) AS destination_region
    FROM cells
)
SELECT origin_region, destination_region, coalesce(rate, 0) AS delay_rate_pct, rate IS NOT NULL AS has_data
FROM grid LEFT JOIN cells USING (origin_region, destination_region)
"""

CARRIER_BENCHMARK = f"""
WITH deliveries AS (SELECT * FROM shipments WHERE status = 'Delivered'),
carriers AS (
    SELECT carrier_name, count(*) AS shipments_handled, {_AVG_FREIGHT_0DP} AS avg_freight_cost,
           {DELAY_RATE_1DP}::DECIMAL(9, 1) AS own, (SELECT {DELAY_RATE_1DP} FROM deliveries)::DECIMAL(9, 1) AS network,
           {AVG_DELAY_1DP} AS carrier_avg_delay
    FROM deliveries GROUP BY 1
)
SELECT carrier_name, shipments_handled, avg_freight_cost, own::DOUBLE AS carrier_delay_rate,
       network::DOUBLE AS network_delay_rate, (own - network)::DOUBLE AS vs_network_avg, carrier_avg_delay,
       CASE WHEN own < 0.8 * network THEN 'OUTPERFORMING' WHEN own > 1.2 * network THEN 'UNDERPERFORMING'
            ELSE 'ON PAR' END AS vs_benchmark
FROM carriers
"""

WORST_DELAYS = f"""
SELECT shipment_id, supplier_name, product_name, category, origin_hub AS origin, destination_hub AS destination,
       transport_mode, ship_date, planned_delivery_date, actual_delivery_date, delay_days,
       {divide_half_up(to_micros("s.shipment_value_usd"), "1000000", 0)} AS shipment_value_usd, disruption_cause, carrier_name,
       {divide_half_up(f"{to_micros('s.shipment_value_usd')} * delay_days", "200000000", 0)} AS estimated_delay_cost_usd,
       (rank() OVER (ORDER BY delay_days DESC NULLS LAST))::INT AS delay_rank
FROM (SELECT DISTINCT * FROM {JOINED_SHIPMENTS} WHERE is_delayed) s
ORDER BY delay_days DESC NULLS LAST, shipment_id LIMIT 10
"""
