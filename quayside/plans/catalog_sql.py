"""DuckDB reference queries for the shipment view, the date dimension and the sample supplier ranking."""

from quayside.plans.shared_sql import DELAYED_COUNT, ENRICHED, divide_half_up

SHIPMENT_VIEW = f"""
SELECT shipment_id, status, transport_mode, carrier_name, ship_date, planned_delivery_date, actual_delivery_date,
       delay_days, is_delayed, disruption_cause,
       round(shipment_value_usd::DECIMAL(28, 6), 2)::DOUBLE AS shipment_value_usd,
       round(freight_cost_usd::DECIMAL(28, 6), 2)::DOUBLE AS freight_cost_usd, quantity_units,
       supplier_name, supplier_tier, supplier_region, supplier_country, product_name, category, is_critical,
       origin_hub, origin_region, origin_country, destination_hub, destination_region,
       year(ship_date)::INT AS year, quarter(ship_date)::INT AS quarter, monthname(ship_date) AS month_name,
       'FY' || year(ship_date) || '-Q' || quarter(ship_date) AS fiscal_quarter,
       CASE WHEN delay_days >= 15 THEN 'HIGH' WHEN delay_days >= 5 THEN 'MEDIUM' WHEN delay_days > 0 THEN 'LOW'
            ELSE 'NONE' END AS delay_risk_level,
       strftime(ship_date, '%Y-%m') AS year_month, origin_region || ' → ' || destination_region AS route
FROM {ENRICHED}
"""

DATE_DIMENSION = """
SELECT d AS date_id, year(d)::INT AS year, quarter(d)::INT AS quarter, month(d)::INT AS month,
       monthname(d) AS month_name, week(d)::INT AS week, (isodow(d) - 1)::INT AS day_of_week, dayname(d) AS day_name,
       isodow(d) > 5 AS is_weekend, day(d + 1) = 1 AS is_month_end,
       'FY' || year(d) || '-Q' || quarter(d) AS fiscal_quarter,
       (SELECT count(*) FROM shipments WHERE ship_date = d) AS shipment_rows
FROM (SELECT DATE '2023-01-01' + unnest(range(731))::INT AS d)
"""

ADHOC_SQL_QUERY = f"""
SELECT *, (ntile(4) OVER (ORDER BY delay_rate, supplier_id))::INT AS delay_quartile,
       coalesce({divide_half_up("100 * (rank() OVER (ORDER BY delay_rate) - 1)", "count(*) OVER () - 1", 1)}, 0)
           AS better_than_pct,
       rank() OVER (ORDER BY delay_rate DESC) AS risk_rank
FROM (
    SELECT supplier_id, supplier_name, tier, {divide_half_up(f"100 * {DELAYED_COUNT}", "count(*)", 2)} AS delay_rate
    FROM shipments JOIN suppliers USING (supplier_id) GROUP BY 1, 2, 3
)
"""
