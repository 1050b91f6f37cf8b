"""DuckDB reference queries for the cost impact jobs, using the default assumptions."""

from quayside.plans.inventory_sql import STOCKOUT_STREAKS
from quayside.plans.shared_sql import DELAYED_COUNT, IN_PERIOD, READINGS, TOTAL_VALUE


def _build_inputs_sql(
    segment: str, product_segment_col: str, unshipped_predicate: str = "false"
) -> str:
    return f"""
WITH shipped AS (
    SELECT {segment}, year(ship_date)::INT AS year, count(*) AS shipments, {TOTAL_VALUE}::DOUBLE AS total_value,
           avg(shipment_value_usd) AS avg_value, avg(freight_cost_usd) AS avg_freight,
           {DELAYED_COUNT} / count(*) AS delay_rate,
           avg((is_delayed IS TRUE)::INT) FILTER (tier = 'Tier 1') AS tier1_delay_rate,
           avg((is_delayed IS TRUE)::INT) FILTER (tier = 'Tier 3') AS tier3_delay_rate,
           avg(delay_days) FILTER (is_delayed) AS avg_delay_days,
           sum(shipment_value_usd) FILTER (is_critical) AS critical_value,
           sum(shipment_value_usd) FILTER (is_critical AND tier = 'Tier 3') / nullif(critical_value, 0)
               AS critical_tier3_share
    FROM shipments JOIN products USING (product_id) JOIN suppliers USING (supplier_id)
    WHERE ship_date {IN_PERIOD} GROUP BY 1, 2
),
stocked AS (
    SELECT {product_segment_col} AS {segment}, year(snapshot_date)::INT AS year,
           count(*) FILTER (stock_level = 0 AND previous IS DISTINCT FROM 0) AS stockout_events,
           sum(stock_level * unit_cost_usd) / count(DISTINCT snapshot_date) AS avg_stock_value
    FROM (
        SELECT *, lag(stock_level) OVER (PARTITION BY product_id, warehouse_id ORDER BY snapshot_date) AS previous
        FROM {READINGS}
    ) JOIN products USING (product_id)
    GROUP BY 1, 2
)
SELECT {segment}, coalesce(COLUMNS(* EXCLUDE ({segment})), 0)
FROM (FROM shipped FULL JOIN stocked USING ({segment}, year) WHERE shipments > 0 OR {unshipped_predicate})
"""


def _build_costs_sql(
    segment: str, product_segment_col: str, unshipped_predicate: str = "false"
) -> str:
    return f"""
SELECT {segment}, year, round(shipments * delay_rate)::BIGINT AS delayed_shipments,
       avg_value * 0.005 * avg_delay_days AS cost_per_delayed, delayed_shipments * cost_per_delayed AS holding_cost,
       delayed_shipments * avg_freight * 0.35 * 1.8 AS expedite_cost, stockout_events * 4200::DOUBLE AS stockout_cost,
       holding_cost + expedite_cost + stockout_cost AS total_cost,
       100 * total_cost / nullif(total_value, 0) AS pct_of_portfolio
FROM ({_build_inputs_sql(segment, product_segment_col, unshipped_predicate)})
"""


IMPACT_INPUTS = _build_inputs_sql("category", "category")

COST_OF_DELAY = _build_costs_sql("category", "category")

COST_OF_DELAY_BY_SUPPLIER = _build_costs_sql(
    "supplier_id",
    "primary_supplier_id",
    "stockout_events > 0 AND supplier_id IN (SELECT supplier_id FROM suppliers)",
)

COST_OF_DELAY_BY_REGION = f"""
WITH shipped AS (
    SELECT w.region, year(ship_date)::INT AS year, {DELAYED_COUNT} AS delayed, {TOTAL_VALUE}::DOUBLE AS total_value,
           avg(shipment_value_usd) * avg(delay_days) FILTER (is_delayed) AS value_days, avg(freight_cost_usd) AS freight
    FROM shipments JOIN products USING (product_id) JOIN suppliers USING (supplier_id)
    JOIN warehouses w ON w.warehouse_id = destination_warehouse_id
    WHERE ship_date {IN_PERIOD} GROUP BY 1, 2
),
streaks AS (
    SELECT region, year(stockout_start)::INT AS year, count(*) AS events
    FROM ({STOCKOUT_STREAKS}) JOIN warehouses USING (warehouse_id) WHERE stockout_start {IN_PERIOD} GROUP BY 1, 2
)
SELECT region, year, coalesce(delayed, 0) AS delayed_shipments, coalesce(events, 0) AS stockout_events,
       coalesce(value_days, 0) * 0.005 AS cost_per_delayed, delayed_shipments * cost_per_delayed AS holding_cost,
       delayed_shipments * coalesce(freight, 0) * 0.35 * 1.8 AS expedite_cost,
       stockout_events * 4200::DOUBLE AS stockout_cost, holding_cost + expedite_cost + stockout_cost AS total_cost,
       100 * total_cost / nullif(total_value, 0) AS pct_of_portfolio
FROM shipped FULL JOIN streaks USING (region, year)
"""

BUSINESS_IMPACT_REPORT = f"""
WITH inputs AS (SELECT *, 0.005 * avg_delay_days AS h FROM ({IMPACT_INPUTS})),
remedies (category, year, remedy, net, cost, low, high) AS (
    SELECT category, year, 'monitoring', shipments * 0.22 * 0.65 * (0.72 * 0.80 * avg_value * h - 0.25 * avg_freight),
           85000, 0.65, 1.35
    FROM inputs
    UNION ALL
    SELECT category, year, 'migration',
           critical_value * critical_tier3_share * (12 * h * (tier3_delay_rate - tier1_delay_rate) - 0.08),
           40000, 0.70, 1.40
    FROM inputs
    UNION ALL
    SELECT category, year, 'buffering', stockout_events * 0.74 * 4200 - avg_stock_value * 0.20 * 0.015 * 12,
           30000, 0.60, 1.50
    FROM inputs
)
SELECT category, year, coalesce(remedy, 'total') AS action, sum(net) AS net_benefit, sum(cost)::DOUBLE AS investment,
       sum(net * low) AS benefit_low, sum(net * high) AS benefit_high,
       100 * (net_benefit - investment) / investment AS roi_pct,
       12 * investment / nullif(net_benefit, 0) AS payback_months
FROM remedies GROUP BY category, year, ROLLUP (remedy)
"""

IMPACT_SCENARIOS = f"""
SELECT category, year, scenario, net_benefit * factor AS annual_benefit, annual_benefit - 155000 AS net_of_investment,
       3 * annual_benefit AS three_year_value, 100 * annual_benefit / nullif(total_cost, 0) AS addressed_pct
FROM (
    SELECT *, unnest(['Pessimistic', 'Base Case', 'Optimistic']) AS scenario, unnest([0.60, 1.00, 1.45]) AS factor
    FROM ({BUSINESS_IMPACT_REPORT}) WHERE action = 'total'
) JOIN ({COST_OF_DELAY}) USING (category, year)
"""
