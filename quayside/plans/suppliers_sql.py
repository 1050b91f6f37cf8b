"""DuckDB SQL equivalents of the supplier jobs."""

from quayside.plans.shared_sql import (
    AVG_DELAY_1DP,
    DELAY_RATE_1DP,
    DELAY_RATE_1DP_HALF_EVEN,
    DELAYED_COUNT,
    ENRICHED,
    IN_PERIOD,
    TOTAL_VALUE,
    to_millions,
    divide_half_up,
    rounded_mean,
)

SUPPLIER_SCORECARD = f"""
SELECT *, CASE WHEN composite_score >= 85 THEN 'STRATEGIC PARTNER' WHEN composite_score >= 70 THEN 'PREFERRED'
               WHEN composite_score >= 55 THEN 'APPROVED' WHEN composite_score >= 40 THEN 'UNDER REVIEW'
               ELSE 'CRITICAL — ESCALATE' END AS performance_tier,
       rank() OVER (ORDER BY composite_score DESC NULLS LAST) AS performance_rank,
       CASE WHEN actual_delay_rate_pct > 35 OR worst_delay_days > 30 THEN 'ACTION REQUIRED'
            ELSE 'MONITORING' END AS action_flag
FROM (
    SELECT supplier_id, supplier_name, region, tier, count(*) AS total_shipments,
           {to_millions(TOTAL_VALUE)} AS total_value_millions, {DELAY_RATE_1DP} AS actual_delay_rate_pct,
           {AVG_DELAY_1DP} AS avg_delay_days, max(delay_days) AS worst_delay_days,
           round(0.6 * (100 - actual_delay_rate_pct::DECIMAL(9, 1)) + 40 * max(reliability_score)::DECIMAL(24, 9), 1)
               ::DOUBLE AS composite_score
    FROM shipments JOIN suppliers USING (supplier_id)
    WHERE status <> 'Cancelled' GROUP BY 1, 2, 3, 4
)
"""

LEAD_TIME_PREDICTABILITY = f"""
SELECT supplier_id, supplier_name, tier, count(*) AS shipment_count,
       {rounded_mean("planned_transit_days", 1)} AS promised_lead_time,
       {rounded_mean("actual_transit_days", 1)} AS avg_lead_time,
       avg(actual_transit_days) - avg(planned_transit_days) AS avg_lead_time_gap,
       min(actual_transit_days) AS fastest_delivery, max(actual_transit_days) AS slowest_delivery,
       slowest_delivery - fastest_delivery AS delivery_range_days,
       trunc(0.9 * slowest_delivery)::INT AS p90_estimate_days,
       CASE WHEN delivery_range_days <= 5 THEN 'HIGHLY PREDICTABLE' WHEN delivery_range_days <= 15 THEN 'PREDICTABLE'
            WHEN delivery_range_days <= 25 THEN 'VARIABLE' ELSE 'HIGHLY VARIABLE — PLANNING RISK' END
           AS predictability_rating,
       avg_lead_time_gap + delivery_range_days / 4 AS recommended_buffer_days
FROM shipments JOIN suppliers USING (supplier_id)
WHERE status = 'Delivered' AND actual_transit_days IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) >= 5
"""

SUPPLIER_RISK_PERCENTILES = f"""
SELECT *, (ntile(4) OVER (ORDER BY delay_rate, supplier_id))::INT AS delay_quartile,
       coalesce({divide_half_up("100 * (rank() OVER (ORDER BY delay_rate) - 1)", "count(*) OVER () - 1", 1)}, 0)
           AS worse_than_pct,
       rank() OVER (PARTITION BY region ORDER BY delay_rate DESC) AS regional_rank,
       ['LOW RISK — Top Quartile', 'MODERATE', 'ELEVATED RISK', 'TOP RISK — Bottom Quartile'][delay_quartile]
           AS risk_band
FROM (
    SELECT supplier_id, supplier_name, tier, region, {divide_half_up(f"100 * {DELAYED_COUNT}", "count(*)", 2)} AS delay_rate,
           {AVG_DELAY_1DP} AS avg_delay_days
    FROM shipments JOIN suppliers USING (supplier_id)
    WHERE status <> 'Cancelled' GROUP BY 1, 2, 3, 4 HAVING count(*) >= 5
)
"""

SUPPLIER_HEURISTIC_RISK = f"""
SELECT supplier_id, supplier_name, tier, region,
       100 * (1 - max(reliability_score)) * (1 + {DELAYED_COUNT} / count(*) / 10) AS risk_score,
       {rounded_mean("delay_days", 1)} AS avg_delay_days, count(*) AS total_shipments, {DELAY_RATE_1DP} AS delay_rate
FROM shipments JOIN suppliers USING (supplier_id) GROUP BY 1, 2, 3, 4
"""

SUPPLIER_PORTFOLIO = f"""
SELECT supplier_id, supplier_name, supplier_tier, supplier_region, count(*) AS total_shipments,
       count(*) FILTER (NOT is_delayed) AS on_time_count, {DELAY_RATE_1DP_HALF_EVEN} AS delay_rate_pct,
       round(100 - delay_rate_pct, 1) AS otd_rate_pct,
       CASE WHEN otd_rate_pct >= 88 THEN 'STRATEGIC PARTNER' WHEN otd_rate_pct >= 75 THEN 'PREFERRED'
            WHEN otd_rate_pct >= 60 THEN 'APPROVED' ELSE 'UNDER REVIEW' END AS performance_tier,
       avg(delay_days) FILTER (delay_days > 0) AS avg_delay_days, {TOTAL_VALUE}::DOUBLE / 1e6 AS total_value_m
FROM {ENRICHED} GROUP BY 1, 2, 3, 4
"""

SUPPLIER_RADAR = f"""
SELECT supplier_id, 100 - rate AS otd_axis,
       100 * (n - min(n) OVER ()) / nullif(max(n) OVER () - min(n) OVER (), 0) AS volume_axis,
       100 * (freight - min(low) OVER ()) / nullif(max(high) OVER () - min(low) OVER (), 0) AS cost_axis,
       greatest(0, 100 - 2 * rate) AS consistency_axis, 200 * (coalesce(reliability, 0.7) - 0.5) AS reliability_axis
FROM (
    SELECT supplier_id, count(*) AS n, {DELAY_RATE_1DP_HALF_EVEN} AS rate, avg(freight_cost_usd) AS freight,
           min(freight_cost_usd) AS low, max(freight_cost_usd) AS high, max(reliability_score) AS reliability
    FROM {ENRICHED} GROUP BY 1
)
"""

CRITICAL_SOURCING_EXPOSURE = f"""
WITH shipped AS (
    SELECT *, {DELAYED_COUNT} OVER own / count(*) OVER own AS rate, tier = 'Tier 3' AS weak
    FROM shipments JOIN products USING (product_id) JOIN suppliers USING (supplier_id)
    WHERE ship_date {IN_PERIOD} WINDOW own AS (PARTITION BY supplier_id)
)
SELECT product_id, category, count(*) AS shipments, count(DISTINCT supplier_id) AS supplier_count,
       count(*) FILTER (weak) AS tier3_shipments, tier3_shipments / count(*) AS tier3_share,
       coalesce(sum(shipment_value_usd) FILTER (weak), 0) AS tier3_value_usd,
       count(*) FILTER (weak AND is_delayed) / tier3_shipments AS tier3_delay_rate,
       first(supplier_id ORDER BY rate, supplier_id) FILTER (tier IN ('Tier 1', 'Tier 2')) AS alternative_supplier_id,
       min(rate) FILTER (tier IN ('Tier 1', 'Tier 2')) AS alternative_delay_rate
FROM shipped WHERE is_critical GROUP BY 1, 2 HAVING tier3_shipments > 0
"""
