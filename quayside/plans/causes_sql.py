"""DuckDB reference queries for the disruption and root-cause jobs."""

from quayside.plans.shared_sql import (
    AVG_DELAY_1DP,
    DELAY_RATE,
    DELAYED_COUNT,
    DELIVERED_COUNT,
    ENRICHED,
    EVENT_REGIONS,
    KNOWN_SERIES,
    DELAYED_VALUE,
    ON_TIME_COUNT,
    READINGS,
    TIER_NUMBER,
    TOTAL_VALUE,
    to_millions,
    to_micros,
    divide_half_up,
)

EVENT_CATALOG = """
SELECT *, (row_number() OVER (ORDER BY severity_score DESC NULLS LAST, event_id))::INT AS position
FROM (
    SELECT event_id, event_name, (end_date - start_date)::INT AS duration_days,
           CASE WHEN delay_multiplier > 4.1 THEN 10 ELSE round(10 * delay_multiplier / 4.1, 1) END AS severity_score,
           CASE WHEN severity_score >= 8 THEN 'HIGH' WHEN severity_score >= 5 THEN 'MEDIUM'
                WHEN severity_score < 5 THEN 'LOW' END AS severity_band,
           CASE WHEN event_name LIKE '%Strike%' THEN 'Labor Action'
                WHEN regexp_matches(event_name, 'Crisis|Tension') THEN 'Geopolitical'
                WHEN regexp_matches(event_name, 'Hurricane|Season') THEN 'Weather' ELSE 'Operational' END AS event_type,
           CASE WHEN end_date < DATE '2024-10-01' THEN 'Resolved' ELSE 'Ongoing' END AS resolution_status
    FROM disruption_events
)
"""

DISRUPTION_IMPACT = f"""
SELECT * EXCLUDE (v, e), {to_millions("v")} AS impacted_value_millions, {to_millions("e")} AS estimated_cost_millions,
       {divide_half_up(f"100 * ({to_micros('v')} - {to_micros('e')})", to_micros("e"), 1)} AS estimation_accuracy_pct,
       (rank() OVER (ORDER BY v DESC))::INT AS impact_rank
FROM (
    SELECT event_id, event_name, start_date, end_date, estimated_cost_impact_usd AS e,
           count(shipment_id) AS total_shipments_in_window, {DELAYED_COUNT} AS delayed_in_window,
           {divide_half_up(f"100 * {DELAYED_COUNT}", "count(shipment_id)", 1)} AS delay_rate_during_event,
           {AVG_DELAY_1DP} AS avg_delay_during_event, round({DELAYED_VALUE}) AS v
    FROM disruption_events
    LEFT JOIN shipments ON disruption_cause = event_name AND ship_date BETWEEN start_date AND end_date
    GROUP BY 1, 2, 3, 4, 5
)
"""

STOCKOUTS_BY_DISRUPTION = f"""
WITH during AS (
    SELECT e.event_id, stock_level = 0 AS is_out, a.region IS NOT NULL AS affected
    FROM {READINGS} JOIN warehouses w USING (warehouse_id)
    JOIN disruption_events e ON snapshot_date BETWEEN start_date AND end_date
    LEFT JOIN {EVENT_REGIONS} a ON a.event_id = e.event_id AND a.region = w.region
)
SELECT event_id, count(*) FILTER (affected) AS affected_readings,
       100 * avg(is_out::INT) FILTER (affected) AS affected_stockout_pct,
       count(*) FILTER (NOT affected) AS elsewhere_readings,
       100 * avg(is_out::INT) FILTER (NOT affected) AS elsewhere_stockout_pct
FROM disruption_events LEFT JOIN during USING (event_id) GROUP BY 1
"""

TIER_REGION_HEATMAP = f"""
WITH cells AS (
    SELECT supplier_tier, origin_region, count(*) AS n, {DELAY_RATE} AS delay_rate_pct
    FROM {ENRICHED} WHERE supplier_tier IS NOT NULL GROUP BY 1, 2
),
grid AS (SELECT DISTINCT supplier_tier, unnest((SELECT list(origin_region) FROM cells)) AS origin_region FROM cells)
SELECT supplier_tier, origin_region, coalesce(n, 0) AS total_shipments, delay_rate_pct
FROM grid LEFT JOIN cells USING (supplier_tier, origin_region)
"""

DELAY_SEVERITY_BY_CAUSE = f"""
SELECT coalesce(disruption_cause, 'No External Cause') AS cause, avg(delay_days) AS mean_delay_all,
       count(*) FILTER (delay_days > 0) AS late_rows, min(delay_days) FILTER (delay_days > 0) AS min_delay,
       median(delay_days::DOUBLE) FILTER (delay_days > 0) AS median_delay,
       max(delay_days) FILTER (delay_days > 0) AS max_delay,
       CASE WHEN median_delay > 20 THEN 'HIGH' WHEN median_delay > 10 THEN 'MEDIUM' WHEN late_rows > 0 THEN 'LOW' END
           AS severity_band
FROM {ENRICHED} GROUP BY 1
"""

DELAY_PARETO = f"""
SELECT *, 100 * sum(total_delay_days) OVER (ORDER BY total_delay_days DESC, cause_label)
              / sum(total_delay_days) OVER () AS cumulative_pct,
       cumulative_pct <= 80 AS is_vital
FROM (
    SELECT coalesce(disruption_cause, 'Internal / Unknown') AS cause_label, sum(delay_days)::BIGINT AS total_delay_days,
           count(*) AS shipment_count, avg(delay_days) AS avg_delay, {TOTAL_VALUE}::DOUBLE AS value_impacted
    FROM {ENRICHED} WHERE delay_days > 0 GROUP BY 1
)
"""

DELAY_CORRELATIONS = f"""
WITH traits AS (
    SELECT [is_delayed::INT, delay_days, shipment_value_usd, freight_cost_usd, quantity_units,
            list_position(['Air Freight', 'Road', 'Rail', 'Multimodal', 'Ocean Freight'], transport_mode),
            {TIER_NUMBER}, (disruption_cause IS NOT NULL)::INT, is_critical::INT] AS trait,
           unnest(range(81)) AS pair
    FROM {ENRICHED}
),
measured AS (
    SELECT pair, CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END AS correlation
    FROM (SELECT pair, trait[pair // 9 + 1] AS a, trait[pair % 9 + 1] AS b FROM traits)
    WHERE a IS NOT NULL AND b IS NOT NULL GROUP BY 1
),
matrix AS (
    SELECT name[pair // 9 + 1] AS feature_a, name[pair % 9 + 1] AS feature_b, correlation,
           pair BETWEEN 1 AND 8 AND correlation IS NOT NULL AS ranked, round(abs(correlation), 12) AS strength
    FROM (
        SELECT ['is_delayed', 'delay_days', 'shipment_value_usd', 'freight_cost_usd', 'quantity_units',
                'mode_encoded', 'tier_encoded', 'is_disruption', 'is_critical'] AS name, unnest(range(81)) AS pair
    ) LEFT JOIN measured USING (pair)
)
SELECT feature_a, feature_b, correlation,
       CASE WHEN ranked THEN (row_number() OVER (PARTITION BY ranked ORDER BY strength DESC, feature_b))::INT END
           AS driver_rank
FROM matrix
"""

MONTHLY_INVENTORY_HEALTH = f"""
SELECT *, EXISTS (FROM disruption_events WHERE strftime(start_date, '%Y-%m') = year_month) AS is_disruption_month
FROM (
    SELECT strftime(snapshot_date, '%Y-%m') AS year_month, count(*) AS row_count,
           100 * count(*) FILTER (stock_level = 0) / row_count AS stockout_rate_pct,
           100 * count(*) FILTER (stock_level > 1.5 * optimal_stock_level) / row_count AS overstock_rate_pct,
           avg(100 * stock_level::DOUBLE / nullif(optimal_stock_level, 0)) AS avg_stock_pct
    FROM inventory WHERE snapshot_date IS NOT NULL AND stock_level IS NOT NULL AND {KNOWN_SERIES} GROUP BY 1
)
"""

# Compute the p-value by integrating the tail of the t density with the midpoint rule, after substituting
# t = sqrt(df) * tan(angle).
DISRUPTION_STOCKOUT_TTEST = f"""
WITH months AS (
    SELECT stockout_rate_pct AS rate, is_disruption_month AS hit,
           rate - avg(rate) OVER (PARTITION BY hit) AS deviation, rate > min(rate) OVER (PARTITION BY hit) AS varies
    FROM ({MONTHLY_INVENTORY_HEALTH})
),
test AS (
    SELECT (count(*) FILTER (hit))::INT AS disruption_months, (count(*) FILTER (NOT hit))::INT AS normal_months,
           avg(rate) FILTER (hit) AS disruption_mean_pct, avg(rate) FILTER (NOT hit) AS normal_mean_pct,
           greatest(count(*) - 2, 1) AS df,
           CASE WHEN bool_or(varies) THEN (disruption_mean_pct - normal_mean_pct)
               / sqrt(sum(deviation * deviation) / df * (1 / disruption_months + 1 / normal_months)) END AS t_stat,
           (pi() / 2 - atan(abs(t_stat) / sqrt(df))) / 200000 AS step
    FROM months
)
SELECT disruption_months, normal_months, disruption_mean_pct, normal_mean_pct, t_stat,
       2 * exp(lgamma((df + 1) / 2) - lgamma(df / 2)) / sqrt(pi()) * sum(step * sin((i + 0.5) * step) ** (df - 1))
           AS p_value,
       coalesce(p_value < 0.05, false) AS significant
FROM (SELECT *, unnest(range(200000)) AS i FROM test)
GROUP BY 1, 2, 3, 4, 5, df
"""

DELAY_EXPLORATION = f"""
SELECT *, (SELECT string_agg(event_name, '; ' ORDER BY event_id) FROM disruption_events
           WHERE strftime(start_date, '%Y-%m') = year_month) AS events_started
FROM (
    SELECT strftime(ship_date, '%Y-%m') AS year_month, count(*) AS total_shipments, {DELAYED_COUNT} AS delayed_count,
           {DELAY_RATE} AS delay_rate_pct, avg(delay_days) FILTER (delay_days > 0) AS avg_positive_delay_days
    FROM {ENRICHED} GROUP BY 1
)
"""

ROOT_CAUSE_SUMMARY = f"""
SELECT DATE '2025-01-01' AS analysis_date, count(*) AS total_shipments,
       100 * {ON_TIME_COUNT} / nullif({DELIVERED_COUNT}, 0) AS overall_otd_rate_pct,
       avg(delay_days) FILTER (is_delayed) AS avg_delay_days,
       (SELECT cause_label FROM ({DELAY_PARETO}) ORDER BY total_delay_days DESC, cause_label LIMIT 1) AS top_cause
FROM {ENRICHED}
"""
