"""DuckDB SQL equivalents of the supplier risk features and risk score reports."""

from quayside.ml.supplier_features import FEATURES as _NAMES
from quayside.plans.shared_sql import DELAYED_COUNT


def _min_max_scale_sql(name: str) -> str:
    min_expr = f"min({name}) OVER ()"
    max_expr = f"max({name}) OVER ()"
    return f"coalesce(({name} - {min_expr}) / nullif({max_expr} - {min_expr}, 0), 0) AS scaled_{name}"


SUPPLIER_RISK_FEATURES = f"""
SELECT *, {", ".join(map(_min_max_scale_sql, _NAMES))}
FROM (
    SELECT supplier_id, count(*) AS total_shipments, {DELAYED_COUNT} / count(*) AS delay_rate,
           coalesce(avg(delay_days), 0) AS avg_delay_days, coalesce(max(delay_days), 0)::DOUBLE AS max_delay_days,
           count(disruption_cause) / count(*) AS disruption_rate,
           count(*) FILTER (status = 'Cancelled') / count(*) AS cancellation_rate,
           coalesce(max(delay_days)::DOUBLE - min(delay_days), 0) AS delay_range,
           coalesce(max(avg_lead_time_days), 0)::DOUBLE AS avg_lead_time_days,
           coalesce(1 - max(reliability_score), 0) AS unreliability
    FROM shipments JOIN suppliers USING (supplier_id)
    WHERE status <> 'In Transit' GROUP BY 1 HAVING count(*) >= 3
)
"""

RISK_SCORES = f"""
SELECT supplier_id, supplier_name, tier, total_shipments,
       round((30 * scaled_delay_rate + 20 * scaled_avg_delay_days + 15 * scaled_disruption_rate
              + 10 * (scaled_max_delay_days + scaled_cancellation_rate)
              + 5 * (scaled_delay_range + scaled_avg_lead_time_days + scaled_unreliability))::DECIMAL(18, 8), 1)
           AS score
FROM ({SUPPLIER_RISK_FEATURES}) JOIN suppliers USING (supplier_id)
"""

TOP_RISK_SUPPLIERS = f"""
SELECT supplier_id, (row_number() OVER (ORDER BY score DESC, supplier_id))::INT AS position, supplier_name, tier,
       total_shipments, score::DOUBLE AS risk_score,
       CASE WHEN score >= 75 THEN 'CRITICAL' WHEN score >= 50 THEN 'HIGH' WHEN score >= 25 THEN 'MODERATE'
            ELSE 'LOW' END AS risk_band
FROM ({RISK_SCORES}) ORDER BY position LIMIT 15
"""

SUPPLIER_RISK_BY_TIER = f"""
WITH members AS (
    SELECT tier_group, score,
           quantile_cont(score::DOUBLE, [0.25, 0.5, 0.75]) OVER (PARTITION BY tier_group)::DECIMAL(12, 4)[] AS q
    FROM (SELECT unnest(['Tier 1', 'Tier 2', 'Tier 3', 'All']) AS tier_group)
    LEFT JOIN ({RISK_SCORES}) ON tier_group IN (tier, 'All')
)
SELECT tier_group, count(score) AS suppliers, count(*) FILTER (score > 0 AND score <= 25) AS low_count,
       count(*) FILTER (score > 25 AND score <= 50) AS moderate_count,
       count(*) FILTER (score > 50 AND score <= 75) AS high_count, count(*) FILTER (score > 75) AS critical_count,
       max(q[1])::DOUBLE AS q1, max(q[2])::DOUBLE AS median_score, max(q[3])::DOUBLE AS q3,
       (min(score) FILTER (score >= q[1] - 1.5 * (q[3] - q[1])))::DOUBLE AS whisker_low,
       (max(score) FILTER (score <= q[3] + 1.5 * (q[3] - q[1])))::DOUBLE AS whisker_high
FROM members GROUP BY 1
"""
