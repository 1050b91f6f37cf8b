"""DuckDB reference queries for the feature tables of the two delay models."""

from quayside.ml.shipment_features import DELAY_FEATURES as _NAMES
from quayside.plans.shared_sql import ENRICHED_DISTINCT, TIER_NUMBER

_HOTSPOT = "list_has_any([origin_region, destination_region], ['Asia-Pacific', 'Middle East'])::INT"

DELAY_FEATURES = f"""
WITH shipped AS (
    SELECT *, CASE WHEN is_delayed IS NOT NULL AND status IN ('Delivered', 'Delayed', 'Lost')
                   THEN if(year(ship_date) = 2023, 'train', 'test') ELSE 'score' END AS split,
           shipment_value_usd / if(unit_weight_kg * quantity_units = 0, 1, unit_weight_kg * quantity_units) AS density,
           freight_cost_usd / if(shipment_value_usd = 0, 1, shipment_value_usd) AS ratio
    FROM {ENRICHED_DISTINCT}
)
SELECT shipment_id, split, is_delayed, transport_mode, category AS product_category, origin_region,
       destination_region, supplier_region, quantity_units, shipment_value_usd, freight_cost_usd, planned_transit_days,
       reliability_score AS supplier_reliability, avg_lead_time_days AS supplier_lead_time, unit_weight_kg,
       month(ship_date)::INT AS ship_month, quarter(ship_date)::INT AS ship_quarter,
       (isodow(ship_date) - 1)::INT AS ship_dow, {_HOTSPOT} AS route_crosses_hotspot,
       (origin_region <> destination_region)::INT AS is_cross_region, if(density > cap, cap, density) AS value_per_kg,
       if(ratio > 5, 5, ratio) AS freight_cost_ratio, (ship_quarter IN (1, 4))::INT AS is_high_season,
       {TIER_NUMBER} AS supplier_tier_num, (disruption_cause IS NOT NULL)::INT AS in_disruption_window,
       is_critical::INT AS product_is_critical, (ship_dow > 4)::INT AS ship_is_weekend
FROM (
    SELECT *, (SELECT quantile_cont(shipment_value_usd, 0.99) FROM shipped WHERE split <> 'score') AS cap FROM shipped
)
"""

SEVERITY_FEATURES = f"""
SELECT shipment_id, delay_days, transport_mode, supplier_region, origin_region, destination_region, category,
       {TIER_NUMBER} AS supplier_tier_num, reliability_score, planned_transit_days, quantity_units, shipment_value_usd,
       freight_cost_usd, freight_cost_usd / if(planned_transit_days = 0, 1, planned_transit_days) AS freight_per_day,
       unit_weight_kg, (disruption_cause IS NOT NULL)::INT AS has_disruption,
       (origin_region <> destination_region)::INT AS is_cross_region, {_HOTSPOT} AS is_high_risk_route,
       month(ship_date)::INT AS ship_month, quarter(ship_date)::INT AS ship_quarter,
       (is_critical IS TRUE)::INT AS product_is_critical
FROM {ENRICHED_DISTINCT} WHERE status = 'Delivered' AND is_delayed AND delay_days > 0
"""


def _label_encode_sql(name: str) -> str:
    categories = (
        f"(SELECT list_sort(list(DISTINCT coalesce({name}, 'None'))) FROM settled)"
    )
    return f"coalesce(list_position({categories}, coalesce({name}, 'None')) - 1, 0)::DOUBLE AS {name}"


def _impute_median_sql(name: str) -> str:
    return (
        f"coalesce({name}, (SELECT median({name}::DOUBLE) FROM settled), 0) AS {name}"
    )


def _standardise_sql(name: str) -> str:
    stddev = (
        f"(SELECT if(min({name}) = max({name}), 1, stddev_pop({name})) FROM training)"
    )
    return f"({name} - (SELECT avg({name}) FROM training)) / {stddev} AS {name}"


DELAY_FEATURE_PREPARATION = f"""
WITH features AS MATERIALIZED ({DELAY_FEATURES}),
settled AS MATERIALIZED (FROM features WHERE split <> 'score'),
numbers AS MATERIALIZED (
    SELECT shipment_id, split, {", ".join([*map(_label_encode_sql, _NAMES[:5]), *map(_impute_median_sql, _NAMES[5:])])} FROM features
),
training AS MATERIALIZED (FROM numbers WHERE split = 'train')
SELECT shipment_id, split, {", ".join(map(_standardise_sql, _NAMES))} FROM numbers
"""
