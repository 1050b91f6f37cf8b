"""Shared DuckDB SQL fragments. Rounding uses integer or decimal arithmetic so that ties round exactly."""


def divide_half_up(numerator: str, denominator: str, decimals: int) -> str:
    """Return SQL that divides two integers, rounding half away from zero. A zero denominator yields null."""
    n = f"({numerator})::HUGEINT"
    d = f"nullif({denominator}, 0)::HUGEINT"
    scale = 10**decimals
    return f"(sign({n}) * sign({d}) * ((2 * {scale} * abs({n}) + abs({d})) // (2 * abs({d}))) / {scale})"


def divide_half_even(numerator: str, denominator: str, decimals: int) -> str:
    """Return SQL that divides two positive integers, rounding half to even."""
    n = f"({10**decimals} * ({numerator}))"
    d = f"({denominator})"
    return f"(({n} // {d} + (2 * ({n} % {d}) + {n} // {d} % 2 > {d})::INT) / {10**decimals})"


def rounded_mean(column: str, decimals: int, where: str = "true") -> str:
    """Return SQL for the mean of an integer column over rows matching ``where``, rounded half away from zero."""
    return divide_half_up(
        f"sum({column}) FILTER ({where})", f"count({column}) FILTER ({where})", decimals
    )


def to_micros(amount: str) -> str:
    """Return SQL that converts a monetary amount to integer micros (millionths)."""
    return f"(({amount})::DECIMAL(28, 6) * 1000000)::HUGEINT"


def to_millions(amount: str) -> str:
    """Return SQL that converts an amount to millions, rounded to two decimal places."""
    return divide_half_up(to_micros(amount), "1000000000000", 2)


IN_PERIOD = "BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'"
STATUSES = "('Delivered', 'In Transit', 'Delayed', 'Cancelled', 'Lost')"

DELAYED_COUNT = "count(*) FILTER (is_delayed)"
DELAY_RATE = f"100 * {DELAYED_COUNT} / count(*)"
DELAY_RATE_1DP = divide_half_up(f"100 * {DELAYED_COUNT}", "count(*)", 1)
DELAY_RATE_1DP_HALF_EVEN = divide_half_even(f"100 * {DELAYED_COUNT}", "count(*)", 1)
AVG_DELAY_1DP = rounded_mean("delay_days", 1, "is_delayed")
DELIVERED_COUNT = "count(*) FILTER (status = 'Delivered')"
ON_TIME_COUNT = "count(*) FILTER (status = 'Delivered' AND NOT is_delayed)"
TOTAL_VALUE = "coalesce(sum(shipment_value_usd::DECIMAL(28, 6)), 0)"
DELAYED_VALUE = (
    "coalesce(sum(shipment_value_usd::DECIMAL(28, 6)) FILTER (is_delayed), 0)"
)
TIER_NUMBER = "CASE supplier_tier WHEN 'Tier 1' THEN 1 WHEN 'Tier 2' THEN 2 WHEN 'Tier 3' THEN 3 END"

# Shipments inner-joined to their supplier, product and warehouses, with no date filter.
JOINED_SHIPMENTS = """(
    SELECT s.*, u.supplier_name, u.tier AS supplier_tier, u.region AS supplier_region,
           u.country AS supplier_country, u.reliability_score, u.avg_lead_time_days,
           p.product_name, p.category, p.is_critical, p.unit_weight_kg,
           o.warehouse_name AS origin_hub, o.region AS origin_region, o.country AS origin_country,
           d.warehouse_name AS destination_hub, d.region AS destination_region
    FROM shipments s
    JOIN suppliers u ON u.supplier_id = s.supplier_id
    JOIN products p ON p.product_id = s.product_id
    JOIN warehouses o ON o.warehouse_id = s.origin_warehouse_id
    JOIN warehouses d ON d.warehouse_id = s.destination_warehouse_id
)"""
ENRICHED = f"(SELECT * FROM {JOINED_SHIPMENTS} WHERE ship_date {IN_PERIOD})"
ENRICHED_DISTINCT = f"(SELECT DISTINCT * FROM {ENRICHED})"

KNOWN_SERIES = """product_id IN (SELECT product_id FROM products)
    AND warehouse_id IN (SELECT warehouse_id FROM warehouses)"""

READINGS = """(
    SELECT * FROM inventory
    WHERE product_id IS NOT NULL AND warehouse_id IS NOT NULL
      AND snapshot_date IS NOT NULL AND stock_level IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, warehouse_id, snapshot_date ORDER BY record_id DESC) = 1
)"""

# Readings ranked by recency within each series; age = 1 is the latest.
RANKED_READINGS = f"""(
    SELECT *, row_number() OVER (PARTITION BY product_id, warehouse_id ORDER BY snapshot_date DESC) AS age
    FROM {READINGS}
)"""

STOCK_HEALTH = """CASE WHEN i.stock_level IS NULL THEN NULL
    WHEN i.stock_level = 0 THEN 'Critical'
    WHEN i.stock_level < i.reorder_point THEN 'Low'
    WHEN i.stock_level > 1.5 * i.optimal_stock_level THEN 'Overstock'
    ELSE 'Healthy' END"""

CURRENT_STOCK = f"""(
    SELECT i.*, {STOCK_HEALTH} AS stock_health, p.product_name, p.category, p.is_critical, p.unit_cost_usd,
           w.warehouse_name, w.region
    FROM {RANKED_READINGS} i JOIN products p USING (product_id) JOIN warehouses w USING (warehouse_id)
    WHERE age = 1
)"""

EVENT_REGIONS = """(
    SELECT DISTINCT event_id, trim(unnest(regexp_split_to_array(affected_routes, ',|→')), ' ') AS region
    FROM disruption_events
)"""
