"""DuckDB SQL equivalents of the data quality jobs."""

from quayside.plans.shared_sql import IN_PERIOD, STATUSES
from quayside.schemas import STAR_SCHEMAS

TABLE_CENSUS = """
SELECT 'inventory' AS table_name, count(*) AS row_count, 9 AS column_count, min(snapshot_date) AS first_date,
       max(snapshot_date) AS last_date, count(DISTINCT year(snapshot_date)) AS distinct_years,
       count(DISTINCT (product_id, warehouse_id)) FILTER (product_id || warehouse_id IS NOT NULL) AS series_count
FROM inventory
UNION ALL
SELECT 'shipments', count(*), 19, min(ship_date), max(ship_date), count(DISTINCT year(ship_date)), NULL FROM shipments
UNION ALL SELECT 'suppliers', count(*), 10, NULL, NULL, NULL, NULL FROM suppliers
UNION ALL SELECT 'products', count(*), 10, NULL, NULL, NULL, NULL FROM products
UNION ALL SELECT 'warehouses', count(*), 6, NULL, NULL, NULL, NULL FROM warehouses
UNION ALL SELECT 'disruption_events', count(*), 7, NULL, NULL, NULL, NULL FROM disruption_events
"""

MISSING_VALUE_REPORT = "UNION ALL".join(f"""
SELECT '{table}' AS table_name, '{field.name}' AS column_name, count(*) - count({field.name}) AS missing_count,
       100 * missing_count / count(*) AS missing_pct, '{field.dataType.simpleString()}' AS data_type,
       count(DISTINCT {field.name}) AS unique_values
FROM {table} HAVING missing_count > 0
""" for table, schema in STAR_SCHEMAS.items() for field in schema)

EXPECTED_NULL_CHECK = """
SELECT 'Delivered' AS status_group, count(*) AS total_rows, count(*) - count(actual_delivery_date) AS null_dates,
       null_dates AS unexpected_rows, null_dates = 0 AS passed
FROM shipments WHERE status = 'Delivered'
UNION ALL
SELECT 'Other', count(*), count(*) - count(actual_delivery_date), count(actual_delivery_date),
       count(actual_delivery_date) = 0
FROM shipments WHERE status IS DISTINCT FROM 'Delivered'
"""

_IN_SUPPLIERS = "IN (SELECT supplier_id FROM suppliers)"
_IN_PRODUCTS = "IN (SELECT product_id FROM products)"
_IN_WAREHOUSES = "IN (SELECT warehouse_id FROM warehouses)"

# (table, column, constraint type, predicate that non-null values must satisfy)
_VALUE_RULES = (
    ("suppliers", "tier", "check", "IN ('Tier 1', 'Tier 2', 'Tier 3')"),
    ("suppliers", "reliability_score", "check", "BETWEEN 0 AND 1"),
    ("products", "primary_supplier_id", "references", _IN_SUPPLIERS),
    ("shipments", "product_id", "references", _IN_PRODUCTS),
    ("shipments", "supplier_id", "references", _IN_SUPPLIERS),
    ("shipments", "origin_warehouse_id", "references", _IN_WAREHOUSES),
    ("shipments", "destination_warehouse_id", "references", _IN_WAREHOUSES),
    ("shipments", "ship_date", "references", IN_PERIOD),
    ("inventory", "product_id", "references", _IN_PRODUCTS),
    ("inventory", "warehouse_id", "references", _IN_WAREHOUSES),
    ("inventory", "snapshot_date", "references", IN_PERIOD),
)

_NOT_NULL_COLUMNS = {
    "suppliers": ("supplier_name", "region", "country"),
    "products": ("product_name", "category"),
    "warehouses": ("warehouse_name", "city", "country", "region"),
    "disruption_events": ("event_name",),
}


def _count_violations_sql(
    table: str, column: str, rule: str, count: str = "count(*)", where: str = "true"
) -> str:
    labels = f"'{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule"
    return f"SELECT {labels}, {count} AS violations FROM {table} WHERE {where}"


CONSTRAINT_VIOLATIONS = "\nUNION ALL ".join(
    [
        _count_violations_sql(
            table,
            schema.names[0],
            "primary_key",
            count=f"count(*) - count(DISTINCT {schema.names[0]})",
        )
        for table, schema in STAR_SCHEMAS.items()
    ]
    + [
        _count_violations_sql(table, column, "not_null", where=f"{column} IS NULL")
        for table, columns in _NOT_NULL_COLUMNS.items()
        for column in columns
    ]
    + [
        _count_violations_sql(
            table,
            column,
            rule,
            where=f"{column} IS NOT NULL AND NOT ({column} {predicate})",
        )
        for table, column, rule, predicate in _VALUE_RULES
    ]
)

VALUE_HISTOGRAMS = """
WITH measured AS (
    SELECT 'delay_days' AS measure, delay_days::DOUBLE AS x, 30 AS bins FROM shipments WHERE is_delayed
    UNION ALL SELECT 'log_value', ln(1 + shipment_value_usd), 40 FROM shipments WHERE shipment_value_usd > -1
    UNION ALL SELECT 'reliability_tier_' || tier[6], round(reliability_score::DECIMAL(24, 9) * 1000), 10
    FROM suppliers WHERE tier IN ('Tier 1', 'Tier 2', 'Tier 3')
),
bounds AS (
    SELECT measure, bins, min(x) = max(x) AS flat, min(x) - flat::INT / 2 AS lo, max(x) + flat::INT / 2 AS hi
    FROM measured WHERE x IS NOT NULL GROUP BY 1, 2
),
counts AS (
    SELECT measure, if(flat, bins // 2 + 1, least(floor((x - lo) * bins / (hi - lo)) + 1, bins))::INT AS bin,
           count(*) AS n
    FROM measured JOIN bounds USING (measure, bins) WHERE x IS NOT NULL GROUP BY 1, 2
)
SELECT measure, bin, lo + (hi - lo) * (bin - 1) / bins AS lower_edge, lo + (hi - lo) * bin / bins AS upper_edge,
       coalesce(n, 0) AS row_count
FROM (SELECT *, unnest(range(1, bins + 1))::INT AS bin FROM bounds) LEFT JOIN counts USING (measure, bin)
"""

CATEGORY_SHARES = """
SELECT column_name, category_value, count(*) AS row_count,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share_pct
FROM (
    SELECT 'status' AS column_name, status AS category_value FROM shipments
    UNION ALL SELECT 'transport_mode', transport_mode FROM shipments
    UNION ALL SELECT 'is_delayed', is_delayed::VARCHAR FROM shipments
    UNION ALL SELECT 'tier', tier FROM suppliers
)
WHERE category_value IS NOT NULL GROUP BY 1, 2
"""

DELAY_DISTRIBUTION = """
SELECT count(*) AS row_count, min(x) AS minimum, max(x) AS maximum, avg(x) AS mean, max(low) AS q1,
       median(x::DOUBLE) AS median, max(high) AS q3,
       min(x) FILTER (x >= low - 1.5 * (high - low)) AS whisker_low,
       max(x) FILTER (x <= high + 1.5 * (high - low)) AS whisker_high
FROM (
    SELECT delay_days AS x, quantile_cont(x::DOUBLE, 0.25) OVER () AS low,
           quantile_cont(x::DOUBLE, 0.75) OVER () AS high
    FROM shipments WHERE is_delayed AND delay_days IS NOT NULL
)
"""

DATA_QUALITY_AUDIT = f"""
WITH counts AS (
    SELECT count(*) - count(DISTINCT shipment_id) AS unique_id,
           count(*) FILTER (delay_days < 0 OR delay_days IS NULL) AS delay_not_negative,
           count(actual_delivery_date) FILTER (ship_date > actual_delivery_date OR ship_date IS NULL)
               AS delivery_after_ship,
           count(*) FILTER (shipment_value_usd <= 0 OR shipment_value_usd IS NULL) AS value_positive,
           count(*) - count(*) FILTER (supplier_id {_IN_SUPPLIERS}) AS known_supplier,
           count(*) - count(*) FILTER (product_id {_IN_PRODUCTS}) AS known_product,
           count(*) - count(*) FILTER (status IN {STATUSES}) AS allowed_status
    FROM shipments
)
SELECT check_name, failed_rows, failed_rows = 0 AS passed,
       (count(*) FILTER (failed_rows = 0) OVER ())::INT AS checks_passed, if(checks_passed = 7, 'A', 'B') AS grade
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME check_name VALUE failed_rows)
"""
