"""Data quality rules and violation counts.

Row-level rules share one scan per table. Each primary or foreign key check reads only its key column and
pre-aggregates it before the shuffle.
"""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count_distinct,
    count_if,
    explode,
    isnull,
    lit,
    log1p,
    when,
)

from quayside.functions.arithmetic import null_to_false, null_to_zero, round_decimal
from quayside.functions.dates import REPORTING_PERIOD, Period
from quayside.functions.shipments import DELIVERED, STATUSES, TIER_NUMBERS, has_status
from quayside.operators.distributions import histogram, value_counts
from quayside.operators.shaping import explode_records, union_all
from quayside.schemas import DATE_COLUMNS

# Shipment dimensions used in the audit reports. Their low cardinality keeps the aggregated table small.
CATEGORY_SHARE_COLUMNS = ("status", "transport_mode", "is_delayed")
AUDIT_GRAIN = (*CATEGORY_SHARE_COLUMNS, "delay_days")

# Non-nullable columns per table, excluding the primary key.
REQUIRED_COLUMNS = {
    "suppliers": ["supplier_name", "region", "country"],
    "products": ["product_name", "category"],
    "warehouses": ["warehouse_name", "city", "country", "region"],
    "disruption_events": ["event_name"],
}

# Foreign key columns per table, mapped to the tables they reference.
FOREIGN_KEYS = {
    "products": {"primary_supplier_id": "suppliers"},
    "shipments": {
        "product_id": "products",
        "supplier_id": "suppliers",
        "origin_warehouse_id": "warehouses",
        "destination_warehouse_id": "warehouses",
    },
    "inventory": {"product_id": "products", "warehouse_id": "warehouses"},
}


def _count_duplicate_keys(df: DataFrame) -> DataFrame:
    """Return a single row with the row count minus the distinct primary key count."""
    return df.agg((F.count("*") - count_distinct(df.columns[0])).alias("violations"))


def _count_foreign_key_violations(
    df: DataFrame, column: str, parent_df: DataFrame
) -> DataFrame:
    """Return a single row with the number of rows whose ``column`` is null or has no matching key in ``parent_df``."""
    parent_keys = parent_df.select(col(parent_df.columns[0]).alias(column))
    unmatched_df = df.groupBy(column).count().join(parent_keys, column, "left_anti")
    return unmatched_df.agg(null_to_zero(F.sum("count")).alias("violations"))


def has_invalid_delay() -> Column:
    """Check whether the delay is negative or null."""
    return ~null_to_false(col("delay_days") >= 0)


def has_invalid_delivery_date() -> Column:
    """Check whether the delivery date is set but the ship date is null or later."""
    delivery_date = col("actual_delivery_date")
    return delivery_date.isNotNull() & ~null_to_false(col("ship_date") <= delivery_date)


def has_invalid_value() -> Column:
    """Check whether the shipment value is zero, negative or null."""
    return ~null_to_false(col("shipment_value_usd") > 0)


def has_invalid_status() -> Column:
    """Check whether the status is unknown or null."""
    return ~null_to_false(has_status(*STATUSES))


def _get_scorecard_row_rules() -> dict[str, Column]:
    return {
        "delay_not_negative": has_invalid_delay(),
        "delivery_after_ship": has_invalid_delivery_date(),
        "value_positive": has_invalid_value(),
        "allowed_status": has_invalid_status(),
    }


def _log_shipment_value() -> Column:
    return log1p("shipment_value_usd")


def aggregate_audit_metrics(
    shipments: DataFrame, by: Sequence[str] = AUDIT_GRAIN
) -> DataFrame:
    """Aggregate the row-level metrics for the audit reports per ``by`` group, in a single scan.

    Includes the row count, violations per row-level rule, null count per column and range of log shipment value.
    """
    return shipments.groupBy(*by).agg(
        F.count("*").alias("rows"),
        *[
            count_if(is_invalid).alias(name)
            for name, is_invalid in _get_scorecard_row_rules().items()
        ],
        *[count_if(isnull(name)).alias(f"null_{name}") for name in shipments.columns],
        array(F.min(_log_shipment_value()), F.max(_log_shipment_value())).alias(
            "log_value_range"
        ),
    )


def get_columns_with_nulls(shipments: DataFrame, audit_metrics: DataFrame) -> list[str]:
    """Return the shipment columns that contain nulls, based on ``aggregate_audit_metrics`` output."""
    null_counts = audit_metrics.agg(
        *[F.sum(f"null_{name}") for name in shipments.columns]
    ).first()
    return [
        name
        for name, count in zip(shipments.columns, null_counts, strict=True)
        if count
    ]


def build_quality_scorecard(
    shipments: DataFrame,
    suppliers: DataFrame,
    products: DataFrame,
    audit_metrics: DataFrame | None = None,
) -> DataFrame:
    """Count the shipment rows that fail each of seven business rules. The grade is A if all pass, otherwise B.

    Pass precomputed ``aggregate_audit_metrics`` output as ``audit_metrics`` to avoid an extra scan.
    """
    audit_metrics = (
        aggregate_audit_metrics(shipments, by=())
        if audit_metrics is None
        else audit_metrics
    )
    key_checks = {
        "unique_id": _count_duplicate_keys(shipments),
        "known_supplier": _count_foreign_key_violations(
            shipments, "supplier_id", suppliers
        ),
        "known_product": _count_foreign_key_violations(
            shipments, "product_id", products
        ),
    }
    row_checks = explode_records(
        {"check_name": name, "violations": null_to_zero(F.sum(name))}
        for name in _get_scorecard_row_rules()
    )
    checks = union_all(
        [audit_metrics.select(row_checks)]
        + [
            count_df.withColumn("check_name", lit(name))
            for name, count_df in key_checks.items()
        ]
    )
    passed = col("violations") == 0
    global_window = Window.partitionBy()
    return checks.select(
        "check_name",
        col("violations").alias("failed_rows"),
        passed.alias("passed"),
        count_if(passed).over(global_window).cast("int").alias("checks_passed"),
        when(bool_and(passed).over(global_window), "A").otherwise("B").alias("grade"),
    )


def check_expected_nulls(audit_metrics: DataFrame) -> DataFrame:
    """Check that the delivery date is null if and only if the shipment is undelivered.

    ``audit_metrics`` is the output of ``aggregate_audit_metrics``, grouped by at least ``status``.
    """
    is_delivered = null_to_false(has_status(DELIVERED))
    null_date_count = col("null_actual_delivery_date")
    status_groups = {
        "Delivered": (is_delivered, null_date_count),
        "Other": (~is_delivered, col("rows") - null_date_count),
    }
    counts = explode_records(
        {
            "status_group": name,
            "total_rows": null_to_zero(F.sum(when(condition, col("rows")))),
            "null_dates": null_to_zero(F.sum(when(condition, null_date_count))),
            "unexpected_rows": null_to_zero(F.sum(when(condition, unexpected_count))),
        }
        for name, (condition, unexpected_count) in status_groups.items()
    )
    return audit_metrics.select(counts).withColumn(
        "passed", col("unexpected_rows") == 0
    )


def constraint_violations(
    tables: Mapping[str, DataFrame], period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Count violations of each primary key, not-null, check and foreign key constraint in the star schema.

    As in SQL, nulls pass check and foreign key constraints. Dates are validated against the calendar for ``period``.
    """

    def label_violations(count_df: DataFrame, column: str, rule: str) -> DataFrame:
        return count_df.select(
            lit(column).alias("column_name"), lit(rule).alias("rule"), "violations"
        )

    reports = []
    for name, df in tables.items():
        row_checks = explode_records(
            {"column_name": column, "rule": rule, "violations": count_if(~is_valid)}
            for column, rule, is_valid in _get_row_rules(name, period)
        )
        violation_counts = [
            df.select(row_checks),
            label_violations(_count_duplicate_keys(df), df.columns[0], "primary_key"),
        ]
        for column, parent_table in FOREIGN_KEYS.get(name, {}).items():
            non_null_df = df.filter(col(column).isNotNull())
            violation_counts.append(
                label_violations(
                    _count_foreign_key_violations(
                        non_null_df, column, tables[parent_table]
                    ),
                    column,
                    "references",
                )
            )
        reports.append(
            union_all(violation_counts).select(lit(name).alias("table_name"), "*")
        )
    return union_all(reports)


def _get_row_rules(table: str, period: Period) -> Iterator[tuple[str, str, Column]]:
    """Yield the column name, rule type and pass condition for each of a table's row-level rules."""
    for column in REQUIRED_COLUMNS.get(table, []):
        yield column, "not_null", col(column).isNotNull()
    if table in DATE_COLUMNS:
        yield DATE_COLUMNS[table], "references", period.holds(DATE_COLUMNS[table])
    if table == "suppliers":
        yield "tier", "check", col("tier").isin(*TIER_NUMBERS)
        yield "reliability_score", "check", col("reliability_score").between(0, 1)


def value_histograms(
    shipments: DataFrame, audit_metrics: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Build histograms of delay days, log shipment value and supplier reliability (in thousandths) per tier.

    ``audit_metrics`` is checkpointed ``aggregate_audit_metrics`` output, grouped by at least ``is_delayed`` and
    ``delay_days``.
    """
    log_values = shipments.select(_log_shipment_value().alias("log_value"))
    value_range = audit_metrics.select(explode("log_value_range").alias("log_value"))
    histograms = {
        "delay_days": histogram(
            audit_metrics.filter("is_delayed"), "delay_days", 30, weight="rows"
        ),
        "log_value": histogram(log_values, "log_value", 40, extremes=value_range),
    }
    reliability_df = suppliers.select(
        "tier", round_decimal(col("reliability_score") * 1000, 0).alias("thousandths")
    )
    for tier, number in TIER_NUMBERS.items():
        histograms[f"reliability_tier_{number}"] = histogram(
            reliability_df.filter(col("tier") == tier), "thousandths", 10
        )
    return union_all(
        bins.select(lit(name).alias("measure"), "*")
        for name, bins in histograms.items()
    )


def category_shares(audit_metrics: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Return the count and share of each status, transport mode, delay flag and supplier tier.

    ``audit_metrics`` is the output of ``aggregate_audit_metrics``.
    """
    shipment_counts = value_counts(audit_metrics, CATEGORY_SHARE_COLUMNS, weight="rows")
    return shipment_counts.unionByName(value_counts(suppliers, ["tier"]))
