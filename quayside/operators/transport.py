"""Delay analysis by transport mode, lane and carrier, plus the longest individual delays.

The cost trade-off and the heatmap also accept pre-aggregated input from ``aggregate_totals``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    desc_nulls_last,
    median,
    rank,
    rint,
    try_divide,
    when,
)

from quayside.functions import shipments as measure
from quayside.functions.arithmetic import (
    THOUSAND,
    money_mean,
    money_sum,
    null_to_zero,
    percent,
    round_decimal,
)
from quayside.functions.bands import label_at_least
from quayside.operators.shaping import fill_missing_cells, with_global_aggregates
from quayside.operators.totals import aggregate_totals
from quayside.operators.views import with_hubs
from quayside.workspace import checkpoint_eagerly

# Minimum shipments required to report a lane's delay rate.
MIN_LANE_SHIPMENTS = 10

# Minimum delay rate, in percent, for each lane risk level.
LANE_RISK_LEVELS = {"CRITICAL": 40, "HIGH": 25, "MEDIUM": 10}

# Inclusive bounds for an on-par carrier's delay rate, as a percentage of the network delay rate.
ON_PAR_MIN_PCT = 80
ON_PAR_MAX_PCT = 120


def rank_modes_by_delay(shipments: DataFrame) -> DataFrame:
    """Rank transport modes by delay rate and compute their freight cost per day of delay."""
    mode_stats = shipments.groupBy("transport_mode").agg(
        count("*").alias("total_shipments"),
        measure.delayed_count().alias("delayed_count"),
        measure.delay_rate_pct().alias("rate"),
        measure.avg_delay_days().alias("delay"),
        money_mean("freight_cost_usd").alias("freight"),
    )
    return mode_stats.select(
        "transport_mode",
        "total_shipments",
        "delayed_count",
        F.round("rate", 1).alias("delay_rate_pct"),
        F.round("delay", 1).alias("avg_delay_days"),
        F.round("freight").alias("avg_freight_cost_usd"),
        round_decimal(try_divide("freight", "delay"), 0).alias(
            "cost_per_delay_day_usd"
        ),
        rank().over(Window.orderBy(desc("rate"))).alias("delay_rank"),
    )


def mode_cost_tradeoff(shipments: DataFrame) -> DataFrame:
    """Assign transport modes to quadrants, split at the median freight cost and the median delay rate."""
    measures = (
        "rows",
        "delayed",
        "positive_days",
        "positive_delays",
        "freight",
        "freight_rows",
        "value",
    )
    mode_stats = aggregate_totals(
        shipments.filter(col("transport_mode").isNotNull()),
        ["transport_mode"],
        *measures,
    ).select(
        "transport_mode",
        col("rows").alias("total_shipments"),
        percent("delayed", "rows").alias("delay_rate_pct"),
        measure.delay_band(percent("delayed", "rows")).alias("delay_band"),
        try_divide("positive_days", "positive_delays").alias("avg_positive_delay_days"),
        try_divide("freight", "freight_rows").alias("avg_freight_cost"),
        col("value").alias("total_value"),
    )
    global_window = Window.partitionBy()
    return mode_stats.withColumns(
        {
            "baseline_rate_pct": avg("delay_rate_pct").over(global_window),
            "high_delay": col("delay_rate_pct")
            > median("delay_rate_pct").over(global_window),
            "high_cost": col("avg_freight_cost")
            > median("avg_freight_cost").over(global_window),
        }
    )


def build_route_risk_matrix(
    shipments: DataFrame, warehouses: DataFrame, min_shipments: int = MIN_LANE_SHIPMENTS
) -> DataFrame:
    """Compute delay risk and value at risk per hub-to-hub lane and mode, ranked within each mode."""
    lane_keys = ["origin_warehouse_id", "destination_warehouse_id", "transport_mode"]
    metrics = {
        "total_shipments": count("*"),
        "delay_rate_pct": F.round(measure.delay_rate_pct(), 1),
        "avg_delay_days": F.round(measure.avg_delay_days(), 1),
        "freight_cost_thousands": null_to_zero(money_sum("freight_cost_usd"))
        / THOUSAND,
        "value_at_risk_thousands": measure.value_at_risk() / THOUSAND,
    }
    lane_stats = (
        shipments.groupBy(lane_keys)
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
        .filter(col("total_shipments") >= min_shipments)
    )
    rank_window = Window.partitionBy("transport_mode").orderBy(desc("delay_rate_pct"))
    return with_hubs(lane_stats, warehouses).select(
        *lane_keys,
        measure.route().alias("route"),
        "origin_hub",
        "destination_hub",
        *metrics,
        label_at_least("delay_rate_pct", LANE_RISK_LEVELS, "LOW").alias("risk_level"),
        rank().over(rank_window).alias("rank_within_mode"),
    )


def build_region_route_heatmap(
    enriched: DataFrame, min_shipments: int = MIN_LANE_SHIPMENTS
) -> DataFrame:
    """Compute the delay rate by origin and destination region. Cells below ``min_shipments`` show 0."""
    lane_totals = aggregate_totals(
        enriched, ["origin_region", "destination_region"], "rows", "delayed"
    )
    cells = lane_totals.filter(col("rows") >= min_shipments)
    return fill_missing_cells(cells, "origin_region", "destination_region").select(
        "origin_region",
        "destination_region",
        null_to_zero(percent("delayed", "rows")).alias("delay_rate_pct"),
        col("rows").isNotNull().alias("has_data"),
    )


def benchmark_carriers(shipments: DataFrame) -> DataFrame:
    """Compare each carrier's delay rate on delivered shipments with the network-wide rate."""
    carrier_stats = (
        shipments.filter(measure.has_status(measure.DELIVERED))
        .groupBy("carrier_name")
        .agg(
            count("*").alias("shipments_handled"),
            measure.delayed_count().alias("delayed"),
            F.round(money_mean("freight_cost_usd")).alias("avg_freight_cost"),
            F.round(measure.delay_rate_pct(), 1).alias("carrier_delay_rate"),
            F.round(measure.avg_delay_days(), 1).alias("carrier_avg_delay"),
        )
    )
    network_rate = F.round(percent(F.sum("delayed"), F.sum("shipments_handled")), 1)
    # Compare in whole tenths of a percent to avoid floating-point error, so a rate exactly on a bound is on par.
    carrier_tenths = rint(col("carrier_delay_rate") * 10)
    network_tenths = rint(col("network_delay_rate") * 10)
    rating = (
        when(carrier_tenths * 100 < network_tenths * ON_PAR_MIN_PCT, "OUTPERFORMING")
        .when(carrier_tenths * 100 > network_tenths * ON_PAR_MAX_PCT, "UNDERPERFORMING")
        .otherwise("ON PAR")
    )
    return with_global_aggregates(
        checkpoint_eagerly(carrier_stats), network_delay_rate=network_rate
    ).select(
        "carrier_name",
        "shipments_handled",
        "avg_freight_cost",
        "carrier_delay_rate",
        "network_delay_rate",
        ((carrier_tenths - network_tenths) / 10).alias("vs_network_avg"),
        "carrier_avg_delay",
        rating.alias("vs_benchmark"),
    )


def get_longest_delays(enriched: DataFrame, top: int = 10) -> DataFrame:
    """Return the ``top`` longest delays with shipment details and estimated cost. Expects one row per shipment."""
    sort_order = desc_nulls_last("delay_days")
    delay_cost = (
        col("shipment_value_usd") * measure.DAILY_DELAY_COST * col("delay_days")
    )
    # Ranking after the limit gives the same ranks, and the unpartitioned window only processes ``top`` rows.
    top_delays = (
        enriched.filter("is_delayed").orderBy(sort_order, "shipment_id").limit(top)
    )
    return top_delays.select(
        "shipment_id",
        "supplier_name",
        "product_name",
        "category",
        col("origin_hub").alias("origin"),
        col("destination_hub").alias("destination"),
        "transport_mode",
        "ship_date",
        "planned_delivery_date",
        "actual_delivery_date",
        "delay_days",
        F.round("shipment_value_usd").alias("shipment_value_usd"),
        "disruption_cause",
        "carrier_name",
        round_decimal(delay_cost, 0).alias("estimated_delay_cost_usd"),
        rank().over(Window.orderBy(sort_order)).alias("delay_rank"),
    )
