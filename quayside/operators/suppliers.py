"""Supplier performance: scorecards, lead times, percentiles and the procurement portfolio.

Every report aggregates shipments to one row per supplier id before joining the suppliers table, so
high-volume suppliers do not skew the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    avg,
    bround,
    coalesce,
    col,
    count,
    greatest,
    lit,
    when,
)

from quayside.functions import shipments as measure
from quayside.functions.arithmetic import (
    MILLION,
    to_millions,
    money_mean,
    null_to_zero,
    percent,
    min_max_scale,
    round_decimal,
)
from quayside.functions.bands import label_at_least, label_at_most, map_values
from quayside.functions.shipments import CANCELLED, DELIVERED, has_status
from quayside.operators.ordering import ntile_from_position, with_row_numbers, with_rank
from quayside.operators.shaping import with_global_aggregates
from quayside.workspace import checkpoint_eagerly

# Weights of the observed on-time rate and contract reliability in the composite score.
PUNCTUALITY_WEIGHT = 0.6
RELIABILITY_WEIGHT = 0.4

# Minimum composite score for each scorecard class.
SCORECARD_CLASSES = {
    "STRATEGIC PARTNER": 85,
    "PREFERRED": 70,
    "APPROVED": 55,
    "UNDER REVIEW": 40,
}

# A supplier is flagged for action if its delay rate or longest delay exceeds these thresholds.
ACTION_RATE_PCT = 35
ACTION_DELAY_DAYS = 30

# Minimum on-time rate, in percent, for each portfolio class.
PORTFOLIO_CLASSES = {"STRATEGIC PARTNER": 88, "PREFERRED": 75, "APPROVED": 60}

# Maximum transit time range, in days, for each predictability rating.
PREDICTABILITY_RATINGS = {"HIGHLY PREDICTABLE": 5, "PREDICTABLE": 15, "VARIABLE": 25}

# Fraction of the transit time range to add as a planning buffer.
BUFFER_SHARE_OF_RANGE = 0.25

# Risk band label for each delay quartile.
QUARTILE_BANDS = {
    1: "LOW RISK — Top Quartile",
    2: "MODERATE",
    3: "ELEVATED RISK",
    4: "TOP RISK — Bottom Quartile",
}

# Score range of the radar chart's reliability axis, and the default for suppliers with a null score.
RADAR_RELIABILITY_RANGE = (0.5, 1.0)
RADAR_DEFAULT_RELIABILITY = 0.7

# Minimum shipments per supplier required to report ranges and percentiles.
MIN_SHIPMENTS = 5


def aggregate_by_supplier(
    shipments: DataFrame, suppliers: DataFrame, **metrics: Column
) -> DataFrame:
    """Aggregate shipment ``metrics`` by supplier and inner join the result to the suppliers table."""
    totals = shipments.groupBy("supplier_id").agg(
        *[metric.alias(name) for name, metric in metrics.items()]
    )
    return totals.join(suppliers, "supplier_id")


def build_supplier_scorecard(shipments: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Score, classify and rank suppliers on their non-cancelled shipments and contract reliability."""
    metrics = {
        "total_shipments": count("*"),
        "total_value_millions": to_millions(measure.total_value()),
        "actual_delay_rate_pct": F.round(measure.delay_rate_pct(), 1),
        "avg_delay_days": F.round(measure.avg_delay_days(), 1),
        "worst_delay_days": F.max("delay_days"),
    }
    delay_rate = col("actual_delay_rate_pct")
    score = (100 - delay_rate) * PUNCTUALITY_WEIGHT + col(
        "reliability_score"
    ) * 100 * RELIABILITY_WEIGHT
    scored = aggregate_by_supplier(
        shipments.filter(~has_status(CANCELLED)), suppliers, **metrics
    ).select(
        "supplier_id",
        "supplier_name",
        "region",
        "tier",
        *metrics,
        round_decimal(score, 1).alias("composite_score"),
    )
    needs_action = (delay_rate > ACTION_RATE_PCT) | (
        col("worst_delay_days") > ACTION_DELAY_DAYS
    )
    return with_rank(
        checkpoint_eagerly(scored), "performance_rank", -col("composite_score")
    ).select(
        *scored.columns,
        label_at_least(
            "composite_score", SCORECARD_CLASSES, "CRITICAL — ESCALATE"
        ).alias("performance_tier"),
        "performance_rank",
        when(needs_action, "ACTION REQUIRED")
        .otherwise("MONITORING")
        .alias("action_flag"),
    )


def _filter_deliveries_with_transit_days(shipments: DataFrame) -> DataFrame:
    return shipments.filter(
        has_status(DELIVERED) & col("actual_transit_days").isNotNull()
    )


def compute_lead_time_predictability(
    shipments: DataFrame, suppliers: DataFrame, min_shipments: int = MIN_SHIPMENTS
) -> DataFrame:
    """Compute each supplier's transit time variability and recommended planning buffer.

    ``p90_estimate_days`` is a planning heuristic: 90% of the longest transit time. For percentiles of the
    actual distribution, see ``estimate_transit_percentiles``.
    """
    transit_stats = aggregate_by_supplier(
        _filter_deliveries_with_transit_days(shipments),
        suppliers,
        shipment_count=count("*"),
        promised=avg("planned_transit_days"),
        actual=avg("actual_transit_days"),
        fastest_delivery=F.min("actual_transit_days"),
        slowest_delivery=F.max("actual_transit_days"),
    )
    lead_time_gap = col("actual") - col("promised")
    transit_range = col("slowest_delivery") - col("fastest_delivery")
    rating = label_at_most(
        transit_range, PREDICTABILITY_RATINGS, "HIGHLY VARIABLE — PLANNING RISK"
    )
    return transit_stats.filter(col("shipment_count") >= min_shipments).select(
        "supplier_id",
        "supplier_name",
        "tier",
        "shipment_count",
        F.round("promised", 1).alias("promised_lead_time"),
        F.round("actual", 1).alias("avg_lead_time"),
        lead_time_gap.alias("avg_lead_time_gap"),
        "fastest_delivery",
        "slowest_delivery",
        transit_range.alias("delivery_range_days"),
        (col("slowest_delivery") * 9.0 / 10).cast("int").alias("p90_estimate_days"),
        rating.alias("predictability_rating"),
        (lead_time_gap + transit_range * BUFFER_SHARE_OF_RANGE).alias(
            "recommended_buffer_days"
        ),
    )


def estimate_transit_percentiles(
    shipments: DataFrame,
    suppliers: DataFrame,
    min_shipments: int = MIN_SHIPMENTS,
    accuracy: int = 1000,
) -> DataFrame:
    """Compute approximate p50, p90 and p99 transit days per supplier, with a rank error of ``1 / accuracy``."""
    quantiles = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
    transit_stats = aggregate_by_supplier(
        _filter_deliveries_with_transit_days(shipments),
        suppliers,
        shipment_count=count("*"),
        days=approx_percentile(
            "actual_transit_days", list(quantiles.values()), accuracy
        ),
    )
    return transit_stats.filter(col("shipment_count") >= min_shipments).select(
        "supplier_id",
        "shipment_count",
        *[col("days")[i].alias(name) for i, name in enumerate(quantiles)],
    )


def compute_supplier_risk_percentiles(
    shipments: DataFrame, suppliers: DataFrame, min_shipments: int = MIN_SHIPMENTS
) -> DataFrame:
    """Compute each supplier's delay rate quartile, percentile and rank within its region."""
    detail_cols = [
        "supplier_id",
        "supplier_name",
        "tier",
        "region",
        "delay_rate",
        "avg_delay_days",
    ]
    rates = aggregate_by_supplier(
        shipments.filter(~has_status(CANCELLED)),
        suppliers,
        rows=count("*"),
        delay_rate=F.round(measure.delay_rate_pct(), 2),
        avg_delay_days=F.round(measure.avg_delay_days(), 1),
    )
    rates = checkpoint_eagerly(
        rates.filter(col("rows") >= min_shipments).select(detail_cols)
    )

    ranked = with_row_numbers(rates, ["delay_rate", "supplier_id"])
    ranked = with_rank(ranked, "rising_rank", col("delay_rate"), among=rates)
    ranked = with_rank(
        ranked, "regional_rank", -col("delay_rate"), by=["region"], among=rates
    )
    quartile = ntile_from_position(
        col("position"), col("group_size"), len(QUARTILE_BANDS)
    )
    percent_rank = percent(col("rising_rank") - 1, col("group_size") - 1)
    return ranked.withColumn("delay_quartile", quartile).select(
        *detail_cols,
        "delay_quartile",
        null_to_zero(F.round(percent_rank, 1)).alias("worse_than_pct"),
        "regional_rank",
        map_values("delay_quartile", QUARTILE_BANDS).alias("risk_band"),
    )


def supplier_heuristic_risk(shipments: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Compute a heuristic risk score: contract unreliability, increased by up to 10% for observed delays."""
    supplier_stats = aggregate_by_supplier(
        shipments,
        suppliers,
        total_shipments=count("*"),
        rate=measure.delay_rate_pct(),
        avg_delay_days=F.round(avg("delay_days"), 1),
    )
    return supplier_stats.select(
        "supplier_id",
        "supplier_name",
        "tier",
        "region",
        ((1 - col("reliability_score")) * (100 + col("rate") / 10)).alias("risk_score"),
        "avg_delay_days",
        "total_shipments",
        F.round("rate", 1).alias("delay_rate"),
    )


def _portfolio_delay_rate() -> Column:
    return bround(measure.delay_rate_pct(), 1)


def build_supplier_portfolio(shipments: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Summarize volume, on-time rate, value and class per supplier. The rate counts any non-delayed row as on time."""
    otd_rate = F.round(100 - _portfolio_delay_rate(), 1)
    metrics = {
        "total_shipments": count("*"),
        "on_time_count": measure.on_time_count(),
        "delay_rate_pct": _portfolio_delay_rate(),
        "otd_rate_pct": otd_rate,
        "performance_tier": label_at_least(otd_rate, PORTFOLIO_CLASSES, "UNDER REVIEW"),
        "avg_delay_days": measure.avg_positive_delay_days(),
        "total_value_m": measure.total_value() / MILLION,
    }
    return aggregate_by_supplier(shipments, suppliers, **metrics).select(
        "supplier_id",
        "supplier_name",
        col("tier").alias("supplier_tier"),
        col("region").alias("supplier_region"),
        *metrics,
    )


def supplier_radar(shipments: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Score each supplier from 0 to 100 on five radar chart axes. A higher cost score means a higher cost."""
    supplier_stats = aggregate_by_supplier(
        shipments,
        suppliers.select("supplier_id", "reliability_score"),
        rows=count("*"),
        rate=_portfolio_delay_rate(),
        freight=money_mean("freight_cost_usd"),
        least_freight=F.min("freight_cost_usd"),
        most_freight=F.max("freight_cost_usd"),
    )
    supplier_stats = with_global_aggregates(
        checkpoint_eagerly(supplier_stats),
        rows_low=F.min("rows"),
        rows_high=F.max("rows"),
        freight_low=F.min("least_freight"),
        freight_high=F.max("most_freight"),
    )
    reliability = coalesce("reliability_score", lit(RADAR_DEFAULT_RELIABILITY))
    return supplier_stats.select(
        "supplier_id",
        (100 - col("rate")).alias("otd_axis"),
        (100 * min_max_scale("rows", col("rows_low"), col("rows_high"))).alias(
            "volume_axis"
        ),
        (100 * min_max_scale("freight", col("freight_low"), col("freight_high"))).alias(
            "cost_axis"
        ),
        greatest(100 - 2 * col("rate"), lit(0.0)).alias("consistency_axis"),
        (100 * min_max_scale(reliability, *map(lit, RADAR_RELIABILITY_RANGE))).alias(
            "reliability_axis"
        ),
    )


def compare_suppliers(portfolio: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return portfolio metrics side by side for each ``supplier_a`` and ``supplier_b`` pair.

    If a supplier is missing from the portfolio, the pair is kept with null metrics for that supplier.
    """
    metric_cols = {
        "shipments": "total_shipments",
        "otd": "otd_rate_pct",
        "avg_delay": "avg_delay_days",
        "value_m": "total_value_m",
    }
    for side in "ab":
        side_metrics = portfolio.select(
            col("supplier_id").alias(f"supplier_{side}"),
            *[
                col(source_col).alias(f"{name}_{side}")
                for name, source_col in metric_cols.items()
            ],
        )
        pairs = pairs.join(side_metrics, f"supplier_{side}", "left")
    return pairs.select(
        [f"{name}_{side}" for name in ("supplier", *metric_cols) for side in "ab"]
    )
