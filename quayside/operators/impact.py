"""Estimate the annual cost of shipment delays and the ROI of three remedies.

``build_impact_inputs`` aggregates annual totals from shipments and inventory readings. The cost and benefit
functions derive their metrics from those totals and a set of ``Assumptions``, preserving the key columns ``by``.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count_if,
    expr,
    lag,
    lit,
    trunc,
    try_divide,
    when,
    year,
)

from quayside.functions import shipments as measure
from quayside.functions import stock
from quayside.functions.arithmetic import (
    sum_columns,
    as_column,
    money_sum,
    null_to_false,
    percent,
)
from quayside.operators.shaping import explode_records
from quayside.operators.totals import aggregate_totals
from quayside.operators.views import with_supplier


@dataclass(frozen=True)
class Remedy:
    """A remedy's upfront investment and the multipliers for its low and high net benefit estimates."""

    investment: float
    low_factor: float
    high_factor: float


@dataclass(frozen=True)
class Assumptions:
    """Cost model parameters that cannot be derived from the data. Monetary values are in dollars."""

    # Baseline delay costs.
    daily_delay_cost: float = measure.DAILY_DELAY_COST
    expedited_share: float = 0.35
    expedited_freight_multiple: float = 2.8
    cost_per_stockout: float = 4200.0

    # Risk monitoring: reroute shipments flagged by the delay model.
    monitoring: Remedy = Remedy(85_000.0, 0.65, 1.35)
    flagged_share: float = 0.22
    rerouted_share: float = 0.65
    flag_precision: float = 0.72
    delay_cost_saved: float = 0.80
    rerouting_surcharge: float = 0.25

    # Supplier migration: source critical products from Tier 1 instead of Tier 3.
    migration: Remedy = Remedy(40_000.0, 0.70, 1.40)
    order_cycles_per_year: int = 12
    tier1_price_premium: float = 0.08

    # Stock buffering: hold safety stock to prevent stockouts.
    buffering: Remedy = Remedy(30_000.0, 0.60, 1.50)
    preventable_stockout_share: float = 0.74
    extra_stock_share: float = 0.20
    monthly_carrying_cost: float = 0.015

    # Multiplier applied to the combined benefit in each scenario.
    scenarios: Mapping[str, float] = field(
        default_factory=lambda: {
            "Pessimistic": 0.60,
            "Base Case": 1.00,
            "Optimistic": 1.45,
        }
    )

    @classmethod
    def from_json(cls, json_str: str) -> "Assumptions":
        """Parse assumptions from a JSON object, using the defaults for omitted fields."""
        overrides = json.loads(json_str)
        remedies = {
            name: Remedy(**overrides[name])
            for name in ("monitoring", "migration", "buffering")
            if name in overrides
        }
        return cls(**(overrides | remedies))


DEFAULT_ASSUMPTIONS = Assumptions()


def aggregate_monthly_stock(readings: DataFrame) -> DataFrame:
    """Aggregate new stockout events, summed stock levels and days with a reading per series and month.

    Days are stored as a bitmask so that distinct days can still be counted after rolling up to a segment.
    """
    prev_is_stockout = lag(stock.is_stockout()).over(
        Window.partitionBy(stock.SERIES_KEYS).orderBy("snapshot_date")
    )
    return (
        readings.withColumn(
            "ran_out", stock.is_stockout() & ~null_to_false(prev_is_stockout)
        )
        .groupBy(*stock.SERIES_KEYS, trunc("snapshot_date", "month").alias("month"))
        .agg(
            count_if("ran_out").alias("events"),
            F.sum("stock_level").alias("units"),
            bit_or(expr("1L << day(snapshot_date)")).alias("days"),
        )
    )


def build_impact_inputs(
    shipments: DataFrame,
    suppliers: DataFrame,
    monthly_stock: DataFrame,
    segment_col: str,
    unshipped: bool = False,
) -> DataFrame:
    """Aggregate annual totals by ``segment_col``. Rates and averages with no input rows default to 0.

    ``shipments`` and ``monthly_stock`` (from ``aggregate_monthly_stock``) must both include product attributes.
    Shipments with unknown suppliers are excluded. If ``unshipped`` is set, the result also includes
    segment-years with stockouts but no shipments.
    """
    shipment_totals = _shipment_totals(shipments, suppliers, segment_col)
    stock_totals = _stock_totals(monthly_stock, segment_col)
    annual_totals = shipment_totals.join(
        stock_totals, [segment_col, "year"], "full" if unshipped else "left"
    ).fillna(0)
    return annual_totals.filter((col("shipments") > 0) | (col("stockout_events") > 0))


def _shipment_totals(
    shipments: DataFrame, suppliers: DataFrame, segment_col: str
) -> DataFrame:
    def when_tier(tier: str, metric: Column | str) -> Column:
        return when(col("supplier_tier") == tier, as_column(metric))

    def delay_rate(tier: str) -> Column:
        return try_divide(
            F.sum(when_tier(tier, "delayed")), F.sum(when_tier(tier, "rows"))
        )

    # Pre-aggregate before joining suppliers so that a hot supplier key cannot skew the join.
    grain = [
        *dict.fromkeys([segment_col, "supplier_id"]),
        "is_critical",
        year("ship_date").alias("year"),
    ]
    metric_names = (
        "rows",
        "delayed",
        "days_lost",
        "timed_delays",
        "value",
        "valued_rows",
        "freight",
        "freight_rows",
    )
    supplier_totals = with_supplier(
        aggregate_totals(shipments, grain, *metric_names), suppliers
    )

    critical_value = when(col("is_critical"), col("value"))
    tier3_share = try_divide(
        money_sum(when_tier("Tier 3", critical_value)), money_sum(critical_value)
    )
    return supplier_totals.groupBy(segment_col, "year").agg(
        F.sum("rows").alias("shipments"),
        money_sum("value").alias("total_value"),
        try_divide(money_sum("value"), F.sum("valued_rows")).alias("avg_value"),
        try_divide(money_sum("freight"), F.sum("freight_rows")).alias("avg_freight"),
        (F.sum("delayed") / F.sum("rows")).alias("delay_rate"),
        delay_rate("Tier 1").alias("tier1_delay_rate"),
        delay_rate("Tier 3").alias("tier3_delay_rate"),
        try_divide(F.sum("days_lost"), F.sum("timed_delays")).alias("avg_delay_days"),
        money_sum(critical_value).alias("critical_value"),
        tier3_share.alias("critical_tier3_share"),
    )


def _stock_totals(monthly_stock: DataFrame, segment_col: str) -> DataFrame:
    monthly_totals = monthly_stock.groupBy(segment_col, "month").agg(
        F.sum("events").alias("events"),
        money_sum(col("units") * col("unit_cost_usd")).alias("value"),
        bit_count(bit_or("days")).alias("days"),
    )
    return monthly_totals.groupBy(segment_col, year("month").alias("year")).agg(
        F.sum("events").alias("stockout_events"),
        (money_sum("value") / F.sum("days")).alias("avg_stock_value"),
    )


def _current_costs(assumptions: Assumptions) -> dict[str, Column]:
    delayed_count = F.round(col("shipments") * col("delay_rate")).cast("long")
    cost_per_delay = (
        col("avg_value") * assumptions.daily_delay_cost * col("avg_delay_days")
    )
    surcharge = col("avg_freight") * (assumptions.expedited_freight_multiple - 1)
    cost_components = {
        "holding_cost": delayed_count * cost_per_delay,
        "expedite_cost": delayed_count * assumptions.expedited_share * surcharge,
        "stockout_cost": col("stockout_events") * assumptions.cost_per_stockout,
    }
    total_cost = sum_columns(cost_components.values())
    return {
        "delayed_shipments": delayed_count,
        "cost_per_delayed": cost_per_delay,
        **cost_components,
        "total_cost": total_cost,
    }


def cost_of_delay(
    inputs: DataFrame, by: Sequence[str], assumptions: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Compute annual holding, expedited freight and stockout costs, and their total as a percentage of shipped value."""
    costs = _current_costs(assumptions)
    return inputs.select(
        *by,
        *[cost.alias(name) for name, cost in costs.items()],
        percent(costs["total_cost"], "total_value").alias("pct_of_portfolio"),
    )


def _evaluate_remedies(assumptions: Assumptions) -> dict[str, dict[str, Column]]:
    """Return the annual net benefit, investment and benefit range per remedy, with their sums under ``total``."""
    delay_cost_ratio = col("avg_delay_days") * assumptions.daily_delay_cost

    rerouted_count = (
        col("shipments") * assumptions.flagged_share * assumptions.rerouted_share
    )
    savings_per_reroute = (
        col("avg_value")
        * delay_cost_ratio
        * assumptions.flag_precision
        * assumptions.delay_cost_saved
    )
    monitoring_benefit = rerouted_count * (
        savings_per_reroute - col("avg_freight") * assumptions.rerouting_surcharge
    )

    migrated_value = col("critical_value") * col("critical_tier3_share")
    delay_rate_reduction = col("tier3_delay_rate") - col("tier1_delay_rate")
    migration_savings_rate = (
        delay_rate_reduction * delay_cost_ratio * assumptions.order_cycles_per_year
    )
    migration_benefit = migrated_value * (
        migration_savings_rate - assumptions.tier1_price_premium
    )

    prevented_stockouts = (
        col("stockout_events") * assumptions.preventable_stockout_share
    )
    carrying_cost = (
        col("avg_stock_value")
        * assumptions.extra_stock_share
        * assumptions.monthly_carrying_cost
        * 12
    )
    buffering_benefit = (
        prevented_stockouts * assumptions.cost_per_stockout - carrying_cost
    )

    remedy_metrics = {
        "monitoring": _build_remedy_metrics(monitoring_benefit, assumptions.monitoring),
        "migration": _build_remedy_metrics(migration_benefit, assumptions.migration),
        "buffering": _build_remedy_metrics(buffering_benefit, assumptions.buffering),
    }
    totals = {
        name: sum_columns(metrics[name] for metrics in remedy_metrics.values())
        for name in remedy_metrics["monitoring"]
    }
    return {**remedy_metrics, "total": totals}


def _build_remedy_metrics(net_benefit: Column, remedy: Remedy) -> dict[str, Column]:
    return {
        "net_benefit": net_benefit,
        "investment": lit(float(remedy.investment)),
        "benefit_low": net_benefit * remedy.low_factor,
        "benefit_high": net_benefit * remedy.high_factor,
    }


def remedy_returns(
    inputs: DataFrame, by: Sequence[str], assumptions: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Compute net benefit, ROI and payback period per remedy and in total. Net benefit can be negative."""
    benefit = col("net_benefit")
    investment = col("investment")
    actions = explode_records(
        {"action": action, **metrics}
        for action, metrics in _evaluate_remedies(assumptions).items()
    )
    return inputs.select(*by, actions).withColumns(
        {
            "roi_pct": percent(benefit - investment, investment),
            "payback_months": try_divide(investment * 12, benefit),
        }
    )


def impact_scenarios(
    inputs: DataFrame, by: Sequence[str], assumptions: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Compute the combined benefit per scenario and the percentage of current costs it would offset."""
    totals = _evaluate_remedies(assumptions)["total"]
    benefit = col("annual_benefit")
    scenarios = explode_records(
        {"scenario": name, "annual_benefit": col("net_benefit") * factor}
        for name, factor in assumptions.scenarios.items()
    )
    cost_benefit_df = inputs.withColumns(
        {**totals, "total_cost": _current_costs(assumptions)["total_cost"]}
    )
    return cost_benefit_df.select("*", scenarios).select(
        *by,
        "scenario",
        benefit,
        (benefit - col("investment")).alias("net_of_investment"),
        (benefit * 3).alias("three_year_value"),
        percent(benefit, "total_cost").alias("addressed_pct"),
    )
