"""On-time delivery (OTD) trends, delay trends and network-wide KPIs.

Each report aggregates the shipments once, then applies any window functions to the monthly or quarterly rows.
The OTD target reports and the KPI cards also accept the output of ``aggregate_totals`` in place of shipments.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lit,
    trunc,
    try_divide,
    when,
)

from quayside.functions import dates
from quayside.functions import shipments as measure
from quayside.functions.arithmetic import (
    MILLION,
    to_millions,
    money_sum,
    null_to_zero,
    percent,
)
from quayside.functions.shipments import (
    CANCELLED,
    DELIVERED,
    OTD_TARGET_PCT,
    has_status,
)
from quayside.operators.totals import added_up, aggregate_totals

# Sentinel for "no filter" in a table that covers every filter combination.
ALL = "(all)"

_KPI_TOTAL_COLUMNS = (
    "rows",
    "delivered",
    "on_time",
    "cancelled",
    "alerts",
    "with_cause",
    "days_lost",
    "timed_delays",
    "value",
    "late_value",
)


def _period_over_period_change(column: str, period_col: str) -> Column:
    return F.round(col(column) - lag(column).over(Window.orderBy(period_col)), 1)


def _three_month_moving_avg(column: str) -> Column:
    return avg(column).over(Window.orderBy("month").rowsBetween(-2, 0))


def quarterly_otd(shipments: DataFrame) -> DataFrame:
    """Summarize deliveries per fiscal quarter: OTD rate, quarter-over-quarter change and value delivered late."""
    quarterly_stats = (
        shipments.filter(has_status(DELIVERED))
        .groupBy(trunc("ship_date", "quarter").alias("quarter"))
        .agg(
            count("*").alias("total_deliveries"),
            measure.on_time_count().alias("on_time_deliveries"),
            measure.delayed_count().alias("delayed_deliveries"),
            F.round(percent(measure.on_time_count(), count("*")), 1).alias(
                "otd_rate_pct"
            ),
            to_millions(F.round(measure.total_value())).alias("total_value_millions"),
            to_millions(F.round(measure.value_at_risk())).alias(
                "at_risk_value_millions"
            ),
        )
    )
    return quarterly_stats.select(
        dates.fiscal_quarter("quarter").alias("fiscal_quarter"),
        "total_deliveries",
        "on_time_deliveries",
        "delayed_deliveries",
        "otd_rate_pct",
        _period_over_period_change("otd_rate_pct", "quarter").alias(
            "otd_change_vs_prev_quarter"
        ),
        "total_value_millions",
        "at_risk_value_millions",
    )


def _otd_vs_target(shipments: DataFrame, grain: str, target_pct: float) -> DataFrame:
    """Compare OTD to the target per ``grain`` (month or quarter), which also names the period start column."""
    return (
        aggregate_totals(
            shipments,
            [trunc("ship_date", grain).alias(grain)],
            "delivered",
            "on_time",
            "late_delivered_value",
        )
        .filter(col("delivered") > 0)
        .withColumnsRenamed(
            {"delivered": "total", "late_delivered_value": "value_at_risk_usd"}
        )
        .withColumn("otd_rate_pct", percent("on_time", "total"))
        .withColumn("target_met", col("otd_rate_pct") >= target_pct)
    )


def quarterly_otd_vs_target(
    shipments: DataFrame, target_pct: float = OTD_TARGET_PCT
) -> DataFrame:
    """Report whether each quarter's deliveries met the OTD target."""
    return _otd_vs_target(shipments, "quarter", target_pct).select(
        dates.quarter_label("quarter").alias("quarter_label"),
        "total",
        "on_time",
        "otd_rate_pct",
        "target_met",
    )


def monthly_otd(shipments: DataFrame, target_pct: float = OTD_TARGET_PCT) -> DataFrame:
    """Report the monthly OTD rate against the target, with the value delivered late. Supports streaming DataFrames."""
    return _otd_vs_target(shipments, "month", target_pct).select(
        dates.year_month("month").alias("year_month"),
        "total",
        "on_time",
        "otd_rate_pct",
        "target_met",
        "value_at_risk_usd",
    )


def monthly_otd_trend(
    shipments: DataFrame, target_pct: float = OTD_TARGET_PCT
) -> DataFrame:
    """Report monthly OTD against the target, with a moving average over the last three months with deliveries."""
    return _otd_vs_target(shipments, "month", target_pct).select(
        dates.year_month("month").alias("year_month"),
        "total",
        "on_time",
        "otd_rate_pct",
        _three_month_moving_avg("otd_rate_pct").alias("rolling_avg"),
        "target_met",
    )


def monthly_delay_trend(shipments: DataFrame) -> DataFrame:
    """Compute the monthly delay rate of non-cancelled shipments, with its trend and the year-to-date delay count."""
    monthly_stats = (
        shipments.filter(~has_status(CANCELLED))
        .groupBy(trunc("ship_date", "month").alias("month"))
        .agg(
            count("*").alias("total_shipments"),
            measure.delayed_count().alias("delayed_count"),
            F.round(measure.delay_rate_pct(), 1).alias("monthly_delay_rate"),
            F.round(measure.avg_delay_days(), 1).alias("avg_delay_days"),
        )
        .withColumn("year", F.year("month"))
    )
    return monthly_stats.select(
        dates.year_month("month").alias("year_month"),
        dates.month_name("month").alias("month_name"),
        "year",
        "total_shipments",
        "delayed_count",
        "monthly_delay_rate",
        "avg_delay_days",
        _three_month_moving_avg("monthly_delay_rate").alias("rolling_3m_delay_rate"),
        _period_over_period_change("monthly_delay_rate", "month").alias(
            "mom_change_pct"
        ),
        F.sum("delayed_count")
        .over(Window.partitionBy("year").orderBy("month"))
        .alias("ytd_delayed_shipments"),
    )


def year_over_year(shipments: DataFrame, year_a: int, year_b: int) -> DataFrame:
    """Compare the OTD rate, mean delay and freight spend of two years in a single row."""
    in_year_a, in_year_b = (
        dates.Period(date(y, 1, 1), date(y, 12, 31)).holds("ship_date")
        for y in (year_a, year_b)
    )
    yearly_stats = (
        shipments.filter(in_year_a | in_year_b)
        .groupBy(F.year("ship_date").alias("year"))
        .agg(
            F.round(measure.otd_rate_pct(), 1).alias("otd"),
            F.round(measure.avg_delay_days(), 1).alias("avg_delay"),
            to_millions(money_sum("freight_cost_usd")).alias("freight_m"),
        )
    )

    def get_metric(name: str, year: int) -> Column:
        return F.max(when(col("year") == year, col(name)))

    def pivot_by_year(name: str) -> list[Column]:
        return [
            get_metric(name, year).alias(f"{name}_{year}") for year in (year_a, year_b)
        ]

    return yearly_stats.agg(
        lit(f"{year_a} vs {year_b} Comparison").alias("report_title"),
        *pivot_by_year("otd"),
        F.round(get_metric("otd", year_b) - get_metric("otd", year_a), 1).alias(
            "otd_yoy_change"
        ),
        *pivot_by_year("avg_delay"),
        *pivot_by_year("freight_m"),
        F.round(
            get_metric("freight_m", year_b) - get_metric("freight_m", year_a), 2
        ).alias("freight_yoy_change_millions"),
    )


def executive_scorecard(shipments: DataFrame) -> DataFrame:
    """Summarize the whole network in one row: OTD rate, delay, volume, value at risk and cancellations."""
    return shipments.agg(
        F.round(measure.otd_rate_pct(), 1).alias("overall_otd_rate_pct"),
        F.round(measure.avg_delay_days(), 1).alias("avg_delay_days"),
        count("*").alias("total_shipments"),
        count_if(measure.has_disruption_cause()).alias("disruption_linked_delays"),
        to_millions(measure.value_at_risk()).alias("total_delay_value_million_usd"),
        F.round(percent(count_if(has_status(CANCELLED)), count("*")), 2).alias(
            "cancellation_rate_pct"
        ),
    )


def _build_kpi_columns(target_pct: float) -> list[Column]:
    otd_rate = null_to_zero(bround(percent("on_time", "delivered"), 1))
    return [
        col("rows").alias("total_shipments"),
        otd_rate.alias("otd_rate"),
        (otd_rate >= target_pct).alias("target_met"),
        null_to_zero(try_divide("days_lost", "timed_delays")).alias("avg_delay_days"),
        (col("value") / MILLION).alias("total_value_m"),
        (col("late_value") / MILLION).alias("delay_value_m"),
        percent("late_value", "value").alias("at_risk_pct"),
        null_to_zero(percent("cancelled", "rows")).alias("cancel_rate"),
        null_to_zero(percent("with_cause", "rows")).alias("disruption_pct"),
        col("alerts").alias("active_alerts"),
    ]


def executive_kpis(
    shipments: DataFrame, target_pct: float = OTD_TARGET_PCT
) -> DataFrame:
    """Return the headline KPIs as one row. Undefined rates and means default to 0, except ``at_risk_pct``."""
    return aggregate_totals(shipments, [], *_KPI_TOTAL_COLUMNS).select(
        _build_kpi_columns(target_pct)
    )


def executive_kpis_by_year_and_region(
    enriched: DataFrame, target_pct: float = OTD_TARGET_PCT
) -> DataFrame:
    """Compute the KPIs over a cube of year and origin region, labeling rolled-up dimensions ``ALL``."""
    dimensions = ["year", "origin_region"]
    return (
        aggregate_totals(
            enriched,
            [F.year("ship_date").alias("year"), "origin_region"],
            *_KPI_TOTAL_COLUMNS,
        )
        .cube(*dimensions)
        .agg(*map(added_up, _KPI_TOTAL_COLUMNS))
        .select(
            *[
                coalesce(col(name).cast("string"), lit(ALL)).alias(name)
                for name in dimensions
            ],
            *_build_kpi_columns(target_pct),
        )
    )
