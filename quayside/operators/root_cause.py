"""Root cause analysis of shipment delays and stockouts: causes, seasonality, correlations and a t-test.

Except for the correlations, the shipment reports also accept pre-aggregated input from ``aggregate_totals``.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    percentile,
    row_number,
    sqrt,
    trunc,
    try_divide,
    var_pop,
    when,
)

from quayside.functions import dates, stock
from quayside.functions import shipments as measure
from quayside.functions.arithmetic import null_to_false, percent, is_non_constant
from quayside.functions.bands import label_above, map_values
from quayside.functions.statistics import student_t_p_value
from quayside.operators.correlation import correlation_matrix
from quayside.operators.disruptions import events_by_start_month
from quayside.operators.ordering import with_running_totals
from quayside.operators.shaping import fill_missing_cells
from quayside.operators.totals import aggregate_totals

# Default labels for shipments with a null disruption cause.
NO_EXTERNAL_CAUSE = "No External Cause"
UNKNOWN_CAUSE = "Internal / Unknown"

# Exclusive lower bound on the median delay, in days, for each severity band.
CAUSE_SEVERITY_BANDS = {"HIGH": 20, "MEDIUM": 10, "LOW": 0}

# Ordinal encoding of transport modes, from fastest to slowest.
TRANSPORT_MODE_CODES = {
    "Air Freight": 1,
    "Road": 2,
    "Rail": 3,
    "Multimodal": 4,
    "Ocean Freight": 5,
}


def compute_monthly_volume_and_delay(
    shipments: DataFrame, events: DataFrame
) -> DataFrame:
    """Compute shipment volume and delay rate per month, joined with the events that started that month."""
    month = trunc("ship_date", "month").alias("month")
    monthly_totals = aggregate_totals(
        shipments, [month], "rows", "delayed", "positive_days", "positive_delays"
    )
    return monthly_totals.join(events_by_start_month(events), "month", "left").select(
        dates.year_month("month").alias("year_month"),
        col("rows").alias("total_shipments"),
        col("delayed").alias("delayed_count"),
        percent("delayed", "rows").alias("delay_rate_pct"),
        try_divide("positive_days", "positive_delays").alias("avg_positive_delay_days"),
        "events_started",
    )


def tier_region_heatmap(enriched: DataFrame) -> DataFrame:
    """Compute the delay rate by supplier tier and origin region. Empty cells have a null rate."""
    group_keys = ["supplier_tier", "origin_region"]
    cells = aggregate_totals(
        enriched.filter(col("supplier_tier").isNotNull()), group_keys, "rows", "delayed"
    ).select(
        *group_keys,
        col("rows").alias("total_shipments"),
        percent("delayed", "rows").alias("delay_rate_pct"),
    )
    return fill_missing_cells(cells, "supplier_tier", "origin_region").fillna(
        0, subset="total_shipments"
    )


def delay_severity_by_cause(shipments: DataFrame) -> DataFrame:
    """Summarize delay duration by cause. The exact median is computed from the frequency of each delay value."""
    days = col("delay_days")
    positive_delay = measure.positive_delay()
    row_count = col("rows")
    cause = coalesce("disruption_cause", lit(NO_EXTERNAL_CAUSE)).alias("cause")
    return (
        aggregate_totals(shipments, [cause, days], "rows")
        .groupBy("cause")
        .agg(
            (F.sum(days * row_count) / F.sum(when(days.isNotNull(), row_count))).alias(
                "mean_delay_all"
            ),
            F.sum(when(days > 0, row_count).otherwise(0)).alias("late_rows"),
            F.min(positive_delay).alias("min_delay"),
            percentile(positive_delay, 0.5, row_count).alias("median_delay"),
            F.max(positive_delay).alias("max_delay"),
        )
        .withColumn("severity_band", label_above("median_delay", CAUSE_SEVERITY_BANDS))
    )


def _cause_sort_order() -> list[Column]:
    return [desc("total_delay_days"), asc("cause_label")]


def delay_pareto(shipments: DataFrame, cutoff_pct: float = 80.0) -> DataFrame:
    """Compute total delay days per cause and their cumulative share, largest cause first.

    The cause that crosses ``cutoff_pct`` is not flagged ``is_vital``. Causes are free text with unbounded
    cardinality, so the running total is distributed.
    """
    label = coalesce("disruption_cause", lit(UNKNOWN_CAUSE)).alias("cause_label")
    delay_totals = aggregate_totals(
        shipments.filter(col("delay_days") > 0),
        [label],
        "rows",
        "positive_days",
        "value",
    )
    causes = delay_totals.select(
        "cause_label",
        col("positive_days").alias("total_delay_days"),
        col("rows").alias("shipment_count"),
        (col("positive_days") / col("rows")).alias("avg_delay"),
        col("value").alias("value_impacted"),
    )
    return (
        with_running_totals(
            causes, _cause_sort_order(), {"days": col("total_delay_days")}
        )
        .select(
            *causes.columns,
            percent("running_days", "overall_days").alias("cumulative_pct"),
        )
        .withColumn("is_vital", col("cumulative_pct") <= cutoff_pct)
    )


def build_analysis_summary(
    shipments: DataFrame, pareto: DataFrame, analysis_date: date
) -> DataFrame:
    """Build a single-row summary of volume, on-time rate, mean delay and the top cause from ``delay_pareto``."""
    top_cause = pareto.orderBy(_cause_sort_order()).limit(1).select("cause_label")
    return (
        aggregate_totals(
            shipments, [], "rows", "delivered", "on_time", "days_lost", "timed_delays"
        )
        .select(
            lit(analysis_date).alias("analysis_date"),
            col("rows").alias("total_shipments"),
            percent("on_time", "delivered").alias("overall_otd_rate_pct"),
            try_divide("days_lost", "timed_delays").alias("avg_delay_days"),
        )
        .withColumn("top_cause", top_cause.scalar())
    )


def aggregate_monthly_stock(inventory: DataFrame) -> DataFrame:
    """Aggregate all dated stock levels into additive totals per series and month, including duplicates and recounts."""
    fill_pct = percent("stock_level", "optimal_stock_level")
    return (
        inventory.filter(
            col("snapshot_date").isNotNull() & col("stock_level").isNotNull()
        )
        .groupBy(*stock.SERIES_KEYS, trunc("snapshot_date", "month").alias("month"))
        .agg(
            count("*").alias("rows"),
            count_if(stock.is_stockout()).alias("stockouts"),
            count_if(stock.is_overstock()).alias("overstocks"),
            F.sum(fill_pct).alias("fill_pct_sum"),
            count(fill_pct).alias("fill_pct_rows"),
        )
    )


def monthly_inventory_health(monthly_stock: DataFrame, events: DataFrame) -> DataFrame:
    """Compute monthly stockout and overstock rates from ``aggregate_monthly_stock`` and flag event start months."""
    metrics = {
        "row_count": F.sum("rows"),
        "stockout_rate_pct": percent(F.sum("stockouts"), F.sum("rows")),
        "overstock_rate_pct": percent(F.sum("overstocks"), F.sum("rows")),
        "avg_stock_pct": try_divide(F.sum("fill_pct_sum"), F.sum("fill_pct_rows")),
    }
    return (
        monthly_stock.groupBy("month")
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
        .join(events_by_start_month(events), "month", "left")
        .select(
            dates.year_month("month").alias("year_month"),
            *metrics,
            col("events_started").isNotNull().alias("is_disruption_month"),
        )
    )


def run_disruption_stockout_ttest(
    monthly_health: DataFrame, alpha: float = 0.05
) -> DataFrame:
    """Run a two-sided Student's t-test comparing stockout rates in disruption months and normal months."""
    group_stats = []
    for group, in_group in (
        ("disruption", col("is_disruption_month")),
        ("normal", ~col("is_disruption_month")),
    ):
        rate = when(in_group, col("stockout_rate_pct"))
        group_stats += [
            count(rate).cast("int").alias(f"{group}_months"),
            avg(rate).alias(f"{group}_mean_pct"),
            when(is_non_constant(rate), var_pop(rate) * count(rate))
            .otherwise(0.0)
            .alias(f"{group}_squares"),
        ]
    n_disruption = col("disruption_months")
    n_normal = col("normal_months")
    dof = n_disruption + n_normal - 2
    pooled_variance = try_divide(col("disruption_squares") + col("normal_squares"), dof)
    standard_error = sqrt(
        pooled_variance * try_divide(n_disruption + n_normal, n_disruption * n_normal)
    )
    t_stat = try_divide(
        col("disruption_mean_pct") - col("normal_mean_pct"), standard_error
    )
    return (
        monthly_health.agg(*group_stats)
        .select(
            n_disruption,
            n_normal,
            "disruption_mean_pct",
            "normal_mean_pct",
            t_stat.alias("t_stat"),
        )
        .withColumn(
            "p_value",
            when(col("t_stat").isNotNull(), student_t_p_value(col("t_stat"), dof)),
        )
        .withColumn("significant", null_to_false(col("p_value") < alpha))
    )


def compute_delay_correlations(
    enriched: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Compute pairwise correlations of nine shipment features. ``driver_rank`` ranks those with ``is_delayed``.

    The numeric columns are centred on their medians in ``like``, an optional shipments DataFrame that is
    cheaper to scan than ``enriched``.
    """
    numeric_cols = (
        "delay_days",
        "shipment_value_usd",
        "freight_cost_usd",
        "quantity_units",
    )
    features = {
        "is_delayed": col("is_delayed"),
        **{name: col(name) for name in numeric_cols},
        "mode_encoded": map_values("transport_mode", TRANSPORT_MODE_CODES),
        "tier_encoded": measure.tier_number(),
        "is_disruption": measure.has_disruption_cause(),
        "is_critical": col("is_critical"),
    }
    features_df = enriched.select(
        [feature.cast("double").alias(name) for name, feature in features.items()]
    )
    matrix = correlation_matrix(
        features_df, like=(enriched if like is None else like).select(*numeric_cols)
    )
    is_ranked = (
        (col("feature_a") == "is_delayed")
        & (col("feature_b") != "is_delayed")
        & col("correlation").isNotNull()
    )
    # Round so that ties are broken by feature name rather than by floating-point noise.
    rank_window = Window.partitionBy(is_ranked).orderBy(
        F.round(F.abs("correlation"), 12).desc(), "feature_b"
    )
    return matrix.withColumn(
        "driver_rank", when(is_ranked, row_number().over(rank_window))
    )


def delay_drivers(correlations: DataFrame) -> DataFrame:
    """Return the ranked features from ``compute_delay_correlations`` with the direction of each correlation."""
    return correlations.filter(col("driver_rank").isNotNull()).select(
        "driver_rank",
        col("feature_b").alias("feature"),
        "correlation",
        when(col("correlation") > 0, "increases")
        .otherwise("decreases")
        .alias("direction"),
    )
