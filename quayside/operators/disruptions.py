"""External disruption events, such as strikes and storms, and their impact on shipments and stock.

Each event covers a date range. Ranges are exploded to one row per day, so every match is an equi-join. The event
catalog is maintained manually and does not grow with shipment volume, so an unpartitioned window can rank it.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    least,
    rank,
    row_number,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    trim,
    trunc,
    try_divide,
    when,
)

from quayside.functions import shipments as measure
from quayside.functions import stock
from quayside.functions.arithmetic import (
    clip_upper,
    to_millions,
    money_sum,
    null_to_false,
    null_to_zero,
    percent,
    round_decimal,
)
from quayside.functions.bands import case_when, label_at_least
from quayside.operators.shaping import with_global_aggregates
from quayside.workspace import checkpoint_eagerly, stage_as_parquet

# The delay multiplier that maps to the maximum severity score of 10.
MAX_DELAY_MULTIPLIER = 4.1
MAX_SEVERITY = 10.0

# Minimum severity score for each band.
SEVERITY_THRESHOLDS = {"HIGH": 8, "MEDIUM": 5}

# Maps keywords in an event name to an event type. The first matching entry takes precedence.
EVENT_TYPES = {
    "Strike": "Labor Action",
    "Crisis": "Geopolitical",
    "Tension": "Geopolitical",
    "Hurricane": "Weather",
    "Season": "Weather",
}

# Events that ended before this date count as resolved.
RESOLVED_BEFORE = date(2024, 10, 1)


def build_event_catalog(
    events: DataFrame, resolved_before: date = RESOLVED_BEFORE
) -> DataFrame:
    """Return each event with its duration, severity, type and resolution status, numbered by descending severity."""
    severity = col("severity_score")
    score = clip_upper(
        col("delay_multiplier") * MAX_SEVERITY / MAX_DELAY_MULTIPLIER, MAX_SEVERITY
    )
    type_rules = (
        (col("event_name").contains(keyword), event_type)
        for keyword, event_type in EVENT_TYPES.items()
    )
    return events.withColumn("severity_score", round_decimal(score, 1)).select(
        "event_id",
        "event_name",
        datediff("end_date", "start_date").alias("duration_days"),
        severity,
        when(
            severity.isNotNull(), label_at_least(severity, SEVERITY_THRESHOLDS, "LOW")
        ).alias("severity_band"),
        case_when(type_rules, "Operational").alias("event_type"),
        when(col("end_date") < resolved_before, "Resolved")
        .otherwise("Ongoing")
        .alias("resolution_status"),
        row_number()
        .over(Window.orderBy(severity.desc_nulls_last(), "event_id"))
        .alias("position"),
    )


def events_by_start_month(events: DataFrame) -> DataFrame:
    """Group events by start ``month`` and concatenate their names in ID order as ``events_started``."""
    sorted_events = sort_array(collect_list(struct("event_id", "event_name")))
    return events.groupBy(trunc("start_date", "month").alias("month")).agg(
        array_join(sorted_events["event_name"], "; ").alias("events_started")
    )


def _affected_regions() -> Column:
    """Parse ``affected_routes`` into an array of distinct origin and destination regions."""
    return array_distinct(
        transform(split("affected_routes", "[,→]"), lambda region: trim(region))
    )


def _explode_event_days(
    events: DataFrame, facts: DataFrame, date_col: str
) -> DataFrame:
    """Explode events to one row per day, clipped to the date range of ``facts`` so open-ended events stay small."""
    events_with_bounds = with_global_aggregates(
        events, facts, first_day=F.min(date_col), last_day=F.max(date_col)
    )
    start = greatest("start_date", "first_day")
    end = least("end_date", "last_day")
    return (
        events_with_bounds.dropna(subset=["start_date", "end_date", "first_day"])
        .withColumn(date_col, explode(when(start <= end, sequence(start, end))))
        .drop("first_day", "last_day")
    )


def tag_disruptions(
    shipments: DataFrame, warehouses: DataFrame, events: DataFrame
) -> DataFrame:
    """Set ``event_id``, ``disruption_cause`` and ``delay_multiplier`` from the event matching each shipment.

    An event matches if it covers the ship date and affects the origin or destination region; the lowest ID wins.
    Matches are first reduced to one per warehouse and day, so shipments do not fan out or need re-aggregating.
    """
    first_events = (
        _explode_event_days(events, shipments, "ship_date")
        .withColumn("region", explode(_affected_regions()))
        .join(warehouses.select("warehouse_id", "region"), "region")
        .groupBy("warehouse_id", "ship_date")
        .agg(F.min(struct("event_id", "event_name", "delay_multiplier")).alias("event"))
    )
    # Stage the lookup so the optimizer knows its size and can broadcast it instead of shuffling the shipments.
    event_lookup = stage_as_parquet(first_events, "first-events")
    tagged_df = shipments
    for endpoint in ("origin", "destination"):
        endpoint_events = event_lookup.toDF(
            f"{endpoint}_warehouse_id", "ship_date", f"{endpoint}_event"
        )
        tagged_df = tagged_df.join(
            endpoint_events, [f"{endpoint}_warehouse_id", "ship_date"], "left"
        )

    event = least("origin_event", "destination_event")
    tags = {
        "event_id": event["event_id"],
        "disruption_cause": event["event_name"],
        "delay_multiplier": when(event.isNull(), 1.0).otherwise(
            event["delay_multiplier"]
        ),
    }
    return tagged_df.withColumns(tags).select(
        *[name for name in shipments.columns if name not in tags], *tags
    )


def disruption_impact(events: DataFrame, shipments: DataFrame) -> DataFrame:
    """Summarize shipments attributed to each event within its dates, comparing value at risk to its cost estimate."""
    daily_stats = shipments.groupBy(
        col("disruption_cause").alias("event_name"), "ship_date"
    ).agg(
        count("*").alias("rows"),
        measure.delayed_count().alias("delayed"),
        F.sum(measure.when_delayed("delay_days")).alias("days_lost"),
        count(measure.when_delayed("delay_days")).alias("timed_delays"),
        measure.value_at_risk().alias("late_value"),
    )
    event_totals = (
        daily_stats.join(events, "event_name")
        .filter(col("ship_date").between(col("start_date"), col("end_date")))
        .groupBy("event_id")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("rows", "delayed", "days_lost", "timed_delays")
            ],
            F.round(money_sum("late_value")).alias("late_value"),
        )
    )
    impacted_value = null_to_zero("late_value")
    estimated_cost = col("estimated_cost_impact_usd")
    return events.join(event_totals, "event_id", "left").select(
        "event_id",
        "event_name",
        "start_date",
        "end_date",
        null_to_zero("rows").alias("total_shipments_in_window"),
        null_to_zero("delayed").alias("delayed_in_window"),
        F.round(percent("delayed", "rows"), 1).alias("delay_rate_during_event"),
        F.round(try_divide("days_lost", "timed_delays"), 1).alias(
            "avg_delay_during_event"
        ),
        to_millions(impacted_value).alias("impacted_value_millions"),
        to_millions(estimated_cost).alias("estimated_cost_millions"),
        round_decimal(
            percent(impacted_value - estimated_cost, estimated_cost), 1
        ).alias("estimation_accuracy_pct"),
        rank().over(Window.orderBy(impacted_value.desc())).alias("impact_rank"),
    )


def stockouts_by_disruption(
    readings: DataFrame, warehouses: DataFrame, events: DataFrame
) -> DataFrame:
    """Compare the stockout rate in each event's affected regions with all other regions over the same days."""
    daily_stats = checkpoint_eagerly(
        readings.join(warehouses.select("warehouse_id", "region"), "warehouse_id")
        .groupBy("region", "snapshot_date")
        .agg(
            count("*").alias("readings"),
            count_if(stock.is_stockout()).alias("stockouts"),
        )
    )
    is_affected = null_to_false(array_contains(_affected_regions(), col("region")))
    agg_exprs = []
    for prefix, condition in (("affected", is_affected), ("elsewhere", ~is_affected)):
        total, stockouts = (
            F.sum(when(condition, col(name))) for name in ("readings", "stockouts")
        )
        agg_exprs += [
            total.alias(f"{prefix}_readings"),
            percent(stockouts, total).alias(f"{prefix}_stockout_pct"),
        ]

    event_days = _explode_event_days(events, daily_stats, "snapshot_date").join(
        daily_stats, "snapshot_date"
    )
    return (
        events.select("event_id")
        .join(event_days.groupBy("event_id").agg(*agg_exprs), "event_id", "left")
        .fillna(0, subset=["affected_readings", "elsewhere_readings"])
    )
