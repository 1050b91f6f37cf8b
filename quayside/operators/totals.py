"""Additive shipment measures that reports can roll up without rescanning the source rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, trunc, when

from quayside.functions import shipments as measure
from quayside.functions.arithmetic import money_sum, null_to_zero
from quayside.functions.shipments import CANCELLED, DELIVERED, IN_TRANSIT, has_status

_MONETARY_MEASURES = ("value", "late_value", "late_delivered_value", "freight")


def _build_measures() -> dict[str, Column]:
    late_value = measure.when_delayed("shipment_value_usd")
    return {
        "rows": count("*"),
        "delayed": measure.delayed_count(),
        "delivered": count_if(has_status(DELIVERED)),
        "on_time": count_if(has_status(DELIVERED) & ~col("is_delayed")),
        "cancelled": count_if(has_status(CANCELLED)),
        "alerts": count_if(has_status(IN_TRANSIT) & col("is_delayed")),
        "with_cause": count_if(measure.has_disruption_cause()),
        "days_lost": F.sum(measure.when_delayed("delay_days")),
        "timed_delays": count(measure.when_delayed("delay_days")),
        "positive_days": F.sum(measure.positive_delay()),
        "positive_delays": count(measure.positive_delay()),
        "value": money_sum("shipment_value_usd"),
        "valued_rows": count("shipment_value_usd"),
        "late_value": money_sum(late_value),
        "late_delivered_value": money_sum(when(has_status(DELIVERED), late_value)),
        "freight": money_sum("freight_cost_usd"),
        "freight_rows": count("freight_cost_usd"),
    }


def added_up(name: str) -> Column:
    """Return an expression that sums the pre-aggregated measure ``name``, defaulting to 0."""
    return null_to_zero(
        money_sum(name) if name in _MONETARY_MEASURES else F.sum(name)
    ).alias(name)


def aggregate_totals(
    df: DataFrame, group_keys: list[Column | str], *names: str
) -> DataFrame:
    """Aggregate the named measures (all by default) per group. Null totals are replaced with 0.

    ``df`` contains either raw shipments or finer-grained totals, detected by the presence of a ``rows`` column.
    """
    measures = _build_measures()
    if "rows" in df.columns:
        return df.groupBy(group_keys).agg(*map(added_up, names or measures))
    return df.groupBy(group_keys).agg(
        *[null_to_zero(measures[name]).alias(name) for name in names or measures]
    )


def ship_month_column() -> Column:
    """Truncate ``ship_date`` to the month, a grouping key shared by monthly, quarterly and yearly reports."""
    return trunc("ship_date", "month").alias("ship_date")
