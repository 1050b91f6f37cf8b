"""Predicates and aggregate metrics for the shipments table.

``is_delayed`` is the recorded outcome and is never derived from dates. A null flag is neither delayed
nor on time, but its row still counts in the denominator of a rate.
"""

from pyspark.sql import Column
from pyspark.sql.functions import avg, col, concat, count, count_if, lit, when

from quayside.functions.arithmetic import money_sum, null_to_zero, percent
from quayside.functions.bands import label_above, map_values

# Valid shipment statuses.
DELIVERED = "Delivered"
IN_TRANSIT = "In Transit"
DELAYED = "Delayed"
CANCELLED = "Cancelled"
LOST = "Lost"
STATUSES = (DELIVERED, IN_TRANSIT, DELAYED, CANCELLED, LOST)

# Supplier contract tiers, best first.
TIER_NUMBERS = {"Tier 1": 1, "Tier 2": 2, "Tier 3": 3}

# Network-wide on-time delivery (OTD) target, in percent.
OTD_TARGET_PCT = 85.0

# Cost per day of delay, as a fraction of shipment value.
DAILY_DELAY_COST = 0.005

# Delay rate thresholds, in percent, above which a transport mode or carrier is flagged.
DELAY_THRESHOLDS = {"HIGH": 30, "MEDIUM": 20}


def has_status(*statuses: str) -> Column:
    """Check for an exact match with one of ``statuses``. A null status yields null, even when negated."""
    return col("status").isin(*statuses)


def has_disruption_cause() -> Column:
    """Check whether a disruption cause is recorded, regardless of whether the shipment was delayed."""
    return col("disruption_cause").isNotNull()


def when_delayed(column: str) -> Column:
    """Return the column value for delayed shipments, and null otherwise."""
    return when(col("is_delayed"), col(column))


def positive_delay() -> Column:
    """Return ``delay_days`` if positive and null otherwise, regardless of ``is_delayed``."""
    return when(col("delay_days") > 0, col("delay_days"))


def route() -> Column:
    """A label such as ``Europe → Middle East``."""
    return concat("origin_region", lit(" → "), "destination_region")


def tier_number() -> Column:
    """Map the supplier tier to a number from 1 to 3. Unrecognized values become null."""
    return map_values("supplier_tier", TIER_NUMBERS)


def delay_band(rate_pct: Column | str) -> Column:
    """Classify a delay rate as HIGH, MEDIUM or LOW."""
    return label_above(rate_pct, DELAY_THRESHOLDS, "LOW")


def delayed_count() -> Column:
    """Count delayed shipments."""
    return count_if("is_delayed")


def on_time_count() -> Column:
    """Count shipments recorded as not delayed."""
    return count_if(~col("is_delayed"))


def delay_rate_pct() -> Column:
    """Return the percentage of all shipments that are delayed."""
    return percent(delayed_count(), count("*"))


def otd_rate_pct() -> Column:
    """Return the percentage of delivered shipments that were on time, or null if none were delivered."""
    is_delivered = has_status(DELIVERED)
    return percent(count_if(is_delivered & ~col("is_delayed")), count_if(is_delivered))


def avg_delay_days() -> Column:
    """Return the mean delay of shipments flagged as delayed, including zero-day delays."""
    return avg(when_delayed("delay_days"))


def avg_positive_delay_days() -> Column:
    """Return the mean delay of shipments with positive ``delay_days``."""
    return avg(positive_delay())


def total_value() -> Column:
    """Return the total shipment value, defaulting to 0."""
    return null_to_zero(money_sum("shipment_value_usd"))


def value_at_risk() -> Column:
    """Return the total value of delayed shipments, defaulting to 0."""
    return null_to_zero(money_sum(when_delayed("shipment_value_usd")))
