"""Streaming alert transformations.

The ``flag_*`` functions keep the latest row per key as state and flag alerts in ``is_alert``. They cannot
filter out non-alerting rows early, because a newer non-alerting row is what clears an alert. No stream uses
a watermark, since late data must be processed however late it arrives.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quayside.functions import stock
from quayside.functions.shipments import IN_TRANSIT, has_status
from quayside.ml.delay_risk import score_shipments
from quayside.ml.models import TrainedModel
from quayside.ml.shipment_features import with_delay_features
from quayside.operators.shaping import get_latest_per_key
from quayside.operators.stock_history import get_latest_readings
from quayside.operators.views import with_series_context
from quayside.sources.shipment_store import VERSION_ORDER

IS_ALERT = "is_alert"


def flag_delayed_in_transit(updates: DataFrame) -> DataFrame:
    """Return the latest version of each shipment, flagged as an alert if it is in transit and delayed."""
    versions = updates.select(
        "shipment_id",
        *VERSION_ORDER,
        "supplier_id",
        "carrier_name",
        "destination_warehouse_id",
        "planned_delivery_date",
        "delay_days",
        "shipment_value_usd",
        (has_status(IN_TRANSIT) & col("is_delayed")).alias(IS_ALERT),
    )
    return get_latest_per_key(versions, ["shipment_id"], VERSION_ORDER).drop(
        "updated_at"
    )


def flag_reorder_alerts(
    inventory: DataFrame, products: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Return the latest reading for each known product and warehouse, flagged if it is low or out of stock."""
    latest_readings = get_latest_readings(
        inventory.drop("daily_demand_units", "daily_receipt_units")
    )
    return with_series_context(latest_readings, products, warehouses).select(
        *stock.SERIES_KEYS,
        "snapshot_date",
        "stock_level",
        "reorder_point",
        stock.stock_health().alias("stock_health"),
        "is_critical",
        stock.needs_reorder().alias(IS_ALERT),
    )


def score_shipment_versions(
    enriched_updates: DataFrame, classifier: TrainedModel
) -> DataFrame:
    """Predict the delay probability and risk level of each shipment version."""
    scored = score_shipments(classifier, with_delay_features(enriched_updates))
    return scored.select("update_id", "shipment_id", "delay_probability", "risk_level")
