"""Streaming jobs that read a table and incrementally update a persisted result.

Each job processes the files added since its last run on the same ``output_dir`` and returns the
persisted result, so it can run on a schedule. With a trigger ``interval`` such as ``"1 minute"`` it keeps
running instead. ``files_per_batch`` limits the micro-batch size while processing a backlog.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quayside.functions.shipments import DELIVERED, has_status
from quayside.functions.stock import SERIES_KEYS
from quayside.ml.shipment_features import SOURCE_COLUMNS
from quayside.operators import bookings, delivery
from quayside.operators.shaping import deduplicate
from quayside.plans.delay_models import saved_classifier
from quayside.plans.inputs import SHIPMENT_KEYS, Inputs
from quayside.sources.outputs import Output
from quayside.sources.tables import FILES_PER_BATCH
from quayside.streaming import alerts
from quayside.streaming.sinks import append_stream, upsert_stream


def stream_monthly_otd(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Update monthly on-time delivery and value at risk from the shipments stream."""
    inputs = Inputs(spark, data_dir)
    output = Output.of(spark, output_dir, "stream_monthly_otd")
    is_in_scope = has_status(DELIVERED) & inputs.settings.period.holds("ship_date")
    deliveries = inputs.stream("shipments", files_per_batch).filter(is_in_scope)
    projected = deliveries.select(
        "shipment_id", "status", "ship_date", "is_delayed", "shipment_value_usd"
    )
    monthly_metrics = delivery.monthly_otd(deduplicate(projected, "shipment_id"))
    return upsert_stream(
        monthly_metrics, output.folder, ["year_month"], interval=interval, buckets=1
    ).result()


def stream_daily_stock_flow(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Update daily demand and receipts per warehouse from the stock movements stream."""
    inputs = Inputs(spark, data_dir)
    output = Output.of(spark, output_dir, "stream_daily_stock_flow")
    flows = bookings.daily_stock_flow(inputs.stream("stock_movements", files_per_batch))
    return upsert_stream(
        flows,
        output.folder,
        ["warehouse_id", "flow_date"],
        interval=interval,
        buckets=1,
    ).result()


def stream_active_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Maintain alerts for shipments currently in transit and delayed, from the shipment updates stream."""
    inputs = Inputs(spark, data_dir)
    output = Output.of(spark, output_dir, "stream_active_alerts")
    latest_updates = alerts.flag_delayed_in_transit(
        inputs.stream("shipment_updates", files_per_batch)
    )
    return upsert_stream(
        latest_updates, output.folder, ["shipment_id"], alerts.IS_ALERT, interval
    ).result()


def stream_reorder_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Maintain reorder alerts per product and warehouse from the inventory stream."""
    inputs = Inputs(spark, data_dir)
    output = Output.of(spark, output_dir, "stream_reorder_alerts")
    latest_stock = alerts.flag_reorder_alerts(
        inputs.stream("inventory", files_per_batch),
        inputs["products"],
        inputs["warehouses"],
    )
    return upsert_stream(
        latest_stock, output.folder, SERIES_KEYS, alerts.IS_ALERT, interval
    ).result()


def stream_delay_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Score each shipment update with the saved classifier, also writing critical-risk rows to ``alerts``."""
    inputs = Inputs(spark, data_dir)
    output = Output.of(spark, output_dir, "stream_delay_scoring")
    updates = inputs.stream("shipment_updates", files_per_batch).filter(
        inputs.settings.period.holds("ship_date")
    )
    deduplicated_updates = deduplicate(
        updates.select("update_id", *SHIPMENT_KEYS, *SOURCE_COLUMNS), "update_id"
    )
    classifier = saved_classifier(inputs, output_dir)

    def score_batch(batch: DataFrame) -> DataFrame:
        return alerts.score_shipment_versions(inputs.enrich(batch), classifier)

    return append_stream(
        deduplicated_updates,
        output.folder,
        {"alerts": col("risk_level") == "CRITICAL"},
        interval,
        score_batch,
    ).result()
