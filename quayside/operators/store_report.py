"""Monthly summaries of the shipment store."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
)

from quayside.functions import dates
from quayside.functions import shipments as measure
from quayside.functions.arithmetic import null_to_zero
from quayside.sources.shipment_store import INSERTED

NO_MONTH = "(none)"


def summarize_store_by_month(
    shipments: DataFrame, **extra_metrics: Column
) -> DataFrame:
    """Aggregate ``ShipmentStore.read`` output by ship month: counts, outcomes and any ``extra_metrics``."""
    return shipments.groupBy(
        coalesce(dates.year_month("ship_date"), lit(NO_MONTH)).alias("ship_month")
    ).agg(
        count("*").alias("shipments"),
        count("update_id").alias("updated_shipments"),
        *[metric.alias(name) for name, metric in extra_metrics.items()],
        count_if(measure.has_status(measure.DELIVERED)).alias("delivered"),
        measure.delayed_count().alias("delayed"),
        measure.total_value().alias("total_value_usd"),
        F.max("update_id").alias("last_update_id"),
    )


def summarize_store_with_history(shipments: DataFrame, updates: DataFrame) -> DataFrame:
    """Extend ``summarize_store_by_month`` with ``superseded_versions``, which only the ``updates`` feed retains."""
    update_counts = updates.groupBy("shipment_id").agg(
        count_distinct("update_id").alias("updates")
    )
    superseded = null_to_zero("updates") - (col("merge_action") == INSERTED).cast("int")
    return summarize_store_by_month(
        shipments.join(update_counts, "shipment_id", "left"),
        superseded_versions=F.sum(greatest(superseded, lit(0))),
    )
