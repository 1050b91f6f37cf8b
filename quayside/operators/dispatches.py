"""Transform raw carrier dispatch records into shipments."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, lit, when

from quayside.functions.arithmetic import round_decimal
from quayside.functions.bands import case_when
from quayside.functions.shipments import DELIVERED, has_status
from quayside.operators import quality
from quayside.operators.joining import join_lookup

# The outcome of a record that passes every validation check.
LOADED = "loaded"


def derive_shipment_fields(dispatches: DataFrame, products: DataFrame) -> DataFrame:
    """Add the shipment value, delivery dates, actual transit time, delay and ``known_product`` flag.

    Actuals are populated only for delivered records. The reported delay is used only if ``is_delayed`` is true.
    """
    product_costs = products.select(
        "product_id", "unit_cost_usd", lit(True).alias("known_product")
    )
    actual_days = when(has_status(DELIVERED), col("elapsed_days"))
    return join_lookup(
        dispatches, product_costs, "product_id", "shipment_id", "left"
    ).select(
        *dispatches.columns,
        round_decimal(col("quantity_units") * col("unit_cost_usd"), 2).alias(
            "shipment_value_usd"
        ),
        date_add("ship_date", col("planned_transit_days")).alias(
            "planned_delivery_date"
        ),
        actual_days.alias("actual_transit_days"),
        date_add("ship_date", actual_days).alias("actual_delivery_date"),
        when(col("is_delayed"), col("reported_slip_days"))
        .otherwise(0)
        .alias("delay_days"),
        col("known_product").isNotNull().alias("known_product"),
    )


def with_validation_outcome(
    batch_df: DataFrame, existing_ids: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Add ``outcome``: the name of the first validation check that a derived record fails, or ``LOADED``.

    ``existing_ids`` contains every ``shipment_id`` already assigned to another shipment.
    """
    # If the batch is small enough to broadcast, Spark applies this semi join before shuffling the IDs.
    duplicate_ids = existing_ids.distinct().join(batch_df, "shipment_id", "left_semi")
    flagged_df = batch_df.join(
        duplicate_ids.withColumn("id_taken", lit(True)), "shipment_id", "left"
    )
    known_suppliers = suppliers.select("supplier_id", lit(True).alias("known_supplier"))
    joined_df = join_lookup(
        flagged_df,
        known_suppliers,
        "supplier_id",
        "shipment_id",
        "left",
        among=batch_df,
    )
    failure_conditions = {
        "unique_id": col("id_taken"),
        "delay_not_negative": quality.has_invalid_delay(),
        "delivery_after_ship": quality.has_invalid_delivery_date(),
        "value_positive": quality.has_invalid_value() & col("known_product"),
        "known_supplier": col("known_supplier").isNull(),
        "known_product": ~col("known_product"),
        "allowed_status": quality.has_invalid_status(),
    }
    outcome = case_when(
        ((condition, name) for name, condition in failure_conditions.items()), LOADED
    )
    return joined_df.select(*batch_df.columns, outcome.alias("outcome"))
