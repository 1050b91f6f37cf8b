"""Tier 3 sourcing exposure and alternative suppliers for critical products."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from quayside.functions.arithmetic import money_sum
from quayside.operators.joining import join_lookup
from quayside.operators.totals import aggregate_totals
from quayside.workspace import stage_as_parquet


def critical_sourcing_exposure(
    shipments: DataFrame, products: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Compute the Tier 3 share and best alternative supplier for each critical product with Tier 3 shipments.

    The alternative is the product's Tier 1 or 2 supplier with the lowest delay rate, measured across all
    of that supplier's known products. Ties are broken by the lowest supplier id.
    """
    totals = aggregate_totals(
        shipments, ["product_id", "supplier_id"], "rows", "delayed", "value"
    )
    totals = stage_as_parquet(
        totals.join(
            products.select("product_id", "category", "is_critical"), "product_id"
        ),
        "sourcing",
    )
    rates = aggregate_totals(totals, ["supplier_id"], "rows", "delayed").join(
        suppliers, "supplier_id"
    )
    rates = rates.select(
        "supplier_id", "tier", (col("delayed") / col("rows")).alias("delay_rate")
    )

    def when_tier3(column: str) -> Column:
        return when(col("tier") == "Tier 3", col(column))

    alternative = F.min(
        when(col("tier").isin("Tier 1", "Tier 2"), struct("delay_rate", "supplier_id"))
    )
    return (
        join_lookup(
            totals.filter("is_critical"), rates, "supplier_id", spread_by="product_id"
        )
        .groupBy("product_id", "category")
        .agg(
            F.sum("rows").alias("shipments"),
            count("*").alias("supplier_count"),
            F.sum(when_tier3("rows")).alias("tier3_shipments"),
            (F.sum(when_tier3("rows")) / F.sum("rows")).alias("tier3_share"),
            money_sum(when_tier3("value")).alias("tier3_value_usd"),
            (F.sum(when_tier3("delayed")) / F.sum(when_tier3("rows"))).alias(
                "tier3_delay_rate"
            ),
            alternative["supplier_id"].alias("alternative_supplier_id"),
            alternative["delay_rate"].alias("alternative_delay_rate"),
        )
        .filter(col("tier3_shipments") > 0)
    )
