"""Facet values for dashboard filters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, year

from quayside.operators.ordering import with_row_numbers
from quayside.operators.shaping import explode_records, union_all
from quayside.workspace import checkpoint_eagerly


def _unpivot_facets(df: DataFrame) -> DataFrame:
    return df.select(
        explode_records(
            {"facet": name, "facet_value": col(name).cast("string")}
            for name in df.columns
        )
    )


def filter_options(
    enriched: DataFrame, suppliers: DataFrame, stock_series: DataFrame
) -> DataFrame:
    """Return each filter's distinct values as strings, numbered in sort order, along with the ship date range.

    ``stock_series`` must include the product and warehouse attributes of each series.
    """
    shipment_facets = checkpoint_eagerly(
        enriched.groupBy(
            year("ship_date").alias("year"), "origin_region", "status", "transport_mode"
        ).agg(F.min("ship_date").alias("first"), F.max("ship_date").alias("last"))
    )
    sources = [
        shipment_facets.drop("first", "last"),
        shipment_facets.agg(
            F.min("first").alias("ship_date_min"), F.max("last").alias("ship_date_max")
        ),
        suppliers.select(col("region").alias("supplier_region")),
        stock_series.select("warehouse_name", "category", "product_name"),
    ]
    facet_values = (
        union_all(map(_unpivot_facets, sources))
        .filter(col("facet_value").isNotNull())
        .distinct()
    )
    return with_row_numbers(facet_values, ["facet_value"], by=["facet"]).select(
        "facet", "facet_value", "position"
    )
