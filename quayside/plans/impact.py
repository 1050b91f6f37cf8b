"""Jobs that estimate the cost of delays and the return on remedies, per year and ``segment``.

The segment is ``category``, ``supplier_id`` or ``region``. Stock is attributed to its product's primary supplier,
and a shipment to its destination region. Stockouts are attributed to a supplier or region even in years when it
has no shipments.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import year

from quayside.operators import impact, views
from quayside.operators.impact import DEFAULT_ASSUMPTIONS, Assumptions
from quayside.plans.inputs import Inputs
from quayside.sources.outputs import Output


def impact_inputs(
    spark: SparkSession, data_dir: str, segment: str = "category"
) -> DataFrame:
    """Return the yearly aggregates per segment that feed the cost model."""
    inputs = Inputs(spark, data_dir)
    products = inputs["products"]
    suppliers = inputs["suppliers"]
    period = inputs.settings.period
    shipments = views.with_product(
        inputs.shipments_in_period(), products, "shipment_id"
    )
    monthly_stock = views.with_product(
        impact.aggregate_monthly_stock(inputs.readings()), products
    )
    monthly_stock = monthly_stock.filter(
        year("month").between(period.start.year, period.end.year)
    )
    if segment == "supplier_id":
        monthly_stock = monthly_stock.withColumnRenamed("primary_supplier_id", segment)
    elif segment == "region":
        regions = inputs["warehouses"].select("warehouse_id", segment)
        shipments = shipments.join(
            regions.toDF("destination_warehouse_id", segment),
            "destination_warehouse_id",
        )
        monthly_stock = monthly_stock.join(regions, "warehouse_id")
    elif segment != "category":
        raise ValueError(
            f"costs can be split by category, supplier_id or region, not by {segment}"
        )
    metrics = impact.build_impact_inputs(
        shipments, suppliers, monthly_stock, segment, unshipped=segment != "category"
    )
    return (
        metrics.join(suppliers, segment, "left_semi")
        if segment == "supplier_id"
        else metrics
    )


def cost_of_delay(
    spark: SparkSession,
    data_dir: str,
    segment: str = "category",
    assumed: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Estimate the annual cost of delayed goods, expedited freight and stockouts."""
    return impact.cost_of_delay(
        impact_inputs(spark, data_dir, segment), [segment, "year"], assumed
    )


def cost_of_delay_by_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate annual delay and stockout costs per supplier, for use in contract reviews."""
    return cost_of_delay(spark, data_dir, "supplier_id")


def cost_of_delay_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate annual delay and stockout costs per destination region, with the stockout count."""
    costs = impact.cost_of_delay(
        impact_inputs(spark, data_dir, "region"), ["region", "year", "stockout_events"]
    )
    leading_cols = ["region", "year", "delayed_shipments", "stockout_events"]
    return costs.select(*leading_cols, *costs.drop(*leading_cols).columns)


def impact_scenarios(
    spark: SparkSession,
    data_dir: str,
    segment: str = "category",
    assumed: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Estimate the combined benefit of the remedies under pessimistic, base case and optimistic scenarios."""
    return impact.impact_scenarios(
        impact_inputs(spark, data_dir, segment), [segment, "year"], assumed
    )


def business_impact_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    segment: str = "category",
    assumed: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Write the model inputs and the current cost, scenarios and remedies reports. Return the remedies report."""
    output = Output.of(spark, output_dir, "business_impact_report")
    metrics = output.write("inputs", impact_inputs(spark, data_dir, segment))
    group_cols = [segment, "year"]
    reports = {
        "remedies": lambda: impact.remedy_returns(metrics, group_cols, assumed),
        "current_cost": lambda: impact.cost_of_delay(metrics, group_cols, assumed),
        "scenarios": lambda: impact.impact_scenarios(metrics, group_cols, assumed),
    }
    return output.write_all(reports)["remedies"]
