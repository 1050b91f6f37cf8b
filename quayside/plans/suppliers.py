"""Jobs that report on supplier performance."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import sourcing, suppliers
from quayside.operators.shaping import apply_filters
from quayside.plans.inputs import Inputs
from quayside.workspace import checkpoint_eagerly


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score, classify and rank suppliers, flagging those that require action."""
    inputs = Inputs(spark, data_dir)
    return suppliers.build_supplier_scorecard(inputs["shipments"], inputs["suppliers"])


def lead_time_predictability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each supplier's transit time predictability and recommend a planning buffer."""
    inputs = Inputs(spark, data_dir)
    return suppliers.compute_lead_time_predictability(
        inputs["shipments"], inputs["suppliers"]
    )


def approx_transit_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of each supplier's transit times."""
    inputs = Inputs(spark, data_dir)
    return suppliers.estimate_transit_percentiles(
        inputs["shipments"], inputs["suppliers"]
    )


def supplier_risk_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's quartile, percentile and regional rank by delay rate."""
    inputs = Inputs(spark, data_dir)
    return suppliers.compute_supplier_risk_percentiles(
        inputs["shipments"], inputs["suppliers"]
    )


def supplier_heuristic_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a heuristic supplier risk score, as a fallback when no trained model is available."""
    inputs = Inputs(spark, data_dir)
    return suppliers.supplier_heuristic_risk(inputs["shipments"], inputs["suppliers"])


def supplier_portfolio(
    spark: SparkSession,
    data_dir: str,
    tiers: Collection[str] | None = None,
    regions: Collection[str] | None = None,
) -> DataFrame:
    """Return supplier volume, on-time rate, value and performance tier for the procurement page.

    ``tiers`` and ``regions`` optionally filter the suppliers.
    """
    inputs = Inputs(spark, data_dir)
    filtered_suppliers = apply_filters(inputs["suppliers"], tier=tiers, region=regions)
    return suppliers.build_supplier_portfolio(
        inputs.routed_shipments(), filtered_suppliers
    )


def supplier_radar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each supplier on five normalized radar chart axes."""
    inputs = Inputs(spark, data_dir)
    return suppliers.supplier_radar(inputs.routed_shipments(), inputs["suppliers"])


def compare_suppliers(
    spark: SparkSession, data_dir: str, pairs: DataFrame
) -> DataFrame:
    """Return side-by-side portfolio metrics for each ``supplier_a`` and ``supplier_b`` pair."""
    return suppliers.compare_suppliers(
        checkpoint_eagerly(supplier_portfolio(spark, data_dir)), pairs
    )


def critical_sourcing_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each critical product's Tier 3 shipment share and an alternative supplier to reduce that dependency."""
    inputs = Inputs(spark, data_dir)
    return sourcing.critical_sourcing_exposure(
        inputs.shipments_in_period(), inputs["products"], inputs["suppliers"]
    )
