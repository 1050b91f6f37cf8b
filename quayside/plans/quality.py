"""Data quality and profiling jobs. They only report issues and never fail on invalid data."""

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import profiling, quality
from quayside.operators.distributions import distribution_summary
from quayside.plans.inputs import Inputs
from quayside.sources.outputs import Output
from quayside.workspace import checkpoint_eagerly


def table_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, column count and date range of each table, to verify a load."""
    return profiling.table_census(Inputs(spark, data_dir).star())


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column that contains nulls."""
    return profiling.build_missing_value_report(Inputs(spark, data_dir).star())


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts and approximate distinct counts for every shipments and inventory column."""
    inputs = Inputs(spark, data_dir)
    return profiling.approx_profile_columns(
        {name: inputs[name] for name in ("shipments", "inventory")}
    )


def expected_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the delivery date is null if and only if the shipment is not delivered."""
    return quality.check_expected_nulls(
        quality.aggregate_audit_metrics(
            Inputs(spark, data_dir)["shipments"], ["status"]
        )
    )


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each primary key, not-null, check and foreign key constraint."""
    inputs = Inputs(spark, data_dir)
    return quality.constraint_violations(inputs.star(), inputs.settings.period)


def value_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of delay, shipment value and supplier reliability."""
    inputs = Inputs(spark, data_dir)
    audit_metrics = quality.aggregate_audit_metrics(
        inputs["shipments"], ["is_delayed", "delay_days"]
    )
    audit_metrics = checkpoint_eagerly(
        audit_metrics.select("is_delayed", "delay_days", "rows", "log_value_range")
    )
    return quality.value_histograms(
        inputs["shipments"], audit_metrics, inputs["suppliers"]
    )


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each status, transport mode, delay label and supplier tier."""
    inputs = Inputs(spark, data_dir)
    audit_metrics = quality.aggregate_audit_metrics(
        inputs["shipments"], quality.CATEGORY_SHARE_COLUMNS
    )
    return quality.category_shares(audit_metrics, inputs["suppliers"])


def delay_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min, max, mean, quartiles and box plot whiskers of ``delay_days`` for delayed shipments."""
    return distribution_summary(
        Inputs(spark, data_dir)["shipments"].filter("is_delayed"), "delay_days"
    )


def data_quality_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate shipments against seven business rules, write the profiling reports and return the scorecard.

    One scan aggregates all row-level metrics. Five more follow: one each for ID uniqueness, the two foreign keys,
    the distinct counts of columns with nulls and the shipment value histogram.
    """
    inputs = Inputs(spark, data_dir)
    shipments = inputs["shipments"]
    suppliers = inputs["suppliers"]
    audit_metrics = checkpoint_eagerly(quality.aggregate_audit_metrics(shipments))
    columns_with_nulls = {
        "shipments": quality.get_columns_with_nulls(shipments, audit_metrics)
    }
    reports = {
        "scorecard": lambda: quality.build_quality_scorecard(
            shipments, suppliers, inputs["products"], audit_metrics
        ),
        "missing_values": lambda: profiling.build_missing_value_report(
            {"shipments": shipments}, columns_with_nulls
        ),
        "expected_nulls": lambda: quality.check_expected_nulls(audit_metrics),
        "histograms": lambda: quality.value_histograms(
            shipments, audit_metrics, suppliers
        ),
        "category_shares": lambda: quality.category_shares(audit_metrics, suppliers),
        "delay_distribution": lambda: distribution_summary(
            audit_metrics.filter("is_delayed"), "delay_days", weight="rows"
        ),
    }
    return Output.of(spark, output_dir, "data_quality_audit").write_all(reports)[
        "scorecard"
    ]
