"""Jobs that register the input tables, the calendar and the shipment view as Spark SQL temp views."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.dates import Period
from quayside.operators import calendar, views
from quayside.plans.inputs import Inputs
from quayside.schemas import SCHEMAS
from quayside.sources.outputs import write_table
from quayside.workspace import new_scratch_path

SHIPMENT_VIEW = "shipment_view"
CALENDAR = "calendar"

# Sample ad hoc query that ranks all suppliers by delay rate. NTILE and RANK over all suppliers would
# sort them in a single partition, so it ranks the distinct rates instead (at most 10,001).
# Tied suppliers are numbered within id range buckets (``block``) to avoid skew from large ties. Bucket
# boundaries are ids sampled by hash, so buckets are similar in size regardless of the id format.
# Buckets are assigned before the join to avoid carrying the boundary array with every supplier row.
SUPPLIER_RANKING = """
WITH drawn AS (SELECT supplier_id FROM suppliers ORDER BY xxhash64(supplier_id), supplier_id LIMIT 255),
rates AS (
    SELECT supplier_id, supplier_name, tier, delay_rate, block
    FROM (
        SELECT supplier_id, round(100e0 * count_if(is_delayed) / count(*), 2) AS delay_rate
        FROM shipments
        GROUP BY supplier_id
    )
    JOIN (
        SELECT supplier_id, supplier_name, tier, size(filter(bounds, bound -> bound < supplier_id)) AS block
        FROM (SELECT *, (SELECT collect_list(supplier_id) FROM drawn) AS bounds FROM suppliers)
    ) USING (supplier_id)
),
blocks AS (
    SELECT delay_rate, block, count(*) AS members,
           sum(count(*)) OVER (PARTITION BY delay_rate ORDER BY block) - count(*) AS tied_before
    FROM rates
    GROUP BY delay_rate, block
),
levels AS (
    SELECT delay_rate, sum(members) AS tied,
           sum(sum(members)) OVER (ORDER BY delay_rate) - sum(members) AS below,
           sum(sum(members)) OVER () AS total
    FROM blocks
    GROUP BY delay_rate
),
placed AS (
    SELECT *,
           below + tied_before - 1
               + row_number() OVER (PARTITION BY delay_rate, block ORDER BY supplier_id) AS ahead
    FROM rates
    JOIN (SELECT * FROM blocks JOIN levels USING (delay_rate)) USING (delay_rate, block)
)
SELECT supplier_id, supplier_name, tier, delay_rate,
       CASE WHEN ahead < total DIV 4 + least(total % 4, 1) THEN 1
            WHEN ahead < total DIV 4 * 2 + least(total % 4, 2) THEN 2
            WHEN ahead < total DIV 4 * 3 + total % 4 THEN 3
            ELSE 4 END AS delay_quartile,
       round(100e0 * below / greatest(total - 1, 1), 1) AS better_than_pct,
       total - below - tied + 1 AS risk_rank
FROM placed
"""


def shipment_view(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the denormalised shipment table, register it as the ``shipment_view`` temp view and return it.

    It is stored as ``<output_dir>/shipment_view.parquet``, so ``open_database`` can load it in later sessions.
    """
    path = Inputs(spark, output_dir or new_scratch_path(spark, "output")).path(
        SHIPMENT_VIEW
    )
    view_df = views.shipment_view(Inputs(spark, data_dir).enriched_shipments())
    write_table(view_df, path).createOrReplaceTempView(SHIPMENT_VIEW)
    return spark.table(SHIPMENT_VIEW)


def date_dimension(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Build the date dimension with daily shipment row counts. ``period`` defaults to the reporting period."""
    inputs = Inputs(spark, data_dir)
    calendar_df = calendar.build_reporting_calendar(
        spark, period or inputs.settings.period
    )
    return calendar.with_daily_volume(calendar_df, inputs["shipments"])


def adhoc_sql_query(
    spark: SparkSession,
    data_dir: str,
    statement: str = SUPPLIER_RANKING,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a Spark SQL statement against the stored tables, ``calendar`` and ``shipment_view``.

    ``parameters`` binds values to named parameter markers such as ``:region``.
    """
    inputs = Inputs(spark, data_dir)
    available_tables = {name for name in SCHEMAS if name in inputs}
    for name in available_tables:
        inputs[name].createOrReplaceTempView(name)
    calendar.build_reporting_calendar(
        spark, inputs.settings.period
    ).createOrReplaceTempView(CALENDAR)
    if available_tables >= {"shipments", "suppliers", "products", "warehouses"}:
        views.shipment_view(inputs.enriched_shipments()).createOrReplaceTempView(
            SHIPMENT_VIEW
        )
    elif SHIPMENT_VIEW in inputs:
        spark.read.parquet(inputs.path(SHIPMENT_VIEW)).createOrReplaceTempView(
            SHIPMENT_VIEW
        )
    return spark.sql(statement, args=dict(parameters or {}))
