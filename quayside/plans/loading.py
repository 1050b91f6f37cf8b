"""Ingestion jobs: the full load from CSV exports, shipment updates and new dispatches."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, pmod

from quayside.concurrency import map_concurrently
from quayside.functions.arithmetic import null_to_zero
from quayside.functions.dates import fiscal_quarter
from quayside.operators import dispatches, disruptions, store_report
from quayside.operators.calendar import build_reporting_calendar
from quayside.operators.delivery import quarterly_otd
from quayside.operators.profiling import profile_columns
from quayside.operators.shaping import union_all, deduplicate
from quayside.operators.totals import aggregate_totals
from quayside.plans.catalog import CALENDAR, SHIPMENT_VIEW, shipment_view
from quayside.plans.inputs import Inputs
from quayside.schemas import DATE_COLUMNS, SHIPMENTS, STAR_SCHEMAS
from quayside.sources.csv_exports import find_export, read_export
from quayside.sources.outputs import Output, write_table
from quayside.sources.shipment_store import ShipmentStore
from quayside.sources.snapshots import SnapshotTable
from quayside.workspace import stage_as_parquet

# Name of the shipment store that both updates and new dispatches are written to.
STORE = "shipment_store"


def _replace_tables(
    source_dir: str, target: Inputs, headings: Mapping[str, str] | None
) -> DataFrame:
    """Overwrite the six star schema tables and the calendar, and return rejected line counts per ``table_name``."""
    spark = target.spark

    def load_table(name: str) -> DataFrame:
        export = read_export(
            spark, find_export(spark, source_dir, name), STAR_SCHEMAS[name], headings
        )
        df = export.rows.drop("file_name")
        if name in DATE_COLUMNS:
            # Sort so each file covers its own date range, letting date filters skip files using min/max statistics.
            df = df.orderBy(DATE_COLUMNS[name], df.columns[0])
        write_table(df, target.path(name))
        rejected = write_table(export.rejected, f"{target.folder}/rejected/{name}")
        return rejected.select(lit(name).alias("table_name"))

    rejected_counts = (
        union_all(map_concurrently(spark, load_table, STAR_SCHEMAS))
        .groupBy("table_name")
        .count()
    )
    write_table(
        build_reporting_calendar(spark, target.settings.period), target.path(CALENDAR)
    )
    return rejected_counts


def load_star_schema(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    headings: Mapping[str, str] | None = None,
) -> DataFrame:
    """Overwrite the six tables and the calendar in ``target_dir`` from CSV exports, and return a column profile.

    Each table is read from the directory ``<source_dir>/<table>`` or the file ``<source_dir>/<table>.csv``.
    Malformed lines are written to ``<target_dir>/rejected/<table>``. Every table is fully overwritten, so an
    interrupted load can be recovered by rerunning it. An existing ``shipment_view`` in ``target_dir`` is
    refreshed. ``headings`` maps column names to CSV headers where they differ, for example
    ``{"snapshot_date": "date"}``.
    """
    target = Inputs(spark, target_dir)
    rejected_counts = _replace_tables(source_dir, target, headings)
    if SHIPMENT_VIEW in target:
        shipment_view(spark, target_dir, target_dir)
    profile = profile_columns(target.star())
    return profile.join(rejected_counts, "table_name", "left").select(
        "table_name",
        "column_name",
        col("row_count").alias("loaded_rows"),
        null_to_zero("count").alias("rejected_lines"),
        "null_count",
        "distinct_values",
    )


def build_reporting_database(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    headings: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load CSV exports and materialize ``shipment_view`` into a database that persists across sessions.

    Also writes ``table_rows``, the row count of each table. Returns a quarterly reconciliation of loaded shipments,
    the view's row count and value, and on-time delivery metrics. See ``load_star_schema`` for the export layout.
    """
    target = Inputs(spark, target_dir)
    _replace_tables(source_dir, target, headings)
    view = shipment_view(spark, target_dir, target_dir)
    tables = {
        name: spark.read.parquet(target.path(name))
        for name in (*STAR_SCHEMAS, CALENDAR, SHIPMENT_VIEW)
    }
    row_counts = (
        df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    )
    write_table(union_all(row_counts), target.path("table_rows"))

    shipments = target.shipments_in_period()
    loaded_counts = aggregate_totals(
        shipments, [fiscal_quarter("ship_date").alias("fiscal_quarter")], "rows"
    )
    view_totals = aggregate_totals(view, ["fiscal_quarter"], "rows", "value").toDF(
        "fiscal_quarter", "view_rows", "view_value_usd"
    )
    return (
        loaded_counts.join(view_totals, "fiscal_quarter", "left")
        .join(quarterly_otd(shipments), "fiscal_quarter", "left")
        .select(
            "fiscal_quarter",
            col("rows").alias("loaded_shipments"),
            *[
                null_to_zero(name).alias(name)
                for name in ("view_rows", "view_value_usd", "total_deliveries")
            ],
            "otd_rate_pct",
            "otd_change_vs_prev_quarter",
            "at_risk_value_millions",
        )
    )


def read_shipment_files(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the shipment exports into typed rows with their source file name, and write the rejected lines."""
    export = read_export(spark, find_export(spark, source_dir, "shipments"), SHIPMENTS)
    Output.of(spark, output_dir, "read_shipment_files").write(
        "rejected", export.rejected
    )
    return export.rows


def derive_shipment_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the shipment value, delivery dates, transit time and delay for each dispatch record."""
    inputs = Inputs(spark, data_dir)
    unused_cols = (
        "supplier_id",
        "origin_warehouse_id",
        "destination_warehouse_id",
        "transport_mode",
        "carrier_name",
    )
    deduplicated = deduplicate(inputs["dispatches"].drop(*unused_cols), "shipment_id")
    return dispatches.derive_shipment_fields(deduplicated, inputs["products"]).select(
        "shipment_id",
        "shipment_value_usd",
        "planned_delivery_date",
        "actual_transit_days",
        "actual_delivery_date",
        "delay_days",
    )


def tag_disruptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each dispatch record with its matching disruption event, if any."""
    inputs = Inputs(spark, data_dir)
    tagged = disruptions.tag_disruptions(
        inputs["dispatches"], inputs["warehouses"], inputs["disruption_events"]
    )
    tags = tagged.select(
        "shipment_id", "event_id", "disruption_cause", "delay_multiplier"
    )
    return deduplicate(tags, "shipment_id")


def merge_shipment_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the shipment updates into the shipment store and return its contents."""
    inputs = Inputs(spark, data_dir)
    store = ShipmentStore(spark, Output.of(spark, output_dir, STORE).folder).initialise(
        inputs["shipments"]
    )
    store.upsert(inputs["shipment_updates"])
    return store.read()


def compact_stored_shipments(spark: SparkSession, output_dir: str) -> DataFrame:
    """Compact the existing shipment store under ``output_dir`` and return a monthly summary."""
    store = ShipmentStore(spark, Output.of(spark, output_dir, STORE).folder)
    store.compact()
    return store_report.summarize_store_by_month(store.read())


def compact_shipment_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert the update feed, compact the store and return a monthly summary with superseded version counts.

    The feed is applied in ``batches``, so an interrupted run loses at most one batch of work.
    """
    inputs = Inputs(spark, data_dir)
    store = ShipmentStore(spark, Output.of(spark, output_dir, STORE).folder).initialise(
        inputs["shipments"]
    )
    updates = inputs["shipment_updates"]
    for batch in range(batches):
        store.upsert(updates.filter(pmod("update_id", lit(batches)) == batch))
    store.compact()
    return store_report.summarize_store_with_history(store.read(), updates)


def ingest_dispatches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich and validate dispatch records, insert the valid ones as shipments and quarantine the rest.

    Returns each record's outcome. A record that passes on a later run is removed from quarantine. A replayed
    record stays loaded, but fails ``unique_id`` if the store has different values for its ID.
    """
    inputs = Inputs(spark, data_dir)
    output = Output.of(spark, output_dir, STORE)
    tagged = disruptions.tag_disruptions(
        inputs["dispatches"], inputs["warehouses"], inputs["disruption_events"]
    )
    enriched = dispatches.derive_shipment_fields(
        deduplicate(tagged, "shipment_id"), inputs["products"]
    )
    enriched = stage_as_parquet(enriched, "dispatches")
    store = ShipmentStore(spark, output.folder).initialise(inputs["shipments"])
    existing_ids = (
        inputs["shipments"].select("shipment_id").unionByName(store.conflicts(enriched))
    )
    validated = dispatches.with_validation_outcome(
        enriched, existing_ids, inputs["suppliers"]
    )
    validated = stage_as_parquet(
        validated.select(*SHIPMENTS.names, "outcome"), "checked-dispatches"
    )

    is_valid = col("outcome") == dispatches.LOADED
    store.insert(validated.filter(is_valid))
    quarantine = SnapshotTable(
        spark, output.path("quarantine"), validated.schema, ["shipment_id"]
    )
    quarantine.apply_changes(validated, keep=~is_valid)
    return validated.select(
        "shipment_id",
        "outcome",
        "shipment_value_usd",
        "delay_days",
        "actual_delivery_date",
        "disruption_cause",
    )
