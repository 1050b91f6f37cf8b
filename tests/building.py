"""Helpers for building small test tables. Each factory returns a default record with keyword overrides applied."""

import itertools
from datetime import date, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.schemas import SCHEMAS

Record = dict[str, Any]

# Force small tables to use the same plans as large ones: shuffle joins and multiple partitions.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_id_counter = itertools.count(1)


def day(offset: int) -> date:
    """Return the date ``offset`` days after 2023-01-01."""
    return date(2023, 1, 1) + timedelta(days=offset)


def supplier(supplier_id: str = "S1", **overrides: Any) -> Record:
    defaults = {
        "supplier_name": f"Supplier {supplier_id}",
        "region": "Europe",
        "country": "Norway",
        "tier": "Tier 1",
    }
    return {
        "supplier_id": supplier_id,
        **defaults,
        "reliability_score": 0.9,
        "avg_lead_time_days": 10,
        **overrides,
    }


def make_product(product_id: str = "P1", **overrides: Any) -> Record:
    defaults = {
        "product_name": f"Product {product_id}",
        "category": "Tools",
        "unit_cost_usd": 10.0,
        "unit_weight_kg": 2.0,
    }
    return {
        "product_id": product_id,
        **defaults,
        "lead_time_days": 7,
        "is_critical": False,
        **overrides,
    }


def warehouse(warehouse_id: str = "W1", **overrides: Any) -> Record:
    defaults = {
        "warehouse_name": f"Hub {warehouse_id}",
        "city": "Bergen",
        "country": "Norway",
        "region": "Europe",
    }
    return {"warehouse_id": warehouse_id, **defaults, **overrides}


def event(event_id: str = "E1", **overrides: Any) -> Record:
    defaults = {
        "event_name": f"Event {event_id}",
        "affected_routes": "Europe→Middle East",
        "delay_multiplier": 2.0,
    }
    return {
        "event_id": event_id,
        **defaults,
        "start_date": day(10),
        "end_date": day(20),
        **overrides,
    }


def make_shipment(**overrides: Any) -> Record:
    return {
        "shipment_id": f"SHP{next(_id_counter):06d}",
        "product_id": "P1",
        "supplier_id": "S1",
        "origin_warehouse_id": "W1",
        "destination_warehouse_id": "W2",
        "ship_date": day(0),
        "transport_mode": "Rail",
        "quantity_units": 10,
        "shipment_value_usd": 100.0,
        "freight_cost_usd": 10.0,
        "carrier_name": "Carrier",
        "planned_transit_days": 10,
        "actual_transit_days": 10,
        "delay_days": 0,
        "is_delayed": False,
        "status": "Delivered",
        **overrides,
    }


def make_delayed_shipment(delay_days: int | None, **overrides: Any) -> Record:
    return make_shipment(is_delayed=True, delay_days=delay_days, **overrides)


def make_dispatch(**overrides: Any) -> Record:
    return make_shipment(**{"elapsed_days": 10, "reported_slip_days": 0, **overrides})


def update(update_id: int, shipment_id: str, hour: int, **overrides: Any) -> Record:
    return make_shipment(
        update_id=update_id,
        shipment_id=shipment_id,
        updated_at=datetime(2023, 6, 1, hour),
        **overrides,
    )


def reading(offset: int, stock: int | None, **overrides: Any) -> Record:
    return {
        "record_id": f"INV{next(_id_counter):06d}",
        "product_id": "P1",
        "warehouse_id": "W1",
        "snapshot_date": day(offset),
        "stock_level": stock,
        "optimal_stock_level": 100,
        "reorder_point": 20,
        "daily_demand_units": 5,
        "daily_receipt_units": 0,
        **overrides,
    }


def make_series(*stock_levels: int, **overrides: Any) -> list[Record]:
    """Build inventory readings for one product and warehouse on consecutive days."""
    return [
        reading(offset, level, **overrides) for offset, level in enumerate(stock_levels)
    ]


def make_movement(
    offset: int, kind: str, units: int | None, **overrides: Any
) -> Record:
    moved_at = datetime(2023, 1, 1, 12) + timedelta(days=offset)
    defaults = {
        "movement_id": next(_id_counter),
        "moved_at": moved_at,
        "product_id": "P1",
        "warehouse_id": "W1",
    }
    return {**defaults, "movement_type": kind, "units": units, **overrides}


def _to_arrow_table(table_name: str, records: list[Record]) -> pa.Table:
    return pa.Table.from_pylist(records, to_arrow_schema(SCHEMAS[table_name]))


def table(spark: SparkSession, table_name: str, records: list[Record]) -> DataFrame:
    """Create a DataFrame from records using an input table's schema. Missing columns are null."""
    return spark.createDataFrame(
        _to_arrow_table(table_name, records), SCHEMAS[table_name]
    )


def make_df(spark: SparkSession, schema_ddl: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_tables(data_dir: Path, **tables: list[Record]) -> str:
    """Append one Parquet file to each given table under ``data_dir``, and return that directory."""
    for table_name, records in tables.items():
        table_dir = data_dir / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        # Write to a hidden file and then rename it, so that a running stream never reads a partial file.
        pq.write_table(_to_arrow_table(table_name, records), table_dir / ".draft")
        (table_dir / ".draft").rename(
            table_dir / f"part-{next(_id_counter):06d}.parquet"
        )
    return str(data_dir)


def values(df: DataFrame, *columns: str) -> list[Any]:
    """Collect the values of one column, or tuples for several columns, sorted with nulls first."""
    rows = df.select(*columns).orderBy(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def collect_by_key(df: DataFrame, key: str) -> dict[Any, Any]:
    """Collect rows into a dict by the ``key`` column, asserting that its values are unique."""
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}
