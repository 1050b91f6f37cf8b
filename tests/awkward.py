"""Generate small synthetic tables that are as dirty as the schemas allow.

They contain many nulls, duplicate rows, orphaned foreign keys, inconsistent spellings, non-BMP Unicode
characters, boundary values, half-cent rounding ties, and skewed keys that cover a third of a table.
"""

import random
from datetime import datetime, timedelta
from typing import Any

from quayside.schemas import SCHEMAS
from tests.building import Record, day

REGIONS = ["Asia-Pacific", "Europe", "Middle East", "North America", "europe"]
NAMES = [
    "Alfa Foundry",
    "alfa",
    "Ärla",
    "Zulu",
    "ｗide",
    "𝔊oods",
    "",
    " Alfa",
    'Quote "Q", Ltd',
]
CAUSES = [
    "Dock Strike",
    "Border Crisis",
    "Fog Season",
    "dock strike",
    "",
    "No External Cause",
    "Internal / Unknown",
]

_NOT_NULL_COLUMNS = {
    "supplier_name",
    "product_name",
    "warehouse_name",
    "event_name",
    "category",
    "region",
    "country",
    "city",
}


def generate_edge_case_tables(seed: int) -> dict[str, list[Record]]:
    """Generate records for every input table, keyed by table name."""
    rng = random.Random(seed)

    def pick(*options: Any) -> Any:
        return rng.choice(options)

    def pick_skewed_key(prefix: str, num_keys: int) -> str:
        return f"{prefix}{0 if rng.random() < 1 / 3 else rng.randrange(num_keys + 1)}"

    def make_supplier(index: int) -> Record:
        return {
            "supplier_id": f"S{index}",
            "supplier_name": pick(*NAMES),
            "region": pick(*REGIONS),
            "country": "Norway",
            "tier": pick(
                "Tier 1", "Tier 1", "Tier 2", "Tier 3", "Tier 3", "tier 2", "Tier 4"
            ),
            "reliability_score": pick(
                0.4, 0.5, 0.6, 0.7, 0.75, 0.8, 0.875, 0.9995, 0.80125, 1.0, 1.2
            ),
            "avg_lead_time_days": rng.randrange(5, 9),
        }

    def make_product(index: int) -> Record:
        return {
            "product_id": f"P{index}",
            "product_name": pick(*NAMES),
            "category": pick("Tools", "tools", "None", "𝔊oods", "ｗide"),
            "unit_cost_usd": pick(0.0, 0.145, 1.005, 19.99, -2.5, 250.0),
            "unit_weight_kg": pick(0.0, 0.001, 2.0, 40.0),
            "primary_supplier_id": pick_skewed_key("S", 40),
            "reorder_point": 30,
            "optimal_stock_level": 90,
            "lead_time_days": rng.randrange(5, 30),
            "is_critical": pick(True, False),
        }

    def make_warehouse(index: int) -> Record:
        location = {
            "city": "Bergen",
            "country": "Norway",
            "region": REGIONS[index % len(REGIONS)],
        }
        return {"warehouse_id": f"W{index}", "warehouse_name": pick(*NAMES), **location}

    def make_event(index: int) -> Record:
        start_offset = rng.randrange(-30, 700)
        return {
            "event_id": f"E{index}",
            "event_name": pick(*CAUSES),
            "affected_routes": pick(
                "Europe→Middle East",
                " Asia-Pacific → Europe ,Europe→Europe",
                "Mars→europe",
                "",
            ),
            "start_date": day(start_offset),
            "end_date": day(start_offset + pick(-3, 0, 40, 200, 2_000_000)),
            "delay_multiplier": pick(1.0, 2.05, 3.28, 4.1, 9.0),
            "estimated_cost_impact_usd": pick(0.0, 5_000.0, 1_005_000.0, -2_000.0),
        }

    def make_shipment(shipment_id: str) -> Record:
        ship_offset = pick(
            -1, 0, 364, 365, 730, 731, *[rng.randrange(731) for _ in range(30)]
        )
        return {
            "shipment_id": shipment_id,
            "product_id": pick_skewed_key("P", 12),
            "supplier_id": pick_skewed_key("S", 40),
            "origin_warehouse_id": pick_skewed_key("W", 6),
            "destination_warehouse_id": pick_skewed_key("W", 6),
            "ship_date": day(ship_offset),
            "transport_mode": pick(
                "Rail", "Rail", "Road", "Air Freight", "Ocean Freight", "rail ", "None"
            ),
            "quantity_units": pick(0, 1, 3, 7, 250, -3),
            "shipment_value_usd": pick(
                0.0, -1.0, -0.5, 1.005, 2.675, 100.5, 300.0, 4_999.5, 123_456.78
            ),
            "freight_cost_usd": pick(0.0, 0.125, 10.5, 99.99, 2_500.0),
            "carrier_name": pick(*NAMES),
            "planned_transit_days": pick(0, 3, 10, 31),
            "actual_transit_days": pick(-7, 0, 5, 10, 20, 30),
            "elapsed_days": pick(-1, 0, 12, 12),
            "delay_days": pick(-2, 0, 0, 0, 1, 5, 6, 15, 30, 31, 100, 101),
            "reported_slip_days": pick(-1, 0, 4, 4),
            "is_delayed": pick(True, False, False),
            "status": pick(
                *["Delivered"] * 6,
                "In Transit",
                "In Transit",
                "Delayed",
                "Cancelled",
                "Lost",
                "delivered",
            ),
            "disruption_cause": pick(*CAUSES, *[None] * 8),
            "planned_delivery_date": day(ship_offset + 10),
            "actual_delivery_date": pick(
                None, day(ship_offset - 1), day(ship_offset), day(ship_offset + 12)
            ),
        }

    def make_update(index: int) -> Record:
        version = {"update_id": index, "updated_at": datetime(2024, 1, pick(1, 2, 3))}
        return version | make_shipment(
            pick(pick_skewed_key("SHP", 90), pick_skewed_key("NEW", 60))
        )

    def make_reading(index: int) -> Record:
        return {
            "record_id": f"INV{index}",
            "product_id": pick("P0", "P1", pick_skewed_key("P", 12)),
            "warehouse_id": pick("W0", pick_skewed_key("W", 6)),
            "snapshot_date": day(rng.randrange(250, 560)),
            "stock_level": pick(-5, 0, 0, 0, 5, 15, 19, 20, 25, 150, 151, 900),
            "optimal_stock_level": pick(0, 100, 100),
            "reorder_point": pick(0, 20, 20),
            "daily_demand_units": pick(-1, 0, 0, 2, 5, 10),
            "daily_receipt_units": pick(0, 40),
        }

    def make_movement(index: int) -> Record:
        return {
            "movement_id": index,
            "moved_at": datetime(2024, 2, 10)
            + timedelta(days=rng.randrange(40), microseconds=pick(0, -1)),
            "product_id": pick_skewed_key("P", 5),
            "warehouse_id": pick_skewed_key("W", 6),
            "movement_type": pick(
                "opening", "demand", "demand", "demand", "receipt", "receipt", "Demand"
            ),
            "units": rng.randrange(-20, 40),
        }

    def add_noise(
        table_name: str, records: list[Record], duplicates: bool = False
    ) -> list[Record]:
        protected = {
            SCHEMAS[table_name].names[0],
            "shipment_id",
            "updated_at",
            *_NOT_NULL_COLUMNS,
        }
        rows = [
            {
                k: v if k in protected or rng.random() > 0.04 else None
                for k, v in row.items()
            }
            for row in records
        ]
        if duplicates:
            rows += rng.sample(rows, len(rows) // 10) + [rng.choice(rows)] * (
                len(rows) // 2
            )
        return rng.sample(rows, len(rows))

    return {
        "suppliers": add_noise("suppliers", [make_supplier(n) for n in range(40)]),
        "products": add_noise("products", [make_product(n) for n in range(12)]),
        "warehouses": add_noise("warehouses", [make_warehouse(n) for n in range(6)]),
        "disruption_events": add_noise(
            "disruption_events", [make_event(n) for n in range(14)]
        ),
        "shipments": add_noise(
            "shipments", [make_shipment(f"SHP{n}") for n in range(700)], duplicates=True
        ),
        "dispatches": add_noise(
            "dispatches",
            [make_shipment(f"SHP{n}") for n in range(680, 980)],
            duplicates=True,
        ),
        "shipment_updates": add_noise(
            "shipment_updates", [make_update(n) for n in range(250)], duplicates=True
        ),
        "inventory": add_noise(
            "inventory", [make_reading(n) for n in range(2500)], duplicates=True
        ),
        "stock_movements": add_noise(
            "stock_movements", [make_movement(n) for n in range(400)], duplicates=True
        ),
    }
