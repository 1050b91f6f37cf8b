"""Tests for shipment store upserts, compaction and dispatch ingestion."""

import shutil

import pytest

from quayside.plans import loading
from quayside.sources.shipment_store import ShipmentStore
from quayside.sources.snapshots import read_snapshot
from tests.building import (
    day,
    make_dispatch,
    event,
    make_product,
    make_shipment,
    supplier,
    table,
    update,
    values,
    warehouse,
    write_tables,
)

UPDATES = [
    update(1, "A", hour=9, status="Lost"),
    update(2, "A", hour=9, status=None),
    update(3, "A", hour=8, status="Delayed"),
    update(4, "N", hour=1, status="In Transit"),
    update(5, "N", hour=2, status="Delayed"),
]
EXPECTED_MERGED_ROWS = [
    ("A", None, "updated", 2),
    ("B", "Delivered", "unchanged", None),
    ("N", "Delayed", "inserted", 5),
]


@pytest.fixture
def store(spark, tmp_path):
    initial_df = table(
        spark, "shipments", [make_shipment(shipment_id=key) for key in "ABB"]
    )
    return ShipmentStore(spark, str(tmp_path / "store")).initialise(initial_df)


def upsert(store, *indices):
    store.upsert(table(store.spark, "shipment_updates", [UPDATES[i] for i in indices]))


def read_store_rows(store):
    return values(store.read(), "shipment_id", "status", "merge_action", "update_id")


@pytest.mark.parametrize(
    "batches", [[(0, 1, 2, 3, 4, 4)], [(2, 3), (0,), (1, 4)], [(1, 4), (0, 1, 2, 3)]]
)
def test_upsert_is_independent_of_order_and_batching(store, batches):
    for batch in batches:
        upsert(store, *batch)
    assert read_store_rows(store) == EXPECTED_MERGED_ROWS


def test_replayed_batch_appends_nothing_to_change_log(spark, store):
    upsert(store, *range(5))
    upsert(store, *range(5))
    assert spark.read.parquet(f"{store.folder}/base-0/_log/changes").count() == 2


def test_read_ignores_duplicate_files_from_interrupted_write(store, tmp_path):
    upsert(store, *range(5))
    for file in list((tmp_path / "store/base-0/_log/changes").glob("*.parquet")):
        shutil.copy(file, file.with_name(f"again-{file.name}"))
    assert read_store_rows(store) == EXPECTED_MERGED_ROWS


def test_stale_updates_are_ignored_after_compaction(store):
    upsert(store, 1, 3)
    store.compact()
    upsert(store, 0, 2, 4)
    assert read_store_rows(store) == EXPECTED_MERGED_ROWS


def test_repeated_compaction_retains_two_versions_partitioned_by_month(spark, tmp_path):
    updates = [*UPDATES, update(9, "B", hour=1, ship_date=None)]
    data_dir = write_tables(
        tmp_path,
        shipments=[make_shipment(shipment_id=key) for key in "AB"],
        shipment_updates=updates,
    )
    for _ in range(2):
        monthly_df = loading.compact_shipment_store(spark, data_dir, data_dir)
        assert values(monthly_df, "ship_month", "shipments", "superseded_versions") == [
            ("(none)", 1, 1),
            ("2023-01", 2, 4),
        ]
    assert values(loading.compact_stored_shipments(spark, data_dir), "shipments") == [
        1,
        2,
    ]

    versions = sorted((tmp_path / loading.STORE).iterdir())
    assert [spark.read.parquet(str(version)).count() for version in versions] == [3, 3]
    assert all((version / "ship_month=2023-01").is_dir() for version in versions)
    with pytest.raises(FileNotFoundError):
        loading.compact_stored_shipments(spark, str(tmp_path / "mistyped"))


def test_interrupted_compaction_leaves_store_unchanged(spark, store):
    upsert(store, *range(5))
    table(spark, "shipments", [make_shipment()]).write.parquet(f"{store.folder}/base-1")
    assert read_store_rows(store) == EXPECTED_MERGED_ROWS
    store.compact()
    assert read_store_rows(store) == EXPECTED_MERGED_ROWS


def test_reingested_record_with_conflicting_values_is_quarantined(spark, tmp_path):
    dimensions = {
        "suppliers": [supplier()],
        "products": [make_product()],
        "warehouses": [],
        "disruption_events": [],
    }
    for quantity, expected_outcome in ((10, "loaded"), (11, "unique_id")):
        records = [
            make_dispatch(shipment_id="same"),
            make_dispatch(shipment_id="changed", quantity_units=quantity),
        ]
        data_dir = write_tables(
            tmp_path / f"delivery-{quantity}",
            dispatches=records,
            shipments=[],
            **dimensions,
        )
        outcomes_df = loading.ingest_dispatches(spark, data_dir, str(tmp_path))
        assert values(outcomes_df, "shipment_id", "outcome") == [
            ("changed", expected_outcome),
            ("same", "loaded"),
        ]
    assert values(
        ShipmentStore(spark, f"{tmp_path}/{loading.STORE}").read(), "quantity_units"
    ) == [10, 10]


def test_reingestion_adds_no_duplicates_and_releases_valid_records_from_quarantine(
    spark, tmp_path
):
    records = [
        make_dispatch(shipment_id="good", ship_date=day(15)),
        make_dispatch(shipment_id="taken"),
        make_dispatch(shipment_id="early", supplier_id="S2"),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        dispatches=records * 2,
        shipments=[make_shipment(shipment_id="taken")],
        suppliers=[supplier()],
        products=[make_product()],
        warehouses=[warehouse()],
        disruption_events=[event()],
    )
    store = ShipmentStore(spark, f"{tmp_path}/{loading.STORE}")

    def ingest():
        loading.ingest_dispatches(spark, data_dir, str(tmp_path))
        quarantined = values(
            read_snapshot(spark, f"{store.folder}/quarantine"), "shipment_id", "outcome"
        )
        return values(store.read(), "shipment_id"), quarantined

    assert ingest() == (
        ["good", "taken"],
        [("early", "known_supplier"), ("taken", "unique_id")],
    )
    write_tables(tmp_path / "data", suppliers=[supplier("S2")])
    assert ingest() == (["early", "good", "taken"], [("taken", "unique_id")])

    valid_row = store.read().filter("shipment_id = 'good'").first()
    assert (
        valid_row.shipment_value_usd,
        valid_row.actual_delivery_date,
        valid_row.disruption_cause,
    ) == (100, day(25), "Event E1")
