"""Tests that streaming results match batch results regardless of arrival order, batching and restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from quayside.plans import streams, streams_sql
from quayside.sources.snapshots import SnapshotTable
from quayside.sources.tables import Tables
from quayside.streaming import alerts
from quayside.streaming.sinks import upsert_stream
from tests.awkward import generate_edge_case_tables
from tests.building import make_shipment, update, values, write_tables
from tests.comparing import assert_same_table, run_sql

STREAM_SOURCES = {
    "stream_monthly_otd": "shipments",
    "stream_daily_stock_flow": "stock_movements",
    "stream_active_alerts": "shipment_updates",
    "stream_reorder_alerts": "inventory",
}


@pytest.mark.parametrize(("job", "feed"), STREAM_SOURCES.items())
def test_stream_matches_batch_with_out_of_order_files_across_restart(
    spark, tmp_path, job, feed
):
    tables = generate_edge_case_tables(seed=11)
    data_dir = write_tables(
        tmp_path / "data", products=tables["products"], warehouses=tables["warehouses"]
    )
    for parts in ((0, 1), (2, 0)):
        for part in parts:
            write_tables(tmp_path / "data", **{feed: tables[feed][part::3]})
        result_df = getattr(streams, job)(
            spark, data_dir, str(tmp_path / "out"), files_per_batch=1
        )
        assert_same_table(
            result_df, run_sql(getattr(streams_sql, job.upper()), data_dir)
        )
    assert any(
        (tmp_path / "out" / job / "progress").rglob("*.changelog")
    ), "the state is not in RocksDB"


def test_replay_of_written_but_uncommitted_batch_is_idempotent(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(
        tmp_path / "data", shipments=[make_shipment(), make_shipment()]
    )
    apply_changes = SnapshotTable.apply_changes

    def write_then_fail(*args, **kwargs):
        apply_changes(*args, **kwargs)
        raise RuntimeError("stopped after the write")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(SnapshotTable, "apply_changes", write_then_fail)
        streams.stream_monthly_otd(spark, data_dir, str(tmp_path))

    assert values(
        streams.stream_monthly_otd(spark, data_dir, str(tmp_path)),
        "year_month",
        "total",
    ) == [("2023-01", 2)]


def test_running_stream_clears_alert_and_ignores_stale_update(spark, tmp_path):
    def write_update(update_id, hour, status):
        record = update(update_id, "A", hour, status=status, is_delayed=True)
        return write_tables(tmp_path / "data", shipment_updates=[record])

    def get_active_alerts():
        sink.query.processAllAvailable()
        return values(sink.read(), "update_id")

    updates_df = Tables(spark, write_update(1, 5, "In Transit")).stream(
        "shipment_updates"
    )
    changes_df = alerts.flag_delayed_in_transit(updates_df)
    sink = upsert_stream(
        changes_df,
        str(tmp_path / "out"),
        ["shipment_id"],
        alerts.IS_ALERT,
        interval="100 milliseconds",
    )
    try:
        assert get_active_alerts() == [1]
        write_update(2, 7, "Delivered")
        assert get_active_alerts() == []
        write_update(3, 6, "In Transit")
        assert get_active_alerts() == []
    finally:
        sink.query.stop()
