"""Tests for query plan properties that matter on large and skewed data."""

import re

import pytest
from pyspark.sql.functions import col, spark_partition_id, when, xxhash64
from quayside.operators import views
from quayside.operators.joining import join_lookup
from quayside.plans import catalog, delivery, impact, inventory, suppliers
from quayside.session import session_settings
from quayside.sources.tables import Tables
from tests.building import day, make_shipment, supplier, table, values, write_tables
from tests.comparing import assert_same_table

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir, plan_of):
    plan = plan_of(delivery.quarterly_otd(spark, small_dir))
    assert "EqualTo(status,Delivered)" in plan
    assert "GreaterThanOrEqual(ship_date,2023-01-01)" in plan
    assert (
        "ReadSchema: struct<ship_date:date,shipment_value_usd:double,is_delayed:boolean,status:string>"
        in plan
    )


@pytest.mark.parametrize(
    "job",
    [delivery.worst_delays, suppliers.supplier_portfolio, inventory.inventory_view],
)
def test_unbounded_tables_are_not_force_broadcast(spark, small_dir, plan_of, job):
    broadcast_inputs = re.findall(
        r"\) BroadcastExchange\nInput \[\d+\]: \[(.*)\]", plan_of(job(spark, small_dir))
    )
    assert {re.sub(r"#\w+", "", columns) for columns in broadcast_inputs} == {
        "_key_hash, _parts"
    }


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_supplier_ranking_excludes_block_bounds_from_exchanges(
    spark, tmp_path, plan_of, broadcast_limit
):
    data_dir = write_tables(
        tmp_path,
        shipments=[make_shipment(supplier_id="S1")],
        suppliers=[supplier("S1")],
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        plan = plan_of(catalog.adhoc_sql_query(spark, data_dir))
    exchange_inputs = re.findall(
        r"\) (?:Broadcast)?Exchange\nInput \[\d+\]: \[(.*)\]", plan
    )
    assert exchange_inputs
    assert not [columns for columns in exchange_inputs if "bounds" in columns]


def test_worst_delays_uses_single_lazy_plan(spark, small_dir, plan_of):
    plan = plan_of(delivery.worst_delays(spark, small_dir))
    assert "TakeOrderedAndProject" in plan
    assert "ExistingRDD" not in plan


def test_daily_readings_scan_once_and_deduplicate_before_shuffle(
    spark, small_dir, plan_of
):
    plan = plan_of(inventory.stockout_streaks(spark, small_dir))
    assert plan.count("inventory.parquet") == 1
    assert "row_number(), 1, Partial" in plan


def test_year_over_year_pushes_down_date_filter(spark, small_dir, plan_of):
    assert "GreaterThanOrEqual(ship_date,2023-01-01)" in plan_of(
        delivery.year_over_year(spark, small_dir)
    )


def test_latest_inventory_applies_window_group_limit_before_shuffle(
    spark, small_dir, plan_of
):
    assert "row_number(), 1, Partial" in plan_of(
        inventory.latest_inventory(spark, small_dir)
    )


@pytest.mark.parametrize(("hot_key", "how"), [(0, "inner"), (None, "left")])
def test_lookup_join_spreads_hot_key_across_partitions_without_aqe(spark, hot_key, how):
    df = spark.range(30_000).withColumn(
        "key", when(col("id") % 3 == 0, hot_key).otherwise(col("id") % 5000)
    )
    lookup_df = spark.range(5000).select(
        col("id").alias("key"), (col("id") * 2).alias("twice")
    )
    with session_settings(
        spark,
        {"spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.enabled": "false"},
    ):
        joined_df = join_lookup(df, lookup_df, "key", "id", how)
        assert_same_table(joined_df, df.join(lookup_df, "key", how))
        assert (
            max(values(joined_df.groupBy(spark_partition_id()).count(), "count")) < 3000
        )


def test_costs_are_aggregated_before_supplier_join(spark, small_dir, plan_of):
    plan = plan_of(impact.cost_of_delay_by_supplier(spark, small_dir))
    shuffle_inputs = re.findall(
        r"Input \[\d+\]: (.*)\nArguments: hashpartitioning\(supplier_id", plan
    )
    assert shuffle_inputs
    assert not any("shipment_value_usd" in columns for columns in shuffle_inputs)


def test_aqe_splits_skewed_supplier_join(spark, plan_of):
    supplier_id = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5000).cast("string")
    shipments_df = spark.range(300_000, numPartitions=8).select(
        xxhash64("id"), supplier_id.alias("supplier_id")
    )
    suppliers_df = spark.range(5000).select(
        col("id").cast("string").alias("supplier_id")
    )
    skew_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    with session_settings(spark, skew_conf):
        joined_df = views.with_supplier(shipments_df, suppliers_df)
        assert joined_df.toArrow().num_rows == 300_000
        assert "skew=true" in plan_of(joined_df)


def test_date_partitioned_table_round_trips_and_prunes_partitions(
    spark, tmp_path, plan_of
):
    shipments_df = table(
        spark,
        "shipments",
        [make_shipment(ship_date=day(offset)) for offset in (-1, 0, 400)],
    )
    shipments_df.write.partitionBy("ship_date").parquet(
        str(tmp_path / "shipments.parquet")
    )
    assert_same_table(Tables(spark, str(tmp_path))["shipments"], shipments_df)
    plan = plan_of(delivery.quarterly_otd(spark, str(tmp_path)))
    assert re.search(r"PartitionFilters: .*ship_date#\d+ >= 2023", plan)
