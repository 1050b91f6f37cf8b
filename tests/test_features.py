"""Tests for feature tables, feature encoding and train/test splits."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, desc

from quayside.ml import splits
from quayside.plans import delay_models, delay_models_sql
from tests.building import (
    day,
    make_df,
    make_delayed_shipment,
    make_product,
    supplier,
    table,
    values,
    warehouse,
    write_tables,
)
from tests.comparing import assert_same_table, run_sql


def test_shipment_features_with_zero_divisors_and_null_criticality(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        shipments=[
            make_delayed_shipment(2, quantity_units=0, planned_transit_days=0),
            make_delayed_shipment(2, shipment_value_usd=0.0),
        ],
        suppliers=[supplier(tier="tier 1")],
        products=[make_product(is_critical=None)],
        warehouses=[warehouse("W1"), warehouse("W2", region="Middle East")],
    )
    delay_features_df = delay_models.delay_features(spark, data_dir)
    assert values(delay_features_df, "value_per_kg", "freight_cost_ratio") == [
        (0, 5),
        (99, 0.1),
    ]
    assert set(
        values(
            delay_features_df,
            "product_is_critical",
            "supplier_tier_num",
            "ship_is_weekend",
        )
    ) == {(None, None, 1)}
    severity_features_df = delay_models.severity_features(spark, data_dir)
    assert values(
        severity_features_df,
        "freight_per_day",
        "product_is_critical",
        "is_high_risk_route",
    ) == [(1, 0, 1), (10, 0, 1)]


def test_time_split_leaves_gap_between_train_and_test(spark):
    dates_df = make_df(spark, "d date", [(day(offset),) for offset in (7, 8, 9, 10)])
    for gap_days, expected in (
        (0, "train train train test"),
        (2, "train score score test"),
    ):
        split_df = dates_df.withColumn(
            "split", splits.time_split("d", day(10), gap_days)
        )
        assert [name for _, name in values(split_df, "d", "split")] == expected.split()


def test_holdout_is_20_percent_and_deterministic_by_key(spark):
    split_df = spark.range(20_000).withColumn("split", splits.holdout_split("id"))
    assert split_df.filter(splits.in_split(splits.TEST)).count() == pytest.approx(
        4000, abs=230
    )
    assert_same_table(
        spark.range(20_000)
        .repartition(3)
        .withColumn("split", splits.holdout_split("id")),
        split_df,
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_folds_are_stratified_and_class_weights_are_balanced(spark, awkward_dir):
    rows = delay_models.stratified_folds(spark, awkward_dir).collect()
    train_query = f"SELECT shipment_id FROM ({delay_models_sql.DELAY_FEATURES}) WHERE split = 'train' ORDER BY 1"
    assert (
        sorted(row.shipment_id for row in rows)
        == run_sql(train_query, awkward_dir)["shipment_id"].to_pylist()
    )
    for label in (True, False):
        class_rows = [row for row in rows if row.is_delayed == label]
        fold_sizes = Counter(row.fold for row in class_rows)
        assert sorted(fold_sizes) == [0, 1, 2, 3, 4]
        assert max(fold_sizes.values()) - min(fold_sizes.values()) <= 1
        assert sum(row.class_weight for row in class_rows) == pytest.approx(
            len(rows) / 2
        )


def test_folds_depend_on_seed_not_row_order(spark):
    def assign_folds(input_df, seed):
        return values(
            splits.with_stratified_folds(input_df, "id", "label", seed=seed),
            "id",
            "fold",
        )

    df = spark.range(200).withColumn("label", col("id") < 50)
    assert assign_folds(df, 1) == assign_folds(df.orderBy(desc("id")).repartition(3), 1)
    assert assign_folds(df, 1) != assign_folds(df, 2)
