"""Tests for stock reports against hand-calculated results."""

from quayside.operators import bookings, stock_history
from tests.building import day, make_movement, reading, make_series, table, values


def readings(spark, records):
    return stock_history.get_daily_readings(table(spark, "inventory", records))


def test_daily_readings_keep_latest_valid_reading_per_day(spark):
    duplicates = [reading(0, 5), reading(0, 6), reading(0, None), reading(1, 7)] * 2
    inventory_df = table(
        spark,
        "inventory",
        [*duplicates, reading(0, 1, product_id="P2"), reading(0, 9, product_id=None)],
    )
    daily_df = stock_history.get_daily_readings(inventory_df)
    assert values(daily_df, "product_id", "stock_level") == [
        ("P1", 6),
        ("P1", 7),
        ("P2", 1),
    ]


def test_skewed_series_is_deduplicated_to_one_reading_per_day(spark, like_a_cluster):
    hot_key_rows = [reading(i % 3, i) for i in range(6000)]
    other_rows = [
        reading(offset, 1, product_id=f"Q{i}")
        for i in range(120)
        for offset in range(100)
    ]
    daily_df = stock_history.get_daily_readings(
        table(spark, "inventory", hot_key_rows + other_rows).repartition(4)
    )
    assert values(daily_df.filter("product_id = 'P1'"), "stock_level") == [
        5997,
        5998,
        5999,
    ]
    assert daily_df.count() == 12_003


def test_latest_readings_ignore_late_arriving_row_for_earlier_date(spark):
    inventory_df = table(
        spark, "inventory", [reading(5, 50, reorder_point=None), reading(4, 40)]
    )
    assert values(
        stock_history.get_latest_readings(inventory_df), "stock_level", "reorder_point"
    ) == [(50, None)]


def test_stockout_streak_spans_missing_days_but_ends_on_negative_stock(spark):
    rows = [reading(0, 0), reading(3, 0), reading(4, -1), reading(5, 0)]
    streaks_df = stock_history.find_stockout_streaks(readings(spark, rows))
    expected = [(day(0), day(3), 2), (day(5), day(5), 1)]
    assert (
        values(streaks_df, "stockout_start", "stockout_end", "stockout_days")
        == expected
    )


def test_trend_forecast_is_clamped_at_zero_and_requires_thirty_readings(spark):
    rows = make_series(500, *range(68, 9, -2)) + make_series(*[7] * 29, product_id="P2")
    forecast_df = stock_history.extrapolate_trends(
        stock_history.fit_trend_lines(readings(spark, rows)), horizon_days=6
    )
    assert values(forecast_df, "forecast_date", "forecast_stock") == [
        (day(31 + n), stock) for n, stock in enumerate([8, 6, 4, 2, 0, 0])
    ]


def test_days_of_supply(spark):
    def make_readings(product_id, stock, *demands):
        return [
            reading(n, stock, product_id=product_id, daily_demand_units=units)
            for n, units in enumerate(demands)
        ]

    rows = (
        make_readings("exact", 35, 1, 1, 1, 1, 1, 2)
        + make_readings("idle", 2, 0)
        + make_readings("long", 999, 1)
    )
    rows += make_readings("negative", -7, 2) + make_readings("unknown", 5, None)
    supply_df = stock_history.days_of_supply(readings(spark, rows))
    assert values(supply_df, "product_id", "days_of_supply", "supply_status") == [
        ("exact", 30, "Low"),
        ("idle", 20, "Low"),
        ("long", 90, "Healthy"),
        ("negative", -3, "Low"),
        ("unknown", None, None),
    ]


def test_ledger_does_not_backorder_unmet_demand_and_fills_date_gaps(spark):
    receipt = make_movement(2, "receipt", 4)
    rows = [
        make_movement(0, "demand", 8),
        receipt,
        receipt,
        make_movement(3, "demand", 1),
        make_movement(3, "opening", 5),
    ]
    rows += [make_movement(9, "Demand", 1), make_movement(9, "demand", None)]
    ledger_df = bookings.build_stock_ledger(table(spark, "stock_movements", rows))
    assert values(
        ledger_df, "ledger_date", "demand_units", "receipt_units", "stock_level"
    ) == [
        (day(0), 8, 0, 0),
        (day(1), 0, 0, 0),
        (day(2), 0, 4, 4),
        (day(3), 1, 0, 3),
    ]
