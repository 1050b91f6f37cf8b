"""Tests for delivery, transport and root-cause reports against hand-calculated results."""

import pytest

from quayside.operators import delivery, root_cause, transport, views
from quayside.plans.delivery import worst_delays
from tests.building import (
    collect_by_key,
    day,
    make_df,
    make_delayed_shipment,
    make_product,
    make_shipment,
    supplier,
    table,
    values,
    warehouse,
    write_tables,
)

WAREHOUSE_ROWS = [warehouse("W1"), warehouse("W2", region="Middle East")]


def shipments(spark, records):
    return table(spark, "shipments", records)


def make_enriched_shipments(spark, records):
    dimensions = (
        table(spark, "suppliers", [supplier()]),
        table(spark, "products", [make_product()]),
    )
    return views.with_shipment_context(
        shipments(spark, records),
        *dimensions,
        table(spark, "warehouses", WAREHOUSE_ROWS),
    )


def test_shipment_view_assigns_risk_levels_and_drops_unmatched_rows(spark):
    rows = [make_shipment(delay_days=days) for days in (None, 0, 1, 5, 15)] + [
        make_shipment(supplier_id="unknown")
    ]
    view_df = views.shipment_view(make_enriched_shipments(spark, rows))
    expected_levels = [
        (None, "NONE"),
        (0, "NONE"),
        (1, "LOW"),
        (5, "MEDIUM"),
        (15, "HIGH"),
    ]
    assert values(view_df, "delay_days", "delay_risk_level") == expected_levels
    assert set(values(view_df, "route", "fiscal_quarter")) == {
        ("Europe → Middle East", "FY2023-Q1")
    }


def test_quarterly_change_skips_quarters_without_deliveries(spark):
    q1_rows = [
        make_shipment(),
        make_delayed_shipment(3, shipment_value_usd=1_004_999.5),
        make_shipment(is_delayed=None),
        make_delayed_shipment(9, status="Lost"),
    ]
    report_df = delivery.quarterly_otd(
        shipments(spark, [*q1_rows, make_shipment(ship_date=day(300))])
    )
    assert values(report_df, *report_df.columns) == [
        ("FY2023-Q1", 3, 1, 1, 33.3, None, 1.01, 1.01),
        ("FY2023-Q4", 1, 1, 0, 100.0, 66.7, 0.0, 0.0),
    ]


def test_scorecard_is_null_and_kpis_are_zero_without_deliveries(spark):
    lost_df = shipments(spark, [make_shipment(status="Lost")])
    assert delivery.executive_scorecard(lost_df).first().overall_otd_rate_pct is None
    assert values(
        delivery.executive_kpis(lost_df), "otd_rate", "target_met", "avg_delay_days"
    ) == [(0, False, 0)]


def test_scorecard_rounds_half_up_and_kpis_round_half_even(spark):
    shipments_df = shipments(
        spark, [make_shipment()] + [make_delayed_shipment(1) for _ in range(15)]
    )
    assert (
        delivery.executive_scorecard(shipments_df).first().overall_otd_rate_pct == 6.3
    )
    assert delivery.executive_kpis(shipments_df).first().otd_rate == 6.2


def test_ytd_resets_in_january_but_rolling_mean_does_not(spark):
    rows = [
        make_delayed_shipment(1, ship_date=day(310)),
        make_shipment(ship_date=day(340)),
        make_delayed_shipment(1, ship_date=day(370)),
    ]
    trend = collect_by_key(
        delivery.monthly_delay_trend(shipments(spark, rows)), "year_month"
    )
    assert [
        trend[month].ytd_delayed_shipments
        for month in ("2023-11", "2023-12", "2024-01")
    ] == [1, 1, 1]
    assert trend["2024-01"].rolling_3m_delay_rate == pytest.approx(200 / 3)


def test_yoy_change_is_null_for_year_without_shipments(spark):
    report = delivery.year_over_year(
        shipments(spark, [make_shipment()]), 2022, 2023
    ).first()
    assert (report.otd_2022, report.otd_2023, report.otd_yoy_change) == (
        None,
        100,
        None,
    )


def test_zero_day_delay_counts_in_avg_delay_but_not_avg_positive_delay(spark):
    shipments_df = shipments(
        spark, [make_delayed_shipment(0), make_delayed_shipment(4)]
    )
    assert transport.rank_modes_by_delay(shipments_df).first().avg_delay_days == 2
    assert (
        transport.mode_cost_tradeoff(shipments_df).first().avg_positive_delay_days == 4
    )


def test_route_risk_matrix_requires_ten_shipments_per_lane(spark):
    rows = [make_shipment(transport_mode="Road")] * 9
    rows += [make_shipment(transport_mode=None)] * 6 + [
        make_delayed_shipment(2, transport_mode=None)
    ] * 4
    lanes_df = transport.build_route_risk_matrix(
        shipments(spark, rows), table(spark, "warehouses", WAREHOUSE_ROWS)
    )
    assert values(lanes_df, "transport_mode", "delay_rate_pct", "risk_level") == [
        (None, 40, "CRITICAL")
    ]


def test_carriers_at_benchmark_thresholds_are_on_par(spark):
    delay_counts = {"best": 23, "low": 24, "high": 36, "worst": 37}
    rows = [
        make_shipment(carrier_name=name, is_delayed=n < count)
        for name, count in delay_counts.items()
        for n in range(100)
    ]
    ratings = dict(
        values(
            transport.benchmark_carriers(shipments(spark, rows)),
            "carrier_name",
            "vs_benchmark",
        )
    )
    assert ratings == {
        "best": "OUTPERFORMING",
        "low": "ON PAR",
        "high": "ON PAR",
        "worst": "UNDERPERFORMING",
    }


def test_longest_delays_share_ranks_and_break_cutoff_ties_by_id(spark):
    rows = [
        make_delayed_shipment(days, shipment_id=key)
        for key, days in {"d": 5, "c": 5, "b": 9, "a": 9, "e": None}.items()
    ]
    longest_df = transport.get_longest_delays(
        make_enriched_shipments(spark, rows), top=3
    )
    assert values(
        longest_df, "shipment_id", "delay_rank", "estimated_delay_cost_usd"
    ) == [
        ("a", 1, 5),
        ("b", 1, 5),
        ("c", 3, 3),
    ]


def test_worst_delays_excludes_unmatched_suppliers_before_limit(spark, tmp_path):
    rows = [
        make_delayed_shipment(days, supplier_id="unknown") for days in range(50, 90)
    ] + [
        make_delayed_shipment(3),
        make_delayed_shipment(2),
        make_delayed_shipment(1),
    ] * 2
    data_dir = write_tables(
        tmp_path,
        shipments=rows,
        suppliers=[supplier()],
        products=[make_product()],
        warehouses=WAREHOUSE_ROWS,
    )
    assert values(worst_delays(spark, data_dir, top=2), "delay_days") == [2, 3]


def test_pareto_flags_vital_causes_up_to_eighty_percent(spark):
    rows = [
        make_delayed_shipment(50, disruption_cause="Strike"),
        make_delayed_shipment(30),
        make_delayed_shipment(20, disruption_cause=""),
        make_delayed_shipment(0, disruption_cause="x"),
    ]
    assert values(
        root_cause.delay_pareto(shipments(spark, rows)),
        "cumulative_pct",
        "cause_label",
        "is_vital",
    ) == [
        (50, "Strike", True),
        (80, "Internal / Unknown", True),
        (100, "", False),
    ]


def run_stockout_ttest(spark, disrupted, normal):
    rows = [(float(rate), True) for rate in disrupted] + [
        (float(rate), False) for rate in normal
    ]
    monthly_df = make_df(
        spark, "stockout_rate_pct double, is_disruption_month boolean", rows
    )
    return root_cause.run_disruption_stockout_ttest(monthly_df).first()


def test_ttest_matches_reference_values(spark):
    result = run_stockout_ttest(spark, [1, 2, 3], [4, 5, 6])
    assert (result.t_stat, result.p_value) == pytest.approx((-3.6742, 0.0213), abs=1e-4)
    assert result.significant


@pytest.mark.parametrize(
    ("disrupted", "normal"), [([], [1, 2, 3]), ([1], [2]), ([0.1, 0.1, 0.1], [7, 7])]
)
def test_ttest_is_null_for_insufficient_samples_or_zero_variance(
    spark, disrupted, normal
):
    result = run_stockout_ttest(spark, disrupted, normal)
    assert (result.t_stat, result.p_value, result.significant) == (None, None, False)
