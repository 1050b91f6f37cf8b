"""Tests for output and staging locations, and for the tables that jobs publish."""

import json
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from quayside import folders
from quayside.cli import JOBS
from quayside.plans.causes import root_cause_summary
from quayside.sources.outputs import FORMATS, Output, write_table
from quayside.sources.snapshots import SnapshotTable
from quayside.workspace import discarding_staged, get_shared_folder, stage_as_parquet
from tests.building import make_df, values
from tests.comparing import assert_same_table

EXPECTED_OUTPUTS = {
    "data_quality_audit": "category_shares delay_distribution expected_nulls histograms missing_values scorecard",
    "delay_exploration": "delay_severity_by_cause mode_cost_tradeoff monthly_delays tier_region_heatmap",
    "kpi_deep_dive": "headline_cards quarterly_otd",
    "business_impact_report": "current_cost inputs remedies scenarios",
    "executive_overview": "events kpis modes monthly_trend route_heatmap",
    "root_cause_summary": "correlations delay_drivers delay_pareto monthly_inventory_health stockout_ttest",
}


@pytest.mark.parametrize("file_format", FORMATS)
def test_write_table_round_trips_and_overwrites(spark, tmp_path, file_format):
    texts = [None, "", " padded ", 'a, "b"', "two\nlines", "back\\slash", "São → 工房"]
    rows = [
        (text, i, i / 7, date(2024, 2, 29), i % 2 == 0) for i, text in enumerate(texts)
    ]
    source_df = make_df(
        spark,
        "text string, n int, x double, d date, flag boolean",
        [*rows, ("only", *[None] * 4)],
    )
    write_table(source_df.limit(1), str(tmp_path / "table"), file_format)
    assert_same_table(
        write_table(source_df, str(tmp_path / "table"), file_format), source_df
    )


@pytest.mark.parametrize("job", EXPECTED_OUTPUTS)
def test_job_publishes_all_expected_tables(spark, awkward_dir, tmp_path, job):
    JOBS[job](spark, awkward_dir, str(tmp_path))
    output = Output.of(spark, str(tmp_path), job)
    assert [
        name for name in EXPECTED_OUTPUTS[job].split() if output.read(name).isEmpty()
    ] == []


def test_summary_is_overwritten_with_single_json_record(spark, empty_dir, tmp_path):
    for year in (2030, 2031):
        root_cause_summary(
            spark, empty_dir, str(tmp_path), analysis_date=date(year, 1, 1)
        )
    (file,) = (tmp_path / "root_cause_summary" / "summary.json").glob("part-*")
    assert json.loads(file.read_text()) == {
        "analysis_date": "2031-01-01",
        "total_shipments": 0,
        "overall_otd_rate_pct": None,
        "avg_delay_days": None,
        "top_cause": None,
    }


def make_keyed_df(spark, *pairs):
    return make_df(spark, "k string, n int", list(pairs))


def make_snapshot_table(spark, path, num_buckets):
    return SnapshotTable(
        spark, str(path), make_keyed_df(spark).schema, ["k"], num_buckets
    )


def test_snapshot_table_ignores_uncommitted_write_and_retains_two_versions_across_runs(
    spark, tmp_path
):
    assert make_snapshot_table(spark, tmp_path, 1).read().isEmpty()
    make_snapshot_table(spark, tmp_path, 1).apply_changes(
        make_keyed_df(spark, ("a", 1), ("b", 1))
    )
    make_keyed_df(spark, ("half", 1)).write.parquet(
        str(tmp_path / "rows/_bucket=0/_slot=0")
    )
    (tmp_path / "manifest-0").mkdir()
    assert values(make_snapshot_table(spark, tmp_path, 1).read(), "k") == ["a", "b"]

    for change, expected_keys in (
        (("a", 0), ["b"]),
        (("b", 0), []),
        (("b", 2), ["b"]),
        (("c", 3), ["b", "c"]),
    ):
        make_snapshot_table(spark, tmp_path, 1).apply_changes(
            make_keyed_df(spark, change), keep=col("n") > 0
        )
        assert (
            values(make_snapshot_table(spark, tmp_path, 1).read(), "k") == expected_keys
        )
    assert len(list(tmp_path.rglob("*.parquet"))) == 2


def test_single_key_upsert_rewrites_one_bucket(spark, tmp_path):
    table = make_snapshot_table(spark, tmp_path, 8)
    table.apply_changes(make_keyed_df(spark, *[(f"key{i}", 1) for i in range(100)]))
    files_before = set(tmp_path.rglob("*.parquet"))
    table.apply_changes(make_keyed_df(spark, ("key7", 2)))
    assert (
        len(files_before),
        len(set(tmp_path.rglob("*.parquet")) ^ files_before),
    ) == (8, 1)
    assert values(table.read(), "n") == [1] * 99 + [2]


def test_staging_writes_to_configured_checkpoint_dir(spark):
    (file,) = stage_as_parquet(spark.range(1, numPartitions=1), "probe").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_cleanup_deletes_only_files_staged_inside_context(spark):
    (outer_file,) = stage_as_parquet(
        spark.range(1, numPartitions=1), "before"
    ).inputFiles()
    with discarding_staged(spark):
        (inner_file,) = stage_as_parquet(
            spark.range(1, numPartitions=1), "within"
        ).inputFiles()
    assert (folders.exists(spark, outer_file), folders.exists(spark, inner_file)) == (
        True,
        False,
    )


def test_cluster_with_local_warehouse_dir_requires_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=pytest.fail
    )
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        get_shared_folder(
            SimpleNamespace(
                sparkContext=context, conf={"spark.sql.warehouse.dir": "file:/data"}
            )
        )


def test_shared_folder_falls_back_to_warehouse_dir():
    dirs = [None]
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": "hdfs:///warehouse"}
    )
    assert get_shared_folder(session).startswith("hdfs:///warehouse/")


@pytest.mark.parametrize(
    ("job", "name", "alone"),
    [
        ("data_quality_audit", "histograms", "value_histograms"),
        ("data_quality_audit", "delay_distribution", "delay_distribution"),
        ("delay_exploration", "delay_severity_by_cause", "delay_severity_by_cause"),
        ("executive_overview", "modes", "mode_cost_tradeoff"),
        ("root_cause_summary", "delay_pareto", "delay_pareto"),
    ],
)
def test_rollup_report_matches_standalone_job(
    spark, awkward_dir, tmp_path, job, name, alone
):
    JOBS[job](spark, awkward_dir, str(tmp_path))
    assert_same_table(
        Output.of(spark, str(tmp_path), job).read(name), JOBS[alone](spark, awkward_dir)
    )
