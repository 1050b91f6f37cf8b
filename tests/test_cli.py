"""Tests for the CLI, session configuration and ad hoc SQL on named views."""

import inspect
import json
from pathlib import Path

import pytest

from quayside import cli
from quayside.plans import catalog, delivery
from quayside.session import session_settings
from tests.building import make_df, values


def run(spark, *argv):
    cli.run(spark, cli.build_parser().parse_args(argv))


def test_list_options_can_be_empty_or_omitted():
    parser = cli.build_parser()
    args = parser.parse_args(
        ["executive_overview", "data", "--years", "2023", "2024", "--regions"]
    )
    assert (args.years, args.regions, args.output_dir) == ([2023, 2024], [], None)


def test_every_non_string_parameter_has_argument_spec():
    for job in cli.JOBS.values():
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            assert (
                parameter.annotation in (str, str | None)
                or parameter.name in cli.ARGUMENTS
            )


def test_readme_documents_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [job for job in cli.JOBS if f"| `{job}` |" not in readme] == []


def test_prints_result_to_stdout(spark, small_dir, capsys):
    run(spark, "quarterly_otd", small_dir)
    assert "FY2024-Q4" in capsys.readouterr().out


def test_reads_table_argument_from_path_and_saves_result(spark, awkward_dir, tmp_path):
    make_df(
        spark, "supplier_a string, supplier_b string", [("S0", "S1")]
    ).write.parquet(str(tmp_path / "pairs"))
    run(
        spark,
        "compare_suppliers",
        awkward_dir,
        str(tmp_path / "pairs"),
        "--save",
        str(tmp_path),
        "--format",
        "json",
    )
    text = "".join(
        file.read_text()
        for file in (tmp_path / "compare_suppliers.json").glob("part-*")
    )
    assert json.loads(text)["supplier_b"] == "S1"


def test_rejects_unknown_job():
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["no_such_job", "data"])


def test_reads_reporting_period_from_session_config(spark, awkward_dir):
    period_config = {
        "spark.quayside.periodStart": "2023-07-01",
        "spark.quayside.periodEnd": "2023-12-31",
    }
    with session_settings(spark, period_config):
        assert values(delivery.quarterly_otd(spark, awkward_dir), "fiscal_quarter") == [
            "FY2023-Q3",
            "FY2023-Q4",
        ]
        assert (
            delivery.year_over_year(spark, awkward_dir).first().report_title
            == "2022 vs 2023 Comparison"
        )
        assert catalog.date_dimension(spark, awkward_dir).count() == 184


def test_adhoc_sql_queries_shipment_view_and_calendar_with_parameters(
    spark, awkward_dir
):
    query = """
        SELECT count(*) AS n FROM shipment_view JOIN calendar ON ship_date = date_id
        WHERE is_weekend AND origin_region = :region
    """
    row_count = (
        catalog.adhoc_sql_query(spark, awkward_dir, query, {"region": "Europe"})
        .first()
        .n
    )
    view_df = catalog.shipment_view(spark, awkward_dir)
    assert (
        row_count
        == view_df.filter("weekday(ship_date) > 4 AND origin_region = 'Europe'").count()
        > 0
    )
