"""Command-line interface. Each job is exposed as a subcommand, with arguments derived from its signature."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.dates import Period
from quayside.operators.impact import Assumptions
from quayside.plans import (
    catalog,
    causes,
    dashboards,
    delay_models,
    delivery,
    impact,
    inventory,
    loading,
    quality,
    stock_models,
    streams,
    supplier_models,
    suppliers,
    training,
)
from quayside.session import build_session
from quayside.sources.outputs import FORMATS, write_table
from quayside.workspace import discarding_staged

_JOB_MODULES = (
    loading,
    catalog,
    quality,
    delivery,
    suppliers,
    inventory,
    causes,
    impact,
    dashboards,
    delay_models,
    supplier_models,
    stock_models,
    training,
    streams,
)

# A job is any public function defined in these modules whose first parameter is ``spark``.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _JOB_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and next(iter(inspect.signature(function).parameters)) == "spark"
}

_DATE_ARG = {"type": date.fromisoformat}
_JSON_ARG = {"type": json.loads, "metavar": "JSON"}
_LIST_ARG = {"nargs": "*"}
_INT_ARG = {"type": int}
_PERIOD_ARG = {"type": Period.parse, "metavar": "START/END"}
_TABLE_ARG = {"help": "path of a Parquet table"}

# argparse options for job parameters that are not plain strings.
ARGUMENTS: dict[str, dict[str, Any]] = {
    "analysis_date": _DATE_ARG,
    "assumed": {"type": Assumptions.from_json, "metavar": "JSON"},
    "batches": _INT_ARG,
    "categories": _LIST_ARG,
    "files_per_batch": _INT_ARG,
    "headings": _JSON_ARG,
    "levels": _LIST_ARG,
    "modes": _LIST_ARG,
    "pairs": _TABLE_ARG,
    "parameters": _JSON_ARG,
    "period": _PERIOD_ARG,
    "predictions": _TABLE_ARG,
    "regions": _LIST_ARG,
    "requests": _TABLE_ARG,
    "run_dates": _LIST_ARG | _DATE_ARG,
    "scores": _TABLE_ARG,
    "seed": _INT_ARG,
    "shipped": _PERIOD_ARG,
    "statuses": _LIST_ARG,
    "tiers": _LIST_ARG,
    "top": _INT_ARG,
    "use_history": {"action": argparse.BooleanOptionalAction},
    "warehouses": _LIST_ARG,
    "years": _LIST_ARG | _INT_ARG,
}


def _get_job_parameters(job_name: str) -> list[inspect.Parameter]:
    return list(inspect.signature(JOBS[job_name]).parameters.values())[1:]


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--master", help="Spark master; leave out under spark-submit"
    )
    common_parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark property",
    )
    common_parser.add_argument(
        "--save", metavar="FOLDER", help="write the result to FOLDER/<job>.<format>"
    )
    common_parser.add_argument(
        "--format", choices=FORMATS, default="parquet", help="the format for --save"
    )
    common_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )

    parser = argparse.ArgumentParser(
        prog="quayside", description="Shipment, supplier and stock analytics."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, parents=[common_parser], help=doc.splitlines()[0], description=doc
        )
        for parameter in _get_job_parameters(name):
            options = ARGUMENTS.get(parameter.name, {})
            if parameter.default is inspect.Parameter.empty:
                subparser.add_argument(parameter.name, **options)
            else:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    default=parameter.default,
                    **options,
                )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job and save or show its result."""
    job_kwargs = {}
    for parameter in _get_job_parameters(args.job):
        value = getattr(args, parameter.name)
        job_kwargs[parameter.name] = (
            spark.read.parquet(value) if parameter.annotation is DataFrame else value
        )
    with discarding_staged(spark):
        result_df = JOBS[args.job](spark, **job_kwargs)
        if args.save:
            write_table(result_df, f"{args.save}/{args.job}.{args.format}", args.format)
        else:
            result_df.show(args.rows, truncate=40)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run one job in its own Spark session."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("quayside").setLevel(logging.INFO)
    with build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    ) as spark:
        run(spark, args)
