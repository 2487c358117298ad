"""Command-line interface. Each job function becomes a subcommand, and its parameters become options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from starmill.ledger import queries as ledger
from starmill.models import queries as models
from starmill.plans import nightly, operations
from starmill.quality import queries as quality
from starmill.reports import queries as reports
from starmill.session import build_session
from starmill.slices import ingest
from starmill.slices import queries as slices
from starmill.sources import queries as sources
from starmill.warehouse import queries as warehouse
from starmill.warehouse.model import TABLES, Table

JOB_MODULES = (
    nightly,
    operations,
    warehouse,
    slices,
    ingest,
    sources,
    quality,
    ledger,
    reports,
    models,
)


def discover_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Callable]:
    """Return the public functions defined in `modules` whose first parameter is `spark`, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        if next(iter(inspect.signature(function).parameters)) == "spark"
    }


def build_parser(
    today: date, modules: Sequence[ModuleType] = JOB_MODULES
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starmill", description="A sales and finance warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name.replace("_", "-"), help=summary, description=description
        )
        subparser.set_defaults(job=job)
        signature = inspect.signature(job)
        for param in list(signature.parameters.values())[1:]:
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}",
                **_build_argument_options(param, today),
            )
        if signature.return_annotation is DataFrame:
            subparser.add_argument(
                "--out",
                help="write the result to this new Parquet folder, in place of showing it",
            )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    options = vars(build_parser(date.today(), modules).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("out", None)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starmill").setLevel(logging.INFO)
    result = job(build_session(), **options)
    if output_path:
        result.write.parquet(output_path)
    elif isinstance(result, DataFrame):
        result.show(truncate=False)
    elif result is not None:
        print(result)


def _table(name: str) -> Table:
    tables = {table.name: table for table in TABLES}
    if name not in tables:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(tables)}")
    return tables[name]


def _build_argument_options(param: inspect.Parameter, today: date) -> dict:
    param_type = param.annotation
    if get_origin(param_type) is UnionType:
        param_type = get_args(param_type)[0]
    if param_type is bool:
        return {"action": "store_true"}
    options = {}
    if get_origin(param_type) is Sequence:
        (param_type,), options["nargs"] = get_args(param_type), "+"
    options["type"] = {date: date.fromisoformat, Table: _table}.get(
        param_type, param_type
    )
    if param.default is param.empty:
        return {**options, "required": True}
    default = {"as_of": today, "as_of_year": today.year}.get(param.name, param.default)
    return {
        **options,
        "default": default,
        "help": None if default is None else "default: %(default)s",
    }
