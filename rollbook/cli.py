"""Run any job from the command line: ``python -m rollbook JOB --source FOLDER ...``.

Each job's parameters become CLI options, and its docstring becomes the help text.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame

from rollbook.plans import (
    activity,
    audit,
    changelog,
    conditional,
    examples,
    groups,
    history,
    pay,
    registry_session,
    removal_risk,
    repair,
    restore,
    roster,
    routines,
    scripts,
    sequences,
    sql_access,
    storage,
    students,
    undo,
    values,
)
from rollbook.scratch import scratch_space
from rollbook.session import build_session
from rollbook.sources.catalog import Catalog
from rollbook.sources.runs import write_table
from rollbook.streaming import changes, requests
from rollbook.tables import INPUT_TABLES, STORED_TABLES

_JOB_MODULES = (
    values,
    pay,
    groups,
    students,
    registry_session,
    conditional,
    repair,
    roster,
    changelog,
    storage,
    restore,
    undo,
    history,
    audit,
    sequences,
    activity,
    removal_risk,
    sql_access,
    routines,
    scripts,
    requests,
    changes,
    examples,
)

# Maps a parameter's type annotation to its argparse settings.
_OPTIONS: dict[str, dict[str, Any]] = {
    "Source": {"nargs": "+", "metavar": "FOLDER"},
    "str": {},
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": "store_true"},
    "date": {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    "Moment": {"metavar": "TIME"},
    "Sequence[Moment]": {"nargs": "+", "metavar": "TIME"},
    "Sequence[int]": {"nargs": "+", "type": int},
    "Sequence[Statement]": {"type": json.loads, "metavar": "JSON"},
    "Mapping[str, str]": {"type": json.loads, "metavar": "JSON"},
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find all public functions that take ``spark`` and ``source`` and return a DataFrame."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(function.__annotations__)[:2] == ["spark", "source"]
        and function.__annotations__["return"] == "DataFrame"
    }


def _is_required(parameter: inspect.Parameter) -> bool:
    """Return whether an option is required. ``target`` and timestamps are, even with a default."""
    is_timestamp = parameter.annotation in ("Moment", "Sequence[Moment]")
    return (
        parameter.default is parameter.empty
        or parameter.name == "target"
        or is_timestamp
    )


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="rollbook", description="Maintain a student registry."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=_is_required(parameter),
                default=argparse.SUPPRESS,
                **_OPTIONS[parameter.annotation.removesuffix(" | None")],
            )
        subparser.add_argument(
            "--output", help="write the result to this new folder as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="else print this many rows"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write or print its result."""
    options = vars(build_parser().parse_args(argv))
    job = discover_jobs()[options.pop("job")]
    output = options.pop("output")
    n_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rollbook").setLevel(logging.INFO)
    spark = build_session()
    catalog = Catalog(spark, options["source"])
    for spec in (*STORED_TABLES, *INPUT_TABLES):
        catalog.check_columns(spec)
    with scratch_space(spark):
        result_df = job(spark, **options)
        if output:
            write_table(result_df, output)
        else:
            result_df.show(n_rows, truncate=60)
