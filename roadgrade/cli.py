"""Command-line interface: `python -m roadgrade JOB INPUT_DIR [--option VALUE ...]`.

Every public function in the job modules that takes a Spark session and an input directory and returns a DataFrame
is exposed as a job. Its remaining parameters become command-line options.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass, replace
from typing import Any

from pyspark.sql import DataFrame

from roadgrade.errors import InputError
from roadgrade.plans import (
    archive,
    cleaning,
    evaluation,
    features,
    ingestion,
    insights,
    profiling,
    risks,
    sampling,
    serving,
    studies,
    training,
)
from roadgrade.session import create_session
from roadgrade.sources.store import publish
from roadgrade.streaming import exports, feed, monitors

PREPARATION_MODULES = (ingestion, cleaning, archive, sampling, features)
MODELLING_MODULES = (training, serving, studies, evaluation)
REPORTING_MODULES = (insights, profiling, risks)
STREAMING_MODULES = (exports, feed, monitors)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions, keyed by name."""
    return {
        name: func
        for module in (
            *PREPARATION_MODULES,
            *MODELLING_MODULES,
            *REPORTING_MODULES,
            *STREAMING_MODULES,
        )
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__ and _is_job(func)
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and show the first rows of its result."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    job = discover_jobs()[options.pop("job")]
    result_path = options.pop("result")
    n_rows_to_show = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        result_df = job(create_session(), **options)
    except InputError as error:
        parser.exit(1, f"{error}\n")
    (publish(result_df, result_path) if result_path else result_df).show(n_rows_to_show)


def _is_job(func: Callable) -> bool:
    signature = inspect.signature(func)
    takes_input_dir = list(signature.parameters)[:2] in (
        ["spark", "data_dir"],
        ["spark", "export_dir"],
    )
    return (
        takes_input_dir
        and signature.return_annotation == "DataFrame"
        and not func.__name__.startswith("_")
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="roadgrade", description="Run a job on road accident reports."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _, input_dir_param, *option_params = inspect.signature(job).parameters.values()
        subparser.add_argument(input_dir_param.name)
        for param in option_params:
            flag = "--" + param.name.replace("_", "-")
            subparser.add_argument(
                flag,
                type=_get_option_parser(param),
                default=param.default,
                help="default: %(default)s",
            )
        subparser.add_argument(
            "--result", metavar="PATH", help="also store the rows that the job returns"
        )
        subparser.add_argument(
            "--show",
            metavar="N",
            type=int,
            default=20,
            help="rows to print; default: %(default)s",
        )
    return parser


def _get_option_parser(param: inspect.Parameter) -> Callable[[str], Any]:
    """Return the parser for an option. Strings pass through unchanged; all other types are parsed as JSON."""
    if is_dataclass(param.default):
        return lambda text: replace(param.default, **json.loads(text))
    return str if param.annotation.startswith("str") else json.loads
