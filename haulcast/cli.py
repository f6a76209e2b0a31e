"""Command-line interface: ``python -m haulcast <job> --data FOLDER --output FOLDER``.

Each job in :mod:`haulcast.plans` is exposed as a subcommand, with its keyword-only parameters as options.
"""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from haulcast.deliveries.arrivals import TimeLike
from haulcast.deliveries.ingest import load_exports
from haulcast.errors import HaulcastError, InputError, ValidationError
from haulcast.evaluation import score_log
from haulcast.evaluation.scoring import score
from haulcast.functions.times import as_utc_datetime
from haulcast.plans import (
    deliveries,
    evaluation,
    forecasts,
    ingestion,
    models,
    orders,
    streams,
)
from haulcast.session import build_session
from haulcast.sources import files
from haulcast.sources.csv_tables import read_csv
from haulcast.sources.dataset import Dataset, read_table
from haulcast.sources.schemas import ID_HEADER
from haulcast.sources.sinks import write_table


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the plan modules, keyed by name."""
    return {
        name: job
        for module in (
            deliveries,
            ingestion,
            orders,
            evaluation,
            forecasts,
            models,
            streams,
        )
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status: 1 if the input or the forecast was rejected."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("haulcast").setLevel(logging.INFO)
    session = spark or build_session()
    try:
        arguments.run(session, arguments)
    except HaulcastError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    finally:
        if spark is None:
            files.clear_scratch(session)
    return 0


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job = discover_jobs()[arguments.command]
    options = {
        name: getattr(arguments, name)
        for name in list(inspect.signature(job).parameters)[2:]
    }
    result = job(
        spark, Dataset(spark, arguments.data, dict(arguments.table)), **options
    )
    if arguments.output_dir and "output_dir" not in options:
        result = write_table(result, f"{arguments.output_dir}/{arguments.command}")
    result.show(arguments.show, truncate=40)


def _score_files(spark: SparkSession, arguments: argparse.Namespace) -> None:
    solution, submission = (
        (
            spark.read.parquet(path)
            if path.rstrip("/").endswith(".parquet")
            else read_csv(spark, path)
        )
        for path in (arguments.solution, arguments.submission)
    )
    print(score(solution, submission, arguments.id_column))


def _log_submission(spark: SparkSession, arguments: argparse.Namespace) -> None:
    log = score_log.open_log(spark, arguments.output)
    solution = read_table(spark, arguments.solution, "solution")
    results = score_log.record_files(
        log, solution, arguments.submission, arguments.name, arguments.note
    )
    for result in results.collect():
        if result.status != "ok":
            raise ValidationError(result.status, result.reason)
        print(result.score)


def _load_exports(spark: SparkSession, arguments: argparse.Namespace) -> None:
    path = f"{arguments.output}/normalised_receivals.parquet"
    if any(len(export) > 2 for export in arguments.export):
        raise InputError(
            "--export takes one path and at most one pattern. Put a pattern with spaces in quotes."
        )
    stored = load_exports(
        spark,
        [(*export, None)[:2] for export in arguments.export],
        path,
        strict=arguments.strict,
    )
    stored.groupBy("export_no", "time_status").count().show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="haulcast", description="Delivery analytics and forecast evaluation."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)

    score_parser = subparsers.add_parser(
        "score", help="Print the score of one submission, or why it is rejected."
    )
    score_parser.add_argument(
        "solution", help="CSV or Parquet path with the id column and weight"
    )
    score_parser.add_argument(
        "submission", help="CSV or Parquet path with the id column and predicted_weight"
    )
    score_parser.add_argument(
        "--id-column", default=ID_HEADER, help="default: %(default)s"
    )
    score_parser.set_defaults(run=_score_files)

    log_parser = subparsers.add_parser(
        "log",
        help="Score one submission and enter it in the score log, even if rejected.",
    )
    log_parser.add_argument(
        "solution", help="CSV or Parquet path with the id column and weight"
    )
    log_parser.add_argument("submission", help="a CSV file, or a folder of them")
    log_parser.add_argument(
        "--name",
        required=True,
        help="such as sub_2015-01-23_trees, which gives day and model family",
    )
    log_parser.add_argument("--note", help="what was tried")
    log_parser.add_argument(
        "--output",
        required=True,
        metavar="FOLDER",
        help="the folder that holds the log",
    )
    log_parser.set_defaults(run=_log_submission)

    load_parser = subparsers.add_parser(
        "load_exports", help="Load plain or compressed receival exports into one table."
    )
    load_parser.add_argument(
        "--export",
        nargs="+",
        action="append",
        required=True,
        metavar=("PATH", "TIME_PATTERN"),
    )
    load_parser.add_argument(
        "--strict", action="store_true", help="fail on a malformed time"
    )
    load_parser.add_argument(
        "--output",
        required=True,
        metavar="FOLDER",
        help="where to store the normalised table",
    )
    load_parser.set_defaults(run=_load_exports)

    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        _add_job_options(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )
    return parser


def _add_job_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    parser.add_argument("--data", metavar="FOLDER", help="the data folder")
    parser.add_argument(
        "--table",
        metavar="NAME=PATH",
        type=_name_and_path,
        action="append",
        default=[],
        help="one table's own path",
    )
    parser.add_argument(
        "--output",
        dest="output_dir",
        metavar="FOLDER",
        help="where to store the outputs",
    )
    parser.add_argument(
        "--show",
        metavar="ROWS",
        type=int,
        default=20,
        help="how many result rows to print",
    )
    hints = get_type_hints(job)
    for name, param in inspect.signature(job).parameters.items():
        if param.kind is param.KEYWORD_ONLY:
            flag = "--" + name.replace("_", "-")
            parser.add_argument(
                flag,
                default=param.default,
                help="default: %(default)s",
                **_reader(hints[name]),
            )
    parser.set_defaults(run=_run_job)


def _name_and_path(text: str) -> tuple[str, str]:
    name, path = text.split("=", 1)
    return name, path


def _reader(hint: Any) -> dict[str, Any]:
    """Return the ``add_argument`` keyword arguments for a type hint. Model settings are parsed from JSON."""
    if hint is bool:
        return {"action": "store_true"}
    if get_origin(hint) is Sequence:
        return {"nargs": "+", **_reader(*get_args(hint))}
    if dataclasses.is_dataclass(hint):
        return {"type": lambda text: hint(**json.loads(text)), "metavar": "JSON"}
    converters = {
        date: date.fromisoformat,
        TimeLike: as_utc_datetime,
        float | None: float,
        str | None: str,
    }
    return {"type": converters.get(hint, hint)}
