"""Command-line interface with one subcommand per job. A job's keyword-only parameters become its options."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from chartloom.inference import Backend, ClientBackend, RuleBackend
from chartloom.inference.service import URL_SETTING, get_configured_client
from chartloom.plans.registry import JOBS
from chartloom.session import build_session

SPECIAL_OPTIONS = {
    "backend": {"choices": ["replay", "rules", "service"], "default": "replay"},
    "cues": {"nargs": "+"},
    "on_error": {"choices": ["record", "raise"]},
    "patients": {"nargs": "+"},
}
CONVERTERS = {int: int, float: float, datetime: datetime.fromisoformat}


def _get_keyword_params(job: Callable) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(job).parameters.values()
        if param.kind is param.KEYWORD_ONLY
    ]


def _get_converter(default: object) -> Callable[[str], object]:
    """Return an option converter for the type of `default`. Numeric and datetime options parse "none" as None."""
    convert = CONVERTERS.get(type(default))

    def value(text: str) -> object:
        return None if text == "none" else convert(text)

    return value if convert else str


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="chartloom", description="Extract and score diagnosis codes on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        command = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        command.set_defaults(function=job)
        command.add_argument(
            "data_dir",
            help="the input tables: FOLDER or catalog:DATABASE, then maybe +store:FOLDER",
        )
        command.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="how many rows to print",
        )
        command.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the whole result to a new Parquet folder instead",
        )
        command.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="a Spark setting",
        )
        for param in _get_keyword_params(job):
            settings = {
                "default": param.default,
                "type": _get_converter(param.default),
                "help": "default: %(default)s",
            }
            settings |= SPECIAL_OPTIONS.get(param.name, {})
            command.add_argument(f"--{param.name.replace('_', '-')}", **settings)
    return parser


def _create_backend(spark: SparkSession, name: str) -> Backend | None:
    if name == "service":
        client = get_configured_client(spark)
        if client is None:
            raise SystemExit(
                f"--backend service needs the Spark setting {URL_SETTING}."
            )
        return ClientBackend(client)
    return RuleBackend() if name == "rules" else None


def run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = args.function
    options = {
        param.name: getattr(args, param.name) for param in _get_keyword_params(job)
    }
    if "backend" in options:
        options["backend"] = _create_backend(spark, options["backend"])
    return job(spark, args.data_dir, **options)


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    jobs: Mapping[str, Callable] = JOBS,
) -> None:
    args = build_parser(jobs).parse_args(argv)
    settings = dict(entry.split("=", 1) for entry in args.conf)
    result = run_job(spark or build_session(settings=settings), args)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=60)
