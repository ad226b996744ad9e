"""Command-line interface: ``python -m gradecast JOB SOURCE_DIR [options]``."""

import argparse
import inspect
import json
import logging
from collections.abc import Mapping, Sequence
from datetime import datetime
from types import UnionType
from typing import get_args, get_origin

from gradecast.jobs import JOBS
from gradecast.session import build_session, tune_shuffle_partitions
from gradecast.streaming.runner import TriggerSettings


def number(text: str) -> float:
    """Parse a number. Digit-only input gives an int, so integer importances keep their type."""
    return int(text) if text.isdecimal() else float(text)


_PARSERS = {datetime: datetime.fromisoformat, float: number}


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add a CLI option for a job parameter, parsed according to its type annotation."""
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        param_type = get_args(param_type)[0]
    if param_type is TriggerSettings:
        for setting in inspect.signature(TriggerSettings).parameters.values():
            _add_option(parser, setting)
        return
    if get_origin(param_type) is Sequence:
        (param_type,) = get_args(param_type)
        kwargs = {"type": _PARSERS.get(param_type, param_type), "nargs": "+"}
    elif get_origin(param_type) is Mapping:
        kwargs = {"type": json.loads, "metavar": "JSON"}
    else:
        kwargs = {"type": _PARSERS.get(param_type, param_type)}
    flag = "--" + parameter.name.replace("_", "-")
    parser.add_argument(
        flag, default=parameter.default, help="default: %(default)s", **kwargs
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gradecast", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("source_dir", help="the folder with the source tables")
        subparser.add_argument(
            "--save-result", metavar="DIR", help="store the result as Parquet"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = JOBS[options.pop("job")]
    result_dir = options.pop("save_result")
    if "pace" in inspect.signature(job).parameters:
        options["pace"] = TriggerSettings(
            options.pop("files_per_batch"), options.pop("interval")
        )

    logging.basicConfig(format="%(message)s")
    logging.getLogger("gradecast").setLevel(logging.INFO)
    spark = build_session()
    tune_shuffle_partitions(spark, options["source_dir"])
    result = job(spark, **options)
    if result_dir:
        result.write.parquet(result_dir)
    else:
        result.show(truncate=40)
