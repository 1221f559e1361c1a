"""Command-line interface: ``python -m crawlweave JOB DATA_DIR [options]``.

Options are generated from each job's function signature.
"""

import argparse
import inspect
import logging
import sys
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from crawlweave.catalog import JOBS
from crawlweave.mapping.config import UnknownMappingError
from crawlweave.operators.small_tables import TooManyRowsError
from crawlweave.plans.archiving import IncompleteArchiveError
from crawlweave.plans.backup import restore_tables
from crawlweave.session import build_session
from crawlweave.views import run_sql

log = logging.getLogger(__name__)

COMMANDS = {**JOBS, "restore": restore_tables, "sql": run_sql}

_ARG_PARSERS = {datetime: datetime.fromisoformat, date: date.fromisoformat}


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    param_type = (typing.get_args(parameter.annotation) or [parameter.annotation])[0]
    option = "--" + parameter.name.replace("_", "-")
    if parameter.default is inspect.Parameter.empty:
        parser.add_argument(parameter.name)
    elif param_type is bool:
        parser.add_argument(option, action="store_true")
    elif parameter.name == "out_dir":
        parser.add_argument(
            option, required=True, help="the folder of the job's tables"
        )
    elif parameter.name == "run_time":
        now = datetime.now(timezone.utc).replace(microsecond=0)
        parser.add_argument(
            option, type=_ARG_PARSERS[param_type], default=now, help="default: now"
        )
    else:
        parser.add_argument(
            option,
            type=_ARG_PARSERS.get(param_type, param_type),
            default=parameter.default,
            help="default: %(default)s",
        )


def _add_command(subparsers, name: str, job: Callable[..., DataFrame]) -> None:
    description = inspect.getdoc(job)
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        _add_parameter(parser, parameter)
    parser.add_argument(
        "--master", help="for example local[8]; leave it out under spark-submit"
    )
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result to a new Parquet folder instead of showing it",
    )
    parser.add_argument(
        "--show", metavar="ROWS", type=int, default=20, help="default: %(default)s"
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="crawlweave", description="Load and analyse crawled social-media posts."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="JOB", required=True)
    for name, job in COMMANDS.items():
        _add_command(subparsers, name, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    command, master, save_path, num_rows = (
        options.pop(name) for name in ("command", "master", "save", "show")
    )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("crawlweave").setLevel(logging.INFO)
    if "run_time" in options:
        log.info("run time: %s", options["run_time"].isoformat())
    try:
        result_df = COMMANDS[command](build_session(master), **options)
        if save_path:
            result_df.write.parquet(save_path)
        else:
            result_df.show(num_rows, truncate=40)
    except (
        AnalysisException,
        FileNotFoundError,
        IncompleteArchiveError,
        TooManyRowsError,
        UnknownMappingError,
    ) as error:
        sys.exit(f"crawlweave {command}: {str(error).strip().splitlines()[0]}")
