"""Command-line interface with one subcommand per job and options derived from its signature."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import datetime
from types import NoneType, UnionType
from typing import get_args

from touchline.catalog import Job, jobs
from touchline.plans.files.imports import process_folder
from touchline.plans.outcomes.presets import Preset, load_preset
from touchline.plans.outcomes.training import train_from_table
from touchline.plans.refresh.folder import refresh_folder
from touchline.plans.refresh.team_files import import_folder
from touchline.session import get_session
from touchline.sources.filesystem import Location
from touchline.sources.tables import save_csv, save_parquet

MAX_DISPLAY_ROWS = 20

# Parsers for parameter types that cannot be constructed directly from the argument string.
_ARGUMENT_PARSERS = {datetime: datetime.fromisoformat, Preset: load_preset}


def get_commands() -> dict[str, Job]:
    """Return all ``data_dir`` jobs plus the pipeline stages that read from other paths."""
    stages = process_folder, refresh_folder, import_folder, train_from_table
    return jobs() | {stage.__name__: stage for stage in stages}


def build_parser(offered: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="touchline", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in (offered or get_commands()).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit names one"
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to this new path"
        )
        subparser.add_argument(
            "--csv", action="store_true", help="save as CSV, not Parquet"
        )
    return parser


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name)
        return
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        (param_type,) = (
            member for member in get_args(param_type) if member is not NoneType
        )
    if param_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif type_args := get_args(param_type):
        kwargs = {"nargs": "*", "type": type_args[0]}
    else:
        kwargs = {"type": _ARGUMENT_PARSERS.get(param_type, param_type)}
    option = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    help_text = (
        None if default is None else f"default: {getattr(default, 'name', default)}"
    )
    parser.add_argument(option, default=default, help=help_text, **kwargs)


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Job] | None = None
) -> None:
    """Run the selected job, optionally save its result, and show the first rows."""
    offered = offered or get_commands()
    arguments = vars(build_parser(offered).parse_args(argv))
    name, master, path, as_csv = (
        arguments.pop(key) for key in ("job", "master", "save", "csv")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("touchline").setLevel(logging.INFO)

    spark = get_session(master)
    if path is not None and Location(spark, path).exists():
        raise SystemExit(f"{path} already exists")
    result_df = offered[name](spark, **arguments)
    if path is not None:
        result_df = (
            save_csv(result_df, path) if as_csv else save_parquet(result_df, path)
        )
    result_df.show(MAX_DISPLAY_ROWS)
