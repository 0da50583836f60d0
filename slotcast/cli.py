"""Run one job from the command line. Each of a job's parameters is an option."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import is_dataclass, replace
from datetime import date
from functools import partial
from types import UnionType
from typing import get_args, get_type_hints

from pyspark.sql import DataFrame

from slotcast.catalog import Job, jobs
from slotcast.session import start_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named job, then write its result or show the first rows."""
    options = vars(_build_parser().parse_args(argv))
    job, source, output_path, file_format = map(
        options.pop, ("job", "source", "result", "format")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("slotcast").setLevel(logging.INFO)

    result_df = job(start_session(f"slotcast {job.__name__}"), source, **options)
    if output_path:
        result_df.write.format(file_format).option("header", True).save(output_path)
    else:
        result_df.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="slotcast", description=__doc__)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in sorted(jobs().items()):
        description = inspect.getdoc(job)
        command = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        command.set_defaults(job=job)
        command.add_argument(
            "source", nargs="+", help="folders or namespaces of the input tables"
        )
        command.add_argument("--result", help="new folder to write the result to")
        command.add_argument(
            "--format", default="parquet", help="its format (default: parquet)"
        )
        _add_job_options(command, job)
    return parser


def _add_job_options(command: argparse.ArgumentParser, job: Job) -> None:
    hints = get_type_hints(job)
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        arg_types = (
            get_args(hints[name])
            if isinstance(hints[name], UnionType)
            else (hints[name],)
        )
        option = "--" + name.replace("_", "-")
        add_option = partial(command.add_argument, option, default=argparse.SUPPRESS)
        help_text = f"default: {parameter.default}".replace("%", "%%")
        if isinstance(parameter.default, date):
            # Require explicit dates: the job defaults only apply to the sample clinic's data.
            add_option(required=True, metavar="YYYY-MM-DD")
        elif bool in arg_types:
            add_option(action="store_true")
        elif scalar_types := [
            arg_type for arg_type in (str, int, float) if arg_type in arg_types
        ]:
            add_option(type=scalar_types[0], help=help_text)
        elif DataFrame not in arg_types:
            add_option(
                type=partial(_read_json, parameter.default),
                metavar="JSON",
                help=help_text,
            )


def _read_json(default: object, text: str) -> object:
    try:
        return _apply_overrides(default, json.loads(text))
    except (AttributeError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _apply_overrides(default: object, value: object) -> object:
    """Convert a JSON value to a job argument. For dataclasses, override only the given fields."""
    if is_dataclass(default):
        overrides = {
            name: _apply_overrides(getattr(default, name), override)
            for name, override in value.items()
        }
        return replace(default, **overrides)
    if isinstance(value, list):
        return tuple(_apply_overrides(None, item) for item in value)
    return value
