"""Command-line interface with one subcommand per job and one option per job parameter.

Dataclass and named tuple parameters expand to one option per field, e.g. ``--application-name``.
"""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass
from datetime import UTC, datetime
from importlib import import_module
from types import ModuleType, UnionType
from typing import get_args, get_origin

from changeloom import jobs
from changeloom.session import get_or_create_session
from changeloom.sinks.tables import Table


def discover_jobs(module: ModuleType) -> dict[str, Callable]:
    """Return the module's public functions that take a ``spark`` parameter, keyed by name."""
    return {
        name: job
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in inspect.signature(job).parameters
    }


def discover_all_jobs() -> dict[str, Callable]:
    """Return the jobs from every module in ``changeloom.jobs``, keyed by name."""
    modules = (
        f"{jobs.__name__}.{info.name}" for info in pkgutil.iter_modules(jobs.__path__)
    )
    return {
        name: job
        for mod in modules
        for name, job in discover_jobs(import_module(mod)).items()
    }


def build_parser(
    commands: Mapping[str, Callable] | None = None,
) -> argparse.ArgumentParser:
    """Build the parser for ``commands`` (default: all jobs), using docstrings as help text."""
    parser = argparse.ArgumentParser("changeloom", description="Run a job.")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in (commands or discover_all_jobs()).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        for parameter in _get_job_parameters(job):
            _add_options(subparser, parameter)
        subparser.add_argument(
            "--save", metavar="PATH", help="write the returned rows as a table"
        )
        subparser.add_argument(
            "--show", metavar="ROWS", type=int, help="print some returned rows"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, commands: Mapping[str, Callable] | None = None
) -> None:
    """Parse ``argv`` and run the selected job from ``commands`` (default: all jobs)."""
    commands = commands or discover_all_jobs()
    options = vars(build_parser(commands).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("changeloom").setLevel(logging.INFO)
    job = commands[options["job"]]
    spark = get_or_create_session(f"changeloom {options['job']}")
    result_df = job(spark, **_build_call_kwargs(options, job))
    if result_df is None:
        return
    if options["save"]:
        output_table = Table(spark, options["save"])
        output_table.replace(result_df)
        result_df = output_table.read()
    if options["show"] or not (options["save"] or options.get("destination")):
        result_df.show(options["show"] or 20)


def _get_job_parameters(func: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(func).parameters
    return [parameter for name, parameter in parameters.items() if name != "spark"]


def _is_option_group(annotation: object) -> bool:
    return is_dataclass(annotation) or hasattr(annotation, "_fields")


def _add_options(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    group = parser
    settings = {parameter.name: parameter}
    if _is_option_group(annotation := parameter.annotation):
        group = parser.add_argument_group(parameter.name, inspect.getdoc(annotation))
        settings = {
            f"{parameter.name}_{setting.name}": setting
            for setting in _get_job_parameters(annotation)
        }
    for name, setting in settings.items():
        has_scalar_default = isinstance(setting.default, str | int | float | datetime)
        group.add_argument(
            f"--{name.replace('_', '-')}",
            required=setting.default is setting.empty,
            default=argparse.SUPPRESS,
            help=f"default: {setting.default}" if has_scalar_default else None,
            **_get_argparse_kwargs(setting.annotation),
        )


def _get_argparse_kwargs(annotation: object) -> dict[str, object]:
    """Return the ``add_argument`` keyword arguments for a type annotation."""
    origin = get_origin(annotation)
    if origin is UnionType:
        return _get_argparse_kwargs(get_args(annotation)[0])
    if origin is Sequence:
        return {"nargs": "+", **_get_argparse_kwargs(get_args(annotation)[0])}
    if origin is Mapping:
        return {"nargs": "+", "type": _pair, "metavar": "NAME=VALUE"}
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    return {"type": _instant if annotation is datetime else annotation}


def _build_call_kwargs(
    options: Mapping[str, object], func: Callable, prefix: str = ""
) -> dict:
    """Build keyword arguments for ``func``. Omitted options are skipped so that defaults apply."""
    kwargs = {}
    for parameter in _get_job_parameters(func):
        name = prefix + parameter.name
        annotation = parameter.annotation
        if _is_option_group(annotation):
            kwargs[parameter.name] = annotation(
                **_build_call_kwargs(options, annotation, f"{name}_")
            )
        elif name in options:
            is_mapping = get_origin(annotation) is Mapping
            kwargs[parameter.name] = (
                dict(options[name]) if is_mapping else options[name]
            )
    return kwargs


def _pair(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return key, value


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
