"""Run one job from the command line. A job's options are the parameters of its function."""

from __future__ import annotations

import argparse
import dataclasses
import importlib
import inspect
import logging
import pkgutil
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from reelrank import plans, streaming
from reelrank.runtime import session_builder
from reelrank.sources import sinks

Job = Callable[..., DataFrame]

_COMMON_PARAMETERS = ("spark", "output_dir")


def discover_commands(modules: Iterable[ModuleType]) -> dict[str, Job]:
    """Find the public functions in ``modules`` with the signature ``(spark, <name>_dir, ...) -> DataFrame``."""
    commands = {}
    for module in modules:
        for name, function in inspect.getmembers(module, inspect.isfunction):
            signature = inspect.signature(function)
            is_local_public = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            has_job_params = re.match(
                r"spark \w+_dir\b", " ".join(signature.parameters)
            )
            if (
                is_local_public
                and has_job_params
                and signature.return_annotation == "DataFrame"
            ):
                commands[name] = function
    return commands


def get_commands() -> dict[str, Job]:
    """Return all batch and streaming jobs, including downstream steps that read another job's output."""
    return discover_commands(
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    )


def get_jobs() -> dict[str, Job]:
    """Return the commands whose only required job argument is ``data_dir``."""
    return {
        name: job
        for name, job in get_commands().items()
        if [
            param.name
            for param in _get_job_parameters(job)
            if param.default is param.empty
        ]
        == ["data_dir"]
    }


def _get_job_parameters(function: Callable) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(function).parameters.values()
        if param.name not in _COMMON_PARAMETERS
    ]


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    """Add a CLI argument for each parameter, expanding dataclass parameters into one argument per field."""
    for param in _get_job_parameters(function):
        flag, annotation = f"--{param.name.replace('_', '-')}", str(param.annotation)
        if param.default is param.empty:
            parser.add_argument(param.name)
        elif dataclasses.is_dataclass(param.default):
            _add_options(parser, type(param.default))
            parser.set_defaults(**vars(param.default))
        elif isinstance(param.default, bool):
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=param.default
            )
        else:
            arg_type = next(
                candidate
                for candidate in (str, float, int)
                if candidate.__name__ in annotation
            )
            nargs = "+" if "Sequence" in annotation else None
            parser.add_argument(
                flag,
                type=arg_type,
                nargs=nargs,
                default=param.default,
                help="default: %(default)s",
            )


def _build_parser(offered: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelrank", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in offered.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.add_argument(
            "--output-dir",
            help="where the job's files and result go; without it, show the result",
        )
        _add_options(subparser, job)
    return parser


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Job] | None = None
) -> None:
    offered = offered or get_commands()
    args = vars(_build_parser(offered).parse_args(argv))
    job = offered[args["job"]]
    output_dir = args["output_dir"]
    job_kwargs = (
        {"output_dir": output_dir}
        if "output_dir" in inspect.signature(job).parameters
        else {}
    )
    for param in _get_job_parameters(job):
        if dataclasses.is_dataclass(param.default):
            job_kwargs[param.name] = type(param.default)(
                **{field: args[field] for field in vars(param.default)}
            )
        else:
            job_kwargs[param.name] = args[param.name]

    logging.basicConfig(format="%(levelname)s %(message)s")
    spark = session_builder(f"reelrank {args['job']}").getOrCreate()
    result = job(spark, **job_kwargs)
    if output_dir:
        sinks.save_parquet(result, output_dir, args["job"])
    else:
        result.show(50, truncate=100)
