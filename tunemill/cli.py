"""Command-line interface: ``tunemill JOB DATA_DIR [options]``.

A job is any public function in ``plans`` or ``streaming`` whose first parameters are ``spark`` and ``data_dir``. Its
remaining parameters become CLI options. Specify callbacks as ``package.module:function`` or ``file.py:function``.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
import typing
from collections.abc import Callable, Sequence
from importlib import import_module
from types import ModuleType, UnionType

from pyspark.sql import DataFrame

from tunemill import plans, streaming
from tunemill.operators.callbacks import load_callback
from tunemill.session import build_session


def find_jobs(
    modules: Sequence[ModuleType] | None = None,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs defined in ``modules``, keyed by name. Searches ``plans`` and ``streaming`` by default."""
    modules = modules or [
        import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    jobs = {}
    for module in modules:
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_local_public = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            if is_local_public and list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]:
                jobs[name] = function
    return jobs


def build_parser(
    modules: Sequence[ModuleType] | None = None,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tunemill", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in sorted(find_jobs(modules).items()):
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.partition("\n")[0], description=docstring
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--save-rows", metavar="FOLDER", help="write the returned rows as Parquet"
        )
        _add_parameters(subparser, job)
    return parser


def _add_parameters(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    hints = typing.get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        if (options := _get_argument_options(hints[name])) is None:
            continue
        if parameter.default is parameter.empty:
            parser.add_argument(name, **options)
        else:
            flag = f"--{name.replace('_', '-')}"
            default_label = getattr(parameter.default, "__name__", "%(default)s")
            parser.add_argument(
                flag,
                default=parameter.default,
                help=f"default: {default_label}",
                **options,
            )


def _get_argument_options(hint: object) -> dict | None:
    """Return the argparse options for a type hint, or None if the type can only be passed from Python.

    Supports strings, numbers, sequences of those, callbacks and named callbacks.
    """
    origin = typing.get_origin(hint)
    type_args = typing.get_args(hint)
    if origin in (UnionType, typing.Union):
        return _get_argument_options(type_args[0])
    if origin is Sequence and (item_options := _get_argument_options(type_args[0])):
        return item_options | {"nargs": "+"}
    if origin is Callable:
        return {"type": _function, "metavar": "SOURCE:FUNCTION"}
    if origin is dict and typing.get_origin(type_args[1]) is Callable:
        return {"type": _named_functions, "metavar": "NAME=SOURCE:FUNCTION,..."}
    return {"type": hint} if hint in (str, int, float) else None


def _function(name: str) -> Callable:
    try:
        return load_callback(name)
    except ValueError as error:
        raise argparse.ArgumentTypeError(error) from error


def _named_functions(listed: str) -> dict[str, Callable]:
    return {
        name: _function(source)
        for name, _, source in (item.partition("=") for item in listed.split(","))
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] | None = None
) -> None:
    options = vars(build_parser(modules).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save_rows")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logger = logging.getLogger("tunemill")
    previous_level = logger.level
    logger.setLevel(logging.INFO)
    try:
        result_df = job(build_session(), **options)
        if output_path:
            result_df.write.parquet(output_path)
        else:
            result_df.show(truncate=60)
    finally:
        logger.setLevel(previous_level)
