"""Command-line interface: one subcommand per job, with the job's parameters as options."""

from __future__ import annotations

import argparse
import datetime as dt
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from airside import plans, streaming
from airside.session import build_session
from airside.sources.sinks import write

_OPTION_TYPES = {
    "str": {},
    "int": {"type": int},
    "float": {"type": float},
    "dt.date": {"type": dt.date.fromisoformat},
    "dt.datetime": {"type": dt.datetime.fromisoformat},
    "Sequence[str]": {"nargs": "+"},
}


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job functions that the batch and streaming modules export in ``__all__``, keyed by name."""
    modules = [
        importlib.import_module(f"{package.__name__}.{module_info.name}")
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(package.__path__)
    ]
    return {
        name: getattr(module, name)
        for module in modules
        for name in getattr(module, "__all__", ())
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="airside", description="Airline operations and customer-voice jobs."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(jobs().items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            # Without an output path, a job writes to temporary storage that is deleted on exit.
            required = (
                parameter.default is parameter.empty or parameter.name == "output"
            )
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=required,
                default=argparse.SUPPRESS,
                help=(
                    None
                    if required or parameter.default is None
                    else f"default: {parameter.default}"
                ),
                **_OPTION_TYPES[parameter.annotation.removesuffix(" | None")],
            )
        subparser.add_argument(
            "--result",
            help="write the returned table here as Parquet instead of showing its top",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = jobs()[options.pop("job")]
    result_path = options.pop("result")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("airside").setLevel(logging.INFO)
    result_df = job(build_session(), **options)
    if result_path:
        write(result_df, result_path, "parquet")
    else:
        result_df.show()
