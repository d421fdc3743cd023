"""Command-line interface: ``python -m gridframe <job> --input <folder> --output <folder>``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

import gridframe
from gridframe import (
    analytics,
    biomass,
    model,
    plans,
    quality,
    sectors,
    sources,
    store,
    streaming,
)
from gridframe.model.settings import ModelSettings
from gridframe.session import build_session
from gridframe.sources.snapshots import publishing

Job = Callable[..., DataFrame]

JOB_PACKAGES = (
    analytics,
    biomass,
    model,
    plans,
    quality,
    sectors,
    sources,
    store,
    streaming,
)


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    required = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "input_dir"] and not function.__name__.startswith(
        ("_", "read_")
    )


@cache
def jobs() -> dict[str, Job]:
    """Return all jobs by name: the functions in the job packages that require only ``spark`` and ``input_dir``."""
    modules = (
        importlib.import_module(f"{package.__name__}.{module.name}")
        for package in JOB_PACKAGES
        for module in pkgutil.iter_modules(package.__path__)
    )
    functions = (
        member
        for module in modules
        for member in inspect.getmembers(module, inspect.isfunction)
    )
    return {name: function for name, function in functions if _is_job(function)}


def _read_json(path: str) -> object:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "gridframe", description=gridframe.__doc__, argument_default=argparse.SUPPRESS
    )
    parser.add_argument(
        "job", choices=sorted(jobs()), metavar="job", help="one of: %(choices)s"
    )
    parser.add_argument(
        "--input",
        dest="input_dir",
        required=True,
        help="folder that holds the input tables",
    )
    parser.add_argument(
        "--output", dest="output_dir", required=True, help="folder to publish into"
    )
    parser.add_argument("--version", help="data version of an import")
    parser.add_argument(
        "--weather-years", type=int, nargs="+", help="years of hourly data to import"
    )
    parser.add_argument("--sectors", nargs="+", help="sectors to refresh")
    parser.add_argument("--level", help="geographic level of a model, network or map")
    parser.add_argument(
        "--edits",
        dest="edits_dir",
        help="output folder of edits that a model build should use",
    )
    parser.add_argument(
        "--batch-bytes", type=int, help="most input that a stream takes in one batch"
    )
    parser.add_argument(
        "--settings",
        type=_read_json,
        help="JSON file with the settings of a model build",
    )
    parser.add_argument(
        "--files",
        help="raw file or folder for a loader, from the input folder or in full",
    )
    parser.add_argument(
        "--model",
        dest="model_dir",
        help="output folder of the model to export scenarios from",
    )
    parser.add_argument(
        "--scenarios",
        type=_read_json,
        help="JSON file with the alternatives of each scenario",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. If it takes no ``output_dir``, publish its output as the ``result`` table under the job name."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    job_name = options.pop("job")
    output_dir = options.pop("output_dir")
    job_params = inspect.signature(jobs()[job_name]).parameters
    if unsupported := sorted(set(options) - set(job_params)):
        parser.error(f"{job_name} does not take {', '.join(unsupported)}")
    if "settings" in options:
        options["settings"] = ModelSettings.from_mapping(options["settings"])

    spark = SparkSession.getActiveSession() or build_session()
    if "output_dir" in job_params:
        result = jobs()[job_name](spark, output_dir=output_dir, **options)
    else:
        with publishing(spark, output_dir, job_name) as snapshot:
            result = snapshot.write("result", jobs()[job_name](spark, **options))
    result.show(truncate=40)
