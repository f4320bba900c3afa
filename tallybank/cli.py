"""Command-line interface with one subcommand per job and one option per job parameter."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame

from tallybank.plans import (
    analytics,
    changes,
    enquiries,
    lookups,
    quality,
    report_pack,
    reports,
    storage,
    streams,
    upkeep,
)
from tallybank.session import build_session
from tallybank.sources.scratch import scratch_scope

_JOB_MODULES = (
    reports,
    report_pack,
    lookups,
    quality,
    changes,
    enquiries,
    streams,
    analytics,
    storage,
    upkeep,
)

# Type converter and help text for each supported job parameter.
_OPTIONS = {
    "input_dir": (
        str,
        "a folder of NAME.parquet tables, or the output folder of an earlier job",
    ),
    "output_dir": (
        str,
        "where the job publishes its tables; give it again to resume or continue",
    ),
    "journal": (
        str,
        "the command journal, if it is not bank_commands.parquet in the input folder",
    ),
    "arrivals": (str, "the folder in which transaction files arrive"),
    "files_per_batch": (
        int,
        "how many waiting files a stream takes at a time, if not all",
    ),
    "model_dir": (str, "the output folder of predict_slow_requests"),
    "file_format": (str, "csv or json"),
    "today": (date.fromisoformat, "the business date, as YYYY-MM-DD"),
    "year": (int, "the year to report on"),
}


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules`` (default: ``tallybank.plans``) by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def _build_parser(
    prog: str, purpose: str, modules: Sequence[ModuleType], options: Mapping[str, tuple]
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=prog, description=purpose)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        job_parser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            converter, help_text = options[parameter.name]
            required = (
                parameter.default is parameter.empty or parameter.name == "output_dir"
            )
            default = None if required else parameter.default
            job_parser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                type=converter,
                required=required,
                default=default,
                help=f"{help_text} (default: {default})" if default else help_text,
            )
        job_parser.add_argument(
            "--result-dir",
            help="write the result here as Parquet instead of showing its start",
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    prog: str = "tallybank",
    purpose: str = "Run a job on a retail bank's tables.",
    modules: Sequence[ModuleType] = _JOB_MODULES,
    options: Mapping[str, tuple] = _OPTIONS,
) -> None:
    args = vars(_build_parser(prog, purpose, modules, options).parse_args(argv))
    job = args.pop("job")
    result_dir = args.pop("result_dir")
    spark = build_session()
    with scratch_scope(spark):
        result = job(spark, **args)
        if result_dir:
            result.write.parquet(result_dir)
        else:
            result.show(truncate=False)
