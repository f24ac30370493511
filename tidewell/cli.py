"""Command-line interface: ``python -m tidewell JOB --input FOLDER --output FOLDER``."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, is_dataclass, replace

from pyspark.sql import DataFrame

from tidewell.plans import (
    assistant,
    edge_lists,
    emission,
    energy,
    load,
    mixes,
    network,
    papers,
    product_models,
    products,
    sentiment,
    travel,
)
from tidewell.runtime import scratch_scope
from tidewell.session import build_session
from tidewell.sources.files import get_stored_path, write_table

JOB_MODULES = [
    energy,
    emission,
    mixes,
    load,
    network,
    edge_lists,
    sentiment,
    products,
    product_models,
    papers,
    travel,
    assistant,
]

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the jobs registered in the plan modules, keyed by name."""
    return {job.__name__: job for module in JOB_MODULES for job in module.JOBS}


def _get_numeric_options(name: str, default: object) -> dict[str, int | float]:
    """Return a parameter's numeric options and their defaults, expanding a dataclass into its fields."""
    defaults = asdict(default) if is_dataclass(default) else {name: default}
    return {
        option: value
        for option, value in defaults.items()
        if type(value) in (int, float)
    }


def _build_job_arguments(job: Job, options: Mapping[str, object]) -> dict[str, object]:
    kwargs = {}
    for name, parameter in inspect.signature(job).parameters.items():
        if is_dataclass(default := parameter.default):
            kwargs[name] = replace(
                default,
                **{
                    option: options[option]
                    for option in _get_numeric_options(name, default)
                },
            )
        elif name in options:
            kwargs[name] = options[name]
    return kwargs


def _build_parser(program: str, jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    """Build one subcommand per job, with path and numeric options, and flags for parameters defaulting to False."""
    parser = argparse.ArgumentParser(
        prog=program, description="Run one job and store its result."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "--input",
            required=True,
            help="folder of the input tables, or the inbox of a stream",
        )
        subparser.add_argument(
            "--output",
            required=True,
            help="folder for the result and the job's other tables",
        )
        subparser.add_argument(
            "--format",
            choices=["parquet", "csv"],
            help="write <output>/<job> in this format",
        )
        for param_name, parameter in inspect.signature(job).parameters.items():
            if param_name.endswith("_path"):
                subparser.add_argument(
                    f"--{param_name.removesuffix('_path')}",
                    dest=param_name,
                    metavar="FILE",
                )
            elif parameter.default is False:
                subparser.add_argument(f"--{param_name}", action="store_true")
            for option, value in _get_numeric_options(
                param_name, parameter.default
            ).items():
                subparser.add_argument(
                    f"--{option}",
                    type=type(value),
                    default=value,
                    help=f"default: {value}",
                )
    return parser


def run_command(
    program: str, jobs: Mapping[str, Job], argv: Sequence[str] | None = None
) -> None:
    """Run the selected job and print its output path: ``<output>/<job>``, unless the job writes its own result."""
    args = _build_parser(program, jobs).parse_args(argv)
    job, options = jobs[args.job], vars(args) | {"out_dir": args.output}
    parameters = inspect.signature(job).parameters
    spark = build_session(f"{program} {args.job}")
    with scratch_scope(spark):
        result = job(spark, args.input, **_build_job_arguments(job, options))
        path = args.output if "inbox" in parameters else get_stored_path(result)
        if args.format or not path:
            path = f"{args.output}/{args.job}"
            write_table(result, path, args.format or "parquet")
    print(path)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job registered in the plan modules."""
    run_command("tidewell", discover_jobs(), argv)
