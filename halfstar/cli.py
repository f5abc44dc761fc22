"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame

from halfstar.models.selection import Design
from halfstar.models.sweep import penalty_grid
from halfstar.plans import (
    datasets,
    evaluation,
    experiments,
    exploration,
    fitting,
    ingest,
    learning,
    maintenance,
    profiling,
    serving,
    sketches,
    splitting,
    training,
    tuning,
    workflows,
)
from halfstar.session import build_session
from halfstar.sources.outputs import Output
from halfstar.streaming import feed, line_stream, online, outcomes, scoring

Job = Callable[..., DataFrame]

_MODULES = (
    *(
        workflows,
        ingest,
        profiling,
        splitting,
        exploration,
        fitting,
        tuning,
        evaluation,
    ),
    *(training, experiments, serving, learning, sketches, maintenance, datasets),
    *(line_stream, feed, scoring, outcomes, online),
)


def _grid(text: str) -> tuple[float, ...]:
    return penalty_grid(*text.split(":"))


def _design(text: str) -> Design:
    pairs = (setting.split("=") for setting in text.split(",") if setting)
    settings = {name.replace("-", "_"): value for name, value in pairs}
    if unknown := settings.keys() - set(Design._fields):
        raise argparse.ArgumentTypeError(
            f"unknown settings: {', '.join(sorted(unknown))}"
        )
    return Design(
        **{name: _OPTIONS[name]["type"](value) for name, value in settings.items()}
    )


# CLI options for the jobs' keyword-only parameters. Each Design field has its own option.
_OPTIONS = {
    "seed": {"type": int, "help": "the seed of both splits (default 1)"},
    "validation_fraction": {
        "type": Fraction,
        "help": "the share held out first (default 1/10)",
    },
    "test_fraction": {
        "type": Fraction,
        "help": "the share of the rest to tune on (default 1/5)",
    },
    "penalties": {
        "type": _grid,
        "help": "the grid, as FIRST:LAST:STEP (default 0:10:0.25)",
    },
    "runs": {
        "type": _design,
        "nargs": "+",
        "help": "each run's settings, as in seed=2,test-fraction=1/4,penalties=0:20:0.4",
    },
    "tune_from": {
        "type": date.fromisoformat,
        "help": "the first day of the events to tune on",
    },
    "judge_from": {
        "type": date.fromisoformat,
        "help": "the first day of the events to judge on",
    },
    "period_days": {
        "type": int,
        "help": "the days of logging time between learning steps",
    },
    "min_partners": {
        "type": int,
        "help": "the least movies per user and users per movie",
    },
}


def discover_jobs() -> dict[str, Job]:
    """Return all jobs by name: public functions that take ``spark`` and return a DataFrame."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in function.__annotations__
        and function.__annotations__["return"] == "DataFrame"
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="halfstar", description="Rating analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        docstring = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        for input_arg in _get_input_args(job):
            command.add_argument(input_arg)
        for keyword in _get_keyword_args(job):
            for option in Design._fields if keyword == "design" else [keyword]:
                command.add_argument(
                    f"--{option.replace('_', '-')}", **_OPTIONS[option]
                )
        command.add_argument(
            "--output",
            required=_has_output_arg(job),
            help="the folder to publish results in",
        )
        command.add_argument(
            "--cores", type=int, help="run locally on this many threads"
        )
        command.add_argument(
            "--show", type=int, default=20, help="how many result rows to print"
        )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(arguments)
    job = discover_jobs()[options.job]
    spark = build_session(options.cores)
    input_paths = [getattr(options, input_arg) for input_arg in _get_input_args(job)]
    kwargs = {
        name: value
        for name in _OPTIONS
        if (value := vars(options).get(name)) is not None
    }
    if "design" in _get_keyword_args(job):
        kwargs = {"design": Design(**kwargs)}
    if _has_output_arg(job):
        result = job(spark, *input_paths, options.output, **kwargs)
    else:
        result = job(spark, *input_paths, **kwargs)
        if options.output:
            result = Output(spark, options.output).publish(
                options.job, {"rows": result}
            )["rows"]
    result.show(options.show, truncate=60)


def _get_input_args(job: Job) -> list[str]:
    return [
        name
        for name in inspect.getfullargspec(job).args
        if name not in ("spark", "output")
    ]


def _get_keyword_args(job: Job) -> list[str]:
    return inspect.getfullargspec(job).kwonlyargs


def _has_output_arg(job: Job) -> bool:
    return "output" in inspect.signature(job).parameters
