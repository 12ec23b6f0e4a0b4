"""Command-line interface: ``python -m clicktide batch|stream|replay <job> [options]``.

Each job's options come from its function signature, and its help text from the docstring.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from clicktide import catalog
from clicktide.session import build_session
from clicktide.sources.sinks import print_rows, overwrite_table
from clicktide.streaming.job import StreamJob
from clicktide.streaming.text_input import TextStreamJob

INPUT_FORMATS = {"parquet": StreamJob, "text": TextStreamJob}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    run_job(build_parser().parse_args(argv))


def run_job(arguments: argparse.Namespace) -> None:
    """Run the job selected in ``arguments``, as parsed by a parser from this module."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    values = {
        param.name: getattr(arguments, param.name)
        for param in _get_job_parameters(arguments.job)
    }
    arguments.run(build_session(f"clicktide {arguments.name}"), arguments, values)


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "clicktide", description="Behavioural event analytics."
    )
    modes = parser.add_subparsers(required=True)

    batch = modes.add_parser("batch", help="run a job over stored tables or text files")
    add_batch_jobs(batch, catalog.BATCH_JOBS)

    stream = modes.add_parser(
        "stream", help="run a job over the files that land in a folder"
    )
    for command, _ in _add_job_subparsers(stream, catalog.STREAM_JOBS, _run_stream):
        command.add_argument(
            "--checkpoint", required=True, help="folder to resume from"
        )
        command.add_argument(
            "--output", help="folder of output tables; without it, print"
        )
        command.add_argument("--format", choices=INPUT_FORMATS, default="parquet")
        command.add_argument("--files-per-trigger", type=int)
        command.add_argument(
            "--keep-late",
            action=argparse.BooleanOptionalAction,
            default=True,
            help="write events that miss the allowed delay to the table late_events",
        )
        command.add_argument(
            "--every", default="10 seconds", help="how often to look for files"
        )
        command.add_argument(
            "--until",
            choices=["stopped", "drained", "finished"],
            default="stopped",
            help="keep running; or work off the files there are; or also close all that is pending",
        )

    replay = modes.add_parser("replay", help="run a streaming job over stored tables")
    add_batch_jobs(replay, catalog.REPLAYS)
    return parser


def add_batch_jobs(parser: argparse.ArgumentParser, jobs: Sequence[Callable]) -> None:
    """Add a subcommand per batch job. Each job takes a SparkSession and returns a DataFrame."""
    for command, job in _add_job_subparsers(parser, jobs, _run_batch):
        command.add_argument(
            "--preview", type=int, metavar="ROWS", help="print only so many rows"
        )
        if "output" not in inspect.signature(job).parameters:
            command.add_argument(
                "--output", help="write to <output>/<job> instead of printing"
            )


def _add_job_subparsers(
    parser: argparse.ArgumentParser, jobs: Sequence[Callable], runner: Callable
) -> list[tuple[argparse.ArgumentParser, Callable]]:
    subparsers = parser.add_subparsers(required=True, dest="name", metavar="job")
    commands = []
    for job in jobs:
        name = job.__name__.removeprefix("replay_")
        docstring = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        command.set_defaults(job=job, run=runner)
        for param in _get_job_parameters(job):
            flag = f"--{param.name.replace('_', '-')}"
            default = param.default
            if default is param.empty or default is None:
                command.add_argument(flag, required=default is param.empty)
            elif isinstance(default, bool):
                command.add_argument(
                    flag, action=argparse.BooleanOptionalAction, default=default
                )
            else:
                command.add_argument(
                    flag,
                    type=type(default),
                    default=default,
                    help="default: %(default)s",
                )
        commands.append((command, job))
    return commands


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading ``SparkSession`` or ``StreamJob``."""
    return list(inspect.signature(job).parameters.values())[1:]


def _run_batch(
    spark: SparkSession, arguments: argparse.Namespace, values: dict
) -> None:
    result_df = arguments.job(spark, **values)
    if arguments.output is None:
        print_rows(
            result_df
            if arguments.preview is None
            else result_df.limit(arguments.preview)
        )
    elif "output" not in values:
        overwrite_table(result_df, f"{arguments.output}/{arguments.name}")


def _run_stream(
    spark: SparkSession, arguments: argparse.Namespace, values: dict
) -> None:
    job = INPUT_FORMATS[arguments.format](
        spark,
        arguments.output,
        arguments.checkpoint,
        arguments.files_per_trigger,
        arguments.keep_late,
    )
    arguments.job(job, **values)
    if arguments.until == "drained":
        job.drain()
    elif arguments.until == "finished":
        job.finish()
    else:
        job.start(arguments.every)
        spark.streams.awaitAnyTermination()
