"""Command-line interface: one subcommand per job, with options derived from the job's signature."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import is_dataclass, replace
from itertools import islice
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from stagescope import jobs
from stagescope.errors import StagescopeError
from stagescope.plans.archive.analysis import analyze_event_logs
from stagescope.plans.joins.comparison import profile_generated_joins
from stagescope.plans.logs.export import export_event_logs
from stagescope.session import build_session
from stagescope.sources import folders
from stagescope.sources.workspace import resolve_output_dir
from stagescope.streaming.archive import watch_event_logs

Job = Callable[..., DataFrame]

MAX_PRINTED_LINES = 2000

COMMANDS: dict[str, Job] = {
    job.__name__: job
    for job in [
        analyze_event_logs,
        watch_event_logs,
        export_event_logs,
        profile_generated_joins,
        *(getattr(jobs, name) for name in jobs.__all__),
    ]
}

# Flag names for the five thresholds. All other flags are named after their parameter.
THRESHOLD_OPTIONS = {
    "max_to_median_ratio": "--max-to-median",
    "shuffle_vs_uniform_ratio": "--shuffle-vs-uniform",
    "records_vs_uniform_ratio": "--records-vs-uniform",
    "spill_share_threshold": "--spill-share",
    "gc_share_threshold": "--gc-share",
}

OPTION_HELP = {
    "path": "an event log, a folder of logs, or a folder of run folders",
    "data_dir": "the folder that holds the input tables",
    "output_dir": "where the job writes its tables",
    "depth": "how many levels below the path the logs lie",
    "stage_id": "look at this stage only",
    "strict": "fail on a bad log or a changed result instead of reporting it",
    "deliveries": "how many batches to feed the table in",
    "max_to_median_ratio": "longest over median task time",
    "shuffle_vs_uniform_ratio": "a task's shuffle bytes over an even share",
    "records_vs_uniform_ratio": "a task's shuffle records over an even share",
    "spill_share_threshold": "bytes spilled over bytes read",
    "gc_share_threshold": "garbage collection over run time",
    "mode": "baseline, aqe or salted; comparisons also take all",
    "hot_keys": "the join keys to salt",
    "buckets": "salt buckets per hot key",
    "shares": "a key is hot if it fills one of this many even shares",
    "skew_factor": "divide partitions above this multiple of the median one",
    "skew_threshold_bytes": "divide only partitions above this size",
    "broadcast_bytes": "the largest input that could be broadcast",
    "partitions": "how many ways to divide the rows by key",
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stagescope", description="Explain why Spark jobs are slow."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for parameter in _get_job_parameters(job):
            if parameter.default is parameter.empty:
                subparser.add_argument(
                    parameter.name, help=OPTION_HELP.get(parameter.name)
                )
            elif is_dataclass(config_cls := _unwrap_type(parameter.annotation)):
                for field, annotation in get_type_hints(config_cls).items():
                    _add_option(
                        subparser,
                        field,
                        annotation,
                        getattr(parameter.default, field, None),
                    )
            else:
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="store the result as Parquet in this new folder",
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows to print (default: 20)",
        )
    return parser


def build_job_arguments(job: Job, options: dict[str, Any]) -> dict[str, Any]:
    """Build the job's keyword arguments from the parsed options. Omitted options keep the job's defaults."""
    job_kwargs = {}
    for parameter in _get_job_parameters(job):
        if is_dataclass(config_cls := _unwrap_type(parameter.annotation)):
            if overrides := {
                field: options[field]
                for field in get_type_hints(config_cls)
                if field in options
            }:
                job_kwargs[parameter.name] = replace(
                    parameter.default or config_cls(), **overrides
                )
        elif parameter.name in options:
            job_kwargs[parameter.name] = options[parameter.name]
    return job_kwargs


def main(argv: Sequence[str] | None = None) -> int:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("stagescope").setLevel(logging.INFO)
    job = COMMANDS[options.job]
    spark = SparkSession.getActiveSession() or build_session(
        f"stagescope {options.job}"
    )
    try:
        job_kwargs = build_job_arguments(job, vars(options))
        # If an analysis has no output directory, assume the user wants the report on stdout.
        print_report = job is analyze_event_logs and "output_dir" not in job_kwargs
        if print_report:
            job_kwargs["output_dir"] = resolve_output_dir(spark, None, options.job)
        result_df = job(spark, **job_kwargs)
    except (StagescopeError, ValueError, FileNotFoundError) as error:
        print(f"stagescope: {error}", file=sys.stderr)
        return 1
    if options.save:
        result_df.write.parquet(options.save)
    elif print_report:
        _print_report(spark, f"{job_kwargs['output_dir']}/report")
    else:
        result_df.show(options.show, truncate=False)
    return 0


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    return [
        parameter
        for parameter in inspect.signature(job).parameters.values()
        if parameter.name != "spark"
    ]


def _unwrap_type(annotation: Any) -> type:
    """Return the underlying type, e.g. ``int`` for ``int``, ``int | None`` and ``Sequence[int]``."""
    return next(iter(get_args(annotation)), annotation)


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    flag = THRESHOLD_OPTIONS.get(name, f"--{name.replace('_', '-')}")
    if annotation is bool:
        parser.add_argument(
            flag,
            dest=name,
            action="store_true",
            default=argparse.SUPPRESS,
            help=OPTION_HELP[name],
        )
        return
    parser.add_argument(
        flag,
        dest=name,
        type=_unwrap_type(annotation),
        nargs="+" if get_origin(annotation) in (tuple, Sequence) else None,
        default=argparse.SUPPRESS,
        help=OPTION_HELP.get(name, "")
        + ("" if default is None else f" (default: {default})"),
    )


def _print_report(spark: SparkSession, report_dir: str) -> None:
    lines = _iter_text_lines(spark, report_dir)
    print(*islice(lines, MAX_PRINTED_LINES), sep="\n")
    if next(lines, None) is not None:
        print(
            "The report goes on. Give --output-dir to keep all of it.", file=sys.stderr
        )


def _iter_text_lines(spark: SparkSession, directory: str) -> Iterator[str]:
    for part_file in folders.glob(spark, directory, "part-*"):
        for row in spark.read.text(part_file).toLocalIterator():
            yield row.value
