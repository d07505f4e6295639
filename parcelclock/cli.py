"""Generate reports from input folders, stage their files as tables, or run a job on the tables."""

from __future__ import annotations

import argparse
import inspect
import logging
import posixpath
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import fields, replace

from pyspark.sql import SparkSession

from parcelclock.errors import InputError, ParcelClockError, SettingsError
from parcelclock.folders.copies import WorkbookCsvCache
from parcelclock.folders.runs import run_folders
from parcelclock.folders.settings import (
    CONVERT_CHOICES,
    FORMAT_CHOICES,
    REPORT_CHOICES,
    Settings,
)
from parcelclock.folders.staging import stage_tables
from parcelclock.jobs import all_jobs
from parcelclock.runtime import build_session, cleanup_scratch_dir
from parcelclock.sinks.releases import VersionedOutput
from parcelclock.sources.catalog import read_landed_files
from parcelclock.streaming.runner import TriggerConfig

logger = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        args.command(args)
    except ParcelClockError as error:
        logger.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="parcelclock", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    list_parser = subparsers.add_parser("list", help="list the jobs and what they do")
    list_parser.set_defaults(command=_list_jobs)

    reports_parser = subparsers.add_parser(
        "reports", help="make the reports of all folders below one"
    )
    reports_parser.add_argument(
        "--input", required=True, help="holds day, week and report folders"
    )
    reports_parser.add_argument(
        "--output", required=True, help="where reports and manifests go"
    )
    reports_parser.add_argument(
        "--settings", help="JSON file of switches and column lists"
    )
    reports_parser.add_argument("--report", choices=REPORT_CHOICES)
    reports_parser.add_argument(
        "--convert", choices=CONVERT_CHOICES, help="read workbooks, not CSV"
    )
    reports_parser.add_argument(
        "--format", dest="output_format", choices=FORMAT_CHOICES
    )
    reports_parser.add_argument(
        "--batches", type=int, help="publish each report in this many parts"
    )
    _add_read_options(reports_parser)
    reports_parser.set_defaults(command=_make_reports)

    stage_parser = subparsers.add_parser(
        "stage", help="load the files of folders into staged tables"
    )
    stage_parser.add_argument(
        "--input", required=True, help="holds day, week and report folders"
    )
    stage_parser.add_argument("--output", required=True, help="where the tables go")
    stage_parser.add_argument("--convert", choices=CONVERT_CHOICES, default="both")
    stage_parser.add_argument(
        "--folder", help="only this one, as a path below the input"
    )
    stage_parser.set_defaults(command=_stage_tables)

    run_parser = subparsers.add_parser("run", help="run one job on staged tables")
    run_parser.add_argument("job", help="a name that the list command shows")
    run_parser.add_argument(
        "--data", required=True, help="the folder of the staged tables"
    )
    run_parser.add_argument(
        "--output", required=True, help="where the job's output goes"
    )
    _add_read_options(run_parser)
    run_parser.add_argument(
        "--every", metavar="INTERVAL", help="keep a stream running, e.g. '5 minutes'"
    )
    run_parser.set_defaults(command=_run_job)

    releases_parser = subparsers.add_parser(
        "releases", help="show the current and the superseded releases"
    )
    releases_parser.add_argument("folder", help="a folder of releases")
    releases_parser.set_defaults(command=_show_releases)
    return parser


def _add_read_options(parser: argparse.ArgumentParser) -> None:
    help_by_flag = {
        "--strict": "stop at a bad date or gap",
        "--worded-dates": "read dates in any wording",
    }
    for flag, help_text in help_by_flag.items():
        parser.add_argument(flag, action="store_true", default=None, help=help_text)


@contextmanager
def _spark_session() -> Iterator[SparkSession]:
    spark = build_session()
    try:
        yield spark
    finally:
        cleanup_scratch_dir(spark)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in all_jobs().items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def _make_reports(args: argparse.Namespace) -> None:
    settings = Settings.from_file(args.settings) if args.settings else Settings()
    overrides = {
        field.name: getattr(args, field.name, None) for field in fields(Settings)
    }
    settings = replace(
        settings,
        **{name: value for name, value in overrides.items() if value is not None},
    )
    with _spark_session() as spark:
        manifest = run_folders(
            read_landed_files(spark, args.input), settings, args.output
        )
        for report, status, run_count in sorted(
            manifest.groupBy("report", "status").count().collect()
        ):
            print(f"{report}: {run_count} {status}")


def _stage_tables(args: argparse.Namespace) -> None:
    with _spark_session() as spark, VersionedOutput(
        spark, args.output, "staged_tables"
    ).publish() as release:
        files = read_landed_files(spark, args.input)
        csv_cache = WorkbookCsvCache(spark, args.output)
        stage_tables(files, args.convert, release, csv_cache, args.folder)
    print(release.path())


def _run_job(args: argparse.Namespace) -> None:
    """Run a job and publish its result as a table, unless the job writes its own output."""
    job = all_jobs().get(args.job)
    if job is None:
        raise SettingsError(f"there is no job named {args.job}")
    job_params = inspect.signature(job).parameters
    if args.strict and "strict" not in job_params:
        raise SettingsError(f"{args.job} has no strict mode")
    if args.worded_dates and "worded_dates" not in job_params:
        raise SettingsError(f"{args.job} has no choice of date wordings")
    if args.every and "pace" not in job_params:
        raise SettingsError(f"{args.job} is not a stream")
    cli_options = {
        "output_dir": args.output,
        "strict": bool(args.strict),
        "worded_dates": bool(args.worded_dates),
        "pace": TriggerConfig(args.every),
    }
    job_kwargs = {
        name: value for name, value in cli_options.items() if name in job_params
    }
    with _spark_session() as spark:
        result = job(spark, args.data, **job_kwargs)
        if "output_dir" not in job_params:
            VersionedOutput(spark, args.output, args.job).publish_tables(rows=result)


def _show_releases(args: argparse.Namespace) -> None:
    parent, name = posixpath.split(args.folder.rstrip("/"))
    output = VersionedOutput(build_session(), parent or ".", name)
    current = output.current()
    if current is None:
        raise InputError(f"{args.folder} holds no complete release")
    print(f"current {current.path()}")
    for path in output.superseded():
        print(f"superseded {path}")
