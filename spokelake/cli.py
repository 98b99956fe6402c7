"""Manage a data lake of bike-share rides and daily weather, or run one of its jobs."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from spokelake.functions.calendar import utc_now
from spokelake.jobs import JOBS, Job
from spokelake.period import FIRST_MONTH
from spokelake.plans.ingest.inventory import build_stage_inventory
from spokelake.plans.ingest.landing import land
from spokelake.plans.ingest.refresh import FEEDS_BY_TASK, get_change_offsets, refresh
from spokelake.plans.verify.health import record_health
from spokelake.plans.whole_lake import refresh_all_layers
from spokelake.session import build_session
from spokelake.sources.feeds import FEED_BY_TABLE
from spokelake.sources.lake import Lake
from spokelake.sources.tables import read_table

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

_PARSERS_BY_TYPE = {datetime: datetime.fromisoformat, date: date.fromisoformat}


def _setup_tables(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create empty bronze tables and an empty run log, replacing any that exist."""
    Lake.at(spark, args.lake_dir).set_up()


def _recreate_table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Truncate one bronze table and clear its load history so that its files can be reloaded."""
    Lake.at(spark, args.lake_dir).bronze(FEED_BY_TABLE[args.table]).recreate()


def _land_archives(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Extract the Jersey City archives into the lake's landing stage."""
    lake = Lake.at(spark, args.lake_dir)
    return land(lake, _read_uploads(lake, args), args.first_month, args.last_month)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load new and changed trip files, then the weather if there are new rides."""
    lake = Lake.at(spark, args.lake_dir)
    for table, summary in refresh(
        lake, _read_uploads(lake, args), args.scheduled_time, args.task or FEEDS_BY_TASK
    ).items():
        print(f"{table}: {summary}")


def _refresh_all(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Land and load files, then rebuild the silver tables and the daily rides with weather."""
    lake = Lake.at(spark, args.lake_dir)
    return refresh_all_layers(lake, _read_uploads(lake, args), args.run_time)


def _run_inventory(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Save an inventory of the stage folders, and report the size of the files received and required for loading."""
    lake = Lake.at(spark, args.lake_dir)
    return build_stage_inventory(lake, lake.stage_folders(dict(args.stages)))


def _check_health(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Check the bronze tables' sizes, recent loads and missing months, and save the results."""
    return record_health(Lake.at(spark, args.lake_dir), args.lake_dir, args.as_of)


def _show_offsets(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the weather task's read offset for each trip table."""
    return get_change_offsets(Lake.at(spark, args.lake_dir))


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run Spark SQL over the lake's tables, which are named like bronze_trips_ny or silver_trips."""
    Lake.at(spark, args.lake_dir).create_views()
    return spark.sql(args.statement)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one job on a lake, or on a folder with one <table>.parquet per table."""
    job = JOBS[args.job]
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(job)
    }
    return job(
        spark,
        args.data_dir,
        **options | ({"stages": dict(args.stages)} if "stages" in options else {}),
    )


def _read_uploads(lake: Lake, args: argparse.Namespace) -> DataFrame:
    return (
        read_table(lake.spark, args.data_dir, "stage_files")
        if args.data_dir
        else lake.uploads(dict(args.stages))
    )


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _add_upload_args(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--data-dir", help="take the uploads from this folder's stage_files.parquet"
    )
    _add_stage_args(source_group.add_argument)


def _add_stage_args(add_argument: Callable[..., argparse.Action]) -> None:
    add_argument(
        "--stage",
        dest="stages",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "FOLDER"),
        help="read a stage from this folder or bucket instead of the lake's stages/NAME",
    )


def _add_output_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="write the whole result as Parquet to this new folder"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=50,
        help="rows to print without --output (default: %(default)s)",
    )


def _add_job_args(parser: argparse.ArgumentParser, job: Job) -> None:
    """Add a CLI option for each job parameter. The end of a reporting period defaults to now."""
    parser.add_argument("data_dir")
    hints, now = get_type_hints(job), utc_now()
    time_defaults = {"as_of": now, "last_month": f"{now:%Y%m}"}
    for option in _get_job_options(job):
        hint = hints[option.name]
        item_type = next(iter(get_args(hint)), hint)
        if get_origin(item_type) is Mapping:
            _add_stage_args(parser.add_argument)
            continue
        parser.add_argument(
            f"--{option.name.replace('_', '-')}",
            type=_PARSERS_BY_TYPE.get(item_type, item_type),
            nargs="+" if get_origin(hint) is Sequence else None,
            default=time_defaults.get(option.name, option.default),
            help="default: %(default)s",
        )
    _add_output_args(parser)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="spokelake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    add_command("set-up", _setup_tables, "lake_dir")
    add_command("recreate", _recreate_table, "lake_dir").add_argument(
        "table", choices=FEED_BY_TABLE
    )

    land_parser = add_command("land", _land_archives, "lake_dir")
    land_parser.add_argument(
        "--first-month", default=FIRST_MONTH, help="yyyyMM (default: %(default)s)"
    )
    land_parser.add_argument(
        "--last-month",
        default=f"{date.today():%Y%m}",
        help="yyyyMM (default: this month)",
    )
    _add_upload_args(land_parser)
    _add_output_args(land_parser)

    refresh_parser = add_command("refresh", _refresh, "lake_dir")
    refresh_parser.add_argument(
        "--task", action="append", choices=FEEDS_BY_TASK, help="run only this task"
    )
    refresh_parser.add_argument(
        "--scheduled-time",
        type=datetime.fromisoformat,
        help="for the task history (default: now)",
    )
    _add_upload_args(refresh_parser)

    refresh_all_parser = add_command("refresh-all", _refresh_all, "lake_dir")
    refresh_all_parser.add_argument(
        "--run-time", type=datetime.fromisoformat, help="in UTC (default: now)"
    )
    _add_upload_args(refresh_all_parser)
    _add_output_args(refresh_all_parser)

    inventory_parser = add_command("stock", _run_inventory, "lake_dir")
    _add_stage_args(inventory_parser.add_argument)
    _add_output_args(inventory_parser)

    health_parser = add_command("health", _check_health, "lake_dir")
    health_parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        nargs="+",
        default=(),
        help="in UTC (default: now)",
    )
    _add_output_args(health_parser)

    _add_output_args(add_command("positions", _show_offsets, "lake_dir"))
    _add_output_args(add_command("sql", _run_sql, "lake_dir", "statement"))

    job_subparsers = add_command("run", _run_job).add_subparsers(
        dest="job", required=True, metavar="JOB"
    )
    for name, job in JOBS.items():
        _add_job_args(
            job_subparsers.add_parser(
                name, help=job.__doc__.splitlines()[0], description=job.__doc__
            ),
            job,
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result = args.command(build_session(), args)
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.show, truncate=False)
