"""Run any job from the command line: ``python -m cohortflow <job> --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime
from typing import NoReturn, get_args, get_type_hints

from pyspark.sql import SparkSession

from cohortflow.models import jobs as models
from cohortflow.plans.agenda import jobs as agenda
from cohortflow.plans.attendance import jobs as attendance
from cohortflow.plans.evening import jobs as evening
from cohortflow.plans.learning import jobs as learning
from cohortflow.plans.messaging import jobs as messaging
from cohortflow.plans.records import jobs as records
from cohortflow.plans.records import upkeep
from cohortflow.plans.reports import jobs as reports
from cohortflow.plans.rooms import jobs as rooms
from cohortflow.plans.roster import jobs as roster
from cohortflow.plans.support import jobs as support
from cohortflow.session import build_session
from cohortflow.settings import DEFAULT_ROOM_SIZES, Settings
from cohortflow.sinks.chat import ChatHistory
from cohortflow.sinks.checklists import ChecklistArchive
from cohortflow.sources.course import Course, open_course
from cohortflow.sources.database import Database, database_course
from cohortflow.sources.recurring import to_agenda_rows, read_recurring_agendas
from cohortflow.sources.sheets import Workbook, read_event_tabs
from cohortflow.sources.snapshots import open_with_fallback
from cohortflow.storage import cleanup_scratch
from cohortflow.streaming import jobs as streaming

_JOB_MODULES = (
    evening,
    roster,
    rooms,
    reports,
    agenda,
    messaging,
    support,
    records,
    upkeep,
    learning,
    attendance,
    streaming,
    models,
)

JOBS: dict[str, Callable] = {
    name: job
    for module in _JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cohortflow").setLevel(logging.INFO)
    spark = build_session()
    try:
        run(spark, args)
    finally:
        cleanup_scratch(spark)
        spark.stop()


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse CLI arguments, exposing each job as a subcommand and its parameters as options."""
    parser = argparse.ArgumentParser(
        prog="cohortflow", description="Run a course's Spark jobs."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        _add_options(subparser, job)

    args = parser.parse_args(argv)
    if vars(args).get("recurring") and not args.workbook:
        parser.error("--recurring needs --workbook")
    if "as_of" in args:
        try:
            args.settings = _build_settings(args)
        except (OSError, TypeError, ValueError) as error:
            parser.error(str(error))
    return args


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job, then write its result to Parquet or show the first rows."""
    job = JOBS[args.job]
    parameters = inspect.signature(job).parameters
    job_kwargs = {
        name: value for name, value in vars(args).items() if name in parameters
    }
    if "source" in parameters:
        job_kwargs["source"] = _open_source(spark, args)
    result_df = job(spark, **job_kwargs)
    if result_df is None:
        return
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=40)


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    type_hints = get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        if name == "source":
            _add_source_options(parser)
        elif name == "settings":
            _add_settings_options(parser)
        elif name != "spark":
            param_type = (get_args(type_hints[name]) or [type_hints[name]])[0]
            option_kwargs = (
                {"action": argparse.BooleanOptionalAction}
                if param_type is bool
                else {"type": date.fromisoformat if param_type is date else param_type}
            )
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                required=parameter.default is parameter.empty,
                default=parameter.default,
                **option_kwargs,
            )
    if type_hints["return"] is not type(None):
        parser.add_argument(
            "--save", metavar="PATH", help="write the result there, as Parquet"
        )


def _add_source_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("where the tables are")
    primary = group.add_mutually_exclusive_group()
    primary.add_argument(
        "--data", metavar="FOLDER", help="holds one <table>.parquet per table"
    )
    primary.add_argument(
        "--jdbc-url",
        help="signed in to with COHORTFLOW_DB_USER and COHORTFLOW_DB_PASSWORD",
    )
    group.add_argument(
        "--fallback",
        metavar="FOLDER",
        help="snapshots to use if the tables cannot be opened",
    )
    group.add_argument(
        "--workbook", metavar="FOLDER", help="event tabs, exported as CSV"
    )
    group.add_argument(
        "--recurring", metavar="PATH", help="the recurring agenda, in YAML"
    )
    group.add_argument(
        "--chat-history", metavar="FOLDER", help="as kept by ingest_chat"
    )
    group.add_argument(
        "--archive", metavar="FOLDER", help="as kept by roll_over_checklist"
    )


def _add_settings_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("settings")
    group.add_argument(
        "--settings", dest="settings_file", metavar="FILE", help="in TOML"
    )
    group.add_argument(
        "--date",
        dest="as_of",
        metavar="YYYY-MM-DD",
        type=date.fromisoformat,
        help="the evening to prepare; by default today",
    )
    group.add_argument("--grouping", choices=DEFAULT_ROOM_SIZES)
    group.add_argument("--room-size", type=int)
    group.add_argument("--first-room", type=int)


def _build_settings(args: argparse.Namespace) -> Settings:
    base = Settings(as_of=datetime.now(UTC).date())
    if args.settings_file:
        base = base.updated_from(args.settings_file)
    option_names = ("as_of", "grouping", "room_size", "first_room")
    overrides = {name: getattr(args, name) for name in option_names}
    return replace(
        base, **{name: value for name, value in overrides.items() if value is not None}
    )


def _open_source(spark: SparkSession, args: argparse.Namespace) -> Course:
    if args.jdbc_url:
        env_vars = {"user": "COHORTFLOW_DB_USER", "password": "COHORTFLOW_DB_PASSWORD"}
        credentials = {
            key: os.environ[var] for key, var in env_vars.items() if var in os.environ
        }
        course = database_course(spark, Database(args.jdbc_url, credentials))
    elif args.data:
        course = open_course(spark, args.data)
    else:
        course = Course(spark, _no_source)
    if args.fallback:
        course, _ = open_with_fallback(course, args.fallback, allow_fallback=True)

    if args.workbook:
        agenda_df = read_event_tabs(Workbook(spark, args.workbook))
        if args.recurring:
            recurring_df = read_recurring_agendas(spark, args.recurring)
            agenda_df = agenda_df.union(to_agenda_rows(recurring_df))
        course = course.replacing(agenda_rows=agenda_df)
    if args.chat_history:
        course = course.replacing(
            chat_messages=ChatHistory(spark, args.chat_history).read()
        )
    if args.archive:
        archive = ChecklistArchive(spark, args.archive)
        course = course.replacing(filled_checklists=archive.read())
    return course


def _no_source(table: str) -> NoReturn:
    raise LookupError(
        f"the job reads {table}: say where it is with --data or --jdbc-url"
    )
