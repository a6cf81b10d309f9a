"""A storage-agnostic interface to a course's tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortflow.session import run_concurrently
from cohortflow.sources.schemas import SCHEMAS, conform_to_schema


class Course:
    """Loads each table lazily and conforms it to its declared schema.

    Besides the stored tables there are two views, ``curriculum`` and ``active_enrolments``.

    Args:
        read_table: Reads a stored table by name.
        has_views: Whether ``read_table`` also provides the views. If not, Spark joins build them.
        location: Returns a table's path if it is stored as plain Parquet, otherwise ``None``.
    """

    def __init__(
        self,
        spark: SparkSession,
        read_table: Callable[[str], DataFrame],
        has_views: bool = False,
        location: Callable[[str], str | None] = lambda name: None,
    ):
        self.spark = spark
        self.location = location
        self._read = read_table
        self._has_views = has_views
        self._opened: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def tables(self, *names: str) -> list[DataFrame]:
        """Load tables concurrently, since each blocks on file listing and schema discovery."""
        unloaded = [name for name in names if name not in self._opened]
        run_concurrently(self.spark, *(partial(self.table, name) for name in unloaded))
        return [self._opened[name] for name in names]

    def replacing(self, **overrides: DataFrame) -> Course:
        """Return a copy of this course with the given stored tables overridden."""
        return Course(
            self.spark,
            lambda name: overrides[name] if name in overrides else self._read(name),
            self._has_views,
            lambda name: None if name in overrides else self.location(name),
        )

    def _open(self, name: str) -> DataFrame:
        if name in _VIEWS and not self._has_views:
            build_view, input_tables = _VIEWS[name]
            return build_view(*self.tables(*input_tables))
        return conform_to_schema(self._read(name), SCHEMAS[name], name)


Source = Course | str


def open_course(spark: SparkSession, source: Source) -> Course:
    """Open a folder of ``<table>.parquet`` datasets, or return an existing course unchanged."""
    if isinstance(source, Course):
        return source

    def get_path(name: str) -> str:
        return f"{source}/{name}.parquet"

    return Course(
        spark, lambda name: spark.read.parquet(get_path(name)), location=get_path
    )


def flatten_curriculum(
    projects: DataFrame, milestones: DataFrame, tasks: DataFrame
) -> DataFrame:
    """Join each task to its milestone and project, dropping orphaned tasks."""
    renamed_milestones = milestones.selectExpr(
        "id AS milestone_id",
        "project_id",
        "name AS milestone",
        "idx AS milestone_idx",
        "duration AS milestone_duration",
    )
    return (
        tasks.selectExpr(
            "id AS task_id", "milestone_id", "name AS task", "idx AS task_idx"
        )
        .join(renamed_milestones, "milestone_id")
        .join(projects.selectExpr("id AS project_id", "name AS project"), "project_id")
        .selectExpr(*SCHEMAS["curriculum"])
    )


def name_active_enrolments(user_projects: DataFrame, projects: DataFrame) -> DataFrame:
    """Return active enrolments with their project name, dropping those with no matching project."""
    return (
        user_projects.filter("active")
        .join(
            projects.selectExpr("id AS project_id", "name AS project_name"),
            "project_id",
        )
        .selectExpr(*SCHEMAS["active_enrolments"])
    )


_VIEWS = {
    "curriculum": (
        flatten_curriculum,
        ("projects", "project_milestones", "project_tasks"),
    ),
    "active_enrolments": (name_active_enrolments, ("user_projects", "projects")),
}
