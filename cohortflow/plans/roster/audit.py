"""Data quality checks on roster inputs: referential integrity, duplicates and invalid values."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.plans.roster.members import IS_ENROLLED
from cohortflow.session import run_concurrently
from cohortflow.sources.course import Course
from cohortflow.sources.schemas import SCHEMAS
from cohortflow.storage import materialize

_COMPLETIONS_TABLE = "project_tasks_complete"

# Row-level checks per table, mapping each check name to its failure predicate.
ROW_CHECKS = {
    "students": {
        "student_without_user": "is_user IS NULL",
        "enrolled_without_start": f"{IS_ENROLLED} AND start_date_iso IS NULL",
    },
    "user_projects": {
        "unknown_project": "is_project IS NULL",
        "several_active": "active AND is_on_several",
    },
    _COMPLETIONS_TABLE: {"unknown_task": "is_task IS NULL"},
    "quiz_scores": {
        "unknown_user": "user_id IS NULL OR is_stranger",
        "quiz_without_lesson": "has_lesson IS NULL",
        "time_reversed": "submitted_at < landed_at",
    },
}
DUPLICATE_CHECK = "repeated_tick"

_RECORD_FORMAT = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "ignoreNullFields": "false",
}


def find_failing_rows(course: Course) -> DataFrame:
    """Return one row per check and failing ``record`` (as JSON), with its ``rows_failed`` count."""
    enriched, duplicates = run_concurrently(
        course.spark,
        lambda: _enrich_audit_tables(course),
        lambda: _find_duplicate_completions(course.table(_COMPLETIONS_TABLE)),
    )
    failures = [
        _to_failure_records(
            duplicates, _COMPLETIONS_TABLE, F.lit(DUPLICATE_CHECK), F.col("copies")
        )
    ]
    for table, checks in ROW_CHECKS.items():
        fails_any = " OR ".join(f"({predicate})" for predicate in checks.values())
        check_exprs = ", ".join(
            f"IF({predicate}, '{name}', NULL)" for name, predicate in checks.items()
        )
        failed_check = F.expr(f"explode(array_compact(array({check_exprs})))")
        failures.append(
            _to_failure_records(
                enriched[table].filter(fails_any), table, failed_check, F.lit(1)
            )
        )
    return reduce(DataFrame.union, failures)


def summarize_audit(course: Course, failures: DataFrame) -> DataFrame:
    """Return checked and failed row counts per check, including checks with no failures."""
    checks = {table: list(names) for table, names in ROW_CHECKS.items()}
    checks[_COMPLETIONS_TABLE].append(DUPLICATE_CHECK)
    row_counts = [
        course.table(table)
        .agg(F.count("*").alias("rows_checked"))
        .select(F.explode(F.lit(names)).alias("check_name"), "rows_checked")
        for table, names in checks.items()
    ]
    return (
        reduce(DataFrame.union, row_counts)
        .unionByName(
            failures.select("check_name", "rows_failed"), allowMissingColumns=True
        )
        .groupBy("check_name")
        .agg(
            F.sum("rows_checked").alias("rows_checked"),
            F.expr("coalesce(sum(rows_failed), 0) AS rows_failed"),
        )
    )


def _to_failure_records(
    df: DataFrame, table: str, check_name: Column, rows_failed: Column
) -> DataFrame:
    return df.select(
        check_name.alias("check_name"),
        F.lit(table).alias("table_name"),
        F.to_json(F.struct(*SCHEMAS[table]), _RECORD_FORMAT).alias("record"),
        rows_failed.alias("rows_failed"),
    )


def _enrich_audit_tables(course: Course) -> dict[str, DataFrame]:
    """Return the audited tables joined with the flag columns that their checks need.

    User-level flags are reduced to the failing IDs before being joined back. This usually avoids
    shuffling the quiz log by user, where a shared login would cause skew.
    """
    (
        students,
        enrolments,
        completions,
        attempts,
        users,
        projects,
        curriculum,
        lessons,
    ) = course.tables(*ROW_CHECKS, "users", "projects", "curriculum", "lessons")
    users = users.selectExpr("user_id", "true AS is_user")
    projects = projects.selectExpr("id AS project_id", "true AS is_project")
    quizzes = lessons.selectExpr("quiz_id", "true AS has_lesson").distinct()
    tasks = curriculum.selectExpr("task_id", "true AS is_task")
    multi_project_users = (
        enrolments.filter("active")
        .groupBy("user_id")
        .agg(F.expr("min(project_id) < max(project_id) AS is_on_several"))
        .filter("is_on_several")
    )
    unknown_users = (
        attempts.select("user_id")
        .distinct()
        .join(users, "user_id", "left")
        .filter("is_user IS NULL")
        .selectExpr("user_id", "true AS is_stranger")
    )
    tasks, multi_project_users, unknown_users = run_concurrently(
        course.spark,
        *(
            partial(materialize, df, "ids")
            for df in (tasks, multi_project_users, unknown_users)
        ),
    )
    return {
        "students": students.join(users, "user_id", "left"),
        "user_projects": (
            enrolments.join(projects, "project_id", "left").join(
                multi_project_users, "user_id", "left"
            )
        ),
        _COMPLETIONS_TABLE: completions.join(tasks, "task_id", "left"),
        "quiz_scores": attempts.join(unknown_users, "user_id", "left").join(
            quizzes, "quiz_id", "left"
        ),
    }


def _find_duplicate_completions(completions: DataFrame) -> DataFrame:
    """Return all but the earliest completion for each user and task.

    Identical rows are collapsed into one and counted in ``copies``.
    """
    key_cols = ["user_id", "task_id"]
    duplicate_keys = materialize(
        completions.groupBy(*key_cols).count().filter("count > 1"), "repeated-ticks"
    )
    row_counts = (
        completions.join(duplicate_keys, key_cols, "left_semi")
        .groupBy(*completions.columns)
        .count()
    )
    earliest_expr = "min(struct(timestamp_completed IS NULL, timestamp_completed, verified)) AS kept"
    earliest_decrements = (
        row_counts.groupBy(*key_cols)
        .agg(F.expr(earliest_expr))
        .selectExpr(
            *key_cols, "kept.timestamp_completed", "kept.verified", "-1L AS count"
        )
    )
    return (
        row_counts.unionByName(earliest_decrements)
        .groupBy(*completions.columns)
        .agg(F.sum("count").alias("copies"))
        .filter("copies > 0")
    )
