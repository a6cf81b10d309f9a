"""The input schemas that the jobs require, independent of the data source."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

Schema = Mapping[str, str]

SCHEMAS: dict[str, Schema] = {
    "users": {
        "user_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "preferred_name": "string",
        "email": "string",
        "slack_id": "string",
        "opted_out": "boolean",
    },
    "students": {
        "user_id": "bigint",
        "status": "string",
        "active_pathway": "string",
        "start_date": "string",
        "start_date_iso": "timestamp_ntz",
    },
    "user_projects": {"user_id": "bigint", "project_id": "bigint", "active": "boolean"},
    "project_tasks_complete": {
        "user_id": "bigint",
        "task_id": "bigint",
        "timestamp_completed": "timestamp_ntz",
        "verified": "boolean",
    },
    "quiz_scores": {
        "user_id": "bigint",
        "quiz_id": "bigint",
        "attempt_idx": "bigint",
        "score": "double",
        "max_score": "double",
        "landed_at": "timestamp_ntz",
        "submitted_at": "timestamp_ntz",
    },
    "projects": {"id": "bigint", "name": "string"},
    "project_milestones": {
        "id": "bigint",
        "project_id": "bigint",
        "name": "string",
        "idx": "int",
        "duration": "int",
    },
    "project_tasks": {
        "id": "bigint",
        "milestone_id": "bigint",
        "name": "string",
        "idx": "int",
    },
    "lessons": {"id": "bigint", "quiz_id": "bigint", "name": "string", "idx": "int"},
    "agenda_rows": {
        "tab": "string",
        "source_row": "bigint",
        "event_date": "string",
        "starts": "string",
        "ends": "string",
        "name": "string",
        "host": "string",
        "description": "string",
        "difficulty": "string",
        "project": "string",
    },
    "chat_messages": {
        "channel_id": "string",
        "ts": "timestamp_ntz",
        "author_id": "string",
        "bot_id": "string",
        "text": "string",
        "thread_ts": "timestamp_ntz",
        "reactions": "array<struct<name:string,count:int>>",
        "latest_reply": "string",
    },
    "filled_checklists": {
        "session_date": "date",
        "sheet_row": "bigint",
        "project": "string",
        "breakout_room": "bigint",
        "last_lesson": "string",
        "milestone": "string",
        "last_task": "string",
        "first_name": "string",
        "last_name": "string",
        "email": "string",
        "is_here": "boolean",
        "seen_instructor": "boolean",
        "updated_tasks": "boolean",
        "comment_text": "string",
    },
    # Views built by joining the tables above, unless the source already provides them.
    "curriculum": {
        "project_id": "bigint",
        "project": "string",
        "milestone_id": "bigint",
        "milestone": "string",
        "milestone_idx": "int",
        "milestone_duration": "int",
        "task_id": "bigint",
        "task": "string",
        "task_idx": "int",
    },
    "active_enrolments": {"user_id": "bigint", "project_name": "string"},
}


class MissingColumnError(ValueError):
    """Raised when an input is missing a column declared in its schema."""


def to_ddl(schema: Schema) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def require_columns(columns: Iterable[str], schema: Schema, label: str) -> None:
    """Raise if any declared column is missing. Matching is case-insensitive, as in Spark."""
    available = {name.lower() for name in columns}
    missing = [name for name in schema if name.lower() not in available]
    if missing:
        raise MissingColumnError(f"{label} lacks the column(s) {', '.join(missing)}")


def conform_to_schema(df: DataFrame, schema: Schema, label: str) -> DataFrame:
    """Select and cast the declared columns in schema order, dropping all others."""
    require_columns(df.columns, schema, label)
    return df.selectExpr(
        *(
            f"CAST(`{name}` AS {data_type}) AS `{name}`"
            for name, data_type in schema.items()
        )
    )


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    return spark.range(0).selectExpr(
        *(
            f"CAST(NULL AS {data_type}) AS `{name}`"
            for name, data_type in schema.items()
        )
    )
