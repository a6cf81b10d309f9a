"""Check that every job with an SQL definition matches the result of that SQL in DuckDB."""

import random

import pytest

from cohortflow.definitions import load_sql_definitions
from tests.awkward import write_course
from tests.runs import TABLE_JOBS
from tests.support import assert_same_rows, run_sql, make_student_tables

DEFINITIONS = load_sql_definitions()


@pytest.mark.parametrize("name", [name for name in TABLE_JOBS if name in DEFINITIONS])
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_job_matches_sql_definition(run_on, tables, name):
    run = run_on(tables)
    assert_same_rows(run.result(name), run_sql(DEFINITIONS[name], run.folder))


@pytest.mark.parametrize("job", ["enrolment_progress", "task_funnel"])
def test_project_task_count_can_exceed_bitmask_word_size(spark, tmp_path, job):
    rng = random.Random(4)
    completed_tasks = [
        range(150),
        [62],
        [63],
        [0, 126, 127],
        rng.choices(range(150), k=90),
    ]
    folder = write_course(
        tmp_path,
        {
            **make_student_tables({"long": len(completed_tasks)}),
            "project_milestones": [(1, 0)],
            "project_tasks": [(task, 1) for task in range(150)],
            "project_tasks_complete": [
                (user, task, None, rng.choice([True, False, None]))
                for user, tasks in enumerate(completed_tasks, start=1)
                for task in tasks
            ],
        },
    )
    assert_same_rows(
        TABLE_JOBS[job](spark, folder).toArrow(), run_sql(DEFINITIONS[job], folder)
    )
