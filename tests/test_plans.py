"""Scalability checks on the jobs' physical plans, including their intermediate writes."""

import re

import pytest

from cohortflow.operators.pagerank import weighted_pagerank
from cohortflow.operators.skew import salted_join
from cohortflow.plans.learning.projects import get_enrolled_completions
from cohortflow.sinks.checklists import ChecklistArchive
from cohortflow.sources.course import open_course
from tests.brute_force import compute_pagerank
from tests.runs import TABLE_JOBS, Run, recorded_plans
from tests.support import (
    make_course,
    make_df,
    collect_sorted_rows,
    make_isolated_session,
)


@pytest.fixture
def plans_of(spark, sample):
    def capture_plans(job, options=()):
        session = make_isolated_session(
            spark, {"spark.sql.maxMetadataStringLength": "9999"} | dict(options)
        )
        run = Run(session, {job: TABLE_JOBS[job]}, sample)
        assert run.result(job).num_rows
        return run.plans

    return capture_plans


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_jobs_avoid_cross_joins_single_partition_sorts_and_row_wise_udfs(
    run_on, tables
):
    plans = run_on(tables).plans
    assert "Window" in plans and "SinglePartition" in plans
    assert not re.findall(r"CartesianProduct|NestedLoopJoin|BatchEvalPython", plans)
    assert not re.findall(r"Sort .*\n.*Exchange SinglePartition", plans)


def test_only_project_size_row_is_explicitly_broadcast(plans_of):
    plans = plans_of("student_messages", {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    (broadcast,) = re.findall(r"BroadcastExchange .*\n(.*)", plans)
    assert "project_size" in broadcast


def test_daily_run_scans_each_log_once_with_column_pruning(plans_of):
    plans = plans_of("daily_session_run")

    def get_scanned_columns(table):
        scans = re.findall(
            rf"FileScan .*/{table}\.parquet.*ReadSchema: struct<(.*)>", plans
        )
        return [re.findall(r"(\w+):", scan) for scan in scans]

    assert get_scanned_columns("project_tasks_complete") == [["user_id", "task_id"]]
    assert get_scanned_columns("quiz_scores") == [
        ["user_id", "quiz_id", "attempt_idx", "submitted_at"]
    ]
    assert "EqualNullSafe(status,enrolled)" in plans
    assert "LessThan(start_date_iso,2024-01-16T00:00)" in plans


def test_support_digest_pushes_filters_down_to_text_scan(plans_of):
    (scan,) = re.findall(r"FileScan .*text:string.*", plans_of("support_digest"))
    assert (
        "GreaterThanOrEqual(ts,2024-01-15T00:00)" in scan
        and "EqualTo(bot_id,B_SUPPORT)" in scan
    )


def test_daily_run_range_partitions_once_each_for_page_and_rooms(plans_of):
    sort_keys = re.findall(r"rangepartitioning\((\w+)", plans_of("daily_session_run"))
    assert sorted(sort_keys) == ["by_project_name", "group_name"]


def test_archiving_uses_single_shuffle(spark, sample, tmp_path):
    checklists_df = open_course(spark, sample).table("filled_checklists")
    with recorded_plans() as plans:
        ChecklistArchive(spark, str(tmp_path)).store(checklists_df)
    assert [plan.count("Exchange") for plan in plans] == [1]


def test_pagerank_shuffles_only_scores_and_splits_hub_vertex(scattered):
    weights = {(0, n): n for n in range(1, 30)} | {(n, n // 2): 1 for n in range(1, 20)}
    rows = [(*edge, weight) for edge, weight in weights.items()]
    edges_df = make_df(scattered, "source bigint, target bigint, weight bigint", rows)
    with recorded_plans() as plans:
        ranks_df = weighted_pagerank(edges_df, iterations=3, edges_per_task=4)
    assert dict(collect_sorted_rows(ranks_df, "vertex", "score")) == pytest.approx(
        compute_pagerank(weights, 3)
    )
    join_to_edge_scan = (
        plans[-1].partition("SortMergeJoin")[2].partition("InMemoryTableScan")
    )
    assert join_to_edge_scan[1] and "Exchange" not in join_to_edge_scan[0]


def test_skewed_user_completions_are_joined_across_partitions(scattered):
    course = make_course(
        scattered,
        projects=[(1, "a")],
        project_milestones=[(1, 1)],
        project_tasks=[(task, 1) for task in range(7)],
        user_projects=[(user, 1) for user in range(0, 900, 2)],
    )
    completions_df = scattered.range(900).selectExpr(
        "IF(id % 3 = 0, 0, id) AS user_id",
        "IF(id % 3 = 0, 0, id % 7) AS task_id",
        "CAST(NULL AS timestamp_ntz) AS timestamp_completed",
        "true AS verified",
    )
    tables = completions_df, *course.tables("user_projects", "curriculum")
    joined_rows = collect_sorted_rows(
        get_enrolled_completions(*tables, 50).selectExpr(
            "*", "spark_partition_id() AS worker"
        )
    )
    assert [row[:-1] for row in joined_rows] == collect_sorted_rows(
        get_enrolled_completions(*tables)
    )
    assert len({row[-1] for row in joined_rows if row[0] == 0}) > 1


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_distributes_null_and_hot_keys_and_matches_plain_join(
    scattered, how
):
    skewed_df = scattered.range(600).selectExpr(
        "CASE id % 3 WHEN 0 THEN 2 WHEN 1 THEN id END AS key"
    )
    lookup_df = scattered.range(0, 600, 2).selectExpr("id AS key", "id + 1 AS value")
    joined_df = salted_join(skewed_df, lookup_df, ["key"], how, most_rows=20)
    joined_rows = collect_sorted_rows(
        joined_df.selectExpr("*", "spark_partition_id() AS worker")
    )
    assert [row[:-1] for row in joined_rows] == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", how)
    )
    assert all(
        len({row[-1] for row in joined_rows if row[0] == key}) != 1 for key in (None, 2)
    )
