"""Evaluate forecasts on a holdout period and check for data leakage."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortflow.definitions import load_sql_definitions
from cohortflow.models import jobs
from cohortflow.plans.learning.quizzes import get_first_attempts
from cohortflow.sources.course import open_course
from tests.brute_force import area_under_roc
from tests.support import (
    assert_same_rows,
    make_course,
    collect_sorted_rows,
    run_sql,
    make_student_tables,
)

# Maps each model to its prediction column and the SQL definition of its remaining columns.
MODELS = {
    "attendance_forecast": ("probability", "attendance_outcomes"),
    "withdrawal_risk": ("risk", "withdrawal_outcomes"),
    "unanswered_request_risk": ("risk", "request_outcomes"),
    "quiz_score_forecast": ("predicted", "first_try_outcomes"),
    "learner_segments": ("segment", "work_done"),
}


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", MODELS)
def test_every_row_has_prediction_in_range(run_on, name, tables):
    prediction_col, definition = MODELS[name]
    actual = run_on(tables).result(name)
    expected = run_sql(load_sql_definitions()[definition], run_on(tables).folder)
    assert_same_rows(actual.drop_columns(prediction_col), expected)
    upper_bound = 4 if prediction_col == "segment" else 1
    assert all(
        0 <= value <= upper_bound for value in actual[prediction_col].to_pylist()
    )


@pytest.mark.parametrize(
    "name, outcome, least",
    [
        ("attendance_forecast", "came", 0.70),
        ("withdrawal_risk", "withdrawn", 0.70),
        ("unanswered_request_risk", "unanswered", 0.68),
    ],
)
def test_classifiers_meet_minimum_holdout_auc(run_on, name, outcome, least):
    predictions = run_on("sample").result(name).to_pandas()
    assert area_under_roc(predictions[outcome], predictions[MODELS[name][0]]) >= least


@pytest.mark.parametrize("name", ["quiz_score_forecast"])
def test_score_forecast_beats_training_mean_baseline(spark, sample, run_on, name):
    attempts = get_first_attempts(open_course(spark, sample).table("quiz_scores"))
    baseline = (
        attempts.where("to_date(submitted_at) < '2023-12-15'")
        .agg(F.avg("share"))
        .first()[0]
    )
    predictions = run_on("sample").result(name).to_pandas()
    error = np.linalg.norm(predictions.actual - predictions.predicted)
    assert error <= 0.85 * np.linalg.norm(predictions.actual - baseline)


@pytest.mark.parametrize("name", ["learner_segments"])
def test_segments_are_compact_and_converged(run_on, name):
    students = run_on("sample").result(name).to_pandas()
    features = np.log1p(students[["tasks", "quizzes", "recent_days"]].to_numpy())
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(students.segment) == {0, 1, 2, 3, 4}
    centroids = np.array(
        [features[students.segment == segment].mean(axis=0) for segment in range(5)]
    )
    nearest = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == students.segment).mean() >= 0.95
    assert ((features - centroids[students.segment]) ** 2).sum() <= 0.30 * (
        features**2
    ).sum()


@pytest.mark.parametrize("ticks, segments", [([], [0, 0, 0]), ([(3, 1)], [0, 0, 1])])
def test_segment_count_is_limited_by_distinct_feature_vectors(spark, ticks, segments):
    course = make_course(
        spark, **make_student_tables({"a": 3}), project_tasks_complete=ticks
    )
    actual = collect_sorted_rows(
        jobs.learner_segments(spark, course), "user_id", "segment"
    )
    assert [segment for _, segment in actual] == segments


@pytest.mark.parametrize(
    "name, outcome, changes",
    [
        (
            "attendance_forecast",
            "came",
            [
                (
                    "filled_checklists",
                    "is_here",
                    "IF(session_date < '2024-01-15', is_here, true)",
                )
            ],
        ),
        (
            "withdrawal_risk",
            "withdrawn",
            [
                (
                    "students",
                    "status",
                    "IF(start_date_iso < '2023-07-01', status, 'withdrawn')",
                ),
                ("quiz_scores", "score", "IF(submitted_at < '2023-11-29', score, 0)"),
            ],
        ),
        (
            "unanswered_request_risk",
            "unanswered",
            [
                (
                    "chat_messages",
                    "latest_reply",
                    "IF(ts < '2024-01-08', latest_reply, '1.0')",
                )
            ],
        ),
        (
            "quiz_score_forecast",
            "actual",
            [
                (
                    "quiz_scores",
                    "score",
                    "IF(submitted_at < '2023-12-15', score, max_score - score)",
                )
            ],
        ),
    ],
)
def test_future_data_does_not_leak_into_forecasts(
    spark, sample, run_on, name, outcome, changes
):
    course = open_course(spark, sample)
    modified_tables = {
        table: course.table(table).withColumn(column, F.expr(expression))
        for table, column, expression in changes
    }
    before = run_on("sample").result(name)
    after = getattr(jobs, name)(spark, course.replacing(**modified_tables)).toArrow()
    assert sorted(after[outcome].to_pylist()) != sorted(before[outcome].to_pylist())
    assert_same_rows(after.drop_columns(outcome), before.drop_columns(outcome))


def test_learns_per_channel_rates_at_high_cardinality(spark):
    """Use synthetic requests where the channel alone determines whether they are answered."""
    messages = spark.range(30_000).selectExpr(
        "string(id) AS channel_id",
        "explode(array(TIMESTAMP_NTZ '2024-01-02', TIMESTAMP_NTZ '2024-01-09')) AS ts",
        "'B_SUPPORT' AS bot_id",
        "'Kim (a): help' AS text",
        "IF(id % 2 = 0, '1.0', NULL) AS latest_reply",
    )
    course = make_course(spark)
    messages = course.table("chat_messages").unionByName(
        messages, allowMissingColumns=True
    )
    risks = jobs.unanswered_request_risk(
        spark, course.replacing(chat_messages=messages)
    )
    answered, unanswered = collect_sorted_rows(
        risks.groupBy("unanswered", "risk").count()
    )
    assert answered[1] < unanswered[1] and answered[2] == unanswered[2] == 15_000
