"""Cluster students into segments by activity volume and recency."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.times import midnight
from cohortflow.session import run_concurrently
from cohortflow.storage import materialize

_FEATURE_COLUMNS = ("tasks", "quizzes", "recent_days")

# K-means can converge to a poor local optimum, so try several seeds and keep the best model.
_SEEDS = (1, 2, 3)


def work_done(
    students: DataFrame,
    attempts: DataFrame,
    task_completions: DataFrame,
    recent_from: date,
) -> DataFrame:
    """Count each student's distinct ``tasks``, ``quizzes`` and ``recent_days`` opening a quiz."""
    recent_day = F.when(
        F.col("landed_at") >= midnight(recent_from), F.to_date("landed_at")
    )
    quiz_counts = attempts.groupBy("user_id").agg(
        F.count_distinct("quiz_id").alias("quizzes"),
        F.count_distinct(recent_day).alias("recent_days"),
    )
    task_counts = task_completions.groupBy("user_id").agg(
        F.count_distinct("task_id").alias("tasks")
    )
    return (
        students.select("user_id")
        .join(task_counts, "user_id", "left")
        .join(quiz_counts, "user_id", "left")
        .fillna(0, list(_FEATURE_COLUMNS))
    )


def assign_segments(activity: DataFrame, num_segments: int) -> DataFrame:
    """Add a ``segment`` column using k-means on the log-transformed, standardised features.

    The features are small counts, so the model is fitted on their distinct combinations, weighted
    by student count. Segments are numbered in order of activity, from 0 for the least active.
    """
    activity = materialize(activity, "work-done")
    feature_stats = activity.agg(
        *(
            F.expr(f"struct(avg(log1p({name})), stddev_pop(log1p({name})))")
            for name in _FEATURE_COLUMNS
        )
    ).first()
    scaled_exprs = [
        f"(log1p({name}) - {mean!r}D) / {stddev!r}D"
        for name, (mean, stddev) in zip(_FEATURE_COLUMNS, feature_stats)
        if stddev
    ]
    if not scaled_exprs:
        return activity.withColumn("segment", F.lit(0))

    points = materialize(
        activity.groupBy(*_FEATURE_COLUMNS).count().orderBy(*_FEATURE_COLUMNS), "points"
    )
    points = points.withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(scaled_exprs)})"))
    )
    kmeans = partial(KMeans, k=num_segments, weightCol="count", tol=0.01, maxIter=50)
    estimators = [kmeans(seed=seed) for seed in _SEEDS]
    models = run_concurrently(
        activity.sparkSession,
        *(partial(estimator.fit, points) for estimator in estimators),
    )
    centroids = sorted(
        min(models, key=lambda m: m.summary.trainingCost).clusterCenters(), key=sum
    )

    distances = ", ".join(
        " + ".join(
            f"pow({expr} - {float(value)!r}D, 2)"
            for expr, value in zip(scaled_exprs, centroid)
        )
        for centroid in centroids
    )
    return activity.selectExpr("*", f"array({distances}) AS distances").selectExpr(
        *activity.columns,
        "int(array_position(distances, array_min(distances)) - 1) AS segment",
    )
