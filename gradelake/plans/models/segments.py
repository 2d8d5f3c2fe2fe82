"""Engagement segments: k-means over each student's activity, completion and logins."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradelake.scratch import materialize

NUM_SEGMENTS = 4
_FEATURE_EXPRESSIONS = (
    "log1p(attempts)",
    "completion_rate",
    "log1p(sessions_per_attempt)",
)
# Retry with a new seed if the within-cluster share of the total variance exceeds this ratio.
_ACCEPTABLE_COST_RATIO = 0.6
_MAX_INITIALIZATIONS = 5


def compute_engagement(attempts: DataFrame, sessions: DataFrame) -> DataFrame:
    """Compute attempt count, completion rate and sessions per attempt per student with attempts."""
    attempts_by_student = attempts.filter("student_id IS NOT NULL").groupBy(
        "student_id"
    )
    login_counts = sessions.groupBy("student_id").agg(F.count("*").alias("logins"))
    return (
        attempts_by_student.agg(
            F.count("*").alias("attempts"),
            F.count_if("is_completed").alias("completed"),
        )
        .join(login_counts, "student_id", "left")
        .selectExpr(
            "student_id",
            "attempts",
            "completed / attempts AS completion_rate",
            "coalesce(logins, 0) / attempts AS sessions_per_attempt",
        )
    )


def with_segments(students: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Add a ``segment`` by clustering the standardized features from :func:`compute_engagement`."""
    students = materialize(students)
    stats_template = "struct(avg({0}) AS mean, stddev_pop({0}) AS spread, min({0}) < max({0}) AS varies)"
    num_students, *feature_stats = students.selectExpr(
        "count(*)", *map(stats_template.format, _FEATURE_EXPRESSIONS)
    ).first()
    scaled_features = [
        (F.expr(feature_sql) - stats["mean"]) / stats["spread"]
        for feature_sql, stats in zip(_FEATURE_EXPRESSIONS, feature_stats)
        if stats["varies"]
    ]
    if not scaled_features:
        return students.withColumn("segment", F.lit(0))

    scaled_df = students.withColumn("point", F.array(*scaled_features))
    features = array_to_vector(F.col("point")).alias("features")
    # Most feature vectors are duplicates, so fit on the distinct vectors weighted by count.
    weighted_points = scaled_df.groupBy("point").count().select(features, "count")
    model = _fit_best_kmeans(
        weighted_points,
        num_segments,
        total_variance=len(scaled_features) * num_students,
    )
    return model.transform(scaled_df.select(*students.columns, features)).drop(
        "features"
    )


def _fit_best_kmeans(
    weighted_points: DataFrame, num_segments: int, total_variance: float
) -> KMeansModel:
    k_means = KMeans(
        k=num_segments, tol=0.02, weightCol="count", predictionCol="segment"
    )
    models = []
    for seed in range(_MAX_INITIALIZATIONS):
        models.append(k_means.setSeed(seed).fit(weighted_points))
        if models[-1].summary.trainingCost <= _ACCEPTABLE_COST_RATIO * total_variance:
            break
    return min(models, key=lambda model: model.summary.trainingCost)
