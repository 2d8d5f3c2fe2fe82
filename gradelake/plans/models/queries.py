"""Queries that fit a model to the exam data and return its results."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradelake.plans.gold.view import GoldView
from gradelake.plans.models.anomalies import compute_anomaly_scores
from gradelake.plans.models.difficulty import first_responses, fit_difficulty
from gradelake.plans.models.risk import RiskModel
from gradelake.plans.models.segments import compute_engagement, with_segments
from gradelake.scratch import create_scratch_folder
from gradelake.sources.tables import Tables


def question_difficulty_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each question's difficulty, adjusted for student ability."""
    return fit_difficulty(first_responses(GoldView(spark, folder).answer_fact))


def attempt_completion_risk(
    spark: SparkSession,
    folder: str,
    cutoff: datetime = datetime(2025, 3, 3, tzinfo=UTC),
) -> DataFrame:
    """Train on attempts before ``cutoff``, save and reload the model, and score later attempts."""
    tables = Tables(spark, folder)
    model_path = f"{create_scratch_folder(spark, 'model')}/risk"
    is_before_cutoff = F.col("start_time") < F.lit(cutoff)
    RiskModel.train(tables.attempts.filter(is_before_cutoff), tables.exams).save(
        model_path
    )
    return RiskModel.load(spark, model_path).score(
        tables.attempts.filter(~is_before_cutoff), tables.exams
    )


def student_engagement_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster students into four segments by activity, completion rate and sessions per attempt."""
    tables = Tables(spark, folder)
    return with_segments(compute_engagement(tables.attempts, tables.sessions))


def attempt_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each attempt for anomalous timing and session usage to surface unknown bugs."""
    tables = Tables(spark, folder)
    return compute_anomaly_scores(tables.attempts, tables.answers, tables.sessions)
