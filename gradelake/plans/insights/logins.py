"""Match sessions to attempts and check whether each resumes where the previous one stopped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradelake.operators.frames import union_all
from gradelake.operators.joins import join_lookup
from gradelake.operators.running import (
    max_before,
    previous_row,
    sum_before,
    with_window_aggregates,
)

_RESUME_STATUS_SQL = """
    CASE
        WHEN resumed_page IS NULL OR stopped_page IS NULL THEN 'unknown'
        WHEN resumed_page < stopped_page THEN 'behind'
        WHEN resumed_page - 1 <= stopped_page THEN 'resumed'
        ELSE 'ahead'
    END"""


def match_sessions_to_attempts(sessions: DataFrame, attempts: DataFrame) -> DataFrame:
    """As-of join sessions to attempts, returning matched sessions with their ``submission_id``.

    A session matches the latest attempt for the same student and exam that started at or before
    it, with ties broken by highest id. Null keys never match. ``overlaps`` is true if an earlier
    session for that student and exam ended after this one started.
    """
    match_cols = ["student_id", "test_id", "start_time"]
    attempt_starts = attempts.selectExpr("id", *match_cols, "false AS is_login")
    events = union_all([attempt_starts, sessions.withColumn("is_login", F.lit(True))])
    windowed_events = with_window_aggregates(
        events.dropna(subset=match_cols),
        match_cols[:2],
        ["start_time", "is_login", "id"],
        attempt=max_before(F.when(~F.col("is_login"), F.struct("start_time", "id"))),
        busy_until=max_before("end_time"),
    )
    return windowed_events.filter("is_login AND attempt IS NOT NULL").selectExpr(
        *sessions.columns,
        "attempt.id AS submission_id",
        "(busy_until > start_time) IS TRUE AS overlaps",
    )


def check_resume_pages(
    sessions: DataFrame, attempts: DataFrame, answers: DataFrame, questions: DataFrame
) -> DataFrame:
    """Compare the expected and actual resume page for each session after an attempt's first.

    An attempt's sessions are deduplicated by start time, keeping the lowest id. The resume page is
    that of the session's first answer, and should be the previous session's last page or the next.
    """
    attempt_sessions = (
        match_sessions_to_attempts(sessions, attempts)
        .groupBy("submission_id", "test_id", "start_time")
        .agg(
            F.min("id").alias("session_id"),
            F.min_by("last_active_page", "id").alias("page"),
        )
    )
    previous_session = previous_row("session_id", "page")
    with_previous = with_window_aggregates(
        attempt_sessions, ["submission_id"], ["start_time"], earlier=previous_session
    )
    sort_key = F.struct(F.isnull("submitted_at"), "submitted_at", "id")
    first_answers = answers.groupBy("session_id").agg(
        F.min_by("question_id", sort_key).alias("question_id")
    )
    resumed_sessions = with_previous.filter("earlier IS NOT NULL").join(
        first_answers, "session_id", "left"
    )

    exam_questions = questions.selectExpr(
        "id AS question_id", "test_id AS exam"
    ).dropna()
    pages = with_window_aggregates(
        exam_questions, ["exam"], ["question_id"], passed=sum_before(F.lit(1))
    )
    return (
        join_lookup(
            resumed_sessions, pages, ["question_id"], "left", spread_by=["session_id"]
        )
        .selectExpr(
            "session_id",
            "submission_id",
            "earlier.session_id AS previous_session_id",
            "earlier.page AS stopped_page",
            "if(exam = test_id, int(passed + 1), NULL) AS resumed_page",
        )
        .withColumn("verdict", F.expr(_RESUME_STATUS_SQL))
    )
