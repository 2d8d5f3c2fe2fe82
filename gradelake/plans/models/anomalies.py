"""Anomaly scores for attempts with unusual answer timing or session usage.

Baselines are estimated from quantiles, which are robust to outliers: first the median answer
time per question, then the median and interquartile range of each attempt feature.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradelake.functions.exam_rules import session_expiry
from gradelake.operators.joins import HotKeys, join_lookup
from gradelake.plans.insights.logins import match_sessions_to_attempts
from gradelake.scratch import materialize

ANOMALY_THRESHOLD = 5.0

# Feature name -> (SQL aggregate, minimum scale). Without the minimum, a feature that is nearly
# always zero would give every nonzero value an infinite z-score.
_ANSWER_MEASURES = {
    "pace": ("sum(time_ratio) / (count(time_ratio) + 2)", 0.1),
    "longest_answer": ("greatest(max(time_ratio), 0)", 0.3),
    "answers_per_question": (
        "ln(try_divide(count(*), count(DISTINCT question_id)))",
        0.25,
    ),
    "sessions_used": ("log1p(count(DISTINCT session_id))", 0.25),
    "impossible_times": ("count_if(time_taken_seconds <= 0) / (count(*) + 2)", 0.04),
    "outside_session": ("count_if(is_outside) / (count(*) + 2)", 0.08),
    "foreign_session": ("count_if(is_foreign) / (count(*) + 2)", 0.08),
}
_LOGIN_MEASURES = {
    "login_count": ("log1p(count(*))", 0.25),
    "overlapping_logins": ("count_if(overlaps) / (count(*) + 2)", 0.08),
    "longest_login": (
        "log1p(max(abs(timestampdiff(MINUTE, start_time, end_time))) / 30)",
        0.3,
    ),
}
_MEASURES = _ANSWER_MEASURES | _LOGIN_MEASURES
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# Questions with fewer timed answers than this fall back to the global median time.
_MIN_TIMED_ANSWERS = 5


def compute_anomaly_scores(
    attempts: DataFrame,
    answers: DataFrame,
    sessions: DataFrame,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Return one row per attempt with its ``anomaly_score`` and ``main_reason``.

    The score is the Euclidean norm of the features' robust z-scores, and the reason is the feature
    that contributes most. Attempts without answers are scored on login features only.
    """
    attempt_keys = attempts.selectExpr("id AS submission_id", "student_id", "test_id")
    answer_features = _aggregate_by_attempt(
        _with_answer_context(answers, attempt_keys, sessions),
        "answers",
        _ANSWER_MEASURES,
    )
    login_features = _aggregate_by_attempt(
        match_sessions_to_attempts(sessions, attempts), "logins", _LOGIN_MEASURES
    )
    features = materialize(
        attempt_keys.join(answer_features, "submission_id", "left")
        .join(login_features, "submission_id", "left")
        .fillna(0, ["answers", "logins"])
    )

    quartile_exprs = [
        F.percentile_approx(name, [0.25, 0.5, 0.75]).alias(name) for name in _MEASURES
    ]
    quartiles = features.agg(*quartile_exprs).first()
    z_scores = {name: _abs_robust_z_score(name, quartiles[name]) for name in _MEASURES}
    score = F.sqrt(sum(z * z for z in z_scores.values()))
    top_feature = F.greatest(
        *[
            F.struct(z.alias("size"), F.lit(name).alias("name"))
            for name, z in z_scores.items()
        ]
    )
    return features.select(
        *attempt_keys.columns,
        "answers",
        "logins",
        score.alias("anomaly_score"),
        (score >= threshold).alias("is_anomalous"),
        F.when(score > 0, top_feature["name"]).alias("main_reason"),
    )


def _aggregate_by_attempt(
    df: DataFrame, count_col: str, measures: dict[str, tuple[str, float]]
) -> DataFrame:
    agg_exprs = [
        F.expr(f"double({sql}) AS {name}") for name, (sql, _) in measures.items()
    ]
    return df.groupBy("submission_id").agg(F.count("*").alias(count_col), *agg_exprs)


def _with_answer_context(
    answers: DataFrame, attempt_keys: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Add the log ratio of answer time to the question's median, and session mismatch flags."""
    timed_answers = answers.filter("time_taken_seconds > 0")
    median = F.percentile_approx("time_taken_seconds", 0.5, 1000).alias("usual_seconds")
    median_times = (
        timed_answers.groupBy("question_id")
        .agg(median, F.count("*").alias("timed"))
        .filter(F.col("timed") >= _MIN_TIMED_ANSWERS)
    )
    session_details = sessions.select(
        F.col("id").alias("session_id"),
        F.col("student_id").alias("logged_in"),
        "start_time",
        session_expiry("start_time", "ttl_minutes").alias("expires_at"),
    )
    enriched_df = answers
    for lookup, join_key, how in (
        (median_times, "question_id", "left"),
        (session_details, "session_id", "left"),
        (attempt_keys, "submission_id", "inner"),
    ):
        enriched_df = join_lookup(
            enriched_df,
            lookup,
            [join_key],
            how,
            spread_by=["id"],
            hot=HotKeys(answers, [join_key]),
        )
    expected_seconds = F.coalesce("usual_seconds", timed_answers.agg(median).scalar())
    return enriched_df.withColumns(
        {
            "time_ratio": F.log(F.col("time_taken_seconds") / expected_seconds),
            "is_outside": F.expr("submitted_at NOT BETWEEN start_time AND expires_at"),
            "is_foreign": F.expr("logged_in != student_id"),
        }
    )


def _abs_robust_z_score(name: str, quartiles: list[float] | None) -> Column:
    if quartiles is None:
        return F.lit(0.0)
    q1, median, q3 = quartiles
    scale = max((q3 - q1) / _NORMAL_IQR, _MEASURES[name][1])
    return F.zeroifnull(F.abs(F.col(name) - median) / scale)
