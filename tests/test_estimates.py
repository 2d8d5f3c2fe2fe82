"""Test sketches and fitted models against exact results and held-out outcomes."""

from __future__ import annotations

from functools import cache
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gradelake.operators.log_checks import find_hot_message_keys
from gradelake.plans.insights.exams import estimate_time_percentiles
from gradelake.plans.insights.students import active_students
from gradelake.plans.models import queries as models
from gradelake.plans.models.anomalies import compute_anomaly_scores
from gradelake.plans.models.difficulty import fit_difficulty
from gradelake.plans.models.risk import RiskModel
from gradelake.plans.models.segments import with_segments
from gradelake.plans.registry import load_sql
from gradelake.schemas import ANSWERS, ATTEMPTS, EXAMS, SESSIONS
from gradelake.scratch import IterationStore
from tests.builders import at, make_df, rows, silver
from tests.comparison import connect_duckdb


def test_active_student_estimates_are_within_five_percent(spark):
    students_by_day = {
        0: range(60_000),
        1: range(30_000, 70_000),
        6: range(5),
        7: range(10**6, 10**6 + 9000),
    }
    sessions_df = silver(
        spark, SESSIONS, {"id": 1, "start_time": at()}, {"id": 2, "student_id": 1}
    )
    for day, students in students_by_day.items():
        logins_df = spark.range(students.start, students.stop).toDF("student_id")
        logins_df = logins_df.withColumn("start_time", F.lit(at(days=day)))
        sessions_df = sessions_df.unionByName(
            logins_df.union(logins_df), allowMissingColumns=True
        )
    for day, (_, count, daily, weekly) in zip(
        students_by_day, rows(active_students(sessions_df)), strict=True
    ):
        weekly_students = set().union(
            *[students_by_day.get(day - lag, ()) for lag in range(7)]
        )
        assert count == 2 * len(students_by_day[day])
        assert (daily, weekly) == pytest.approx(
            (len(students_by_day[day]), len(weekly_students)), rel=0.05
        )


def test_percentiles_are_observed_values_within_one_percent_rank_error(spark):
    answers_df = spark.range(150_000).selectExpr(
        "nullif(floor(log2(id + 1)), 9) AS question_id",
        "nullif(hash(id) % 5000, 17) AS time_taken_seconds",
    )
    non_null_pdf = answers_df.dropna().toPandas()
    for question, count, *estimates in rows(estimate_time_percentiles(answers_df)):
        times = non_null_pdf.time_taken_seconds[
            non_null_pdf.question_id == question
        ].to_numpy()
        assert count == len(times) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in times
            assert (
                (times < estimate).mean() - 0.01
                <= quantile
                <= (times <= estimate).mean() + 0.01
            )


def test_detects_hot_keys_in_high_cardinality_topic(spark):
    key_expr = """CASE WHEN id % 3 = 0 THEN 'third' WHEN id % 300 IN (1, 4, 7) THEN 'one percent'
        WHEN id % 300 = 2 THEN 'too rare' ELSE string(id) END"""
    messages_df = spark.range(300_000).selectExpr(
        "'big' AS topic", f"{key_expr} AS key"
    )
    small_topics = [("tiny", "a"), ("tiny", None), ("keyless", None)]
    messages_df = messages_df.union(
        make_df(spark, "topic string, key string", small_topics)
    )
    assert rows(find_hot_message_keys(messages_df)) == [
        ("big", "one percent", pytest.approx(3000, abs=1500), 300_000),
        ("big", "third", pytest.approx(100_000, abs=1500), 300_000),
        ("tiny", "a", 1, 1),
    ]


def exact_odds(responses):
    """Compute the optimal difficulty odds per question by Newton's method with the full Hessian."""
    students, questions, correct = map(np.array, zip(*responses))
    question_ids, question_idx = np.unique(questions, return_inverse=True)
    student_idx = np.unique(students, return_inverse=True)[1] + len(question_ids)
    params = np.zeros(student_idx.max() + 1)
    for _ in range(15):
        p_correct = 1 / (1 + np.exp(params[question_idx] - params[student_idx]))
        gradient = params.copy()
        hessian = np.eye(len(params))
        for i, j, sign in (
            (student_idx, question_idx, 1),
            (question_idx, student_idx, -1),
        ):
            np.add.at(gradient, i, sign * (p_correct - correct))
            np.add.at(hessian, (i, i), p_correct * (1 - p_correct))
            np.add.at(hessian, (i, j), -p_correct * (1 - p_correct))
        params -= np.linalg.solve(hessian, gradient)
    assert abs(gradient).max() < 1e-8
    return dict(zip(question_ids.tolist(), np.exp(params)))


def test_difficulty_is_within_two_percent_of_the_optimum(spark, data_dir):
    responses = (
        connect_duckdb(data_dir / "sf0.01").sql(load_sql("first_responses")).fetchall()
    )
    fitted_df = models.question_difficulty_fit(spark, str(data_dir / "sf0.01"))
    odds = dict(rows(fitted_df, "question_id", "difficulty_odds"))
    assert odds == pytest.approx(exact_odds(responses), rel=0.02)


def test_difficulty_is_accurate_under_perfect_separation(spark):
    responses = [
        (student, question, question) for student in range(600) for question in (0, 1)
    ]
    responses += [(1000, question, 1) for question in range(2, 300)] + [(1001, 999, 0)]
    schema = "student_id long, question_id long, correct int"
    fitted_df = fit_difficulty(make_df(spark, schema, responses))
    odds = dict(rows(fitted_df, "question_id", "difficulty_odds"))
    assert odds == pytest.approx(exact_odds(responses), rel=0.02)


def test_iterations_scan_only_cached_data_and_save_only_current_state(
    spark, monkeypatch
):
    scans = []
    dtypes = set()
    original_save = IterationStore.save

    def spy_save(store, state):
        scans.append(state._jdf.queryExecution().sparkPlan().collectLeaves())
        dtypes.update(dtype for _, dtype in state.dtypes)
        return original_save(store, state)

    monkeypatch.setattr(IterationStore, "save", spy_save)
    responses = [
        (student, question, question) for student in range(3) for question in (0, 1)
    ]
    fit_difficulty(
        make_df(spark, "student_id long, question_id long, correct int", responses)
    )
    assert len(scans) > 1 and dtypes == {"boolean", "bigint", "double"}
    node_names = {
        leaves.apply(n).nodeName() for leaves in scans for n in range(leaves.size())
    }
    assert node_names == {"InMemoryTableScan"}


def test_difficulty_is_within_tolerance_when_skewed_questions_span_multiple_tiles(
    spark,
):
    rng = Random(1)
    responses = [
        (student, question, int(rng.random() < (1 + student % 3 + question % 4) / 7))
        for student in range(900)
        for question in (*range(30), 100 + student % 200)
    ]
    fitted_df = fit_difficulty(
        make_df(spark, "student_id int, question_id int, correct int", responses)
    )
    odds = dict(rows(fitted_df, "question_id", "difficulty_odds"))
    assert odds == pytest.approx(exact_odds(responses), rel=0.015)
    totals = rows(fitted_df.agg(F.sum("students"), F.sum("correct_students")))
    assert totals == [(len(responses), sum(correct for *_, correct in responses))]


@cache
def risks_with_outcomes(spark, folder):
    risks_pdf = models.attempt_completion_risk(spark, str(folder)).toPandas()
    assert risks_pdf.risk.between(0, 1).all()
    outcomes_sql = """SELECT id AS submission_id, NOT is_completed AS unfinished
        FROM student_test_submission WHERE is_completed IS NOT NULL"""
    return risks_pdf.merge(connect_duckdb(folder).sql(outcomes_sql).df())


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_risk_meets_auc_threshold_on_held_out_attempts(spark, data_dir, scale):
    scored_pdf = risks_with_outcomes(spark, data_dir / scale)
    mean_rank = scored_pdf.risk.rank()[scored_pdf.unfinished].mean()
    auc = (mean_rank - (scored_pdf.unfinished.sum() + 1) / 2) / (
        ~scored_pdf.unfinished
    ).sum()
    assert auc >= 0.68


def test_risk_is_calibrated_on_held_out_attempts(spark, data_dir):
    scored_pdf = risks_with_outcomes(spark, data_dir / "sf0.1")
    for _, risk_bin in scored_pdf.groupby(scored_pdf.risk > scored_pdf.risk.median()):
        assert risk_bin.risk.mean() == pytest.approx(
            risk_bin.unfinished.mean(), abs=0.05
        )


def test_risk_avoids_target_leakage_and_scores_unseen_students(spark, tmp_path):
    exams_df = silver(spark, EXAMS, {"id": 1})
    training_attempts = [
        {"id": n, "student_id": n % 2, "is_completed": n % 2 == 0} for n in range(40)
    ]
    RiskModel.train(silver(spark, ATTEMPTS, *training_attempts), exams_df).save(
        str(tmp_path)
    )
    new_attempts = [
        {"id": 1, "student_id": 0},
        {"id": 2, "student_id": 99, "test_id": 99},
        {"id": 3, "student_id": 1, "is_completed": True, "total_score": 9},
        {"id": 4, "student_id": 1, "is_completed": False, "status_id": 2},
    ]
    scored_df = RiskModel.load(spark, str(tmp_path)).score(
        silver(spark, ATTEMPTS, *new_attempts), exams_df
    )
    low_risk, unseen_risk, high_risk, flipped_outcome_risk = (
        risk for _, risk in rows(scored_df)
    )
    assert 0 < low_risk < unseen_risk < high_risk == flipped_outcome_risk < 1


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_are_compact_and_well_separated(spark, data_dir, scale):
    segments_pdf = models.student_engagement_segments(
        spark, str(data_dir / scale)
    ).toPandas()
    features = np.c_[
        np.log1p(segments_pdf[["attempts", "sessions_per_attempt"]]),
        segments_pdf.completion_rate,
    ]
    points = (features - features.mean(0)) / features.std(0)
    labels = segments_pdf.segment.to_numpy()
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(0) for label in range(4)])
    distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert (distances.argmin(1) == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.6 * (points**2).sum()


@pytest.mark.parametrize("kinds", [1, 2])
def test_segment_count_is_limited_by_distinct_feature_vectors(spark, kinds):
    schema = "student_id long, attempts long, completion_rate double, sessions_per_attempt double"
    students_df = make_df(
        spark, schema, [(n, 1 + n % kinds, 0.1, 1.0) for n in range(6)]
    )
    assignments = set(rows(with_segments(students_df), "attempts", "segment"))
    assert len(assignments) == len({segment for _, segment in assignments}) == kinds


def test_flags_only_injected_anomalies_with_expected_reasons(spark):
    rng = Random(1)
    anomalies = {
        0: ("pace", {"time_taken_seconds": 1}),
        1: ("impossible_times", {"time_taken_seconds": -5}),
        2: ("outside_session", {"submitted_at": at(hours=9)}),
        3: ("foreign_session", {"session_id": 50}),
        4: ("answers_per_question", {"question_id": 5, "time_taken_seconds": 120}),
    }
    answers = [
        {
            "id": attempt * 10 + question,
            "submission_id": attempt,
            "question_id": question,
            "session_id": attempt,
            "time_taken_seconds": int(20 * (question + 1) * rng.lognormvariate(0, 0.4)),
            "submitted_at": at(minutes=question),
            **anomalies.get(attempt, (None, {}))[1],
        }
        for attempt in range(200)
        for question in range(10)
    ]
    base_records = [{"id": n, "student_id": n, "start_time": at()} for n in range(201)]
    scores_df = compute_anomaly_scores(
        silver(spark, ATTEMPTS, *base_records),
        silver(spark, ANSWERS, *answers, {"id": -1, "submission_id": 200}, {"id": -2}),
        silver(spark, SESSIONS, *base_records),
    )
    flagged = rows(scores_df.where("is_anomalous"), "submission_id", "main_reason")
    assert flagged == [(attempt, reason) for attempt, (reason, _) in anomalies.items()]
    assert scores_df.where("anomaly_score >= 0").count() == 201


def test_flags_attempt_with_many_logins_and_no_answers(spark):
    base_records = [
        {"id": n, "student_id": n, "test_id": 1, "start_time": at()} for n in range(50)
    ]
    extra_logins = [
        {**base_records[0], "id": 100 + n, "start_time": at(n)} for n in range(20)
    ]
    scores_df = compute_anomaly_scores(
        silver(spark, ATTEMPTS, *base_records, {"id": 50}),
        silver(spark, ANSWERS),
        silver(spark, SESSIONS, *base_records, *extra_logins),
    )
    flagged = rows(
        scores_df.where("is_anomalous"),
        "submission_id",
        "answers",
        "logins",
        "main_reason",
    )
    assert flagged == [(0, 0, 21, "login_count")] and scores_df.count() == 51
