"""Test dashboard reports against hand-computed results, including row order."""

from __future__ import annotations

import pytest

from gradelake.plans.dashboard import queries as dashboard
from gradelake.plans.insights import queries as insights
from gradelake.schemas import ANSWERS, ATTEMPTS, EXAMS, QUESTIONS, SESSIONS, STATUSES
from tests.builders import at, collect_ordered_rows, rows, write_tables

TABLES = {
    "answers": ANSWERS,
    "attempts": ATTEMPTS,
    "exams": EXAMS,
    "questions": QUESTIONS,
    "sessions": SESSIONS,
    "statuses": STATUSES,
}


@pytest.fixture
def given(tmp_path):
    """Provide a helper that writes tables with sequential ids from 1 and returns their directory."""

    def write_inputs(**tables):
        records_by_table = {
            TABLES[name].name: [
                {"id": key, **row} for key, row in enumerate(records, start=1)
            ]
            for name, records in tables.items()
        }
        return str(write_tables(tmp_path, records_by_table))

    return write_inputs


def test_null_completion_flag_counts_only_as_started(spark, given):
    input_dir = given(
        attempts=[
            {"is_completed": flag, "status_id": 1} for flag in (True, False, None)
        ],
        statuses=[{"status_name": "Abandoned"}],
    )
    assert rows(dashboard.tests_started(spark, input_dir)) == [(3,)]
    assert rows(dashboard.tests_completed(spark, input_dir)) == [(1,)]
    assert rows(dashboard.tests_not_completed_by_reason(spark, input_dir)) == [
        ("Abandoned", 1)
    ]


def test_question_timeline_is_chronological_and_uses_whole_seconds(spark, given):
    def make_answer(seconds, question=1, attempt=1):
        return {
            "submission_id": attempt,
            "question_id": question,
            "submitted_at": at(seconds),
        }

    input_dir = given(
        attempts=[{"student_id": student, "start_time": at(0.9)} for student in (7, 8)],
        questions=[{}],
        answers=[
            make_answer(120),
            make_answer(40.1),
            make_answer(60, question=9),
            make_answer(50, attempt=2),
        ],
    )
    columns = (
        "answer_id",
        "time_since_last_action_seconds",
        "time_from_test_start_seconds",
    )
    for filters in ({"submission_id": 1}, {"student_id": 7}):
        timeline_df = dashboard.question_timeline(spark, input_dir, **filters)
        assert collect_ordered_rows(timeline_df, *columns) == [
            (2, 40, 40),
            (1, 80, 120),
        ]
    assert dashboard.question_timeline(
        spark, input_dir, submission_id=1, student_id=8
    ).isEmpty()


def test_funnel_steps_are_counted_independently(spark, given):
    answer_pairs = [(1, 1), (1, 1), (2, 1), (1, 3), (2, 3), (3, 3), (5, 2), (5, 4)]
    attempts = [
        {"student_id": n, "test_id": 1, "is_submitted": n == 0} for n in range(4)
    ]
    input_dir = given(
        attempts=[*attempts, {"student_id": 0, "test_id": 2}],
        questions=[{"test_id": exam} for exam in (1, 1, 1, 2)],
        answers=[{"submission_id": a, "question_id": q} for a, q in answer_pairs],
    )
    funnel_df = dashboard.question_funnel(spark, input_dir, test_id=1).drop(
        "test_id", "question_text"
    )
    assert collect_ordered_rows(funnel_df) == [(1, 2, 50, 100), (3, 3, 75, 150)]
    assert rows(
        dashboard.funnel_to_submission(spark, input_dir).filter("test_id = 1")
    ) == [
        (1, 0, "started", None, 4, 100, 100),
        (1, 1, "question", 1, 2, 50, 50),
        (1, 2, "question", 2, 0, 0, 0),
        (1, 3, "question", 3, 3, 75, None),
        (1, 4, "submitted", None, 1, 25, 100 / 3),
    ]


def test_totals_include_ungraded_and_untimed_answers(spark, given):
    responses = [(True, 10), (True, 30), (False, None), (None, None)]
    input_dir = given(
        questions=[{}, {}],
        answers=[
            {"question_id": 1, "is_correct": c, "time_taken_seconds": t}
            for c, t in responses
        ],
    )
    assert rows(dashboard.slowest_questions(spark, input_dir)) == [(1, None, 20, 4)]
    assert rows(dashboard.most_correct_questions(spark, input_dir)) == [
        (1, None, 4, 2, 50)
    ]
    assert rows(dashboard.most_wrong_questions(spark, input_dir)) == [
        (1, None, 4, 1, 25)
    ]


def test_ranking_breaks_ties_by_lowest_id_and_excludes_unknown_questions(spark, given):
    answers = [{"question_id": n, "is_revisited": n in (0, 12)} for n in range(13)]
    ranking_df = dashboard.most_revisited_questions(
        spark, given(questions=[{}] * 12, answers=answers)
    )
    assert collect_ordered_rows(ranking_df, "question_id") == [
        (n,) for n in (12, *range(1, 10))
    ]


def test_deadline_and_session_expiry_are_inclusive(spark, given):
    times = (at(1800), at(1800.000001), None)
    input_dir = given(
        exams=[{"deadline": at(1800)}],
        attempts=[
            {"test_id": 1, "is_submitted": True, "submission_time": t} for t in times
        ],
        sessions=[{"start_time": at()}],
        answers=[{"session_id": 1, "submitted_at": time} for time in times],
    )
    assert rows(dashboard.submission_timeliness(spark, input_dir)) == [
        (1, None, 3, 1, 1, 100 / 3)
    ]
    late_df = insights.post_expiry_submissions(spark, input_dir)
    assert rows(late_df, "answer_id", "seconds_late") == [(2, 0.000001)]


def test_only_sessions_used_report_counts_second_login(spark, given):
    common_keys = {"student_id": 1, "test_id": 1}
    input_dir = given(
        exams=[{}],
        attempts=[{**common_keys, "start_time": at(), "is_completed": True}],
        sessions=[{**common_keys, "start_time": at(hours=hour)} for hour in (0, 1)],
    )
    assert rows(dashboard.sessions_per_completed_test(spark, input_dir)) == [
        (1, None, 1, 1, 1)
    ]
    assert rows(insights.sessions_used_per_test(spark, input_dir)) == [(1, 1, 2, 2)]


def test_failure_status_matching_is_case_sensitive(spark, given):
    status_names = ("store_call_failed", "Failed", "Expired", "Completed")
    input_dir = given(
        statuses=[{"status_name": name} for name in status_names],
        attempts=[
            {"status_id": status, "is_submitted": True} for status in (1, 2, 3, 4)
        ],
    )
    rates_df = dashboard.failed_submission_rate(spark, input_dir)
    assert rows(rates_df) == [("Expired", 1, 25), ("store_call_failed", 1, 25)]


@pytest.mark.parametrize(
    ("report", "column"),
    [
        (dashboard.tests_not_completed_by_reason, "num_tests_not_completed"),
        (dashboard.failed_submission_rate, "count_of_failed_submissions"),
        (dashboard.submission_timeliness, "percentage_submitted_on_time"),
        (dashboard.sessions_per_completed_test, "avg_sessions_per_student_per_test"),
        (dashboard.session_stats, "session_start_time"),
        (dashboard.slowest_questions, "average_time_spent_seconds"),
        (dashboard.most_correct_questions, "percentage_correct"),
        (dashboard.most_wrong_questions, "percentage_incorrect"),
        (dashboard.time_by_category_difficulty, "avg_time_per_category_difficulty"),
    ],
)
def test_reports_sort_descending_with_nulls_last(spark, data_dir, report, column):
    values = [
        value
        for (value,) in collect_ordered_rows(
            report(spark, str(data_dir / "sf0.01")), column
        )
    ]
    non_null_values = sorted(
        (value for value in values if value is not None), reverse=True
    )
    assert (
        len(non_null_values) > 1 and values[: len(non_null_values)] == non_null_values
    )
