"""Hand-computed expected results covering nulls, ties and boundary conditions for each query.

All names and messages are synthetic test data.
"""

from __future__ import annotations

from datetime import date

import pytest

from gradelake.plans.registry import get_all_queries
from gradelake.schemas import ANSWERS, ATTEMPTS, EXAMS, SESSIONS, STUDENTS
from tests.builders import at, change, make_cdc_envelope, message, rows, write_tables

TABLE_NAMES = {
    "attempts": ATTEMPTS.name,
    "answers": ANSWERS.name,
    "sessions": SESSIONS.name,
    "exams": EXAMS.name,
    "log": "bronze_changes",
}


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, **tables):
        write_tables(
            tmp_path,
            {TABLE_NAMES.get(key, key): value for key, value in tables.items()},
        )
        return get_all_queries()[name](spark, str(tmp_path))

    return run_query


def table(columns, *records):
    """Build row dicts from space-separated column names, assigning sequential ids from 1."""
    return [
        {"id": n, **dict(zip(columns.split(), row))}
        for n, row in enumerate(records, start=1)
    ]


def make_attempt_change(op, ts_ms, image, before=None, **columns):
    return message(
        make_cdc_envelope(op, ts_ms, image, before),
        f"cdc.app.{ATTEMPTS.name}",
        **columns,
    )


def test_change_feed_deduplicates_by_offset_and_keeps_resends(run):
    update = make_attempt_change(
        "u", 1, {"id": 1, "status_id": 2, "total_score": "n/a"}, {"status_id": 9}
    )
    delete = make_attempt_change("d", 2, {"id": 1, "status_id": 2, "total_score": 5})
    log = [
        update,
        update,
        update | {"offset": -1},
        delete,
        make_attempt_change("x", 3, {"id": 1}),
    ]
    feed_df = run("cdc_change_feed", log=[*log, change(EXAMS, "c", 1, id=1)])
    assert rows(
        feed_df, "action", "status_id", "total_score", "previous_status_id"
    ) == [
        ("delete", 2, 5, 2),
        *[("upsert", 2, None, 9)] * 2,
    ]


def test_latest_per_key_orders_by_ingestion_time_then_op_then_event_time(run):
    changes = [
        (1, "c", 1, 9),
        (1, "u", 5, 0),
        (2, "d", 9, 0),
        (2, "r", 1, 0),
        (3, "c", 9, 0),
    ]
    changes += [(3, "d", 2, 0), (3, "d", 1, 0)]
    log = [
        change(EXAMS, op, ts_ms, at(ingested), id=key)
        for key, op, ts_ms, ingested in changes
    ]
    df = run("cdc_latest_per_key", log=[*log, change(STUDENTS, "u", 7, id=1)])
    assert rows(df, "id", "op", "ts_ms") == [
        (1, "c", 1),
        (1, "u", 7),
        (2, "r", 1),
        (3, "d", 2),
    ]


def test_replay_dedup_flags_repeated_payloads_within_a_topic_as_resends(run):
    payloads = [("a", 5), ("a", 0), ("a", 0), ("a ", 9), (None, 0), (None, 1)]
    log = [
        message(value, offset=n, landed=at(time))
        for n, (value, time) in enumerate(payloads)
    ]
    df = run(
        "replay_dedup",
        log=[*log, log[1], message("a", "other", offset=6, landed=at(9))],
    )
    assert rows(
        df.filter("is_resend OR copies > 1"), "offset", "copies", "is_resend"
    ) == [
        (0, 1, True),
        (1, 2, False),
        (2, 1, True),
    ]
    assert df.count() == 7


def test_state_as_of_includes_changes_at_cutoff_and_late_arrivals(run):
    cutoff_ms = int(at(hours=36).timestamp() * 1000)
    log = [
        change(ANSWERS, "u", cutoff_ms, at(days=99), id=1, is_correct=True),
        change(ANSWERS, "d", cutoff_ms + 1, id=2),
        change(ANSWERS, "d", cutoff_ms - 1, id=3),
        change(ANSWERS, "c", cutoff_ms + 1, id=3),
    ]
    state_df = run(
        "silver_state_as_of", log=log, answers=table("question_id", [7], [7], [7])
    )
    assert rows(state_df, "id", "question_id", "is_correct") == [
        (1, None, True),
        (2, 7, None),
    ]


def test_scd2_change_detection_compares_only_tracked_columns_of_current_version(run):
    versions = [
        (1, 0, True, "old"),
        (1, 1, True, "a"),
        (2, 0, True, "a"),
        (3, 0, True, "a"),
    ]
    versions += [(4, 0, False, "a"), (5, 0, False, "a")]
    history = [(key, at(start), *rest) for key, start, *rest in versions]
    log = [
        change(STUDENTS, "u", 1, at(1), id=1, student_name="a", updated_at=at()),
        change(STUDENTS, "d", 9, id=1),
        change(STUDENTS, "u", 1, id=2, email="a"),
        *(
            change(STUDENTS, op, 1, id=key)
            for key, op in [(3, "d"), (4, "d"), (5, "u")]
        ),
    ]
    history = table("student_id start_date is_current student_name", *history)
    assert rows(run("scd2_detect_changes", log=log, student_history=history)) == [
        (1, "unchanged", []),
        (2, "changed", ["student_name", "email"]),
        (3, "deleted", []),
        (4, "absent", []),
        (5, "new", []),
    ]


def test_status_history_treats_null_as_a_status_and_keeps_zero_length_periods(run):
    events = [
        ("d", 0, 1),
        ("c", 1, None),
        ("u", 2, None),
        ("u", 3, 7),
        ("u", 3, 8),
        ("d", 4, 8),
    ]
    log = [
        change(ATTEMPTS, op, ts, id=1, status_id=s)
        for op, ts, s in [*events, ("c", 6, 8)]
    ]
    assert [row[1:] for row in rows(run("attempt_status_history", log=log * 2))] == [
        (1, None, 1, 3),
        (2, 7, 3, 3),
        (3, 8, 3, 4),
        (4, 8, 6, None),
    ]


def test_date_dimension_spans_start_and_submission_dates_across_year_boundary(run):
    times = (at(days=-64), at(days=-65, seconds=-0.001)), (None, None)
    assert rows(
        run("gold_dim_date", attempts=table("start_time submission_time", *times))
    ) == [
        (20241230, date(2024, 12, 30), 1, 12, 2024),
        (20241231, date(2024, 12, 31), 2, 12, 2024),
        (20250101, date(2025, 1, 1), 3, 1, 2025),
    ]


def test_session_summary_duration_truncates_timestamps_and_excludes_open_sessions(run):
    session_rows = (
        (1, 5, at(0.9), at(1.1)),
        (1, None, at(9), at(5)),
        (None, 5, at(), None),
    )
    sessions = table("student_id test_id start_time end_time", *session_rows)
    assert rows(run("session_summary", sessions=sessions)) == [(-1.5, 3, 1, 3)]
    assert rows(run("session_summary", sessions=sessions[2:])) == [(None, 1, 1, None)]


def test_failed_store_calls_requires_exact_status_name_match(run):
    statuses = table("status_name", *[["store_call_failed"]] * 2, ["Store_Call_Failed"])
    records = (1, 7, 1), (1, 7, 2), (1, None, 1), (1, 8, 3), (None, 9, 99)
    attempts = table("test_id student_id status_id", *records)
    df = run("failed_store_calls", attempts=attempts, statuses=statuses)
    assert rows(df) == [(None, 1, 0, 0, 0), (1, 4, 3, 1, 75)]


def test_attempt_duration_stats_handle_negative_and_null_durations(run):
    records = (
        (1, at(0.9), at(1.1)),
        (1, at(9), at(5)),
        (1, at(), None),
        (None, None, at()),
    )
    df = run(
        "attempt_duration_stats",
        attempts=table("test_id start_time submission_time", *records),
    )
    assert rows(df) == [(None, 1, 0, None, None, None), (1, 3, 2, -1.5, -4, 1)]


def test_score_audit_uses_latest_answer_per_question(run):
    attempts = table(
        "is_completed total_score", (True, 3), (True, 3), (True, None), (False, 9)
    )
    records = (
        (1, 1, at(), True),
        (1, 1, None, False),
        (1, 2, at(), True),
        (1, 9, at(), True),
    )
    tied_records = (2, 1, at(), True), (2, 1, at(), None)
    answers = table(
        "submission_id question_id submitted_at is_correct", *records, *tied_records
    )
    questions = table("points", [3], [None])
    audit_df = run(
        "attempt_score_audit", attempts=attempts, answers=answers, questions=questions
    )
    assert rows(audit_df) == [(2, None, 3, 0), (3, None, None, 0)]


def test_abandonment_uses_latest_session_of_students_with_no_completed_attempt(run):
    flags = (
        (1, False),
        (1, False),
        (2, False),
        (3, False),
        (3, True),
        (4, None),
        (None, False),
    )
    attempts = table("test_id student_id is_completed", *[(5, *row) for row in flags])
    session_rows = (5, 1, at(), 2), (5, 1, at(), 3), (5, 1, None, 4), (5, 3, at(), 1)
    sessions = table("test_id student_id start_time last_active_page", *session_rows)
    df = run("abandonment_by_page", attempts=attempts, sessions=sessions)
    assert rows(df) == [(5, None, 1, 50), (5, 3, 1, 50)]


def test_rollup_distinguishes_subtotals_from_null_grouping_keys(run):
    records = (1, 4, at(-0.5), True), (2, 4, None, None), (9, 5, at(), True)
    attempts = table("test_id student_id start_time is_completed", *records)
    day = date(2025, 3, 5)
    df = run(
        "teacher_daily_rollup",
        attempts=attempts,
        exams=table("teacher_id", [7], [None]),
    )
    assert rows(df) == [
        ("day", None, None, 1, 0, 1),
        ("day", None, day, 1, 1, 1),
        ("teacher", None, None, 1, 0, 1),
        ("teacher", 7, None, 1, 1, 1),
        ("teacher_day", None, None, 1, 0, 1),
        ("teacher_day", 7, day, 1, 1, 1),
        ("total", None, None, 2, 1, 1),
    ]


def test_revisit_outcomes_compare_first_and_last_answer(run):
    data = [(1, at(), True), (1, None, False), (2, at(), True), (2, at(), False)]
    data += [(3, at(n), None if n == 1 else True) for n in range(3)]
    data += [
        (4, at(), None),
        (4, at(1), True),
        (5, at(), True),
        *[(None, at(), True)] * 2,
    ]
    answers = table(
        "question_id submission_id submitted_at is_correct", *[(9, *r) for r in data]
    )
    assert rows(run("revisit_outcomes", answers=answers)) == [(9, 4, 1, 1, 1, 1)]


def test_null_comparisons_do_not_violate_quality_rules(run):
    tables = {
        "attempts": table(
            "student_id test_id start_time submission_time is_completed is_submitted total_score",
            (1, None, at(1), at(), True, False, -1),
            (1, 1, at(), at(), True, None, 0),
        ),
        "answers": table(
            "submission_id question_id submitted_at time_taken_seconds",
            *[(1, 1, at(), 0)] * 2,
            *[(1, 1, None, -1)] * 2,
        ),
        "sessions": table(
            "start_time end_time is_active", (at(1), at(), True), (None, at(), None)
        ),
        "questions": table(
            "options correct_answer", (["a", None], "a"), ([None], "A"), (None, None)
        ),
    }
    answer_time_rules = ["missing_answer_time", "negative_time_taken"]
    attempt_rules = [
        "missing_owner",
        "submitted_before_start",
        "completed_not_submitted",
        "negative_score",
    ]
    assert [row[1:] for row in rows(run("quality_violating_rows", **tables))] == [
        (2, ["answer_not_in_options"]),
        (3, ["answer_not_in_options"]),
        (2, ["repeated_answer"]),
        (3, answer_time_rules),
        (4, answer_time_rules),
        (1, attempt_rules),
        (1, ["ends_before_start", "active_but_ended"]),
    ]
    report = {
        rule: tuple(counts)
        for rule, _, *counts in rows(run("quality_report", **tables))
    }
    assert report == {
        **dict.fromkeys(
            [*attempt_rules, "ends_before_start", "active_but_ended"], (2, 1)
        ),
        **dict.fromkeys(answer_time_rules, (4, 2)),
        "repeated_answer": (4, 1),
        "answer_not_in_options": (3, 2),
    }


def test_foreign_key_matching_any_scd2_version_is_not_orphaned(run):
    attempts = table("student_id", [1], [2], [2], [3], [None])
    history = table(
        "student_id start_date is_current", (1, at(), False), (1, at(1), False)
    )
    report = rows(run("orphan_key_report", attempts=attempts, student_history=history))
    assert len(report) == 10 and ("tests", "teacher_id", 0, 0, 0, 0) in report
    assert (ATTEMPTS.name, "student_id", 5, 1, 3, 2) in report


def test_change_is_late_only_if_a_newer_change_was_ingested_earlier(run):
    events = [(1, 50, 0), (1, 10, 0), (1, 50, 1), (1, 20, 1), (1, 45, 2), (2, 1, 2)]
    log = [
        change(EXAMS, "u", ts_ms, at(ingested), id=key)
        for key, ts_ms, ingested in events
    ] * 2
    df = run("late_change_report", log=[*log, change(STUDENTS, "u", 1, at(9), id=1)])
    assert [row[1:] for row in rows(df)] == [(1, 0, 0, None), (6, 2, 1, 30)]


def test_only_pages_before_the_furthest_answer_count_as_skipped(run):
    answer_rows = (1, 1), (1, 4), (1, 4), (1, 2), (2, 1), (2, 3), (3, 4), (9, 4)
    audit_df = run(
        "skipped_question_audit",
        attempts=table("test_id", [5], [5], [None]),
        questions=table("test_id", [5], [6], [5], [5], [5]),
        answers=table("submission_id question_id", *answer_rows),
    )
    assert rows(audit_df, "submission_id", "furthest_page", "missing_answers") == [
        (1, 3, 1)
    ]


def test_change_chain_breaks_compare_only_columns_non_null_in_both_images(run):
    log = [
        make_attempt_change(
            "u", 1, {"id": 1, "status_id": 1}, {"id": 1, "status_id": 9}
        ),
        make_attempt_change(
            "u",
            3,
            {"id": 1, "status_id": 4},
            {"id": 1, "status_id": 3, "total_score": 5},
        ),
        make_attempt_change(
            "u", 2, {"id": 1, "status_id": 2}, {"id": 1, "status_id": 1}
        ),
        make_attempt_change("u", 4, {"id": 1, "status_id": 5}),
    ]
    df = run("change_chain_breaks", log=log * 2)
    assert rows(df, "ts_ms", "previous_ts_ms", "differing_columns") == [
        (3, 2, ["status_id"])
    ]


def test_session_resumes_at_last_active_page_or_next_page(run):
    columns = "student_id test_id start_time last_active_page"
    session_rows = [(-1, 9), (0, 1), (1, 3), (1, 9), (2, 1), (3, 3), (4, 3), (9, 1)]
    answer_rows = (
        (3, 1, None),
        (3, 2, at()),
        (3, 3, at()),
        (5, 2, None),
        (6, 3, at()),
        (7, 4, at()),
    )
    audit_df = run(
        "session_resume_audit",
        attempts=table(columns, *[(1, 5, at(start)) for start in (0, 0, 9)]),
        sessions=table(
            columns, *[(1, 5, at(start), page) for start, page in session_rows]
        ),
        questions=table("test_id", [5], [5], [5], [6]),
        answers=table("session_id question_id submitted_at", *answer_rows),
    )
    assert rows(audit_df) == [
        (3, 2, 2, 1, 2, "resumed"),
        (5, 2, 3, 3, 2, "behind"),
        (6, 2, 5, 1, 3, "ahead"),
        (7, 2, 6, 3, None, "unknown"),
    ]


def test_item_analysis_counts_unanswered_questions_as_incorrect(run):
    correct = [(1, 1), (1, 2), (2, 1), (4, 4), (4, 1), (5, 1)]
    records = [(*pair, at(), True) for pair in correct] + [
        (3, 1, None, True),
        (3, 1, at(), None),
    ]
    analysis_df = run(
        "exam_item_analysis",
        attempts=table("test_id is_completed", *[(5, True)] * 3, (6, True), (5, None)),
        questions=table("test_id", [5], [5], [5], [6], [7]),
        answers=table("submission_id question_id submitted_at is_correct", *records),
    )
    assert rows(analysis_df) == [
        (1, 5, 3, 2 / 3, 0.5, 0.5),
        (2, 5, 3, 1 / 3, 0.5, 0.5),
        (3, 5, 3, 0, None, 0.5),
        (4, 6, 1, 1, None, None),
    ]
