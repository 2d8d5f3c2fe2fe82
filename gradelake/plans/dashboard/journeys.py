"""Timeline and funnel reports on student progress through an exam."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradelake.functions.columns import percentage
from gradelake.functions.times import whole_seconds_between
from gradelake.operators.frames import union_all
from gradelake.operators.joins import HotKeys, join_lookup
from gradelake.operators.pruning import pruned_semi_join
from gradelake.operators.running import (
    group_max,
    previous_row,
    sum_before,
    with_window_aggregates,
)

_ANSWERED_AT_COL = "question_submission_timestamp"
_TIME_TAKEN_COL = "time_taken_for_question_seconds"
_STEP_KINDS = ("started", "question", "submitted")


def _apply_filters(df: DataFrame, **filters: int | None) -> DataFrame:
    for name, value in filters.items():
        if value is not None:
            df = df.filter(F.col(name) == value)
    return df


def timeline(
    answers: DataFrame,
    questions: DataFrame,
    attempts: DataFrame,
    submission_id: int | None = None,
    student_id: int | None = None,
) -> DataFrame:
    """Return each answer's duration and the time since the previous event and the attempt start.

    Covers every attempt unless filtered by id, in which case rows are sorted by time.
    Answers with no matching question or attempt are excluded.
    """
    answers = _apply_filters(answers, submission_id=submission_id)
    attempts = _apply_filters(
        attempts, submission_id=submission_id, student_id=student_id
    )
    if student_id is not None:
        answers = pruned_semi_join(
            answers, attempts.select("submission_id"), spread_by=["answer_id"]
        )
    hot_keys = HotKeys(answers, ["question_id"])
    join_on_question = partial(
        join_lookup, keys=["question_id"], spread_by=["answer_id"], hot=hot_keys
    )
    answer_times = answers.select(
        "answer_id", "submission_id", "question_id", _ANSWERED_AT_COL, _TIME_TAKEN_COL
    )
    matched_answers = join_on_question(
        answer_times, questions.select("question_id"), how="left_semi"
    )
    # Treat the start as an attempt's first event to avoid joining attempts to all answers.
    start_events = attempts.selectExpr(
        "submission_id",
        "student_id",
        f"test_start_timestamp AS {_ANSWERED_AT_COL}",
        "false AS is_answer",
    )
    order_by = ["is_answer", _ANSWERED_AT_COL, "answer_id"]
    events = with_window_aggregates(
        union_all([start_events, matched_answers.withColumn("is_answer", F.lit(True))]),
        ["submission_id"],
        order_by,
        earlier=previous_row(_ANSWERED_AT_COL),
        start=group_max(
            F.when(~F.col("is_answer"), F.struct("student_id", _ANSWERED_AT_COL))
        ),
    )
    seconds_since_last = F.zeroifnull(
        whole_seconds_between(f"earlier.{_ANSWERED_AT_COL}", _ANSWERED_AT_COL)
    )
    seconds_since_start = whole_seconds_between(
        f"start.{_ANSWERED_AT_COL}", _ANSWERED_AT_COL
    )
    # Join the question text last so that only narrow rows are sorted.
    question_texts = questions.select("question_id", "question_text")
    result = join_on_question(
        events.filter("is_answer AND start IS NOT NULL"), question_texts
    ).select(
        "answer_id",
        "submission_id",
        "start.student_id",
        "question_text",
        _ANSWERED_AT_COL,
        F.col(_TIME_TAKEN_COL).alias("time_on_current_question_seconds"),
        seconds_since_last.alias("time_since_last_action_seconds"),
        seconds_since_start.alias("time_from_test_start_seconds"),
    )
    is_filtered = submission_id is not None or student_id is not None
    return result.orderBy(_ANSWERED_AT_COL, "answer_id") if is_filtered else result


def _students_per_question(answers: DataFrame, questions: DataFrame) -> DataFrame:
    """Add ``students_at_step`` to each question; null if no attempt at its exam answered it."""
    student_count = F.count_distinct("student_id").alias("students_at_step")
    question_counts = answers.groupBy("test_id", "question_id").agg(student_count)
    return questions.filter("test_id IS NOT NULL").join(
        question_counts, ["test_id", "question_id"], "left"
    )


def _with_conversion_rates(steps: DataFrame) -> DataFrame:
    """Add conversion rates relative to ``starters`` and the previous step (``earlier``), if any."""
    previous_count = F.coalesce("earlier.students_at_step", "students_at_step")
    rates = {
        "percentage_from_start": percentage("students_at_step", "starters"),
        "percentage_from_previous_step": percentage("students_at_step", previous_count),
    }
    return steps.withColumns(rates).drop("starters", "earlier")


def question_funnel(
    answers: DataFrame,
    questions: DataFrame,
    attempts: DataFrame,
    test_id: int | None = None,
) -> DataFrame:
    """Return the student count and conversion rates per exam and answered question.

    Steps are counted independently, so a count may exceed that of the previous step. Covers every
    exam unless filtered by ``test_id``, in which case rows are sorted by step.
    """
    answers, questions, attempts = (
        _apply_filters(df, test_id=test_id) for df in (answers, questions, attempts)
    )
    exam_questions = questions.select("test_id", "question_id", "question_text")
    question_counts = _students_per_question(answers, exam_questions)
    steps = (
        with_window_aggregates(
            question_counts, ["test_id"], ["question_id"], passed=sum_before(F.lit(1))
        )
        .filter("students_at_step IS NOT NULL")
        .selectExpr(
            "test_id",
            "int(passed + 1) AS question_sequence_num",
            "question_text",
            "students_at_step",
        )
    )
    order_by = ["question_sequence_num"]
    with_previous = with_window_aggregates(
        steps, ["test_id"], order_by, earlier=previous_row("students_at_step")
    )
    start_counts = attempts.groupBy("test_id").agg(
        F.count_distinct("student_id").alias("starters")
    )
    hot_keys = HotKeys(exam_questions, ["test_id"])
    result = _with_conversion_rates(
        join_lookup(
            with_previous, start_counts, ["test_id"], spread_by=order_by, hot=hot_keys
        )
    )
    return result if test_id is None else result.orderBy(*order_by)


def submission_funnel(
    answers: DataFrame, questions: DataFrame, attempts: DataFrame
) -> DataFrame:
    """Build the full funnel for every attempted exam: started, each question, submitted."""
    submitter_id = F.when(F.col("is_test_submitted"), F.col("student_id"))
    start_and_submit_steps = (
        attempts.filter("test_id IS NOT NULL")
        .groupBy("test_id")
        .agg(
            F.count_distinct("student_id").alias("started"),
            F.count_distinct(submitter_id).alias("submitted"),
        )
        .selectExpr(
            "test_id", "stack(2, 0, started, 2, submitted) AS (kind, students_at_step)"
        )
    )
    question_counts = _students_per_question(
        answers, questions.select("test_id", "question_id")
    )
    question_steps = question_counts.fillna(0, ["students_at_step"]).withColumn(
        "kind", F.lit(1)
    )
    steps = with_window_aggregates(
        union_all([start_and_submit_steps, question_steps]),
        ["test_id"],
        ["kind", "question_id"],
        passed=sum_before(F.lit(1)),
        earlier=previous_row("students_at_step"),
        starters=group_max(F.when(F.col("kind") == 0, F.col("students_at_step"))),
    )
    numbered_steps = steps.filter("starters IS NOT NULL").select(
        "test_id",
        F.col("passed").cast("int").alias("step_number"),
        F.get(F.lit(list(_STEP_KINDS)), "kind").alias("step_kind"),
        "question_id",
        "students_at_step",
        "starters",
        "earlier",
    )
    return _with_conversion_rates(numbered_steps)
