"""Reports on questions. Answers are aggregated to one row per question before any join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradelake.functions.columns import percentage

TOP_N = 10
_TIME_TAKEN_COL = "time_taken_for_question_seconds"


def _rank_questions(
    answers: DataFrame,
    questions: DataFrame,
    top: int,
    order_by: str,
    /,
    **measures: Column,
) -> DataFrame:
    """Return the ``top`` known questions by the ``order_by`` measure; ties go to the lowest id."""
    aggregated = answers.groupBy("question_id").agg(
        *[m.alias(name) for name, m in measures.items()]
    )
    joined = aggregated.join(questions, "question_id").select(
        "question_id", "question_text", *measures
    )
    return joined.orderBy(F.desc(order_by), "question_id").limit(top)


def slowest(answers: DataFrame, questions: DataFrame, top: int = TOP_N) -> DataFrame:
    return _rank_questions(
        answers,
        questions,
        top,
        "average_time_spent_seconds",
        average_time_spent_seconds=F.avg(_TIME_TAKEN_COL),
        total_answer_submissions=F.count("*"),
    )


def most_correct(
    answers: DataFrame, questions: DataFrame, top: int = TOP_N
) -> DataFrame:
    """Return the ``top`` questions by percentage of correct answers.

    Ungraded answers count in the total, so this is not the reverse of :func:`most_wrong`.
    """
    correct_count = F.count_if("is_correct")
    return _rank_questions(
        answers,
        questions,
        top,
        "percentage_correct",
        total_answers_for_question=F.count("*"),
        total_correct_answers=correct_count,
        percentage_correct=percentage(correct_count, F.count("*")),
    )


def most_wrong(answers: DataFrame, questions: DataFrame, top: int = TOP_N) -> DataFrame:
    incorrect_count = F.count_if(~F.col("is_correct"))
    return _rank_questions(
        answers,
        questions,
        top,
        "percentage_incorrect",
        total_answers_for_question=F.count("*"),
        total_incorrect_answers=incorrect_count,
        percentage_incorrect=percentage(incorrect_count, F.count("*")),
    )


def most_revisited(
    answers: DataFrame, questions: DataFrame, top: int = TOP_N
) -> DataFrame:
    revisit_count = F.count_if("is_revisited")
    return _rank_questions(
        answers,
        questions,
        top,
        "total_revisits_count",
        total_revisits_count=revisit_count,
    )


def time_by_category(answers: DataFrame, questions: DataFrame) -> DataFrame:
    """Return the mean answer time per category and difficulty, weighting every answer equally."""
    group_by = ("question_category", "difficulty_level")
    avg_col = "avg_time_per_category_difficulty"
    return (
        answers.groupBy("question_id")
        .agg(
            F.sum(_TIME_TAKEN_COL).alias("seconds"),
            F.count(_TIME_TAKEN_COL).alias("timed"),
        )
        .join(questions, "question_id")
        .groupBy(*group_by)
        .agg(F.try_divide(F.sum("seconds"), F.sum("timed")).alias(avg_col))
        .orderBy(F.desc(avg_col), *group_by)
    )
