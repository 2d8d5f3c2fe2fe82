"""Classical item analysis: question discrimination and exam reliability."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradelake.operators.frames import last_per_key
from gradelake.operators.joins import HotKeys, join_lookup
from gradelake.operators.running import group_sum, with_window_aggregates
from gradelake.scratch import materialize


def compute_item_statistics(
    attempts: DataFrame, answers: DataFrame, questions: DataFrame
) -> DataFrame:
    """Compute ``discrimination`` and ``exam_reliability`` per question, for exams with completions.

    An attempt's item score is 1 if its latest answer to the question is correct, and 0 otherwise.
    Discrimination is the correlation of the item score with the sum of the attempt's other item
    scores (the rest score). Reliability is Cronbach's alpha. Either is null if a variance is zero.

    Both are derived from sums over correct answers, avoiding a cross join of attempts and questions.
    """
    completed_attempts = (
        attempts.filter("is_completed")
        .selectExpr("id AS submission_id", "test_id")
        .dropna()
    )
    items = questions.selectExpr("id AS question_id", "test_id")
    correct_answers = materialize(
        _get_correct_answers(completed_attempts, answers, items)
    )
    attempt_totals = correct_answers.groupBy("submission_id").agg(
        F.count("*").alias("total")
    )
    exam_stats = (
        completed_attempts.join(attempt_totals, "submission_id", "left")
        .fillna(0, ["total"])
        .groupBy("test_id")
        .agg(
            F.expr("count(*) AS attempts"),
            F.expr("sum(total) AS totals"),
            F.expr("sum(total * total) AS squares"),
        )
    )
    item_stats = (
        join_lookup(
            correct_answers,
            attempt_totals,
            ["submission_id"],
            spread_by=["question_id"],
        )
        .groupBy("question_id")
        .agg(
            F.count("*").alias("hits"), F.sum(F.col("total") - 1).alias("rest_of_hits")
        )
    )
    stats = join_lookup(items, exam_stats, ["test_id"], spread_by=["question_id"])
    stats = stats.join(item_stats, "question_id", "left").fillna(
        0, ["hits", "rest_of_hits"]
    )

    item_variance = _scaled_covariance("hits", "hits", "hits")
    rest_variance = _scaled_covariance(
        "squares - 2 * rest_of_hits - hits", "totals - hits", "totals - hits"
    )
    item_rest_covariance = _scaled_covariance("rest_of_hits", "hits", "totals - hits")
    stats = with_window_aggregates(
        stats,
        ["test_id"],
        ["question_id"],
        k=group_sum(F.lit(1)),
        of_marks=group_sum(item_variance),
    )
    shared_variance_ratio = 1 - F.try_divide(
        "of_marks", _scaled_covariance("squares", "totals", "totals")
    )
    return stats.select(
        "question_id",
        "test_id",
        "attempts",
        (F.col("hits") / F.col("attempts")).alias("share_correct"),
        F.round(
            F.try_divide(item_rest_covariance, F.sqrt(item_variance * rest_variance)), 6
        ).alias("discrimination"),
        F.round(F.try_divide("k", F.col("k") - 1) * shared_variance_ratio, 6).alias(
            "exam_reliability"
        ),
    )


def _get_correct_answers(
    completed_attempts: DataFrame, answers: DataFrame, items: DataFrame
) -> DataFrame:
    """Return the (attempt, question) pairs from the same exam whose latest answer is correct."""
    key_cols = ["submission_id", "question_id"]
    graded_answers = answers.select(*key_cols, "submitted_at", "id", "is_correct")
    df = (
        last_per_key(graded_answers, key_cols, ["submitted_at", "id"])
        .filter("is_correct")
        .select(*key_cols)
    )
    for key, lookup in zip(
        key_cols, (completed_attempts, items.withColumnRenamed("test_id", "exam"))
    ):
        df = join_lookup(
            df, lookup, [key], spread_by=key_cols, hot=HotKeys(answers, [key])
        )
    return df.filter("exam = test_id").select(*key_cols)


def _scaled_covariance(sum_xy_sql: str, sum_x_sql: str, sum_y_sql: str) -> Column:
    """Compute covariance times ``attempts`` squared from three sums. Decimals keep zero exact."""
    n, sum_xy, sum_x, sum_y = (
        F.expr(sql).cast("decimal(19)")
        for sql in ("attempts", sum_xy_sql, sum_x_sql, sum_y_sql)
    )
    return (n * sum_xy - sum_x * sum_y).cast("double")
