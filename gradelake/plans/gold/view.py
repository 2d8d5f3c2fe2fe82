"""The star schema as non-materialized views of silver, for reports that run without a gold build."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradelake.plans.gold import model
from gradelake.sources.tables import Tables


class GoldView:
    """DataFrames that expose a folder of silver tables in the gold schema.

    ``attempts`` and ``answers`` omit the columns that require a join; ``attempt_fact`` and
    ``answer_fact`` include them.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._silver = Tables(spark, folder)

    @property
    def attempts(self) -> DataFrame:
        return model.build_attempt_measures(self._silver.attempts)

    @property
    def attempt_fact(self) -> DataFrame:
        return model.fact_attempt(self._silver.attempts, self._silver.sessions)

    @property
    def answers(self) -> DataFrame:
        return model.build_answer_measures(self._silver.answers)

    @property
    def answer_fact(self) -> DataFrame:
        return model.fact_answer(self._silver.answers, self._silver.attempts)

    @property
    def sessions(self) -> DataFrame:
        return model.dim_session_context(self._silver.sessions)

    @property
    def exams(self) -> DataFrame:
        return model.dim_test(self._silver.exams)

    @property
    def questions(self) -> DataFrame:
        return model.dim_question(self._silver.questions)

    @property
    def statuses(self) -> DataFrame:
        return model.dim_status(self._silver.statuses)
