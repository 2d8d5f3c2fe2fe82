"""Alerts on answers that the application accepted after their session had expired."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradelake.functions.exam_rules import session_expiry
from gradelake.operators.changes import parse_table_changes
from gradelake.operators.joins import HotKeys, join_lookup
from gradelake.schemas import ANSWERS, LONG, SESSIONS, TIMESTAMP, SourceTable, struct_of
from gradelake.scratch import materialize
from gradelake.session import run_concurrently
from gradelake.sinks.events import EventTable
from gradelake.sinks.keyed import KeyedTable
from gradelake.streaming.job import StreamJob, read_once

ALERT_SCHEMA = struct_of(
    answer_id=LONG, session_id=LONG, submitted_at=TIMESTAMP, expires_at=TIMESTAMP
)


class ExpiryAlerts(StreamJob):
    """Joins the streams of new answers and new sessions, and appends to ``<folder>/alerts``.

    Either side may arrive arbitrarily late, so both are stored keyed by session. Each batch is
    joined only with the stored rows for its session ids.
    """

    sources = (ANSWERS, SESSIONS)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        answer_columns = ["session_id", "answer_id", "submitted_at"]
        self.answers = KeyedTable(spark, f"{folder}/answers", answer_columns)
        self.sessions = KeyedTable(
            spark, f"{folder}/sessions", ["session_id", "expires_at"]
        )
        self.output = EventTable(
            spark, f"{folder}/alerts", ALERT_SCHEMA, "submitted_at"
        )

    def apply(self, batch: DataFrame) -> None:
        has_earlier_answers = self.answers.exists()
        with read_once(batch) as messages_df:
            answers_df = _get_inserted_rows(
                messages_df, ANSWERS.only("session_id", "submitted_at")
            )
            sessions_df = _get_inserted_rows(
                messages_df, SESSIONS.only("start_time", "ttl_minutes")
            ).select(
                F.col("id").alias("session_id"),
                session_expiry("start_time", "ttl_minutes").alias("expires_at"),
            )
            new_answers_df, new_sessions_df = run_concurrently(
                batch.sparkSession,
                [
                    lambda: _remember(
                        self.answers, answers_df.withColumnRenamed("id", "answer_id")
                    ),
                    lambda: _remember(self.sessions, sessions_df),
                ],
            )
        alerts_df = find_post_expiry_answers(
            new_answers_df, _read_by_session_ids(self.sessions, new_answers_df)
        )
        if has_earlier_answers:
            stored_answers_df = _read_by_session_ids(self.answers, new_sessions_df)
            alerts_df = materialize(
                alerts_df.unionByName(
                    find_post_expiry_answers(stored_answers_df, new_sessions_df)
                )
            )
        self.output.append_new(alerts_df, ALERT_SCHEMA.names)


def _get_inserted_rows(batch: DataFrame, source: SourceTable) -> DataFrame:
    return parse_table_changes(batch, source).filter("op = 'c'").select("image.*")


def _remember(table: KeyedTable, df: DataFrame) -> DataFrame:
    return table.upsert(df.select(*table.keys).dropna().distinct())


def _read_by_session_ids(table: KeyedTable, df: DataFrame) -> DataFrame:
    return table.read(df.select("session_id"))


def find_post_expiry_answers(
    answers_df: DataFrame, sessions_df: DataFrame
) -> DataFrame:
    """Join each answer to every expiry time of its session that precedes its submission.

    Answers and expiry times with no match are filtered out first, so a skewed session id with
    many of both fans out only over rows that raise alerts.
    """
    hot_keys = HotKeys(answers_df, ["session_id"])
    join_on_session = partial(
        join_lookup,
        keys=["session_id"],
        spread_by=["answer_id", "submitted_at"],
        hot=hot_keys,
    )
    min_expiry_df = sessions_df.groupBy("session_id").agg(
        F.min("expires_at").alias("earliest")
    )
    late_answers_df = materialize(
        join_on_session(answers_df, min_expiry_df)
        .filter("submitted_at > earliest")
        .drop("earliest")
    )
    max_submission_df = late_answers_df.groupBy("session_id").agg(
        F.max("submitted_at").alias("latest")
    )
    expired_df = join_lookup(
        sessions_df, max_submission_df, ["session_id"], spread_by=["expires_at"]
    )
    expired_df = expired_df.filter("expires_at < latest").drop("latest")
    return join_on_session(late_answers_df, expired_df).filter(
        "submitted_at > expires_at"
    )
