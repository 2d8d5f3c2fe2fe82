"""Gold table definitions: the star schema, its SCD Type 2 extension and a daily aggregate."""

from __future__ import annotations

from pyspark.sql.types import ArrayType

from gradelake.schemas import BOOLEAN, DATE, DOUBLE, INT, LONG, STRING, TIMESTAMP
from gradelake.sinks.catalog import TableDefinition, column

DIM_TEST = TableDefinition(
    "dim_test",
    "One row per exam",
    key="test_id",
    columns=(
        column("test_id", LONG, "The exam", required=True),
        column("test_name", STRING, "Its title, which need not be unique"),
        column("description", STRING, "The teacher's description"),
        column(
            "total_questions", INT, "Number of questions, as the application states it"
        ),
        column(
            "deadline", TIMESTAMP, "The last instant at which a submission is on time"
        ),
        column("teacher_id", LONG, "The teacher who set it"),
        column("test_created_at", TIMESTAMP, "When it was created"),
        column("test_updated_at", TIMESTAMP, "When it was last edited"),
        column("silver_processed_at", TIMESTAMP, "Last write of the silver row"),
    ),
)
DIM_STUDENT = TableDefinition(
    "dim_student",
    "One row per current student",
    key="student_id",
    columns=(
        column("student_id", LONG, "The student", required=True),
        column("student_name", STRING, "Current name"),
        column("email", STRING, "Current email address"),
        column("enrollment_date", TIMESTAMP, "When the student enrolled"),
    ),
)
DIM_TEACHER = TableDefinition(
    "dim_teacher",
    "One row per current teacher",
    key="teacher_id",
    columns=(
        column("teacher_id", LONG, "The teacher", required=True),
        column("teacher_name", STRING, "Current name"),
        column("email", STRING, "Current email address"),
    ),
)
DIM_QUESTION = TableDefinition(
    "dim_question",
    "One row per question",
    key="question_id",
    columns=(
        column(
            "question_id",
            LONG,
            "The question; an exam shows them by rising id",
            required=True,
        ),
        column("test_id", LONG, "The exam it belongs to"),
        column("question_text", STRING, "The wording"),
        column("options", ArrayType(STRING), "The choices, in the order shown"),
        column("correct_answer", STRING, "The right choice"),
        column("points", INT, "What a right answer scores"),
        column("question_category", STRING, "Its subject area"),
        column(
            "difficulty_level", STRING, "The teacher's rating: easy, medium or hard"
        ),
    ),
)
DIM_SESSION_CONTEXT = TableDefinition(
    "dim_session_context",
    "One row per login session",
    key="session_id",
    columns=(
        column("session_id", LONG, "The session", required=True),
        column("student_id", LONG, "Who logged in"),
        column("test_id", LONG, "The exam being taken"),
        column("session_start_time", TIMESTAMP, "The login"),
        column("session_end_time", TIMESTAMP, "The end; null while open"),
        column("session_ttl_minutes", INT, "Lifetime, counted from the login"),
        column("last_active_page", INT, "The page last shown, from 1"),
        column("is_active", BOOLEAN, "Whether the application holds it open"),
    ),
)
DIM_STATUS = TableDefinition(
    "dim_status",
    "One row per outcome of an attempt",
    key="status_id",
    columns=(
        column("status_id", LONG, "The status", required=True),
        column("status_name", STRING, "Its name, which several ids may share"),
    ),
)
DIM_DATE = TableDefinition(
    "dim_date",
    "One row per UTC day that the attempts span",
    key="date_id",
    columns=(
        column("date_id", INT, "The day as yyyyMMdd", required=True),
        column("full_date", DATE, "The day"),
        column("day_of_week", INT, "1 for Monday to 7 for Sunday"),
        column("month", INT, "1 to 12"),
        column("year", INT, "The calendar year"),
    ),
)
FACT_ATTEMPT = TableDefinition(
    "fact_student_test_attempt",
    "One row per attempt at an exam",
    key="submission_id",
    partitioned=True,
    lookups=("test_id", "submission_id"),
    columns=(
        column("submission_id", LONG, "The attempt", required=True),
        column("student_id", LONG, "Who made it"),
        column("test_id", LONG, "The exam"),
        column("session_id", LONG, "The session that began at the same instant"),
        column("status_id", LONG, "The outcome so far"),
        column("test_start_timestamp", TIMESTAMP, "When it began"),
        column("test_submission_timestamp", TIMESTAMP, "When it was handed in"),
        column("is_test_completed", BOOLEAN, "Whether it was completed"),
        column("is_test_submitted", BOOLEAN, "Whether it was handed in"),
        column("total_score", INT, "The score that the application stored"),
        column(
            "test_duration_seconds", LONG, "From start to submission, in whole seconds"
        ),
        column("test_duration_minutes", DOUBLE, "The same in minutes"),
        column("data_processed_at", TIMESTAMP, "Last write of the silver row"),
        column("date_id", INT, "UTC day of the start"),
    ),
)
FACT_ANSWER = TableDefinition(
    "fact_question_answer",
    "One row per answer given, revisits included",
    key="answer_id",
    partitioned=True,
    lookups=("test_id", "submission_id"),
    columns=(
        column("answer_id", LONG, "The answer", required=True),
        column("submission_id", LONG, "Its attempt"),
        column("student_id", LONG, "The attempt's student"),
        column("test_id", LONG, "The attempt's exam"),
        column("question_id", LONG, "The question"),
        column("session_id", LONG, "The session in which it was given"),
        column("is_correct", BOOLEAN, "Whether it was right; null if ungraded"),
        column(
            "is_revisited", BOOLEAN, "Whether the question had been answered before"
        ),
        column("time_taken_for_question_seconds", INT, "Time spent on the page"),
        column("question_submission_timestamp", TIMESTAMP, "When it was given"),
        column("date_id", INT, "UTC day on which it was given"),
    ),
)
FACT_SESSION = TableDefinition(
    "fact_session",
    "One row per login session, with its duration",
    key="session_id",
    partitioned=True,
    columns=(
        column("session_id", LONG, "The session", required=True),
        column("student_id", LONG, "Who logged in"),
        column("test_id", LONG, "The exam being taken"),
        column(
            "session_duration_seconds",
            LONG,
            "From login to end, not capped at the lifetime",
        ),
        column("date_id", INT, "UTC day of the login"),
    ),
)
DAILY_COMPLETED = TableDefinition(
    "daily_completed_tests",
    "Completed attempts per day",
    key="completion_date",
    columns=(
        column(
            "completion_date",
            DATE,
            "UTC day of submission; null if the time is missing",
        ),
        column("completed_tests", LONG, "Number of completed attempts"),
    ),
)

_SCD2_COLUMNS = (
    column(
        "surrogate_id", STRING, "The version; no later change alters it", required=True
    ),
    column("start_date", TIMESTAMP, "Valid from this instant"),
    column(
        "end_date", TIMESTAMP, "Valid until just before this instant; null while open"
    ),
    column("is_current", BOOLEAN, "Whether it is the latest version"),
)
DIM_STUDENT_VERSION = TableDefinition(
    "dim_student_version",
    "One row per version of a student",
    key="surrogate_id",
    columns=(
        column("student_id", LONG, "The student", required=True),
        column("student_name", STRING, "Name in this period"),
        column("email", STRING, "Email address in this period"),
        column("enrollment_date", TIMESTAMP, "When the student enrolled"),
        *_SCD2_COLUMNS,
    ),
)
DIM_TEACHER_VERSION = TableDefinition(
    "dim_teacher_version",
    "One row per version of a teacher",
    key="surrogate_id",
    columns=(
        column("teacher_id", LONG, "The teacher", required=True),
        column("teacher_name", STRING, "Name in this period"),
        column("email", STRING, "Email address in this period"),
        *_SCD2_COLUMNS,
    ),
)
FACT_VERSIONED_ATTEMPT = TableDefinition(
    "fact_versioned_attempt",
    "One row per attempt, with its student and teacher as they were when it began",
    key="submission_id",
    partitioned=True,
    lookups=FACT_ATTEMPT.lookups,
    columns=(
        *(field for field in FACT_ATTEMPT.columns[:-1] if field.name != "session_id"),
        column("teacher_id", LONG, "The teacher of its exam"),
        column(
            "student_surrogate_id",
            STRING,
            "The student's version; null if none was valid",
        ),
        column(
            "teacher_surrogate_id",
            STRING,
            "The teacher's version; null if none was valid",
        ),
        FACT_ATTEMPT.partition_column,
    ),
)

SCD2_TABLES = (FACT_VERSIONED_ATTEMPT, DIM_STUDENT_VERSION, DIM_TEACHER_VERSION)
STAR_SCHEMA_TABLES = (
    FACT_ANSWER,
    FACT_ATTEMPT,
    FACT_SESSION,
    DIM_SESSION_CONTEXT,
    DIM_QUESTION,
    DIM_STUDENT,
    DIM_TEACHER,
    DIM_TEST,
    DIM_STATUS,
    DIM_DATE,
)
