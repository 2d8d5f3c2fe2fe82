"""Schema definitions for the message logs and the source application's tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
STRING = StringType()
BINARY = BinaryType()
DATE = DateType()
TIMESTAMP = TimestampType()

PROCESSED_AT = "silver_processed_at"

# The columns that uniquely identify a broker message.
MESSAGE_KEY = ("topic", "partition", "offset")


def struct_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of ``schema`` with the given nullable columns appended."""
    return StructType([*schema, *struct_of(**columns)])


def has_integer_id(schema: StructType) -> bool:
    return "id" in schema.names and isinstance(schema["id"].dataType, IntegralType)


BROKER_RECORD_SCHEMA = struct_of(
    key=BINARY,
    value=BINARY,
    topic=STRING,
    partition=INT,
    offset=LONG,
    timestamp=TIMESTAMP,
)
MESSAGE_SCHEMA = struct_of(
    key=STRING,
    value=STRING,
    topic=STRING,
    partition=INT,
    offset=LONG,
    kafka_timestamp=TIMESTAMP,
)
BRONZE_SCHEMA = extend_schema(MESSAGE_SCHEMA, ingestion_timestamp=TIMESTAMP)


@dataclass(frozen=True)
class SourceTable:
    """A source application table whose CDC events arrive on a single topic.

    ``image`` is the schema of its row images, and ``keys`` are the merge keys.
    If the table has an integer ``id``, a change without one is invalid. Otherwise it uses natural
    keys, which an update may change.
    """

    name: str
    image: StructType
    keys: tuple[str, ...] = ("id",)

    def __post_init__(self) -> None:
        missing = set(self.keys) - set(self.image.names)
        if missing:
            raise ValueError(f"The image of {self.name} lacks {sorted(missing)}.")

    @property
    def has_natural_key(self) -> bool:
        return not has_integer_id(self.image)

    @property
    def silver_schema(self) -> StructType:
        return extend_schema(self.image, **{PROCESSED_AT: TIMESTAMP})

    def only(self, *names: str) -> SourceTable:
        """Return a copy projected to its keys and the given fields, which is cheaper to decode."""
        selected = dict.fromkeys(
            [*([] if self.has_natural_key else ["id"]), *self.keys, *names]
        )
        return replace(self, image=StructType([self.image[name] for name in selected]))

    def with_fields(self, **fields: DataType) -> SourceTable:
        """Return a copy with ``fields`` appended to the row image schema."""
        return replace(self, image=extend_schema(self.image, **fields))

    def keyed_by(self, *keys: str) -> SourceTable:
        return replace(self, keys=keys)


@dataclass(frozen=True)
class Dimension:
    """A source table stored as an SCD Type 2 dimension, with one row per validity period.

    The source's single key column is stored as ``key``. Other fields keep their names unless
    mapped in ``renamed``. Only a change to a ``tracked`` column creates a new version.
    """

    name: str
    source: SourceTable
    key: str
    tracked: tuple[str, ...]
    renamed: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if len(self.source.keys) != 1:
            raise ValueError(
                f"{self.name} needs a source with one key, not {self.source.keys}."
            )
        missing = set(self.tracked) - set(self.schema.names)
        if missing or not self.tracked:
            raise ValueError(
                f"{self.name} must track columns that it has, not {self.tracked}."
            )

    def column_for(self, image_field: str) -> str:
        is_key = image_field in self.source.keys
        return self.key if is_key else self.renamed.get(image_field, image_field)

    @property
    def schema(self) -> StructType:
        attributes = [
            StructField(
                self.column_for(source_field.name),
                source_field.dataType,
                source_field.name not in self.source.keys,
            )
            for source_field in self.source.image
        ]
        scd_fields = [
            StructField("start_date", TIMESTAMP, nullable=False),
            StructField("end_date", TIMESTAMP),
            StructField("is_current", BOOLEAN, nullable=False),
            StructField(PROCESSED_AT, TIMESTAMP, nullable=False),
        ]
        return StructType(attributes + scd_fields)


ATTEMPTS = SourceTable(
    "student_test_submission",
    struct_of(
        id=LONG,
        student_id=LONG,
        test_id=LONG,
        status_id=LONG,
        start_time=TIMESTAMP,
        submission_time=TIMESTAMP,
        is_completed=BOOLEAN,
        is_submitted=BOOLEAN,
        total_score=INT,
    ),
)
ANSWERS = SourceTable(
    "student_test_answer_details",
    struct_of(
        id=LONG,
        submission_id=LONG,
        question_id=LONG,
        session_id=LONG,
        is_correct=BOOLEAN,
        is_revisited=BOOLEAN,
        time_taken_seconds=INT,
        submitted_at=TIMESTAMP,
    ),
)
SESSIONS = SourceTable(
    "test_sessions",
    struct_of(
        id=LONG,
        student_id=LONG,
        test_id=LONG,
        start_time=TIMESTAMP,
        end_time=TIMESTAMP,
        ttl_minutes=INT,
        last_active_page=INT,
        is_active=BOOLEAN,
    ),
)
EXAMS = SourceTable(
    "tests",
    struct_of(
        id=LONG,
        test_name=STRING,
        description=STRING,
        total_questions=INT,
        deadline=TIMESTAMP,
        teacher_id=LONG,
        created_at=TIMESTAMP,
        updated_at=TIMESTAMP,
    ),
)
QUESTIONS = SourceTable(
    "questions",
    struct_of(
        id=LONG,
        test_id=LONG,
        question_text=STRING,
        options=ArrayType(STRING),
        correct_answer=STRING,
        points=INT,
        question_category=STRING,
        difficulty_level=STRING,
    ),
)
STATUSES = SourceTable("statuses", struct_of(id=LONG, status_name=STRING))
STUDENTS = SourceTable(
    "students",
    struct_of(
        id=LONG,
        student_name=STRING,
        email=STRING,
        enrollment_date=TIMESTAMP,
        created_at=TIMESTAMP,
        updated_at=TIMESTAMP,
    ),
)
STUDENT_DIRECTORY = SourceTable(
    STUDENTS.name,
    struct_of(email=STRING, student_name=STRING, enrollment_date=TIMESTAMP),
    keys=("email",),
)
TEACHERS = SourceTable(
    "teachers",
    struct_of(
        id=LONG,
        teacher_name=STRING,
        email=STRING,
        created_at=TIMESTAMP,
        updated_at=TIMESTAMP,
    ),
)

_SOURCE_TIMESTAMP_RENAMES = {
    "created_at": "original_created_at",
    "updated_at": "original_updated_at",
}
STUDENT_HISTORY = Dimension(
    "student_history",
    STUDENTS,
    key="student_id",
    tracked=("student_name", "email", "enrollment_date"),
    renamed=_SOURCE_TIMESTAMP_RENAMES,
)
TEACHER_HISTORY = Dimension(
    "teacher_history",
    TEACHERS,
    key="teacher_id",
    tracked=("teacher_name", "email"),
    renamed=_SOURCE_TIMESTAMP_RENAMES,
)

CDC_TABLES = (ATTEMPTS, ANSWERS, SESSIONS, EXAMS, QUESTIONS)
DIMENSIONS = (STUDENT_HISTORY, TEACHER_HISTORY)

TABLE_SCHEMAS = {
    "topic_records": BROKER_RECORD_SCHEMA,
    "bronze_changes": BRONZE_SCHEMA,
    **{table.name: table.silver_schema for table in (*CDC_TABLES, STATUSES)},
    **{dimension.name: dimension.schema for dimension in DIMENSIONS},
}
