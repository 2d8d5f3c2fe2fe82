"""Generate small synthetic edge-case tables, including deliberately malformed messages.

Low cardinality makes ties and collisions common. Generated keys are skewed, with one hot key
per ID column accounting for a third of the rows. IDs exceed double precision, any optional column
may be null, any foreign key may be orphaned, and history validity intervals may overlap.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from random import Random

from pyspark.sql.types import StructField

from gradelake import schemas
from gradelake.operators.topics import DEFAULT_TOPIC_PREFIX
from gradelake.schemas import PROCESSED_AT, Dimension, SourceTable
from tests.builders import at, to_broker_record, make_cdc_envelope

_FIRST_ID = 2**62 - 5
_ID_CARDINALITIES = {
    "student_id": 25,
    "teacher_id": 6,
    "test_id": 6,
    "question_id": 40,
    "submission_id": 150,
    "session_id": 150,
    "answer_id": 700,
    "status_id": 8,
}
_ID_COLUMN_BY_TABLE = {
    schemas.ATTEMPTS.name: "submission_id",
    schemas.ANSWERS.name: "answer_id",
    schemas.SESSIONS.name: "session_id",
    schemas.EXAMS.name: "test_id",
    schemas.QUESTIONS.name: "question_id",
    schemas.STUDENTS.name: "student_id",
    schemas.TEACHERS.name: "teacher_id",
}
_STATUS_NAMES = [
    "Completed",
    "store_call_failed",
    "Expired",
    "Failed",
    "error",
    "error",
    None,
    "",
]
_TEXTS = ["a", "A", "a ", "", "é", 'two\n"lines"']
_EMAILS = [
    *(f"p{n}@mail.example" for n in range(90)),
    " P1@MAIL.example ",
    "",
    "É",
    "é",
]
_TIMES = [
    at(days=days, minutes=minutes, seconds=seconds)
    for days in (-6, -1, 0)
    for minutes in (0, 30, 1439)
    for seconds in (0, 0.9, 60.1)
]
_WRONG_TYPE_VALUES = [
    "n/a",
    12.5,
    1,
    True,
    "7",
    "2025-03-06 10:00:00",
    2**31,
    [1],
    {"a": 1},
]


class EdgeCaseTables:
    def __init__(self, seed: int) -> None:
        self._random = Random(seed)
        self._next_offset: dict[tuple[str, int], int] = {}

    def build(self) -> dict[str, list[dict]]:
        statuses = [
            {"id": self._nth_id(n), "status_name": name, PROCESSED_AT: at()}
            for n, name in enumerate(_STATUS_NAMES)
        ]
        return {
            **{table.name: self._silver(table) for table in schemas.CDC_TABLES},
            **{
                dimension.name: self._history(dimension)
                for dimension in schemas.DIMENSIONS
            },
            "statuses": statuses,
            "bronze_changes": self._log(1600),
            "topic_records": [to_broker_record(record) for record in self._log(300)],
        }

    @staticmethod
    def _nth_id(index: int) -> int:
        return _FIRST_ID + index + index // 10 * 30_000

    def _id(self, id_column: str) -> int:
        is_hot = self._random.random() < 1 / 3
        return self._nth_id(
            0
            if is_hot
            else self._random.randrange(_ID_CARDINALITIES[id_column] * 6 // 5)
        )

    def _value(self, field: StructField):
        choice = self._random.choice
        if field.name == "id" or self._random.random() < 0.1:
            return None
        if field.name in _ID_CARDINALITIES:
            return self._id(field.name)
        if field.name == "email":
            return choice([choice(_EMAILS), "Unknown@campus.example"])
        if field.name in ("enrollment_date", "student_name", "teacher_name"):
            return _TIMES[0] if field.name == "enrollment_date" else choice("aaaA")
        values_by_type = {
            "boolean": [True, True, False],
            "int": [-1, 0, 1, 2, 30, 30, 1500],
            "string": _TEXTS,
            "timestamp": _TIMES,
            "array<string>": [[], ["a", None], ["A", "é"]],
        }
        return choice(values_by_type[field.dataType.simpleString()])

    def _silver(self, table: SourceTable) -> list[dict]:
        return [
            {f.name: self._value(f) for f in table.image}
            | {"id": self._nth_id(index), PROCESSED_AT: at()}
            for index in range(_ID_CARDINALITIES[_ID_COLUMN_BY_TABLE[table.name]])
        ]

    def _history(self, dimension: Dimension) -> list[dict]:
        versions = {}
        for _ in range(3 * _ID_CARDINALITIES[dimension.key]):
            version = {field.name: self._value(field) for field in dimension.schema} | {
                dimension.key: self._id(dimension.key),
                "start_date": self._random.choice(_TIMES),
                "is_current": self._random.random() < 0.5,
                PROCESSED_AT: at(),
            }
            versions[version[dimension.key], version["start_date"]] = version
        return list(versions.values())

    def _log(self, size: int) -> list[dict]:
        sessions = schemas.SESSIONS.with_fields(device_type=schemas.STRING)
        high_volume_tables = [
            schemas.ATTEMPTS,
            schemas.ANSWERS,
            sessions,
            schemas.STUDENTS,
        ]
        sources = [
            *high_volume_tables * 3,
            schemas.EXAMS,
            schemas.QUESTIONS,
            schemas.TEACHERS,
        ]
        records = []
        for _ in range(size):
            source = self._random.choice(sources)
            records.append(
                self._landed(DEFAULT_TOPIC_PREFIX + source.name, self._payload(source))
            )
        resent, replayed = (
            self._random.sample(records, size // divisor) for divisor in (20, 10)
        )
        records += [self._landed(record["topic"], record["value"]) for record in resent]
        records += replayed + [records[0]] * (size // 3)
        self._random.shuffle(records)
        return records

    def _landed(self, topic: str, value: str | None) -> dict:
        partition = self._random.randrange(2)
        step = self._random.choice([1] * 60 + [2, 64, 200])
        offset = self._next_offset[topic, partition] = (
            self._next_offset.get((topic, partition), 0) + step
        )
        ingested_at = at(
            hours=self._random.randrange(20, 28), minutes=self._random.choice([0, 59])
        )
        return {
            "key": self._random.choice([None, '{"id":1}', '{"id":2}']),
            "value": value,
            "topic": topic,
            "partition": partition,
            "offset": offset,
            "kafka_timestamp": ingested_at
            - timedelta(seconds=self._random.choice([-1, 0.5, 9000])),
            "ingestion_timestamp": ingested_at,
        }

    def _payload(self, source: SourceTable) -> str | None:
        choice = self._random.choice
        random = self._random.random
        row_image = {f.name: self._value(f) for f in source.image if random() > 0.03}
        row_image["id"] = self._id(_ID_COLUMN_BY_TABLE[source.name])
        if random() < 0.15:
            row_image[choice(source.image.names)] = choice(_WRONG_TYPE_VALUES)
        committed_at: datetime = at(hours=choice([0, 0.5, 1, 24, 36, 37]))
        op = choice("cccruuud")
        ts_ms = int(committed_at.timestamp() * 1000)
        envelope = make_cdc_envelope(
            op, ts_ms, row_image, before=choice([None, {"status_id": 3}, "text"])
        )
        if random() > 0.15:
            return envelope
        return choice(
            [
                None,
                "",
                "[1]",
                envelope[: len(envelope) // 2],
                envelope + "}",
                f'{{"schema": {{}}, "payload": {envelope}}}',
                json.dumps({"payload": envelope}),
                make_cdc_envelope("U", ts_ms, row_image),
                json.dumps({"op": op, "ts_ms": str(ts_ms), "after": {"id": 1}}),
                json.dumps(
                    {"op": op, "ts_ms": ts_ms, "source": {"db": 1, "table": "t"}}
                ),
            ]
        )
