"""Test CDC message decoding. The corrupted payloads are synthetic."""

from __future__ import annotations

import json
from datetime import date
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql.types import DecimalType

from gradelake.operators import changes, log_checks
from gradelake.schemas import (
    ATTEMPTS,
    BINARY,
    DATE,
    LONG,
    QUESTIONS,
    SourceTable,
    struct_of,
)
from tests.builders import at, bronze, change, make_cdc_envelope, message, rows

VALID_ENVELOPE = make_cdc_envelope("c", 5, {"id": 1})
FEES = SourceTable(
    "fees", struct_of(id=LONG, test_id=LONG, due=DATE, amount=DecimalType(20, 2))
)

REJECTION_CASES = [
    (VALID_ENVELOPE, None),
    (f" \n{VALID_ENVELOPE}\t", None),
    (
        '{"ts_ms": -0, "\\u006fp": "\\u0063", "after": {"id": -9223372036854775808}}',
        None,
    ),
    (
        '{"op":"u","ts_ms":1,"before":"text","after":{"id":1,"extra":[{"id":"x"}]}}',
        None,
    ),
    ('{"op":"d","ts_ms":1,"before":{"id":1},"after":[1]}', None),
    ('{"op":"x","op":"c","ts_ms":1,"after":{"id":1}}', None),
    ("", "malformed"),
    ("null", "malformed"),
    ("17", "malformed"),
    ("upstream timed out", "malformed"),
    (f"[{VALID_ENVELOPE}]", "malformed"),
    (json.dumps(VALID_ENVELOPE), "malformed"),
    (VALID_ENVELOPE[:-1], "malformed"),
    (VALID_ENVELOPE + "}", "malformed"),
    (VALID_ENVELOPE + "]}", "malformed"),
    (VALID_ENVELOPE + " trailing", "malformed"),
    (VALID_ENVELOPE + VALID_ENVELOPE, "malformed"),
    (VALID_ENVELOPE + ',{"end_of_text":true}]} junk', "malformed"),
    (VALID_ENVELOPE + ',{"text_mark":1}]} junk', "malformed"),
    ('1],"items":[' + VALID_ENVELOPE, "malformed"),
    ('1],"items":[{"text_mark":1},' + VALID_ENVELOPE, "malformed"),
    (VALID_ENVELOPE + '],"more":[0', "malformed"),
    (f"{VALID_ENVELOPE},{VALID_ENVELOPE}", "malformed"),
    (VALID_ENVELOPE + ',"more":1', "malformed"),
    (VALID_ENVELOPE.replace('"', "'"), "malformed"),
    (VALID_ENVELOPE[:-1] + ",}", "malformed"),
    ('{"op":"c","ts_ms":1,"after":{"id":1},"source":{"db":tru}}', "malformed"),
    ('{"op":"c","ts_ms":1,"after":{"id":1,"x":NaN}}', "malformed"),
    ('{"op":"c","ts_ms":1,"after":{"id":01}}', "malformed"),
    ('{"op":"c","ts_ms":1,"after":{"id":1,"x":"raw\ttab"}}', "malformed"),
    ("{}", "unknown_op"),
    (make_cdc_envelope("C", 5, {"id": 1}), "unknown_op"),
    ('{"OP":"c","ts_ms":1,"after":{"id":1}}', "unknown_op"),
    (f'{{"schema":{{}},"payload":{VALID_ENVELOPE}}}', "unknown_op"),
    *[
        (f'{{"op":"c","ts_ms":{ts_ms},"after":{{"id":1}}}}', "missing_time")
        for ts_ms in ("null", '"5"', "5.0", "5e0", "9223372036854775808")
    ],
    ('{"op":"d","ts_ms":1,"after":{"id":1}}', "missing_image"),
    ('{"op":"c","ts_ms":1,"after":"{\\"id\\":1}"}', "missing_image"),
    ('{"op":"c","ts_ms":1,"after":[{"id":1}]}', "missing_image"),
    *[
        (make_cdc_envelope("c", 1, {"id": key}), "missing_key")
        for key in (None, "1", 1.0, True, 2**63)
    ],
    (make_cdc_envelope("c", 1, {}), "missing_key"),
]


@pytest.mark.parametrize(
    "image", [struct_of(id=LONG), QUESTIONS.image], ids=["id", "questions"]
)
def test_classify_assigns_first_matching_rejection_reason(spark, image):
    bronze_df = bronze(
        spark, message(None), *[message(value) for value, _ in REJECTION_CASES]
    )
    assert dict(rows(changes.classify(bronze_df, image), "value", "reason")) == dict(
        REJECTION_CASES
    )


def test_truncated_messages_are_malformed(spark):
    payload = '{"op":"c","ts_ms":1,"after":{"id":12,"points":"n/a","options":["a"]},"before":null}'
    bronze_df = bronze(
        spark, *[message(payload[:length]) for length in range(len(payload))]
    )
    assert set(rows(changes.classify(bronze_df, QUESTIONS.image), "reason")) == {
        ("malformed",)
    }


def decode_in_python(payload):
    """Return a question message's (id, question_text, points), or its rejection reason if invalid."""

    def typed_or_none(value, expected_type, bits=63):
        is_valid = type(value) is expected_type and (
            expected_type is not int or -(2**bits) <= value < 2**bits
        )
        return value if is_valid else None

    try:
        envelope = typed_or_none(json.loads(payload), dict)
    except ValueError:
        envelope = None
    if envelope is None:
        return "malformed"
    if envelope.get("op") not in ("c", "r", "u", "d"):
        return "unknown_op"
    if typed_or_none(envelope.get("ts_ms"), int) is None:
        return "missing_time"
    image = typed_or_none(
        envelope.get("before" if envelope["op"] == "d" else "after"), dict
    )
    if image is None:
        return "missing_image"
    if typed_or_none(image.get("id"), int) is None:
        return "missing_key"
    return (
        image["id"],
        typed_or_none(image.get("question_text"), str),
        typed_or_none(image.get("points"), int, 31),
    )


def test_decoding_matches_strict_parser_on_fuzzed_payloads(spark):
    rng, payloads = Random(1), set()
    image = {"id": 12, "question_text": 'a"b', "options": ["x", None], "points": 5}
    fragments = ["", *'{}[]",:0 .-e\\d\t', "null", "{}", '"x":1,', "}]}"]
    while len(payloads) < 20_000:
        payload = make_cdc_envelope(
            "u", 17, image, before={"id": 3, "points": rng.choice([1, "n/a"])}
        )
        for _ in range(rng.choice([1, 2, 3])):
            position = rng.randrange(len(payload) + 1)
            num_removed = rng.choice([0, 1, 1, 5])
            payload = (
                payload[:position]
                + rng.choice(fragments)
                + payload[position + num_removed :]
            )
        payloads.add(payload)
    decoded_df = changes.classify(
        bronze(spark, *map(message, payloads)), QUESTIONS.image
    )
    actual = rows(
        decoded_df.select(
            "value", "reason", "id", "image.question_text", "image.points"
        )
    )
    assert len(actual) == len(payloads)
    for payload, reason, *fields in actual:
        assert (reason or tuple(fields)) == decode_in_python(payload), payload


@pytest.mark.parametrize(
    ("table", "field", "cases"),
    [
        (
            ATTEMPTS,
            "total_score",
            [(-7, -7), ("7", None), (7.0, None), (2**31, None), ([7], None)],
        ),
        (ATTEMPTS, "status_id", [(10**1100, None), (-(10**1100), None)]),
        (QUESTIONS, "correct_answer", [("9" * 1100, "9" * 1100), (10**1100, None)]),
        (
            ATTEMPTS,
            "is_completed",
            [(False, False), (1, None), ("true", None), ({"a": 1}, None)],
        ),
        (
            ATTEMPTS,
            "start_time",
            [
                ("2025-03-06T00:00:01.500Z", at(1.5)),
                ("2025-03-06T05:30:00+05:30", at()),
                ("2025-03-06T00:00:00.000001999Z", at(0.000001)),
                ("2025-03-06T00:00:00", None),
                ("2025-02-30T00:00:00Z", None),
                ("0000-00-00 00:00:00", None),
                (1741219200000, None),
            ],
        ),
        (
            QUESTIONS,
            "question_text",
            [('é\n"😀', 'é\n"😀'), ("", ""), (12, None), ({}, None)],
        ),
        (
            FEES,
            "due",
            [("2025-03-06", date(2025, 3, 6)), ("2025", None), ("2025-02-30", None)],
        ),
        (
            FEES,
            "amount",
            [
                (1.5, Decimal("1.5")),
                ("12345678901234567.89", Decimal("12345678901234567.89")),
            ]
            + [(value, None) for value in (True, "n/a", 10**18, [1])],
        ),
        (
            QUESTIONS,
            "options",
            [([], []), (["a", None, 1], ["a", None, None]), ("a", None)],
        ),
    ],
)
def test_type_mismatch_nulls_only_the_affected_field(spark, table, field, cases):
    messages = [
        change(table, "c", 1, **{field: value, "id": row_id, "test_id": 9})
        for row_id, (value, _) in enumerate(cases)
    ]
    decoded_df = changes.parse_table_changes(bronze(spark, *messages), table).select(
        "image.*"
    )
    expected = [
        (row_id, expected_value, 9) for row_id, (_, expected_value) in enumerate(cases)
    ]
    assert rows(decoded_df, "id", field, "test_id") == expected


def test_unsupported_field_type_raises_type_error(spark):
    with pytest.raises(TypeError, match="binary"):
        changes.parse_table_changes(
            bronze(spark), SourceTable("scans", struct_of(id=LONG, scan=BINARY))
        )


def test_filters_on_decoded_fields_do_not_reparse_json(spark, data_dir):
    bronze_df = spark.read.parquet(str(data_dir / "sf0.001" / "bronze_changes.parquet"))

    def get_plan(df):
        return df._jdf.queryExecution().optimizedPlan().toString()

    decoded_df = changes.parse_table_changes(bronze_df, ATTEMPTS)
    filtered_df = decoded_df.filter("op = 'u' AND image.total_score > 1 AND ts_ms > 5")
    assert (
        get_plan(filtered_df).count("from_json")
        == get_plan(decoded_df).count("from_json")
        == 2
    )
    assert ATTEMPTS.name in get_plan(filtered_df).strip().splitlines()[-2]


def test_parse_envelopes_accepts_only_json_objects_as_row_images(spark):
    image = {"id": 1, "text": '"{', "nested": {"a": [1.0, None]}}
    payloads = [
        json.dumps(
            {
                "op": "x",
                "before": json.dumps(image),
                "after": image,
                "source": {"db": 1},
            }
        ),
        '{"op": 1, "ts_ms": 2, "before": "\\u007b}", "after": [], "source": {"table": "t"}}',
        "[]",
        None,
    ]
    bronze_df = bronze(
        spark, *[message(payload, offset=n) for n, payload in enumerate(payloads)]
    )
    first, *others = [row[3:] for row in rows(changes.parse_envelopes(bronze_df))]
    assert (*first[:-1], json.loads(first[-1])) == (
        "x",
        None,
        None,
        None,
        False,
        True,
        None,
        image,
    )
    assert others == [
        (None, 2, None, "t", False, False, None, None),
        *[(None, None, None, None, False, False, None, None)] * 2,
    ]


def test_unwraps_only_one_payload_level(spark):
    def wrap(payload):
        return f'{{"schema":null,"payload":{payload}}}'

    payloads = [
        VALID_ENVELOPE,
        wrap(VALID_ENVELOPE),
        json.dumps(VALID_ENVELOPE),
        make_cdc_envelope("c", 5, {"id": 1.0}),
    ]
    bronze_df = bronze(
        spark, *[message(wrap(payload), offset=n) for n, payload in enumerate(payloads)]
    )
    assert rows(
        changes.unwrap_change_payloads(bronze_df), "offset", "op", "ts_ms", "id"
    ) == [(0, "c", 5, 1)]


def test_profile_fields_distinguishes_integer_and_decimal_literals(spark):
    after = '{"id":1,"ID":1.0,"e":1e2,"big":%s,"n":null,"s":"1","o":{},"l":[],"b":true,"":0}'
    bronze_df = bronze(
        spark, message(f'{{"op":"c","ts_ms":1,"after":{after % ("9" * 1100)}}}')
    )
    assert dict(
        rows(log_checks.profile_fields(bronze_df), "field_name", "json_type")
    ) == {
        "id": "integer",
        "ID": "decimal",
        "e": "decimal",
        "big": "integer",
        "n": "null",
        "s": "string",
        "o": "object",
        "l": "array",
        "b": "boolean",
        "": "integer",
    }


def test_profile_fields_handles_duplicate_keys_large_strings_and_escapes(spark):
    members = [
        '"o":{"twice":1,"twice":2}',
        f'"s":"{"x" * 21_000_000}"',
        '"s" : "\\":{\\\\"',
    ]
    payloads = [
        f'{{"op":"c","ts_ms":1,"after":{{"id":1,{member}}}}}' for member in members
    ]
    profile_df = log_checks.profile_fields(bronze(spark, *map(message, payloads)))
    assert rows(profile_df, "field_name", "json_type", "messages") == [
        ("id", "integer", 3),
        ("o", "object", 1),
        ("s", "string", 2),
    ]
