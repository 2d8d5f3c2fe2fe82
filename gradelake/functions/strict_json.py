"""Strict JSON decoding on top of ``from_json``.

On its own, ``from_json`` ignores trailing content after the first value, coerces numbers to
strings and timestamps, and does not distinguish a syntax error from a field type mismatch. These
expressions add the missing checks while still parsing a valid message only once.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructType,
    TimestampType,
    VariantType,
)

from gradelake.functions.columns import ColumnOrName, as_column, quoted, text_literal
from gradelake.schemas import LONG, STRING, extend_schema, struct_of

VARIANT = VariantType()

_ISO_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)\z"
)
_ISO_DATE_PATTERN = r"^\d{4}-\d\d-\d\d\z"
_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'
_MAX_DIGITS = 330
_LONG_NUMBER_PATTERN = rf"\d{{{_MAX_DIGITS}}}"
# The nonce is unpredictable, so input cannot spoof the sentinels wrapped around it.
_RANDOM_NONCE = secrets.randbits(63)
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flaw",
}


def _parse_with_sentinel(text: ColumnOrName, element_type: DataType) -> Column:
    # Parse the text as an array element between two sentinels. The sentinels end up as the first
    # and third elements only if the text is exactly one JSON value.
    sentinel = f'{{"text_mark":{_RANDOM_NONCE}}}'
    wrapped = F.concat(F.lit(f'{{"items":[{sentinel},'), text, F.lit(f",{sentinel}]}}"))
    return F.from_json(
        wrapped, struct_of(items=ArrayType(element_type), flaw=STRING), _JSON_OPTIONS
    )


def truncate_long_numbers(text: ColumnOrName) -> Column:
    """Truncate oversized numeric literals that would make the parser reject all of ``text``.

    More digits remain than any type can represent, so typed field values are unaffected.
    """
    truncated = F.regexp_replace(
        text, rf'("{_STRING_CONTENT_PATTERN}"?)|(\d{{{_MAX_DIGITS}}})\d++', "$1$2"
    )
    may_exceed_limit = (F.octet_length(text) > 3 * _MAX_DIGITS) & as_column(text).rlike(
        _LONG_NUMBER_PATTERN
    )
    return F.when(may_exceed_limit, truncated).otherwise(as_column(text))


def parse_object(text: ColumnOrName, schema: StructType) -> Column:
    """Parse ``text`` into an intermediate value for :func:`extract_parsed_object`."""
    return _parse_with_sentinel(text, extend_schema(schema, text_mark=LONG))


def extract_parsed_object(parsed: ColumnOrName, text: ColumnOrName) -> Column:
    """Return the struct parsed by :func:`parse_object`, or null unless ``text`` is one JSON object.

    Corrupt records are re-parsed without types to distinguish syntax errors from type mismatches.
    """
    parsed = as_column(parsed)
    items = parsed["items"]
    has_start_sentinel, has_end_sentinel = (
        F.get(items, i)["text_mark"] == _RANDOM_NONCE for i in (0, 2)
    )
    is_single_value = (F.size(items) == 3) & has_start_sentinel & has_end_sentinel
    is_well_formed = (
        parsed["flaw"].isNull() | _parse_with_sentinel(text, STRING)["flaw"].isNull()
    )
    return F.when(is_single_value & is_well_formed, F.get(items, 1))


def extract_object_json(field_value: Column, text: ColumnOrName, name: str) -> Column:
    """Return ``field_value`` if the field ``name`` of ``text`` is a JSON object, otherwise null.

    ``field_value`` is that field parsed as a string, so an object is indistinguishable from a
    string starting with a brace. The few records that may contain such a string are re-parsed.
    """
    variant = F.from_json(text, struct_of(**{name: VARIANT}))[name]
    is_ambiguous = as_column(text).contains('"{') | as_column(text).contains('"\\u007')
    is_object = ~is_ambiguous | F.schema_of_variant(variant).startswith("OBJECT")
    return F.when(field_value.startswith("{") & is_object, field_value)


def wire_type(target_type: DataType) -> DataType:
    """Return the type to parse a field as, so :func:`strict_cast_sql` can check the raw value."""
    if isinstance(target_type, StructType):
        return struct_of(
            **{field.name: wire_type(field.dataType) for field in target_type}
        )
    if isinstance(target_type, (TimestampType, DateType)):
        return STRING
    if isinstance(target_type, (StringType, DecimalType)):
        return VARIANT
    if isinstance(target_type, ArrayType) and target_type.elementType == STRING:
        return ArrayType(VARIANT)
    if isinstance(target_type, (IntegerType, LongType, DoubleType, BooleanType)):
        return target_type
    raise TypeError(f"A JSON field cannot be read as {target_type.simpleString()}.")


def strict_cast_sql(expression: str, target_type: DataType) -> str:
    """Build SQL that casts a ``wire_type(target_type)`` value; type mismatches become null.

    Timestamps and dates must be ISO 8601 strings. Decimals may be numbers or numeric strings.
    """
    if isinstance(target_type, StructType):
        fields = ", ".join(
            f"{strict_cast_sql(f'{expression}.{quoted(field.name)}', field.dataType)} AS {quoted(field.name)}"
            for field in target_type
        )
        return f"struct({fields})"
    if isinstance(target_type, TimestampType):
        is_timestamp = f"{expression} RLIKE {text_literal(_ISO_TIMESTAMP_PATTERN)}"
        return f"if({is_timestamp}, try_cast({expression} AS timestamp_ltz), NULL)"
    if isinstance(target_type, DateType):
        is_date = f"{expression} RLIKE {text_literal(_ISO_DATE_PATTERN)}"
        return f"if({is_date}, try_cast({expression} AS date), NULL)"
    if isinstance(target_type, DecimalType):
        return f"try_cast(string({expression}) AS {target_type.simpleString()})"
    if isinstance(target_type, StringType):
        return f"if(schema_of_variant({expression}) = 'STRING', string({expression}), NULL)"
    if isinstance(target_type, ArrayType):
        return f"transform({expression}, item -> {strict_cast_sql('item', target_type.elementType)})"
    return expression


def extract_field_values(text: ColumnOrName, name: str) -> Column:
    """Return the object ``name`` in ``text`` as a map: strings unquoted, other values as JSON."""
    return F.from_json(text, struct_of(**{name: MapType(STRING, STRING)}))[name]


def extract_field_types(text: ColumnOrName, name: str) -> Column:
    """Map each field of the object ``name`` in ``text`` to its JSON type.

    Numbers are classified as integer or decimal. String values are emptied before parsing, which
    distinguishes them from every other type and makes their size irrelevant.
    """
    key_or_string_pattern = (
        rf'("{_STRING_CONTENT_PATTERN}"\s*:)|("){_STRING_CONTENT_PATTERN}(")'
    )

    def infer_json_type(_: Column, value: Column) -> Column:
        return (
            F.when(value.isNull(), "null")
            .when(value == "", "string")
            .when(value.isin("true", "false"), "boolean")
            .when(value.startswith("["), "array")
            .when(value.startswith("{"), "object")
            .when(value.rlike(r"^-?\d+$"), "integer")
            .otherwise("decimal")
        )

    stripped_json = F.regexp_replace(
        truncate_long_numbers(text), key_or_string_pattern, "$1$2$3"
    )
    return F.transform_values(
        extract_field_values(stripped_json, name), infer_json_type
    )
