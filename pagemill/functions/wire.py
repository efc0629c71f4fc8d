"""JSON wire formats for image messages and inbound events.

Fields are parsed as variants and then cast. Parsing directly to the target types would coerce
`"category": 5` to the string '5' and could not distinguish an invalid field from malformed JSON.
"""

import secrets
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    decode,
    encode,
    from_json,
    get,
    is_valid_utf8,
    lit,
    regexp_replace,
    schema_of_variant,
    size,
    struct,
    to_json,
    transform,
    try_variant_get,
    when,
)

# Field names and required data types for each message type.
IMAGE_MESSAGE_SCHEMA = {
    "id": "bigint",
    "split": "string",
    "label": "int",
    "category": "string",
    "width": "int",
    "height": "int",
    "image_bytes": "string",
}
INBOUND_EVENT_SCHEMA = {"file_path": "string", "status": "string"}

INBOUND_STATUS = "INBOUND"

# Images are serialised as strings, one character per byte.
PAYLOAD_CHARSET = "ISO-8859-1"

# Producer size limits for the image payload and for the full message.
MAX_PAYLOAD_BYTES = 9_000_000
MAX_MESSAGE_BYTES = 10_485_760

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_MARKER = "_end_of_message"

# Patterns for JSON-escaped high and low surrogates, and for an unpaired surrogate.
_HIGH = r"\\u(?i:d[89ab])\p{XDigit}{2}"
_LOW = r"\\u(?i:d[c-f])\p{XDigit}{2}"
_LONE_SURROGATE_PATTERN = (
    rf"(?<!\\)((?:\\\\)*+)(?:{_HIGH}(?!{_LOW})|(?<!{_HIGH}){_LOW})"
)


def encode_image_message(
    image_id: Column,
    split: Column,
    label: Column,
    category: Column,
    width: Column,
    height: Column,
    content: Column,
) -> Column:
    """Serialise a page as UTF-8 JSON bytes. Null fields are written as JSON nulls."""
    values = (
        image_id,
        split,
        label,
        category,
        width,
        height,
        decode(content, PAYLOAD_CHARSET),
    )
    return _to_json_bytes(dict(zip(IMAGE_MESSAGE_SCHEMA, values, strict=True)))


def encode_inbound_event(file_path: Column) -> Column:
    """Serialise an inbound event as UTF-8 JSON bytes, with the file's path but not its content."""
    return _to_json_bytes({"file_path": file_path, "status": lit(INBOUND_STATUS)})


def _to_json_bytes(fields: Mapping[str, Column]) -> Column:
    record = struct(*(value.alias(key) for key, value in fields.items()))
    return to_json(record, {"ignoreNullFields": "false"}).cast("binary")


def parse_message(value: Column, schema: Mapping[str, str]) -> Column:
    """Parse `value` into a `schema` struct, or null unless it is exactly one UTF-8 JSON object.

    Fields that are missing, null, of the wrong JSON type or out of range are returned as null.
    """
    text = value.cast("string")
    text = when(is_valid_utf8(text), _mark_lone_surrogates(text))
    # `from_json` ignores trailing content after the first value. Wrap the message in an array,
    # followed by a sentinel that the parser can only reach by consuming the entire message. The
    # sentinel is random so that producers cannot spoof it.
    sentinel = secrets.token_hex(16)
    wrapped = concat(lit("["), text, lit(f',{{"{_END_MARKER}":"{sentinel}"}}]'))
    fields_ddl = ", ".join(f"{key}: variant" for key in schema)
    parsed = from_json(
        wrapped,
        f"array<struct<{fields_ddl}, {_END_MARKER}: string>>",
        _STRICT_JSON_OPTIONS,
    )

    def validate_and_cast(pair: Column) -> Column:
        message, trailer = get(pair, 0), get(pair, 1)
        is_complete = (
            (size(pair) == 2) & message.isNotNull() & (trailer[_END_MARKER] == sentinel)
        )
        values = (
            _cast_variant_strict(message[key], dtype).alias(key)
            for key, dtype in schema.items()
        )
        return when(is_complete, struct(*values))

    # Bind the result to a lambda argument so the JSON is parsed once rather than once per field.
    return get(transform(array(parsed), validate_and_cast), 0)


def _mark_lone_surrogates(text: Column) -> Column:
    """Replace unpaired surrogate escapes with U+FFFD.

    Spark would otherwise decode them as '?', which looks like a valid image byte.
    """
    may_have_surrogate = text.contains(r"\ud") | text.contains(r"\uD")
    replaced = regexp_replace(
        text, _LONE_SURROGATE_PATTERN, "$1\N{REPLACEMENT CHARACTER}"
    )
    return when(may_have_surrogate, replaced).otherwise(text)


def _cast_variant_strict(variant: Column, dtype: str) -> Column:
    json_type = "STRING" if dtype == "string" else "BIGINT"
    return when(
        schema_of_variant(variant) == json_type, try_variant_get(variant, "$", dtype)
    )


def is_valid_payload(image_bytes: Column) -> Column:
    """Check whether every character in the payload is in the byte range (0x00 to 0xFF)."""
    return ~image_bytes.rlike(r"[^\x00-\xFF]")


def decode_payload(image_bytes: Column) -> Column:
    """Convert a message payload back to file bytes. The input must satisfy `is_valid_payload`."""
    return encode(image_bytes, PAYLOAD_CHARSET)
