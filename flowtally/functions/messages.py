"""Message fields: headers, JSON payloads and ``device:status`` texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowtally.functions.timefields import INT_TEXT

HEADER = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())])
HEADERS = T.ArrayType(HEADER)

LOG_PAYLOAD = T.StructType([
    T.StructField("service_name", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("timestamp", T.StringType()),
])

# User events are read with every field as text so that quoted numbers and bad values can
# be judged field by field.
EVENT_PAYLOAD = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("timestamp", T.StringType()),
])

CORRUPT = "_corrupt"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def header_value(headers: Column | str, name: str) -> Column:
    """UTF-8 value of the last header called ``name`` (keys may repeat), or null."""
    matching = F.filter(_c(headers), lambda h: h["key"] == F.lit(name))
    return F.try_element_at(matching, F.lit(-1))["value"].cast("string")


def parse_json(payload: Column | str, schema: T.StructType) -> Column:
    """Parse a JSON object with a declared schema; malformed text sets the ``_corrupt`` field.

    Fields match by exact name, extra fields are ignored and a number in a text field is
    kept as its JSON text.
    """
    with_corrupt = T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType())])
    return F.from_json(_c(payload), with_corrupt, {
        "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT,
        "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})


# JSON white space around a value.
JSON_SPACE = " \t\n\r"


def json_ok(parsed: Column, payload: Column | str | None = None) -> Column:
    """True when the payload parsed as a JSON object and, given the payload, nothing follows
    the object (text or further objects, which the JSON reader alone would ignore).

    The payload must be the only element of a list around it, and still be one element when
    another follows; a payload that closes this list itself fails one of the two."""
    ok = parsed.isNotNull() & parsed[CORRUPT].isNull()
    if payload is not None:
        body = F.btrim(_c(payload), F.lit(JSON_SPACE))
        single = ((F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1)
                  & (F.json_array_length(F.concat(F.lit("["), body, F.lit(",0]"))) == 2))
        ok = ok & body.startswith("{") & body.endswith("}") & F.coalesce(single, F.lit(False))
    return ok


def json_field(parsed: Column, name: str) -> Column:
    """A field of a parsed payload, null for a malformed payload."""
    return F.when(json_ok(parsed), parsed[name])


def lenient_bigint(text: Column | str) -> Column:
    """An integer written as a JSON number or a quoted number; anything else is null."""
    t = _c(text)
    return F.when(t.rlike(INT_TEXT), t.try_cast("bigint"))


def split_status(payload: Column | str) -> tuple[Column, Column, Column]:
    """``device:status`` -> (device, status, valid); valid means exactly one colon."""
    p = _c(payload)
    valid = F.coalesce(F.size(F.split(p, ":", -1)) == 2, F.lit(False))
    device = F.when(valid, F.substring_index(p, ":", 1))
    status = F.when(valid, F.substring_index(p, ":", -1))
    return device, status, valid


def join_status(device: Column | str, status: Column | str) -> Column:
    """Encode ``device:status``."""
    return F.concat_ws(":", _c(device), _c(status))


def message_pattern(message: Column | str) -> Column:
    """The first line of a message with every run of the digits 0 to 9 replaced by ``#``."""
    return F.regexp_replace(F.substring_index(_c(message), "\n", 1), "[0-9]+", "#")
