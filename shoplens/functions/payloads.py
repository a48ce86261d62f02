"""Decoding of log-topic JSON payloads with one ``from_json`` pass per message.

``mid`` and ``ts`` are read as VARIANT so their JSON type can be checked
(a device id must be a JSON string, a timestamp a JSON integer); all other
fields are read as STRING, which keeps strings as sent and renders JSON
numbers and nested values as their JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import WHITESPACE
from .timeparts import MS_PER_DAY

# Payload fields of each log topic, as the app sends them.
STARTUP_FIELDS = ["uid", "appid", "area", "os", "ch", "type", "vs"]
EVENT_FIELDS = ["uid", "appid", "area", "os", "ch", "type", "evid", "pgid", "npgid", "itemid"]

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")

# Reasons a log message is unusable, in the order they are checked.
NOT_JSON, NO_MID, NO_TS, BAD_TS = "not_json", "no_mid", "no_ts", "bad_ts"


# Strict JSON: no single-quoted strings or NaN/Infinity, which Spark's reader accepts by default.
JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
LAST_DAY = 2_932_896  # 9999-12-31, in days since 1970


def payload_schema(fields: list[str]) -> str:
    return ", ".join(["mid variant", "ts variant"] + [f"`{f}` string" for f in fields])


def between_brackets(value: Column) -> Column:
    """The text as first element of a JSON array of two.

    A JSON reader stops after the first value of a text.  In the array, anything
    after the first object is an error or changes the array's length, unless the
    text itself closes the array.
    """
    return F.concat(F.lit("["), value, F.lit(",{}]"))


def closes_no_bracket(value: Column) -> Column:
    """False for text that ends an array it has not begun; only text with a ']' is parsed for that.

    No text can close both an array and an object around it and go on as valid JSON.
    """
    inside = F.try_parse_json(F.concat(F.lit('{"v":'), value, F.lit("}")))
    return F.when(value.contains("]"), inside.isNotNull()).otherwise(True)


def decode(value, fields: list[str]) -> Column:
    """Struct of the decoded payload (``mid``/``ts`` as VARIANT, the rest as STRING); null unless it is one object."""
    v = F.col(value) if isinstance(value, str) else value
    parsed = F.from_json(between_brackets(v), f"array<struct<{payload_schema(fields).replace(' ', ':').replace(',:', ',')}>>", JSON_OPTIONS)
    return F.when(closes_no_bracket(v), F.try_element_at(F.filter(F.array(parsed), lambda a: F.size(a) == 2), F.lit(1))[0])


def is_one_object(value) -> Column:
    """Text that, without surrounding white space, starts with '{' and ends with '}'.

    Arrays, numbers and strings are JSON too, but no messages.
    """
    v = F.btrim(F.col(value) if isinstance(value, str) else value, F.lit(WHITESPACE))
    return F.coalesce(v.startswith("{") & v.endswith("}"), F.lit(False))


def variant_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def reject_reason(value, parsed: Column) -> Column:
    """null for a usable message, else the first failing check; 'bad_ts' is a number beyond the calendar."""
    json_ok = is_one_object(value) & parsed.isNotNull()
    mid_ok = F.coalesce(
        (variant_type(parsed["mid"]) == "STRING") & (F.variant_get(parsed["mid"], "$", "string") != ""),
        F.lit(False),
    )
    ts_ok = F.coalesce(variant_type(parsed["ts"]).isin(*INTEGER_TYPES), F.lit(False))
    return (
        F.when(~json_ok, F.lit(NOT_JSON))
        .when(~mid_ok, F.lit(NO_MID))
        .when(~ts_ok, F.lit(NO_TS))
        .when(F.abs(ts_millis(parsed) / MS_PER_DAY) > LAST_DAY, F.lit(BAD_TS))
    )


def mid_text(parsed: Column) -> Column:
    return F.variant_get(parsed["mid"], "$", "string")


def ts_millis(parsed: Column) -> Column:
    return F.variant_get(parsed["ts"], "$", "bigint")
