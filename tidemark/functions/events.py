"""Security events: strict JSON decoding, compact JSON encoding and display text.

Decoding goes through Spark's VARIANT type: ``try_parse_json`` rejects anything
that is not standard JSON (single quotes, truncation, junk), and the variant's
own type names tell a JSON string from a number, an object or an array, which
plain ``from_json`` into string fields cannot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.times import format_millis
from tidemark.schemas import SEC_EVENT_WIRE_NAMES

# Column names of the typed event, in wire order.
EVENT_COLUMNS = ["event_type", "image_name", "event_ms", "instance_id"]
_TEXT_FIELDS = {"eventType": "event_type", "imageName": "image_name", "instanceId": "instance_id"}

# Why a message failed to decode, in the order the checks apply.
REASON_TOMBSTONE = "tombstone"
REASON_NOT_UTF8 = "not utf-8"
REASON_MALFORMED = "malformed json"
REASON_NOT_OBJECT = "not an object"
REASON_UNKNOWN_KEY = "unknown key"
REASON_BAD_TEXT_FIELD = "text field not a string"
REASON_BAD_TIMESTAMP = "bad timestamp"


def _field_type(variant: Column, key: str) -> Column:
    return F.schema_of_variant(F.variant_get(variant, f"$.{key}", "variant"))


def _parsed(text: Column) -> Column:
    """The one JSON value that ``text`` holds, as a variant; null for anything else.

    The parser stops after the first value, so text behind it would pass. The
    value is therefore parsed as the first element of an array whose second is a
    hash of the text: more values, or an early end of the array, put something
    else in the second place.
    """
    mark = F.xxhash64(text)
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    closed = F.try_variant_get(both, "$[1]", "bigint") == mark
    return F.when(closed, F.variant_get(both, "$[0]", "variant"))


def decode_event(raw: Column) -> Column:
    """Decode message bytes into ``struct<reason, event_type, image_name, event_ms, instance_id>``.

    ``reason`` is null for a message that decodes, else why it does not; the
    event fields are then null. A repeated key keeps its last value (the session
    must allow duplicate keys, see :func:`allow_repeated_keys`); a missing or
    null timestamp is 0; a number, or a string holding a decimal number, gives
    its integer part toward zero. Over a DataFrame, :func:`decode_events` gives
    the same struct and evaluates each step once per message.
    """
    text = raw.cast("string")
    variant = _parsed(text)
    ts_ms = _timestamp_ms(variant)
    return _event(variant, ts_ms, _reason(raw, text, variant, F.json_object_keys(text), ts_ms))


def decode_events(df: DataFrame, raw: str, out: str) -> DataFrame:
    """``df`` with column ``out`` = :func:`decode_event` of column ``raw``.

    The text, its parsed variant and key list, the timestamp and the reason are
    projected one after another, so later steps read columns instead of parsing
    the message again for every check and field. The parse comes out of a
    generator (``inline`` of a one-element array: one row per message), which
    the optimizer never inlines into a filter pushed down from above, so a
    filter on the result (say, keeping the failures) does not re-parse either.
    """
    tmp = ["_ev_text", "_ev_variant", "_ev_keys", "_ev_ts", "_ev_reason"]
    parsed = F.struct(_parsed(F.col("_ev_text")).alias("_ev_variant"), F.json_object_keys("_ev_text").alias("_ev_keys"))
    staged = (
        df.select("*", F.col(raw).cast("string").alias("_ev_text"))
        .select("*", F.inline(F.array(parsed)))
        .select("*", _timestamp_ms(F.col("_ev_variant")).alias("_ev_ts"))
    )
    staged = staged.select(
        "*", _reason(F.col(raw), F.col("_ev_text"), F.col("_ev_variant"), F.col("_ev_keys"), F.col("_ev_ts")).alias("_ev_reason")
    )
    decoded = _event(F.col("_ev_variant"), F.col("_ev_ts"), F.col("_ev_reason"))
    return staged.select("*", decoded.alias(out)).drop(*tmp)


def _timestamp_ms(variant: Column) -> Column:
    """Missing or null: 0; a number or a decimal string: its integer part; else null (a failure)."""
    ts_type = _field_type(variant, "timestamp")
    ts_text = F.variant_get(variant, "$.timestamp", "string")
    # Cut at the point before the cast: a decimal type would round what it cannot hold.
    whole = F.regexp_extract(ts_text, r"^-?[0-9]+", 0).try_cast("bigint")
    return (
        F.when(ts_type.isNull() | (ts_type == "VOID"), F.lit(0).cast("bigint"))
        .when(ts_type.isin("DOUBLE", "FLOAT"), F.try_variant_get(variant, "$.timestamp", "double").try_cast("bigint"))
        .when(ts_type.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | ts_type.startswith("DECIMAL"), whole)
        .when((ts_type == "STRING") & ts_text.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"), whole)
    )


def _reason(raw: Column, text: Column, variant: Column, keys: Column, ts_ms: Column) -> Column:
    allowed = F.array(*[F.lit(k) for k in SEC_EVENT_WIRE_NAMES])
    text_ok = [
        _field_type(variant, key).isNull() | _field_type(variant, key).isin("STRING", "VOID")
        for key in _TEXT_FIELDS
    ]
    return (
        F.when(raw.isNull(), F.lit(REASON_TOMBSTONE))
        .when(~F.is_valid_utf8(text), F.lit(REASON_NOT_UTF8))
        .when(variant.isNull(), F.lit(REASON_MALFORMED))
        .when(~F.schema_of_variant(variant).startswith("OBJECT<"), F.lit(REASON_NOT_OBJECT))
        .when(~F.forall(F.coalesce(keys, F.array().cast("array<string>")), lambda k: F.array_contains(allowed, k)), F.lit(REASON_UNKNOWN_KEY))
        .when(~(text_ok[0] & text_ok[1] & text_ok[2]), F.lit(REASON_BAD_TEXT_FIELD))
        .when(ts_ms.isNull(), F.lit(REASON_BAD_TIMESTAMP))
    )


def _event(variant: Column, ts_ms: Column, reason: Column) -> Column:
    ok = reason.isNull()
    return F.struct(
        reason.alias("reason"),
        F.when(ok, F.variant_get(variant, "$.eventType", "string")).alias("event_type"),
        F.when(ok, F.variant_get(variant, "$.imageName", "string")).alias("image_name"),
        F.when(ok, ts_ms).alias("event_ms"),
        F.when(ok, F.variant_get(variant, "$.instanceId", "string")).alias("instance_id"),
    )


def allow_repeated_keys(spark) -> None:
    """Let JSON objects repeat a key, the last value winning, as the event codec does."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def encode_event(event_type: Column, image_name: Column, event_ms: Column, instance_id: Column) -> Column:
    """Compact JSON text ``{"eventType":..,"imageName":..,"timestamp":..,"instanceId":..}``.

    Nulls are written as JSON null; strings are escaped as standard JSON.
    """
    return F.to_json(
        F.struct(
            event_type.alias("eventType"),
            image_name.alias("imageName"),
            event_ms.alias("timestamp"),
            instance_id.alias("instanceId"),
        ),
        {"ignoreNullFields": "false"},
    )


# Display text of one event: each comma starts a line, nothing is escaped, a
# null prints as null, and the time is rendered to milliseconds.
RENDER_TEMPLATE = '{\n  "eventType": "%s"\n,  "imageName": "%s"\n,  "timestamp": "%s"\n,  "instanceId": "%s"\n}'
RENDER_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss.SSS"


def render_event(event_type: Column, image_name: Column, event_ms: Column, instance_id: Column) -> Column:
    """The multi-line display text of an event, times in the session time zone (null if no date can hold them)."""
    shown_time = format_millis(event_ms, RENDER_TIME_PATTERN)
    return F.format_string(RENDER_TEMPLATE, event_type, image_name, shown_time, instance_id)
