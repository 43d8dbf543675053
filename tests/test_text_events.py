"""Tokenising, raw CSV line checks and security-event decoding on small made-up rows."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from tidemark.functions.events import EVENT_COLUMNS, decode_event, decode_events, encode_event, render_event
from tidemark.functions.text import strict_int, strict_long, usable_release_date, utf8_text, year_prefix
from tidemark.functions.times import seconds_to_ms, utc_date
from tidemark.functions.tokens import space_tokens
from tidemark.operators.windows import sliding_counts, tumbling_counts


def java_split(line: str) -> list[str]:
    """Java's String.split(" "): trailing empty tokens dropped, but "" gives [""]."""
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_space_tokens_follow_java_split(spark):
    lines = ["", " ", "   ", "a", " a", "a  ", "a  b", "\tTab b", "﻿bom x", "Café Café", "x ,y"]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, value string")
    got = {r["i"]: r["t"] for r in df.select("i", space_tokens(F.col("value")).alias("t")).collect()}
    assert got == {i: java_split(s) for i, s in enumerate(lines)}


def test_strict_numbers(spark):
    cases = ["1", "-1", "+1", " 1", "1 ", "9223372036854775807", "9223372036854775808", "2147483648", "", "0x1"]
    df = spark.createDataFrame([(c,) for c in cases], "s string")
    rows = df.select("s", strict_long(F.col("s")).alias("l"), strict_int(F.col("s")).alias("i")).collect()
    got = {r["s"]: (r["l"], r["i"]) for r in rows}
    assert got["1"] == (1, 1) and got["-1"] == (-1, -1)
    assert got["+1"] == (None, None) and got[" 1"] == (None, None) and got["1 "] == (None, None)
    assert got["9223372036854775807"] == (9223372036854775807, None)
    assert got["9223372036854775808"] == (None, None)
    assert got["2147483648"] == (2147483648, None)
    assert got[""] == (None, None) and got["0x1"] == (None, None)


def test_release_year_prefix(spark):
    dates = ["2019年7月1日", "May 8, 2011", "Unknown", "unknown", "UNKNOWN", "abc", None, "2020"]
    df = spark.createDataFrame([(d,) for d in dates], "d string")
    rows = df.where(usable_release_date(F.col("d"))).select(year_prefix(F.col("d")).alias("y")).collect()
    assert sorted(r["y"] for r in rows) == sorted(["2019", "May ", "Unkn", "UNKN", "2020"])


def test_utf8_repair(spark):
    raw = [b"ok", b"\xff\xfeab", b"\xe2\x82", None]
    df = spark.createDataFrame([(r,) for r in raw], "b binary")
    got = [r["t"] for r in df.select(utf8_text(F.col("b")).alias("t")).collect()]
    assert got[0] == "ok" and got[1] == "��ab" and got[2] == "�" and got[3] is None


def decode_all(spark, messages):
    df = spark.createDataFrame([(i, m) for i, m in enumerate(messages)], "i int, value binary")
    d = df.select("i", decode_event(F.col("value")).alias("d"))
    got = {r["i"]: r["d"] for r in d.collect()}
    staged = decode_events(df, "value", "d")
    assert staged.columns == ["i", "value", "d"]
    assert {r["i"]: r["d"] for r in staged.collect()} == got
    return got


def test_event_decoding_rules(spark):
    # Made-up event messages, including broken and hostile ones.
    messages = [
        b'{"eventType":"login","imageName":"img","timestamp":1500000000123,"instanceId":"i-1"}',
        b' {"eventType":"x"} ',
        b'{"timestamp":"42.9"}',
        b'{"timestamp":-5.9}',
        b'{"timestamp":null,"eventType":null}',
        b'{"eventType":"a","eventType":"b"}',
        None,
        b'{"eventType":"x"',
        b"{'eventType':'x'}",
        b'[{"eventType":"x"}]',
        b'{"other":1}',
        b'{"eventType":{"a":1}}',
        b'{"timestamp":"soon"}',
        b'{"eventType":5}',
        b'{"eventType":"a"} junk',
        b'{"eventType":"a"}{"eventType":"b"}',
        b'{"eventType":"a"}}',
        b'{"eventType":"a"},1',
        b'{"timestamp":5.9999999999}',
        b'{"timestamp":"5.99999999999999999999"}',
        b'{"timestamp":9223372036854775807}',
        b'{"timestamp":9223372036854775808}',
    ]
    got = decode_all(spark, messages)
    ok = {i for i, d in got.items() if d["reason"] is None}
    assert ok == {0, 1, 2, 3, 4, 5, 18, 19, 20}
    assert [got[i]["event_ms"] for i in (18, 19, 20)] == [5, 5, 2**63 - 1]
    assert got[0]["event_ms"] == 1500000000123 and got[0]["instance_id"] == "i-1"
    assert got[1]["event_ms"] == 0 and got[1]["event_type"] == "x" and got[1]["image_name"] is None
    assert got[2]["event_ms"] == 42 and got[3]["event_ms"] == -5 and got[4]["event_ms"] == 0
    assert got[5]["event_type"] == "b"


def test_encode_decode_round_trip_and_render(spark):
    events = [("login", "img:1", 1500000000123, "i-1"), (None, "q\"uote", 0, None), ("e", "", -1, "d")]
    df = spark.createDataFrame(events, "event_type string, image_name string, event_ms long, instance_id string")
    encoded = df.withColumn("msg", encode_event(*[F.col(c) for c in EVENT_COLUMNS]))
    back = encoded.select(*EVENT_COLUMNS, decode_event(F.col("msg")).alias("d"))
    for r in back.collect():
        assert r["d"]["reason"] is None
        assert tuple(r["d"][c] for c in EVENT_COLUMNS) == tuple(r[c] for c in EVENT_COLUMNS)
    first = encoded.first()["msg"]
    first = first if isinstance(first, str) else bytes(first).decode()
    assert json.loads(first) == {
        "eventType": "login", "imageName": "img:1", "timestamp": 1500000000123, "instanceId": "i-1"
    }
    text = df.select(render_event(*[F.col(c) for c in EVENT_COLUMNS]).alias("t")).collect()[1]["t"]
    assert text == (
        '{\n  "eventType": "null"\n,  "imageName": "q"uote"\n,  "timestamp": "1970-01-01 00:00:00.000"\n'
        ',  "instanceId": "null"\n}'
    )
    shown = spark.createDataFrame([("start", "web", 1618982400123, "i-1")], df.schema)
    assert "2021-04-21 05:20:00.123" in shown.select(render_event(*[F.col(c) for c in EVENT_COLUMNS])).first()[0]


def test_far_times_leave_other_rows_alone(spark):
    far = spark.createDataFrame([(2**63 - 1,), (-(2**63),), (253_402_300_800_000,), (0,)], "ms long")
    shown = far.select(render_event(F.lit("a"), F.lit("b"), F.col("ms"), F.lit("c")).alias("t")).collect()
    assert [row.t.split('"')[11] for row in shown] == ["null", "null", "10000-01-01 00:00:00.000", "1970-01-01 00:00:00.000"]
    assert [r.window_end for r in tumbling_counts(far, [], "ms", "1 hour").orderBy("window_end").collect()][-2:] == [
        3_600_000, 253_402_304_400_000,
    ]
    assert sliding_counts(far, [], "ms", "1 hour", "30 minutes").count() == 4
    seconds = spark.createDataFrame([(2**63 - 1,), (1_500_000_000_000_000,), (86_400,)], "s long")
    found = seconds.select(seconds_to_ms(F.col("s")).alias("ms"), utc_date(F.col("s")).cast("string").alias("day")).collect()
    assert [tuple(row) for row in found] == [(None, None), (1_500_000_000_000_000_000, None), (86_400_000, "1970-01-02")]
