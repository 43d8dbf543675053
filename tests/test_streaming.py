"""Streaming jobs fed file by file: results match brute force, survive restarts, ignore batch cuts."""

from __future__ import annotations

import glob
import json
import os
import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tidemark.sources.tables import folder_stream, ordered_stream
from tidemark.streaming.catalog import YearRankingStream
from tidemark.streaming.ranking import ItemRankingStream
from tidemark.streaming.words import RunningWordCountStream, WordTotalsStream, numbered_by_arrival

BEHAVIOR_SCHEMA = pa.schema(
    [("user_id", pa.int64()), ("item_id", pa.int64()), ("category_id", pa.int32()), ("behavior", pa.string()),
     ("ts_sec", pa.int64()), ("log_offset", pa.int64())]
)
RECORD_SCHEMA = pa.schema(
    [("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()), ("key", pa.binary()),
     ("value", pa.binary()), ("timestamp", pa.timestamp("us", tz="UTC"))]
)


def land_files(folder, chunks, schema, start=0):
    """Write each chunk as one Parquet file, with modification times in chunk order."""
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(chunks, start):
        path = f"{folder}/part-{i:05d}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, schema=schema), path)
        os.utime(path, (1_700_000_000 + 10 * i, 1_700_000_000 + 10 * i))


_SPARK_TYPES = {pa.int64(): "bigint", pa.int32(): "int", pa.string(): "string", pa.binary(): "binary",
                pa.timestamp("us", tz="UTC"): "timestamp"}


def spark_schema(spark, schema):
    """The Spark DDL of an Arrow schema of the types used here."""
    return ", ".join(f"`{f.name}` {_SPARK_TYPES[f.type]}" for f in schema)


def behavior_log(seed=5, n=400):
    """Made-up behaviour log in offset order, with copies, out-of-order times and non-views."""
    rnd = random.Random(seed)
    rows, t = [], 1_511_658_000
    for off in range(n):
        t += rnd.randint(0, 200)
        ts = t - rnd.choice([0, 0, 0, 0, 400, 3000, 7000])
        row = {"user_id": rnd.randint(1, 9), "item_id": rnd.randint(1, 6), "category_id": 1,
               "behavior": rnd.choice(["pv", "pv", "pv", "cart", "PV"]), "ts_sec": ts, "log_offset": off * 3}
        rows.append(row)
        if rnd.random() < 0.1:
            rows.append(dict(row))
    return rows


def brute_hot_items(rows):
    ordered = sorted(rows, key=lambda r: r["log_offset"])
    counts, late = Counter(), {}
    for r in ordered:
        earlier = [x["ts_sec"] * 1000 for x in ordered if x["log_offset"] < r["log_offset"]]
        w = max(earlier) if earlier else None
        if r["behavior"] != "pv":
            continue
        e = r["ts_sec"] * 1000
        start = e - e % 300_000
        ends = [start + 3_600_000 - k * 300_000 for k in range(12)]
        missed = 0
        for end in ends:
            if w is None or end > w:
                counts[(r["item_id"], end)] += 1
            else:
                missed += 1
        if missed:
            late[r["log_offset"]] = (r["item_id"], e, w, missed)
    top = {}
    by_window = {}
    for (item, end), c in counts.items():
        by_window.setdefault(end, []).append((-c, item))
    for end, items in by_window.items():
        for rank, (neg, item) in enumerate(sorted(items)[:3]):
            top[(end, rank)] = (item, -neg)
    return counts, top, late


def chunked(rows, sizes):
    out, i = [], 0
    for s in sizes:
        out.append(rows[i:i + s])
        i += s
    out.append(rows[i:])
    return [c for c in out if c]


def java_split(line):
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


LINE_SCHEMA = pa.schema([("line_id", pa.int64()), ("value", pa.string())])


def made_up_lines():
    words = ["to", "be", "or", "not", "To", "be,", "", "  ", "\tbe", "Café", "Café"]
    rnd = random.Random(1)
    lines = [" ".join(rnd.choice(words) for _ in range(rnd.randint(0, 6))) for _ in range(120)]
    lines += ["", "   ", " lead", "trail  "]
    return [{"line_id": i, "value": v} for i, v in enumerate(lines)]


def test_running_word_count_stream(spark, scratch):
    lines = made_up_lines()
    land_files(f"{scratch}/feed", chunked(lines, [30, 1, 40]), LINE_SCHEMA)
    job = RunningWordCountStream(spark, f"{scratch}/job")
    job.run(folder_stream(spark, f"{scratch}/feed", spark_schema(spark, LINE_SCHEMA), files_per_batch=1))
    seen, expect = Counter(), {}
    for line in lines:
        for pos, word in enumerate(java_split(line["value"])):
            seen[word] += 1
            expect[(line["line_id"], pos)] = (word, seen[word])
    got = {(r["line_id"], r["position"]): (r["word"], r["total"]) for r in job.running().collect()}
    assert got == expect
    assert job.printed().count() == len(expect)


def test_socket_lines_are_numbered_by_arrival(spark):
    lines = [f"line {i}" for i in range(11)]
    dealt = spark.sparkContext.parallelize([lines[p::3] for p in range(3)], 3).flatMap(lambda part: [(v,) for v in part])
    found = [numbered_by_arrival(dealt.toDF("value string"), batch).orderBy("line_id").collect() for batch in (0, 1)]
    assert [r["value"] for r in found[0] + found[1]] == 2 * lines
    assert found[0][-1]["line_id"] < found[1][0]["line_id"]


def test_word_totals_stream(spark, scratch):
    lines = made_up_lines()
    land_files(f"{scratch}/feed", chunked(lines, [10, 50]), LINE_SCHEMA)
    job = WordTotalsStream(spark, f"{scratch}/job")
    job.run(folder_stream(spark, f"{scratch}/feed", spark_schema(spark, LINE_SCHEMA), files_per_batch=1))
    expect = Counter(w for line in lines for w in java_split(line["value"]))
    assert {r["word"]: r["count"] for r in job.totals().collect()} == dict(expect)
    assert job.updates().select("batch_id").distinct().count() == 3


def test_year_ranking_stream(spark, scratch):
    dates = ["2019-01-01", "2019年7月1日", "unknown", "Unknown", "May 8, 2011", None, "abc", "2020", "2019"]
    rows = [{"id": str(i), "release_date": d} for i, d in enumerate(dates * 3)]
    schema = pa.schema([("id", pa.string()), ("release_date", pa.string())])
    land_files(f"{scratch}/feed", chunked(rows, [5, 9]), schema)
    job = YearRankingStream(spark, f"{scratch}/job")
    job.run(folder_stream(spark, f"{scratch}/feed", spark_schema(spark, schema), files_per_batch=1))
    kept = Counter(d[:4] for d in dates * 3 if d is not None and d != "unknown" and len(d) >= 4)
    ranked = sorted(kept.items(), key=lambda kv: (-kv[1], kv[0]))
    expect = {(f"No{i}", y, n) for i, (y, n) in enumerate(ranked)}
    assert {(r["rank_label"], r["release_year"], r["num"]) for r in job.latest().collect()} == expect


def made_up_records():
    """Records of two topics; copies are redelivered in later files and partition 2 appears late."""
    def rec(topic, part, off, value):
        return {"topic": topic, "partition": part, "offset": off, "key": None,
                "value": None if value is None else value.encode(), "timestamp": None}
    first = [rec("game_feed", 0, o, f"line {o}") for o in range(10)] + [rec("other", 0, 0, "x")]
    second = [rec("game_feed", 0, o, f"line {o}") for o in range(5, 15)] + [rec("game_feed", 1, 0, None)]
    third = [rec("game_feed", 2, 0, "late partition"), rec("game_feed", 1, 0, None), rec("game_feed", 1, 1, "x")]
    third[-1]["value"] = b"\xff ok"
    return [first, second, third]


def test_running_totals_continue_after_restarts(spark, scratch):
    """The totals are in the second stream's state, which takes one or several published batches at once."""
    lines = [{"line_id": i, "value": "a b a" if i != 4 else "b"} for i in range(10)]
    for start, end in ((0, 4), (4, 5), (5, 10)):
        land_files(f"{scratch}/feed", [[line] for line in lines[start:end]], LINE_SCHEMA, start)
        job = RunningWordCountStream(spark, f"{scratch}/job")
        job.run(folder_stream(spark, f"{scratch}/feed", spark_schema(spark, LINE_SCHEMA), files_per_batch=1))
    for word, n in (("a", 18), ("b", 10)):
        found = job.running().where(F.col("word") == word).orderBy("line_id", "position").collect()
        assert [r["total"] for r in found] == list(range(1, n + 1))


def made_up_events(seed):
    """Security events of two partitions with delayed, undated and broken messages."""
    rnd = random.Random(seed)
    rows, hour = [], 3_600_000
    for offset in range(120):
        for p in (0, 1):
            ms = 470_000 * hour + offset * 200_000 - rnd.choice([0, 0, 0, 2 * hour, 9 * hour])
            value = rnd.choice([{"timestamp": ms}, {"timestamp": str(ms)}, {"timestamp": ms, "eventType": "a"}, {}, None])
            if value is not None:
                value = json.dumps(value | {"instanceId": rnd.choice(["i-1", "i-2", "i-3", "i-4", None])}).encode()
            rows.append({"topic": "agents", "partition": p, "offset": offset, "key": None,
                         "value": rnd.choice([value] * 9 + [b"{broken"]), "timestamp": None})
    return rows


def brute_event_counts(rows, key, size, slide):
    counts, marks = Counter(), {}
    for row in rows:
        try:
            event = json.loads(row["value"] or "")
        except ValueError:
            continue
        ms, mark = int(event.get("timestamp", 0)), marks.get(row["partition"])
        for end in range(ms - ms % slide + slide, ms - ms % slide + size + 1, slide):
            if mark is None or end > mark:
                counts[end, event.get(key)] += 1
        marks[row["partition"]] = ms if mark is None else max(mark, ms)
    return counts


def test_ranks_are_up_to_date_after_each_batch(spark, scratch):
    rows, read = behavior_log(9, 120), Counter()
    schema = spark_schema(spark, BEHAVIOR_SCHEMA)
    for i, chunk in enumerate(chunked(rows, [30, 45, 60, 75])):  # a restart before each, and two merges on the way
        land_files(f"{scratch}/log", [chunk], BEHAVIOR_SCHEMA, i)
        job = ItemRankingStream(spark, f"{scratch}/ranking", "items_by_views", merge_every=2)
        job.run(folder_stream(spark, f"{scratch}/log", schema, 1))
        read.update(row["item_id"] for row in chunk if row["behavior"] == "pv")
        ranked = sorted(read.items(), key=lambda pair: (-pair[1], pair[0]))
        found = spark.sql("SELECT * FROM items_by_views ORDER BY rank").collect()
        assert [tuple(row) for row in found] == [(rank, *pair) for rank, pair in enumerate(ranked)]
    view = [tuple(row) for row in found]
    spark.catalog.dropTempView("items_by_views")
    again = ItemRankingStream(spark, f"{scratch}/ranking", "items_by_views", merge_every=2)
    assert sorted(tuple(row) for row in again.latest().collect()) == view


def test_a_ranking_catches_up_with_several_published_batches(spark, scratch):
    rows = behavior_log(4, 90)
    land_files(f"{scratch}/log", chunked(rows, [20, 50]), BEHAVIOR_SCHEMA, 0)
    job = ItemRankingStream(spark, f"{scratch}/ranking", "caught_up")
    assert job.latest().count() == 0
    job.run(folder_stream(spark, f"{scratch}/log", spark_schema(spark, BEHAVIOR_SCHEMA), 1))
    read = Counter(row["item_id"] for row in rows if row["behavior"] == "pv")
    ranked = sorted(read.items(), key=lambda pair: (-pair[1], pair[0]))
    assert sorted(map(tuple, job.latest().collect())) == [(rank, *pair) for rank, pair in enumerate(ranked)]


def brute_conversion(rows):
    counts = {}
    for item, user in {(r["item_id"], r["user_id"]) for r in rows}:
        own = [r for r in rows if (r["item_id"], r["user_id"]) == (item, user)]
        views = [r["ts_sec"] for r in own if r["behavior"] == "pv"]
        if views:
            later = {r["behavior"] for r in own if r["ts_sec"] >= min(views)}
            counts.setdefault(item, Counter()).update(["viewers", *later & {"cart", "fav", "buy"}])
    return sorted((item, n["viewers"], n["cart"], n["fav"], n["buy"]) for item, n in counts.items())


def test_a_replayed_batch_can_be_read_by_several_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr("tidemark.sources.tables.READ_BYTES", 1 << 16)
    ordered_stream(spark.range(100_000), "id", f"{scratch}/landing")
    (file,) = glob.glob(f"{scratch}/landing/*.parquet")
    assert pq.ParquetFile(file).num_row_groups > 1
