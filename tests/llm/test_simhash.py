from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidemark.llm.components import connected_components, with_lowest
from tidemark.llm.simhash import fingerprint, near_duplicate_groups, near_links


def plain_components(items, linked):
    """The smallest item that links lead to, for each item."""
    found = {x: x for x in items}
    changed = True
    while changed:
        changed = False
        for a in items:
            for b in items:
                if linked(a, b) and found[b] < found[a]:
                    found[a], changed = found[b], True
    return found


def test_fingerprint_follows_its_definition():
    for text in ["A b\tC d e\n f", "one", "a b c d", "x y z x y z x y z"]:
        words = text.lower().split()
        hashes = [xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(max(len(words) - 3, 1))]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert fingerprint(text.encode(), 4) % (1 << 64) == bits
    assert fingerprint(None, 4) == fingerprint(b" \n", 4) == 0


@pytest.mark.parametrize("distance", [2, 4])
def test_links_join_all_near_fingerprints(spark, distance):
    pick = random.Random(distance)
    prints = {0, -1, 1 << 62}
    for _ in range(25):  # chains whose neighbours differ in few bits anywhere
        value = pick.getrandbits(64)
        for _ in range(pick.randint(1, 6)):
            prints.add(value - (1 << 64) if value >> 63 else value)
            for bit in pick.sample(range(64), pick.randint(1, 6)):
                value ^= 1 << bit
    near = lambda a, b: ((a ^ b) % (1 << 64)).bit_count() <= distance
    links = near_links(spark.createDataFrame([(p,) for p in prints], "print long"), distance)
    assert all(near(row.print, row.hub) for row in links.collect())
    found = {row.node: row.component for row in connected_components(links).collect()}
    expected = plain_components(prints, near)
    assert {p: found.get(p, p) for p in prints} == expected
    assert len(set(expected.values())) < len(prints)


def test_odd_distances_are_refused(spark):
    with pytest.raises(ValueError):
        near_links(spark.createDataFrame([(1,)], "print long"), 3)


def test_components_of_chains_and_crowds(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 200), (300, 299), (299, 300)]
    found = {row.node: row.component for row in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}, 299: 299, 300: 299}


def test_tasks_share_the_links_of_a_hub(spark):
    plain = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "64"}
    before = {name: spark.conf.get(name) for name in plain}
    star = spark.range(1, 100_001).select(F.lit(0).cast("long").alias("node"), F.col("id").alias("other"))
    try:
        for name, value in plain.items():
            spark.conf.set(name, value)
        tasks = with_lowest(star).groupBy(F.spark_partition_id()).agg(F.count("*").alias("n"), F.max("low").alias("low")).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(task.n for task in tasks) == 100_000 and {task.low for task in tasks} == {1}
    assert max(task.n for task in tasks) < 10_000


def test_copies_blank_texts_and_one_changed_word(spark, documents):
    pick = random.Random(5)
    text = " ".join("".join(pick.choices("abcdef", k=5)) for _ in range(3000))
    other = " ".join("".join(pick.choices("abcdef", k=5)) for _ in range(3000))
    docs = documents([other, text, None, text.upper(), "", text.replace(" ", "\n", 9), other])
    rows = near_duplicate_groups(docs).orderBy("doc_id").collect()
    assert [row.component_id for row in rows] == [0, 1, 2, 1, 2, 1, 0]
    assert rows[2].fingerprint == "0" * 16 and all(len(row.fingerprint) == 16 for row in rows)
