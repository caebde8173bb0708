"""Sequences and similar path sets against plain counts over all possibilities."""

import random
from itertools import combinations

import pyarrow as pa
import pytest

from honeylake.plans import attack_patterns
from honeylake.plans.curate import Deployment


def plain_sequences(sequences, min_share):
    counts = {}
    for items in sequences:
        for n in range(2, len(items) + 1):
            for found in combinations(items, n):
                counts[found] = counts.get(found, 0) + 1
    kept = {p: n for p, n in counts.items() if n >= 2 and n / len(sequences) >= min_share}

    def inside(short, long):
        rest = iter(long)
        return all(item in rest for item in short)

    return {(p, n) for p, n in kept.items()
            if not any(m == n and len(q) > len(p) and inside(p, q) for q, m in kept.items())}


@pytest.mark.parametrize("min_share", [0.05, 0.3])
def test_sequences_equal_a_plain_count(spark, min_share):
    rnd, names = random.Random(4), ["/a", "/b", "/c", "/d", "/é", "/ "]
    sequences = [rnd.sample(names, rnd.randrange(1, 6)) for _ in range(25)] + [names] * 3
    rows = [(f"ip{i}", item, j // 2) for i, s in enumerate(sequences) for j, item in enumerate(s)]
    ordered = [[item for _, item in sorted((j // 2, item) for j, item in enumerate(s))] for s in sequences]
    result = attack_patterns.common_sequences(
        spark.createDataFrame(rows, "visitor string, item string, first int"), min_share).collect()
    assert {(tuple(r.paths), r.attackers) for r in result} == plain_sequences(ordered, min_share)
    assert all(r.share == r.attackers / len(sequences) for r in result)


def test_a_long_list_that_many_follow_is_one_sequence(spark):
    rows = [(i, f"/{j:02}", j) for i in range(5) for j in range(12)]
    result = attack_patterns.common_sequences(spark.createDataFrame(rows, "visitor int, item string, first int"))
    assert [(r.paths, r.attackers) for r in result.collect()] == [([f"/{j:02}" for j in range(12)], 5)]
    assert attack_patterns.common_sequences(
        spark.createDataFrame([], "visitor int, item string, first int")).collect() == []


def test_lookalikes_equal_all_pairs(spark, sf001):
    d = Deployment(spark, sf001)
    paths = {}
    for r in d.http_kept().where("clientRequestPath IS NOT NULL").select("clientIP", "clientRequestPath").collect():
        paths.setdefault(r.clientIP, set()).add(r.clientRequestPath)
    paths = {ip: found for ip, found in paths.items() if len(found) >= 5}
    wanted = set()
    for r in attack_patterns.attackers(d).collect():
        mine = paths.get(r.clientIP, set())
        near = [(-len(mine & other) / len(mine | other), ip) for ip, other in paths.items() if ip != r.clientIP]
        wanted |= {(r.clientIP, ip, -s) for s, ip in sorted(near)[:10] if -s >= 0.3}
    assert {tuple(r) for r in attack_patterns.attacker_lookalikes(spark, d).collect()} == wanted and wanted


def test_owners_of_equal_sets(spark):
    rows = [(f"ip{i:02}", item) for i in range(30) for item in "abcde"] + [("x", item) for item in "abcdf"]
    sets = spark.createDataFrame(rows, "owner string, item string")
    result = attack_patterns.most_similar(sets, spark.createDataFrame([("ip03",), ("x",)], "owner string")).collect()
    assert sorted((r.other, r.similarity) for r in result if r.owner == "ip03") == \
        [(f"ip{i:02}", 1.0) for i in range(11) if i != 3]
    assert sorted((r.other, r.similarity) for r in result if r.owner == "x") == [(f"ip{i:02}", 4 / 6) for i in range(10)]


def test_only_the_best_of_many_similar_sets_go_on():
    # All 500 made-up sets share two of three items, so every one of them is similar enough.
    names = [f"{i:03}" for i in range(500)]
    items = pa.array([[1, 2, 10 + i // 2] for i in range(500)], pa.list_(pa.int64()))
    found = attack_patterns.closest_sets(pa.table({"set": names[:3], "items": items[:3]}),
                                         pa.table({"other_set": names[::-1], "other_items": items[::-1]}), 0.3, 4)
    assert found.to_pydict() == {
        "one": ["000"] * 4 + ["001"] * 4 + ["002"] * 4,
        "other_set": ["000", "001", "002", "003"] * 2 + ["002", "003", "000", "001"],
        "similarity": [1.0, 1.0, 0.5, 0.5] * 3}
