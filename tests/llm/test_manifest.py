"""The manifest against a plain one built in Python, and rows that were changed afterwards."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from honeylake.llm.manifest import FIELDS, prove_rows, row_digest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string, path string"


def sha(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    values = [None if v is None else str(v) for v in row]
    return sha("-" if v is None else f"{len(v.encode())}:{v}" for v in values)


def plain_tree(digests):
    """The root, and the siblings of every leaf by level."""
    paths, at, level = [[] for _ in digests], list(range(len(digests))), digests
    while len(level) > 1:
        for path, i in zip(paths, at):
            run = i // 16 * 16
            path.append((level[run:i], level[i + 1:run + 16]))
        at, level = [i // 16 for i in at], [sha(level[i:i + 16]) for i in range(0, len(level), 16)]
    return level[0], paths


def plain_manifest(rows):
    sources = defaultdict(list)
    for row in rows:
        sources[row[1]].append((row[0] is not None, row[0] or 0, leaf(row), row[0]))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([r[2] for r in sorted(sources[s])]) for s in names}
    root, upper = plain_tree([trees[s][0] for s in names])
    found = []
    for s, above in zip(names, upper):
        for (_, _, digest, doc_id), path in zip(sorted(sources[s]), trees[s][1]):
            proof = sha(d for left, right in path + above for d in left + right)
            found.append((doc_id, s, digest, trees[s][0], root, proof))
    return found


def sort_key(row):
    return tuple((v is not None, v or 0 if isinstance(v, int) else v or "") for v in row)


def rows_of(sizes):
    rnd = random.Random(3)
    return [(rnd.randrange(10**9), source, rnd.choice(["en", None, ""]), rnd.choice([None, 7]),
             rnd.choice([None, "", "Text Ä", "long " * 9000])) for source, n in sizes.items() for _ in range(n)]


@pytest.mark.parametrize("sizes", [
    {"a": 1}, {"a": 16, None: 17, "": 1}, {"hot": 4200, "b": 256, "é": 257, "Z": 2, None: 3},
    {f"s{i}": 1 + i % 3 for i in range(300)}])
def test_equals_a_plain_manifest(spark, sizes):
    rows = rows_of(sizes)
    rows += rows[:2] + [(None, *rows[0][1:]), (None, *rows[0][1:])]
    docs = spark.createDataFrame([(r[0], r[4], r[2], r[1], r[3], "x", "y") for r in rows], SCHEMA)
    result = prove_rows(docs.repartition(5)).collect()
    assert sorted([tuple(r[:6]) for r in result], key=sort_key) == sorted(plain_manifest(rows), key=sort_key)
    assert all(r.verified and r.folded_root == r.root for r in result)


def test_a_changed_row_does_not_verify(spark):
    docs = spark.createDataFrame([(i, f"Text {i}", "en", f"s{i % 3}", 6, "", "") for i in range(900)], SCHEMA)
    altered = row_digest([F.lower("text") if c == "text" else F.col(c) for c in FIELDS])
    result = prove_rows(docs, F.when(F.col("doc_id") % 7 == 0, altered)).collect()
    assert {r.doc_id for r in result if not r.verified} == set(range(0, 900, 7))


def test_an_empty_table_has_no_proofs(spark):
    assert prove_rows(spark.createDataFrame([], SCHEMA)).collect() == []
