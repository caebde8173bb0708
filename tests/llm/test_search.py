"""Exact search in rounds: thresholds leave out what cannot be among the best, and nothing else."""

import random

import numpy as np
import pyarrow as pa

from honeylake.llm import search


def test_rounds_find_the_same_with_copies_and_text_ids(spark, monkeypatch):
    # Made-up texts, a third of them copies of one text.
    draw = random.Random(7)
    words = [f"w{i}" for i in range(60)]
    texts = ["w1 w2 w3" if i % 3 == 0 else " ".join(draw.choices(words, k=draw.randint(1, 40))) for i in range(300)]
    rows = [(f"d{i:03}", t) for i, t in enumerate([*texts, None, ""])]
    docs = spark.createDataFrame(rows, "doc_id string, text string").repartition(3)
    queries = docs.selectExpr("doc_id AS query_id", "text").where("doc_id LIKE '%5'")

    once = search.search(docs, queries).collect()
    monkeypatch.setattr(search, "FIRST_DOCS", 10)
    monkeypatch.setattr(search, "GROWTH", 3)
    assert sorted(search.search(docs, queries).collect()) == sorted(once)
    copies = [r.doc_id for r in sorted(once, key=lambda r: r["rank"]) if r.query_id == "d015"]
    assert copies == [f"d{i:03}" for i in range(0, 30, 3)]


def test_a_shard_reports_only_what_beats_the_threshold():
    texts = pa.array(["a b", "a", "b c", "a b"])
    terms = np.unique(search._terms(pa.array(["a b"]))[1])
    queries = search.Queries(pa.array([7]), np.array([0, 2]), np.array([0, 1]), terms, np.ones(2), np.array([1]))
    shard = search.Shard(texts, 2.0, queries)
    _, docs, scores = shard.best(3, np.zeros(1), np.zeros(1, int))
    assert docs.tolist()[:2] == [0, 3]
    assert [x.tolist() for x in shard.best(3, scores[:1], np.array([0]))[:2]] == [[], []]
    assert shard.best(3, scores[:1], np.array([3]))[1].tolist() == [0]
