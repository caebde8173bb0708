"""Rows that share a doc_id, or have none, when copies are dropped and sources are mixed."""

from collections import Counter

from honeylake.llm import mixing, near_duplicates

SCHEMA = "doc_id long, text string, source string"


def test_one_row_of_each_group_stays(spark):
    one, two, three = ("the first text of them all", "a second text that has no id", "some third text without any id")
    rows = [(1, one), (1, one), (4, one), (None, one), (None, two), (None, two), (None, three), (5, ""), (5, None)]
    docs = spark.createDataFrame([(*r, "a") for r in rows], SCHEMA).repartition(3)
    kept = near_duplicates.drop_near_duplicates(docs).collect()
    assert Counter((r.doc_id, r.text or "") for r in kept) == Counter([(1, one), (None, two), (None, three), (5, "")])


def test_the_mix_holds_what_it_takes_of_each_row(spark):
    rows = [(i // 4 if i % 3 else None, " ".join(f"w{i}x{k}" for k in range(5 + i % 7)), f"s{i % 2}") for i in range(60)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    taken, mixed = Counter(), Counter()
    for r in mixing.sample_mixture(docs).collect():
        taken[r.source] += r.taken
    for r in mixing.mixed_documents(docs).collect():
        mixed[r.source] += len(r.text.split())
        assert (r.doc_id, r.text, r.source) in rows
    # Texts have up to 11 words and stay whole.
    assert all(abs(mixed[s] - taken[s]) <= 5.5 for s in taken)
