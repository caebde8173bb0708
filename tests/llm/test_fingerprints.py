"""Fingerprints tell equal from edited texts and find the paragraph that was edited."""

import hashlib

import pytest
from pyspark.sql import functions as F

from honeylake.llm.fingerprints import edited_paragraphs, fingerprint_documents, likeness

PARTS = [f"Paragraph {i} tells of thing {i * 7}, of colour {i * 3} and of {i} more words. It ends here." for i in range(12)]
TEXT = "\n".join(PARTS[:6]) + "\n \n" + "\n".join(PARTS[6:])
TEXTS = {
    "plain": TEXT, "same": TEXT, "space": TEXT + " ", "edited": TEXT.replace("colour 24", "colour red"),
    "longer": "A new section comes first.\n\n" + TEXT, "half": TEXT[:len(TEXT) // 2], "other": "No word in common",
    "null": None, "empty": "", "blank": " \n\n\t\n", "long": "\U0001f600 word, " * 40_000}


@pytest.fixture(scope="module")
def prints(spark):
    docs = spark.createDataFrame([(k, v, 1, "x") for k, v in TEXTS.items()],
                                 "doc_id string, text string, n_chars int, fingerprint string")
    return fingerprint_documents(docs).cache()


def test_equal_texts_have_equal_roots(prints):
    found = {r.doc_id: r for r in prints.collect()}
    assert found["plain"].fingerprint == found["same"].fingerprint
    assert found["null"].fingerprint == found["empty"].fingerprint == hashlib.sha256(b"").hexdigest()
    assert len({r.fingerprint[:64] for r in found.values()}) == len(TEXTS) - 2
    assert all(r.n_chars == len(TEXTS[k] or "") for k, r in found.items())


def test_the_root_is_built_from_paragraphs_and_sections(prints):
    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()
    sections = [["A new section comes first.\n", "\n"], [p + "\n" for p in PARTS[:6]] + [" \n"],
                [p + "\n" for p in PARTS[6:11]] + [PARTS[11]]]
    root = sha("".join(sha("".join(map(sha, s))) for s in sections))
    assert prints.where("doc_id = 'longer'").first().fingerprint[:64] == root


def test_likeness_and_places_of_edits(prints):
    one, other = prints.alias("a"), prints.alias("b")
    a, b = F.col("a.fingerprint"), F.col("b.fingerprint")
    rows = one.where("doc_id = 'plain'").crossJoin(other).select(
        "b.doc_id", likeness(a, b).alias("near"), likeness(b, a).alias("back"),
        edited_paragraphs(a, b).alias("edits")).collect()
    near = {r.doc_id: r.near for r in rows}
    assert all(r.near == r.back for r in rows)
    assert near["same"] == 1 and near["other"] == near["empty"] == 0
    assert 0.9 < near["edited"] < 1 and 0.9 < near["longer"] < 1 and 0.5 < near["half"] < 0.75
    edits = {r.doc_id: [tuple(e) for e in r.edits] for r in rows}
    assert edits["same"] == [] and edits["edited"] == [(2, 3)] and edits["longer"] == [(1, 1), (1, 2)]
