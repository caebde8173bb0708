"""Repairs against all possible edits of short conversations; all turns are made up for the test."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from honeylake.llm import repair

ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}


def cheapest(turns):
    """(cost, audit, repaired turns) by trying every edit; ``turns`` are (role, text, fault)."""
    found = []

    def go(i, cost, audit, out, inserts):
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", "".join(r[0] for r, _ in out)):
            found.append((cost, audit, out))
        if inserts:
            for role in ("user", "assistant"):
                go(i, cost + repair.INSERT, audit + "I", [*out, (role, "")], inserts - 1)
        if i < len(turns):
            role, text, fault = turns[i]
            go(i + 1, cost + repair.DELETE, audit + "D", out, inserts)
            if fault not in (repair.BLANK, repair.REPEATED):
                more = cost + repair.TRUNCATED * (fault == repair.CUT_OFF)
                go(i + 1, more, audit + "K", [*out, (role, text)], inserts)
                for other in ("user", "assistant"):
                    go(i + 1, more + repair.REROLE, audit + "R", [*out, (other, text)], inserts)

    go(0, 0, "", [], 3)
    return min(found, key=lambda f: f[:2])


def digest(turns):
    return hashlib.sha256("\n".join(f"{r}:{t}" for r, t in turns).encode()).hexdigest()


@pytest.mark.parametrize("costs", [(1, 2, 5, 5), (1, 2, 1, 1), (2, 1, 1, 0), (1, 1, 1, 1), (3, 2, 1, 4)])
def test_audit_is_the_cheapest_and_first(monkeypatch, costs):
    for name, cost in zip(("REROLE", "DELETE", "INSERT", "TRUNCATED"), costs):
        monkeypatch.setattr(repair, name, cost)
    rnd = random.Random(5)
    for _ in range(120):
        turns = [(ROLES[rnd.choice("suuaaat")], f"text {i}", rnd.choice([0, 0, 0, 1, 2, 3]))
                 for i in range(rnd.randrange(5))]
        chat = repair.Conversation(1)
        for i, turn in enumerate(turns):
            chat.add(i, *turn)
        cost, audit, repaired = cheapest(turns)
        assert chat.result()[-3:] == (cost, audit, digest(repaired)), turns


@pytest.mark.parametrize("modulus", [(1 << 61) - 1, 7])
def test_audits_compare_like_strings_even_if_hashes_collide(monkeypatch, modulus):
    monkeypatch.setattr(repair.Audits, "MODULUS", modulus)
    rnd, audits = random.Random(1), repair.Audits()
    texts = {0: ""}
    for _ in range(1500):
        end, letter = rnd.choice(list(texts)[-40:]), rnd.choice("DK")
        texts[audits.add(end, ord(letter))] = texts[end] + letter
    for _ in range(3000):
        a, b = rnd.choice(list(texts)), rnd.choice(list(texts))
        assert audits.less(a, b) == (texts[a] < texts[b])
        assert audits.text(a) == texts[a]


TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hi there!"), (1, 2, "assistant", "Hello."),
    (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 4, "user", "Two."), (2, None, "assistant", None),
    (3, 1, None, "No role."), (3, 2, "assistant", "cut off"), (4, 5, "assistant", " \t"),
    (None, 1, "user", "Lost?"), (None, 2, "assistant", "Found. \n"), (None, 2, "assistant", "Found. \n")]
SCHEMA = "conv_id long, turn long, role string, text string"


def test_faults_and_repaired_turns(spark):
    turns = spark.createDataFrame([(*t, 1, "x") for t in TURNS], SCHEMA + ", fault int, edit string")
    expected = spark.createDataFrame([(1,), (9,), (9,), (None,)], "conv_id long")
    rows = {r.conv_id: r for r in repair.audit_conversations(turns, expected).collect()}
    faults = {c: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for c, r in rows.items()}
    assert faults == {1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (3, 1, 1, 0, 2, 5, "DKDR"), 3: (0, 0, 0, 1, 1, 4, "DD"),
                      4: (0, 1, 0, 0, 0, 2, "D"), 9: (0,) * 6 + ("",), None: (0, 0, 1, 0, 1, 2, "KKD")}
    repaired = repair.repair_conversations(turns).orderBy("conv_id", "turn").collect()
    for conv_id, row in rows.items():
        assert row.repaired_sha256 == digest([(r.role, r.text) for r in repaired if r.conv_id == conv_id])
    assert [(r.turn, r.role, r.text, r.edit) for r in repaired if r.conv_id == 2] == \
        [(0, "user", "One.", "K"), (1, "assistant", "Two.", "R")]


def test_a_long_conversation_is_read_as_a_stream(spark):
    turns = spark.range(60_000).select(
        F.lit("hot").alias("conv_id"), F.col("id").alias("turn"), F.lit("user").alias("role"),
        F.concat(F.lit("Turn "), "id", F.lit(".")).alias("text"))
    row = repair.audit_conversations(turns).first()
    assert (row.conv_id, row.cost, row.audit) == ("hot", 30_000, "KR" * 30_000)


def test_no_turns(spark):
    assert repair.audit_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
