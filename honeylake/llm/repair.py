"""Structure repair: the cheapest edits that make a conversation alternate as it should.

A sound conversation has an optional system turn and then pairs of a user and an
assistant turn. Every turn is kept (K), given another role (R) or deleted (D), and empty
turns may be inserted (I); the edits of a conversation, in order, are its audit. Among the
cheapest audits the first in ASCII order is taken.

The turns are sorted by conversation, and each task reads its share as a stream, so only the
audits under way are in memory, never a conversation's texts. There are four: one for each
place in the pattern that the turns so far can lead to. They are kept as linked edits that
share their beginnings. Each edit links to the one before it and to one much farther
back, so that a difference between two audits is found in few steps, by comparing hashes of
their beginnings; equal hashes are then confirmed edit by edit, once for each pair.

Null roles and texts count as one space, and null turn numbers come first. Turns with the
same number are ordered by role, then text. Turns with a null conv_id form one conversation.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from honeylake.llm.common import SPACES

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
BLANK, REPEATED, CUT_OFF = 1, 2, 3
# Places in the pattern: before any turn, after the system's, the user's, the assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
RESULT = ("conv_id {id}, n_turns long, gaps long, blank long, duplicate long, truncated long, illegal long, "
          "cost long, audit string, repaired_sha256 string")


class Audits:
    """Edit strings that share their beginnings; an edit's number stands for the string it ends."""

    MODULUS = (1 << 61) - 1

    def __init__(self) -> None:
        self.letters = bytearray(b" ")
        self.before, self.back, self.length, self.hashes, self.twin = (array("q", [0]) for _ in range(5))

    def add(self, end: int, letter: int) -> int:
        back = self.back[end]
        far = self.back[back]
        # Steps back double in length like the digits of a skew binary number.
        even = self.length[end] - self.length[back] == self.length[back] - self.length[far]
        self.letters.append(letter)
        self.before.append(end)
        self.back.append(far if even else end)
        self.length.append(self.length[end] + 1)
        self.hashes.append((self.hashes[end] * 1_000_003 + letter) % self.MODULUS)
        self.twin.append(len(self.twin))
        return len(self.twin) - 1

    def shortened(self, end: int, length: int) -> int:
        while self.length[end] > length:
            end = self.back[end] if self.length[self.back[end]] >= length else self.before[end]
        return end

    def known_as(self, end: int) -> int:
        while self.twin[end] != end:
            self.twin[end] = end = self.twin[self.twin[end]]
        return end

    def same(self, a: int, b: int) -> bool:
        """Whether two strings of one length are equal, letter by letter; equal pairs are remembered."""
        pairs = []
        while self.known_as(a) != self.known_as(b):
            if self.letters[a] != self.letters[b]:
                return False
            pairs.append((a, b))
            a, b = self.before[a], self.before[b]
        for a, b in pairs:
            self.twin[self.known_as(a)] = self.known_as(b)
        return True

    def text(self, end: int) -> str:
        letters = bytearray()
        while end:
            letters.append(self.letters[end])
            end = self.before[end]
        return letters[::-1].decode()

    def less(self, a: int, b: int) -> bool:
        """Whether string ``a`` comes before ``b`` in ASCII order."""
        length = min(self.length[a], self.length[b])
        x, y = self.shortened(a, length), self.shortened(b, length)
        if self.hashes[x] == self.hashes[y]:
            return self.length[a] < self.length[b] if self.same(x, y) else self.text(a) < self.text(b)
        while self.hashes[self.before[x]] != self.hashes[self.before[y]]:
            differ = self.hashes[self.back[x]] != self.hashes[self.back[y]]
            x, y = (self.back[x], self.back[y]) if differ else (self.before[x], self.before[y])
        if self.same(self.before[x], self.before[y]):
            return self.letters[x] < self.letters[y]
        return self.text(a) < self.text(b)


class Conversation:
    """Faults seen so far, and for each place in the pattern the cheapest way to it.

    A way is (cost, audit, hash of the repaired turns).
    """

    def __init__(self, conv_id: object) -> None:
        self.conv_id, self.audits = conv_id, Audits()
        self.ways = {START: (0, 0, hashlib.sha256())}
        self.turns = self.numbers = self.illegal = 0
        self.first = self.last = self.role = None
        self.faults = [0] * 4

    def best(self, ways: list[tuple]) -> tuple:
        """The cheapest of some (cost, audit, letter, hash, role, text), with its edit made."""
        least = min(way[0] for way in ways)
        ends = [(self.audits.add(end, letter), *rest) for cost, end, letter, *rest in ways if cost == least]
        found = ends[0]
        for other in ends[1:]:
            if self.audits.less(other[0], found[0]):
                found = other
        end, digest, begun, turn = found
        if turn is not None:
            digest = digest.copy()
            digest.update(f"{chr(10) if begun else ''}{turn[0]}:{turn[1]}".encode())
        return least, end, digest

    def insert(self) -> None:
        """Allow for an empty turn at each place, first the user's, then the assistant's."""
        for role, places in (("user", (START, SYSTEM, ASSISTANT)), ("assistant", (USER,))):
            target = FOLLOWS[role[0]][places[0]]
            held = self.ways.get(target)
            for place in places:
                if place in self.ways:
                    cost, end, digest = self.ways[place]
                    if held is None or cost + INSERT <= held[0]:
                        new = self.best([(cost + INSERT, end, ord("I"), digest, place != START, (role, ""))])
                        if held is None or new[0] < held[0] or self.audits.less(new[1], held[1]):
                            held = new
            if held:
                self.ways[target] = held

    def add(self, turn: int | None, role: str, text: str, fault: int) -> None:
        if self.turns and (self.role + role[:1]) not in ("su", "ua", "au"):
            self.illegal += 1
        if turn is not None:
            self.numbers += turn != self.last
            self.first, self.last = turn if self.first is None else self.first, turn
        self.turns, self.role = self.turns + 1, role[:1]
        self.faults[fault] += 1
        self.insert()
        found = {}
        for place, (cost, end, digest) in self.ways.items():
            begun = place != START
            found.setdefault(place, []).append((cost + DELETE, end, ord("D"), digest, begun, None))
            if fault in (BLANK, REPEATED):
                continue
            cost += TRUNCATED * (fault == CUT_OFF)
            target = FOLLOWS.get(role[:1], {}).get(place)
            if target is not None:
                found.setdefault(target, []).append((cost, end, ord("K"), digest, begun, (role, text)))
            given = "assistant" if place == USER else "user"
            found.setdefault(FOLLOWS[given[0]][place], []).append(
                (cost + REROLE, end, ord("R"), digest, begun, (given, text)))
        self.ways = {place: self.best(ways) for place, ways in found.items()}

    def result(self) -> tuple:
        self.insert()
        ends = [self.ways[place] for place in (START, ASSISTANT) if place in self.ways]
        found = ends[0]
        for other in ends[1:]:
            if other[0] < found[0] or other[0] == found[0] and self.audits.less(other[1], found[1]):
                found = other
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.numbers
        return (self.conv_id, self.turns, gaps, *self.faults[1:], self.illegal, found[0],
                self.audits.text(found[1]), found[2].hexdigest())


def as_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)


def audit_stream(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """One result for each conversation of a stream that is sorted by conversation."""
    current = None
    for batch in batches:
        done = []
        for conv_id, real, *turn in zip(*(column.to_pylist() for column in batch.columns)):
            if current is None or current.conv_id != conv_id:
                if current:
                    done.append(current.result())
                current = Conversation(conv_id)
            if real:
                current.add(*turn)
        if done:
            yield as_batch(done, schema)
    if current:
        yield as_batch([current.result()], schema)


def spaced(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(" "))


def with_faults(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, text and ``fault``: 1 blank, 2 seen earlier, 3 without a final stop, else 0."""
    turns = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                         spaced("role").alias("role"), spaced("text").alias("text"))
    copies = F.row_number().over(Window.partitionBy("conv_id", "role", F.sha2("text", 256)).orderBy("turn"))
    return turns.withColumn("fault", F.when(~F.col("text").rlike(f"[^{SPACES}]"), BLANK)
                            .when(copies > 1, REPEATED)
                            .when(~F.col("text").rlike(rf"[.!?][{SPACES}]*\z"), CUT_OFF).otherwise(0))


def audit_conversations(turns: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """One row for each conversation: its faults, the cheapest repair and a hash of the outcome.

    ``gaps`` counts turn numbers missing between the first and the last, ``illegal``
    neighbouring turns whose roles do not belong together. ``repaired_sha256`` is the
    hash of the repaired turns as ``role:text`` lines. ``expected`` may name conversations
    (``conv_id``) that are reported even if no turn of theirs is left.
    """
    rows = with_faults(turns).select("conv_id", F.lit(True).alias("real"), "turn", "role", "text", "fault")
    if expected is not None:
        nothing = [F.lit(v).cast(t).alias(c) for c, v, t in (
            ("real", False, "boolean"), ("turn", None, "long"), ("role", "", "string"), ("text", "", "string"),
            ("fault", 0, "int"))]
        rows = rows.unionByName(expected.select("conv_id").distinct().select("conv_id", *nothing))
    fields = RESULT.format(id=turns.schema["conv_id"].dataType.simpleString())
    names = [f.split()[0] for f in fields.split(", ")]
    id_type = pa.string() if "string" in fields.split(", ")[0] else pa.int64()
    schema = pa.schema(list(zip(names, [id_type] + [pa.int64()] * 7 + [pa.string()] * 2)))
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "real", "turn", "role", "text", F.col("fault") == REPEATED)
            .mapInArrow(lambda batches: audit_stream(batches, schema), fields))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The repaired turns: conv_id, turn (from 0), role, text and the ``edit`` that led to each."""
    audits = audit_conversations(turns).select("conv_id", F.posexplode(F.split("audit", "")).alias("at", "edit"))
    so_far = Window.partitionBy("conv_id").orderBy("at")
    edits = (audits.where("edit != ''")
             .withColumn("row", F.when(F.col("edit") != "I", F.count(F.when(F.col("edit") != "I", 1)).over(so_far)))
             .where("edit != 'D'").withColumn("position", F.row_number().over(so_far) - 1))
    numbered = with_faults(turns).withColumn("row", F.row_number().over(
        Window.partitionBy("conv_id").orderBy("turn", "role", "text"))).drop("turn", "fault")
    match = edits["conv_id"].eqNullSafe(numbered["conv_id"]) & (edits["row"] == numbered["row"])
    whole = (edits.join(numbered, match, "left")
             .select(edits["conv_id"], "position", "edit", "role", F.coalesce("text", F.lit("")).alias("text")))
    # A kept system turn moves all later turns back by one.
    led = F.max((F.col("position") == 0) & (F.col("edit") == "K") & F.col("role").startswith("s")).over(
        Window.partitionBy("conv_id"))
    users = (F.col("position") - led.cast("int")) % 2 == 0
    role = F.when(F.col("edit") == "K", F.col("role")).when(users, "user").otherwise("assistant")
    return whole.select("conv_id", F.col("position").alias("turn"), role.alias("role"), "text", "edit")
