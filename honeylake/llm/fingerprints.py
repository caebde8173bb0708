"""Document fingerprints: a Merkle tree over the sections and paragraphs of a text.

A section ends at a blank line, a paragraph at a line end. Every character is part of
one paragraph, also white space. A paragraph's digest is its SHA-256, a section's that of its
paragraphs' digests, the root's that of the sections' digests, so equal roots mean equal
texts, and only branches that differ need to be opened to find an edit.

To tell a slightly edited paragraph from a new one, it also carries a 32-bit checksum
of each of its pieces: up to eight words, ended early by punctuation, so that the pieces
after an edit soon are the same again.

A fingerprint is text: the root, then ``/`` and the digest of each section, each followed
by ``.`` and the digest of its paragraphs, each followed by ``:`` and its checksums.
Below the root, 16 characters of a digest are printed. Null texts count as empty;
an empty text has a root and no sections.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from honeylake.llm.common import bind

SECTION_END = r"(?<=\n)(?=[^\n])(?<=\n[ \t\r]{0,99}\n)"
PARAGRAPH_END = r"(?<=\n)"
PIECE = r"[^\s.,;:!?]++(?:[ \t]++[^\s.,;:!?]++){0,7}[\s.,;:!?]*+|[\s.,;:!?]++"
SHORT, PIECE_CHARS = 16, 8
ANY = "[0-9a-f]"


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text."""
    def filled(parts: Column) -> Column:
        return F.filter(parts, lambda part: part != "")

    def joined_digest(nodes: Column) -> Column:
        return F.sha2(F.array_join(nodes["digest"], ""), 256)

    def node(digest: Column, mark: str, below: Column) -> Column:
        return bind(digest, lambda d: F.struct(d.alias("digest"), F.concat(
            F.lit(mark), F.substr(d, F.lit(1), F.lit(SHORT)), below).alias("printed")))

    def paragraph(part: Column) -> Column:
        checksums = F.transform(F.regexp_extract_all(part, F.lit(PIECE), F.lit(0)),
                                lambda piece: F.lpad(F.lower(F.hex(F.crc32(piece))), PIECE_CHARS, "0"))
        return node(F.sha2(part, 256), ".", F.concat(F.lit(":"), F.array_join(checksums, "")))

    def section(part: Column) -> Column:
        return bind(F.transform(filled(F.split(part, PARAGRAPH_END)), paragraph),
                    lambda found: node(joined_digest(found), "/", F.array_join(found["printed"], "")))

    sections = F.transform(filled(F.split(F.coalesce(text, F.lit("")), SECTION_END)), section)
    return bind(sections, lambda found: F.concat(joined_digest(found), F.array_join(found["printed"], "")))


def pieces_of(printed: Column) -> Column:
    """The different pieces in a fingerprint."""
    checksums = F.regexp_replace(printed, f"^{ANY}*|/{ANY}*|[.]{ANY}*:", "")
    return F.array_distinct(F.regexp_extract_all(checksums, F.lit(f".{{{PIECE_CHARS}}}"), F.lit(0)))


def likeness(one: Column, other: Column) -> Column:
    """How much two fingerprinted texts share, from 0 to 1.

    1 if the roots are equal, else the pieces found in both, doubled, over the pieces of either.
    """
    def shared(sets: Column) -> Column:
        both = F.size(F.array_intersect(sets[0], sets[1]))
        return F.coalesce(both * 2.0 / F.nullif(F.size(sets[0]) + F.size(sets[1]), F.lit(0)), F.lit(0.0))
    return F.when(one == other, 1.0).otherwise(bind(F.array(pieces_of(one), pieces_of(other)), shared))


def edited_paragraphs(old: Column, new: Column) -> Column:
    """Where ``new`` differs from ``old``: array of (section, paragraph), both from 1.

    Only sections whose hash is not among the old ones are opened; of these, the
    paragraphs are listed whose hash is not in the old text.
    """
    def nodes(printed: Column, mark: str) -> Column:
        return F.regexp_extract_all(printed, F.lit(f"{mark}([0-9a-f]{{{SHORT}}})"), F.lit(1))

    def opened(known: Column) -> Column:
        def of_section(part: Column, s: Column) -> Column:
            same = F.array_contains(known["sections"], F.substr(part, F.lit(1), F.lit(SHORT)))
            found = F.transform(nodes(part, r"\."), lambda p, i: F.when(
                ~F.array_contains(known["paragraphs"], p),
                F.struct((s + 1).alias("section"), (i + 1).alias("paragraph"))))
            return F.when(same, F.array().cast("array<struct<section:int,paragraph:int>>")).otherwise(
                F.filter(found, lambda p: p.isNotNull()))
        sections = F.split(new, "/")
        return F.flatten(F.transform(F.slice(sections, F.lit(2), F.size(sections)), of_section))

    return bind(F.struct(nodes(old, "/").alias("sections"), nodes(old, r"\.").alias("paragraphs")), opened)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_chars`` and ``fingerprint`` of every row."""
    return docs.select("doc_id", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
                       fingerprint(F.col("text")).alias("fingerprint"))
