"""Column expressions and small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from honeylake.session import new_work_path, shared_dir

# White space between words: the space and the controls from tab to carriage return.
SPACES = r"\x20\x09-\x0D"
# A table of more rows than this is never broadcast.
BROADCAST_ROWS = 200_000


def words(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{SPACES}]+"), "")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once.

    A column used inside a lambda may otherwise be computed again for each
    element, which makes work on long texts quadratic.
    """
    return F.transform(F.array(value), body)[0]


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: crc32 of its id as text is 2 modulo 4."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 4 == 2


def cut(df: DataFrame) -> DataFrame:
    """Store a result in the cluster's shared folder and go on from there."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def with_row_keys(df: DataFrame) -> DataFrame:
    """Store a table with ``_row``, a key that tells even equal rows apart, and read it back."""
    path = new_work_path(df.sparkSession, "rows")
    df.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def join_table(rows: DataFrame, table: DataFrame, on: list[str], how: str = "left") -> DataFrame:
    """Join a per-group table on columns that may be null.

    The table is broadcast while it has at most ``BROADCAST_ROWS`` rows, so
    that a group with most of the rows is not gathered in one task. Beyond
    that, Spark shuffles both sides and splits the large partitions.
    """
    small = table.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    right = table.select(F.struct(*on).alias("_key"),
                         *[F.col(c) for c in table.columns if c not in on])
    match = F.lit(True)
    for c in on:
        match = match & rows[c].eqNullSafe(right["_key"][c])
    return rows.join(F.broadcast(right) if small else right, match, how).drop("_key")
