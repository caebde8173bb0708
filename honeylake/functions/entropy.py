"""Shannon entropy of a string, in bits per character, as a column expression."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def shannon_entropy(text: Column) -> Column:
    """-sum(p * log2 p) over the distinct characters (code points) of the text.

    Case-sensitive; every character counts, spaces and non-ASCII included.
    Evaluated per row inside the JVM: the characters are sorted and equal
    runs are counted in one pass, O(n log n) for a text of n characters.
    """
    chars = F.split(text, "", -1)
    n = F.size(chars).cast("double")

    def term(run: Column) -> Column:
        p = run.cast("double") / n
        return F.when(run > 0, p * F.log2(p)).otherwise(F.lit(0.0))

    start = F.struct(F.lit(None).cast("string").alias("c"), F.lit(0).alias("run"),
                     F.lit(0.0).alias("acc"))

    def step(state: Column, c: Column) -> Column:
        same = state["c"].eqNullSafe(c)
        return F.when(same, F.struct(state["c"].alias("c"), (state["run"] + 1).alias("run"),
                                     state["acc"].alias("acc"))) \
            .otherwise(F.struct(c.alias("c"), F.lit(1).alias("run"),
                                (state["acc"] + term(state["run"])).alias("acc")))

    total = F.aggregate(F.array_sort(chars), start, step,
                        lambda state: state["acc"] + term(state["run"]))
    return F.when(text.isNotNull(), -total)


def entropy_floor_length(min_entropy: float) -> float:
    """Shortest length a text needs to exceed ``min_entropy`` after rounding.

    Entropy is at most log2(distinct characters), so a text whose rounded
    score exceeds m has more than 2**(m - 0.0005) distinct characters; the
    bound lets a filter skip short paths before any entropy is computed.
    """
    return 2.0 ** (min_entropy - 0.0005)


def entropy_of_texts(texts: DataFrame, column: str, out: str = "entropy_score") -> DataFrame:
    """(column, out) entropy for each row of a table of distinct texts.

    Table form of ``shannon_entropy``: the characters are exploded and
    counted with two grouped aggregates that stay in generated code. Rows
    are first hash-partitioned by text, which both groupings reuse, so the
    whole computation costs one shuffle of the distinct texts.
    """
    c = F.col(column)
    chars = (texts.select(column).repartition(column)
             .select(column, F.explode(F.split(c, "", -1)).alias("__ch")))
    counts = chars.groupBy(column, "__ch").agg(F.count(F.lit(1)).alias("__n"))
    p = F.col("__n").cast("double") / F.length(c).cast("double")
    return counts.groupBy(column).agg((-F.sum(p * F.log2(p))).alias(out))
