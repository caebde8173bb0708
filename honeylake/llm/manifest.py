"""Merkle manifest of a dataset: one hash that vouches for every row, and a proof for each.

A row's leaf is the SHA-256 of its fields. The leaves of a source, in order of
``doc_id``, are hashed in runs of 16, the results again, until one hash is left;
the hashes of all sources, in order of their names, are hashed alike into the root.

Only every second level is stored. A stored node thus stands for a subtree of up to
256 nodes of the stored level below it. To prove a row, the level in between is
hashed again from those 256, gives the row's siblings, and is dropped.

Rows with a null source form a source of their own, which comes first. Null ids come
first within a source; rows with the same id are ordered by their leaf. Equal rows
have equal leaves and each its own place. An empty table has no root and no proofs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from honeylake.llm.common import bind, join_table
from honeylake.session import new_work_path

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
RUN = 16
SUBTREE = RUN * RUN


def row_digest(fields: list[Column]) -> Column:
    """SHA-256 of a row: per field ``-`` if null, else its length in bytes, a colon and the value."""
    def framed(value: Column) -> Column:
        value = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return F.sha2(F.concat(*map(framed, fields)), 256)


def stored(df: DataFrame, name: str) -> DataFrame:
    path = new_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def in_order(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Store the leaves of all trees and number them: ``pos`` from 0 within ``tree``, ``size`` in all.

    The rows are sorted over all tasks; the counts of each stored part then give
    the number at which it starts, so no tree is ever counted through by one task.
    """
    rows = stored(leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                  .withColumn("at", F.monotonically_increasing_id()), "manifest-leaves")
    rows = rows.withColumn("part", F.shiftright("at", 33))
    in_tree = Window.partitionBy("tree")
    before = in_tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("part", "tree").agg(F.min("at").alias("first"), F.count("*").alias("n"))
              .select("part", "tree", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                      F.sum("n").over(in_tree).alias("size")))
    return (join_table(rows, starts, ["part", "tree"], "inner")
            .withColumn("pos", F.col("at") + F.col("shift")).drop("at", "part", "shift"))


def subtrees(nodes: DataFrame, *kept: str) -> DataFrame:
    """Gather each aligned run of up to 256 nodes in a row: ``nodes`` in order, at ``block``."""
    return (nodes.groupBy("tree", F.expr(f"pos div {SUBTREE}").alias("block"), "size")
            .agg(F.sort_array(F.collect_list(F.struct("pos", "digest", *kept))).alias("nodes")))


def runs_of(digests: Column) -> Column:
    starts = F.sequence(F.lit(1), F.size(digests), F.lit(RUN))
    return F.transform(starts, lambda i: F.slice(digests, i, F.lit(RUN)))


def hashed(digests: Column) -> Column:
    return F.sha2(F.array_join(digests, ""), 256)


def next_stored_level(nodes: DataFrame) -> DataFrame:
    """The nodes two levels up; a tree of up to 16 nodes ends one level up, one of a single node stays."""
    digests = F.col("nodes.digest")
    top = (F.when(F.col("size") == 1, digests[0]).when(F.col("size") <= RUN, hashed(digests))
           .otherwise(hashed(F.transform(runs_of(digests), hashed))))
    return subtrees(nodes).select("tree", F.col("block").alias("pos"), top.alias("digest"),
                                  F.ceil(F.col("size") / SUBTREE).alias("size"))


def stored_levels(leaves: DataFrame) -> list[DataFrame]:
    """The leaves and every second level above them; the last has one node for each tree."""
    levels, size = [leaves], leaves.agg(F.max("size")).first()[0] or 1
    while size > 1:
        levels.append(stored(next_stored_level(levels[-1]), "manifest-level"))
        size = -(-size // SUBTREE)
    return levels


def with_siblings(nodes: DataFrame, above: DataFrame, result, *kept: str) -> DataFrame:
    """Go down one stored level: ``result(node, path)`` for each node, as rows.

    ``above`` has the ``path`` of every node of the next stored level: the siblings
    left and right of it at each level up to the root, as joined digests.
    """
    def beside(digests: Column, i: Column) -> Column:
        return F.struct(F.array_join(F.slice(digests, F.lit(1), i), "").alias("left"),
                        F.array_join(F.slice(digests, i + 2, F.lit(RUN)), "").alias("right"))

    def of_subtree(runs: Column) -> Column:
        def of_tops(tops: Column) -> Column:
            def of_run(run: Column, r: Column) -> Column:
                def of_node(upper: Column) -> Column:
                    return F.transform(run, lambda node, i: bind(
                        F.when(F.col("size") == 1, upper)
                        .otherwise(F.concat(F.array(beside(run["digest"], i)), upper)),
                        lambda path: result(node, path)))
                return bind(F.when(F.col("size") <= RUN, F.col("path"))
                            .otherwise(F.concat(F.array(beside(tops, r)), F.col("path"))), of_node)
            return F.flatten(F.transform(runs, of_run))
        return bind(F.transform(runs, lambda run: hashed(run["digest"])), of_tops)

    above = above.select("tree", F.col("pos").alias("block"), "path")
    return (subtrees(nodes, *kept).join(above, ["tree", "block"])
            .select("tree", F.explode(bind(runs_of(F.col("nodes")), of_subtree)).alias("node"))
            .select("tree", "node.*"))


def paths_above_leaves(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Paths of the lowest stored level above the leaves, from those of the trees' ``tops`` down."""
    for nodes in reversed(levels[1:-1]):
        tops = with_siblings(nodes, tops, lambda node, path: F.struct(node["pos"].alias("pos"), path.alias("path")))
    return tops


def prove_rows(docs: DataFrame, received: Column | None = None) -> DataFrame:
    """Build the manifest of ``docs`` and check every row against it.

    ``received`` is the digest of a row as it arrived elsewhere; null, or none
    given, stands for the row itself. Result, per row: ``doc_id``, ``source``,
    ``leaf``, ``subroot`` of its source, ``root``, ``proof_sha256`` (digest of its
    siblings from the leaf up to the root), ``folded_root`` (root that the received
    digest leads to with these siblings) and ``verified`` (whether it is the root).
    """
    # The mark before a name keeps null apart from an empty name, and before it.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    leaves = docs.select(tree.alias("tree"), "doc_id", row_digest([F.col(c) for c in FIELDS]).alias("digest"),
                         (F.lit(None).cast("string") if received is None else received).alias("received"))
    levels = stored_levels(in_order(leaves, ["doc_id", "digest"]))
    subroots = levels[-1].select(F.lit("all").alias("tree"), F.col("tree").alias("name"), "digest")
    upper = stored_levels(in_order(subroots, ["name"]))

    no_path = F.array().cast("array<struct<left:string,right:string>>")
    root = upper[-1].select("tree", "pos", no_path.alias("path"), F.col("digest").alias("root"))
    of_sources = with_siblings(
        upper[0], paths_above_leaves(upper, root.drop("root")),
        lambda node, path: F.struct(node["name"].alias("name"), node["digest"].alias("subroot"), path.alias("path")),
        "name")
    tops = stored(of_sources.join(F.broadcast(root.select("tree", "root")), "tree")
                  .select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("pos"), "path", "subroot", "root"),
                  "manifest-sources")

    def proof(node: Column, path: Column) -> Column:
        folded = F.aggregate(path, F.coalesce(node["received"], node["digest"]),
                             lambda digest, s: F.sha2(F.concat(s["left"], digest, s["right"]), 256))
        siblings = F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), "")
        return F.struct(node["doc_id"].alias("doc_id"), node["digest"].alias("leaf"),
                        F.sha2(siblings, 256).alias("proof_sha256"), folded.alias("folded_root"))

    proofs = with_siblings(levels[0], paths_above_leaves(levels, tops.select("tree", "pos", "path")),
                           proof, "doc_id", "received")
    return (join_table(proofs, tops.select("tree", "subroot", "root"), ["tree"], "inner")
            .select("doc_id", F.expr("if(tree = '', null, substr(tree, 2))").alias("source"), "leaf",
                    "subroot", "root", "proof_sha256", "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))
