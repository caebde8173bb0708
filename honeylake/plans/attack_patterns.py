"""What attackers have in common: path sequences that many of them follow, and addresses
that probe nearly the same set of paths."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from honeylake.plans.curate import Deployment, deployment
from honeylake.session import shared_dir

MIN_SHARE = 0.02
FEWEST_PATHS, MIN_SIMILARITY, MOST_LOOKALIKES = 5, 0.3, 10
# Items of all sets in a part, and into how many parts all sets are dealt at least.
PART_ITEMS, FEWEST_PARTS = 1_000_000, 32


def attackers(d: Deployment) -> DataFrame:
    return d.incidents_kept().select(F.col("src_ip").alias("clientIP")).distinct()


def common_sequences(visits: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Closed frequent sequences of ``visits`` (visitor, item, first): paths, attackers, share.

    Each visitor's distinct items are ordered by ``first``, then by item. Sequences grow by
    one item per step, over all visitors at once. As items are distinct, a visitor contains a
    sequence in one way only, so it is known which items lie in each gap between its parts. An item
    that every visitor of a sequence has in the same gap makes a longer sequence
    with the same visitors: the shorter one is left out, and is not grown if the item lies before
    its end. A long list that many follow is thus found in as many steps as it has items.
    """
    shared_dir(visits.sparkSession)
    total = visits.select("visitor").distinct().count()

    def frequent(n: Column) -> Column:
        return (n >= 2) & (n / F.lit(max(total, 1)) >= min_share)

    # Few items can be frequent: at most the mean number per visitor over min_share.
    codes = (visits.groupBy("item").count().where(frequent(F.col("count")))
             .select("item", F.row_number().over(Window.orderBy("item")).alias("code")).checkpoint())
    ordered = F.sort_array(F.collect_list(F.struct("first", "item", "code")))["code"]
    grown = (visits.join(codes, "item").groupBy("visitor").agg(ordered.alias("items"))
             .select("items", F.posexplode("items").alias("at", "code"))
             .select("items", F.array("code").alias("pattern"), F.array("at").alias("places")).checkpoint())
    found = []
    while not grown.isEmpty():
        support = grown.groupBy("pattern").agg(F.count("*").alias("attackers"))
        gap = F.size(F.filter("places", lambda place: place < F.col("at")))
        beside = (grown.select("pattern", "places", F.posexplode("items").alias("at", "code"))
                  .where(~F.array_contains("places", F.col("at")))
                  .groupBy("pattern", gap.alias("gap"), "code").agg(F.count("*").alias("n")))
        always, behind = F.col("n") == F.col("attackers"), F.col("gap") == F.size("pattern")
        judged = (support.join(beside, "pattern", "left").groupBy("pattern", "attackers").agg(
            F.coalesce(F.max(always), F.lit(False)).alias("extended"),
            F.coalesce(F.max(always & ~behind), F.lit(False)).alias("covered"),
            F.collect_list(F.when(behind & frequent(F.col("n")), F.col("code"))).alias("next")).checkpoint())
        found.append(judged.where(~F.col("extended") & (F.size("pattern") > 1)).select("pattern", "attackers"))
        following = judged.where("NOT covered").select("pattern", F.explode("next").alias("code"))
        at = F.array_position("items", F.col("code")).cast("int") - 1
        grown = (grown.join(following, "pattern").where(at > F.element_at("places", -1))
                 .select("items", F.concat("pattern", F.array("code")).alias("pattern"),
                         F.concat("places", F.array(at)).alias("places")).checkpoint())
    if not found:
        return codes.select(F.array("item").alias("paths"), F.lit(0).cast("long").alias("attackers"),
                            F.lit(0.0).alias("share")).limit(0)
    patterns = reduce(DataFrame.unionByName, found)
    paths = F.sort_array(F.collect_list(F.struct("at", "item")))["item"]
    return (patterns.select("pattern", "attackers", F.posexplode("pattern").alias("at", "code")).join(codes, "code")
            .groupBy("pattern", "attackers").agg(paths.alias("paths"))
            .select("paths", "attackers", (F.col("attackers") / total).alias("share")))


def attack_path_patterns(spark: SparkSession, root: str | Deployment, min_share: float = MIN_SHARE) -> DataFrame:
    """Ordered lists of paths that many attackers request in the same order.

    Only lists are given that no longer list of the same attackers contains.
    """
    d = deployment(spark, root)
    visits = (d.http_kept().where("datetime IS NOT NULL AND clientRequestPath IS NOT NULL")
              .groupBy("clientIP", "clientRequestPath").agg(F.min("datetime").alias("first"))
              .join(attackers(d), "clientIP", "left_semi")
              .select(F.col("clientIP").alias("visitor"), F.col("clientRequestPath").alias("item"), "first"))
    return common_sequences(visits.checkpoint(), min_share)


def closest_sets(asking: pa.Table, others: pa.Table, min_similarity: float, most: int) -> pa.Table:
    """For each set of ``asking``, the ``most`` similar ones of ``others``, ties to the smaller name.

    The rows of ``others`` are listed by item, so that shared items are counted for all of them at once.
    """
    others = others.sort_by("other_set")
    size = pc.list_value_length(others["other_items"]).to_numpy()
    items = pc.list_flatten(others["other_items"]).to_numpy()
    order = np.argsort(items, kind="stable")
    holder = np.repeat(np.arange(len(size)), size)[order]
    asked, length = pc.list_flatten(asking["items"]).to_numpy(), pc.list_value_length(asking["items"]).to_numpy()
    start, stop = (np.searchsorted(items[order], asked, side) for side in ("left", "right"))
    ends, chosen, likeness = np.cumsum(length), [np.zeros(0, np.int64)], [np.zeros(0)]
    for a, b in zip(ends - length, ends):
        both = np.bincount(np.concatenate([holder[i:j] for i, j in zip(start[a:b], stop[a:b])]), minlength=len(size))
        similarity = both / (size + (b - a) - both)
        near = np.flatnonzero(similarity >= min_similarity)
        best = near[np.argsort(-similarity[near], kind="stable")[:most]]
        chosen.append(best)
        likeness.append(similarity[best])
    one = np.repeat(np.arange(len(length)), [len(best) for best in chosen[1:]])
    return pa.table({"one": asking["set"].take(pa.array(one)),
                     "other_set": others["other_set"].take(pa.array(np.concatenate(chosen))),
                     "similarity": np.concatenate(likeness)})


def most_similar(sets: DataFrame, chosen: DataFrame, min_similarity: float = MIN_SIMILARITY,
                 most: int = MOST_LOOKALIKES) -> DataFrame:
    """For each ``chosen`` owner, the owners of the most similar sets: owner, other, similarity.

    ``sets`` has one row per owner and item. Owners of equal sets are compared as one, and only
    as many of them are kept as can appear in a result. All sets are dealt into parts, and each part of the
    chosen ones meets each part of all. Only the best of each meeting go on, so the many
    pairs that share an item are neither stored nor shuffled.
    """
    shared_dir(sets.sparkSession)
    owned = (sets.groupBy("owner").agg(F.sort_array(F.collect_set(F.xxhash64("item"))).alias("items"))
             .withColumn("digest", F.sha2(F.array_join(F.col("items").cast("array<string>"), " "), 256)))
    in_set = Window.partitionBy("digest").orderBy("owner")
    # A set is named after its first owner.
    owned = owned.select("owner", "items", F.row_number().over(in_set).alias("nth"),
                         F.first("owner").over(in_set).alias("set")).checkpoint()
    kept = owned.where(F.col("nth") <= most + 1)
    different = owned.where("nth = 1").select("set", "items")
    asking = owned.join(chosen, "owner", "left_semi").select("owner", "set").checkpoint()
    asked = different.join(asking, "set", "left_semi").checkpoint()

    def parts(rows: DataFrame, fewest: int) -> int:
        return max(fewest, -(-(rows.agg(F.sum(F.size("items"))).first()[0] or 0) // PART_ITEMS))

    rows, columns = parts(asked, 1), parts(different, FEWEST_PARTS)

    def dealt(part: DataFrame, own: str, n: int, other: str, copies: int) -> DataFrame:
        return (part.withColumn(own, F.pmod(F.xxhash64(part.columns[0]), F.lit(n)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
                .repartition(rows * columns, "row", "column").groupBy("row", "column"))

    # Renamed, as the two sides of a cogroup must not share columns.
    others = different.select(F.col("set").alias("other_set"), F.col("items").alias("other_items"))
    similar = (dealt(asked, "row", rows, "column", columns).cogroup(dealt(others, "column", columns, "row", rows))
               .applyInArrow(lambda a, b: closest_sets(a, b, min_similarity, most + 1),
                             "one string, other_set string, similarity double"))

    def best(by: str, n: int, rows: DataFrame) -> DataFrame:
        order = Window.partitionBy(by).orderBy(F.desc("similarity"), "other")
        return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n).drop("rank")

    best_sets = best("one", most + 1, similar.withColumn("other", F.col("other_set"))).drop("other")
    members = kept.select(F.col("set").alias("other_set"), F.col("owner").alias("member"))
    of_sets = best("one", most + 1, best_sets.join(members, "other_set")
                   .select("one", F.col("member").alias("other"), "similarity"))
    return best("owner", most, asking.join(of_sets, F.col("set") == F.col("one"))
                .where("owner != other").select("owner", "other", "similarity"))


def attacker_lookalikes(spark: SparkSession, root: str | Deployment) -> DataFrame:
    """For every attacker, the addresses whose requested paths are most like its own."""
    d = deployment(spark, root)
    probes = (d.http_kept().where("clientRequestPath IS NOT NULL")
              .select(F.col("clientIP").alias("owner"), F.col("clientRequestPath").alias("item")).distinct())
    enough = probes.groupBy("owner").count().where(F.col("count") >= FEWEST_PATHS)
    found = most_similar(probes.join(enough, "owner", "left_semi").checkpoint(),
                         attackers(d).withColumnRenamed("clientIP", "owner"))
    return found.select(F.col("owner").alias("src_ip"), F.col("other").alias("lookalike"), "similarity")
