"""Mix sources to target sizes by weighted sampling without replacement.

Every source has a target in words. Whole passes over a source come first; what
is left of its target is filled by a weighted sample (Efraimidis and Spirakis):
each document draws an exponential key divided by its quality weight, documents
are taken in the order of their keys, and a running sum of their sizes says where
to stop. The document at the stop is taken up to the word that meets the target.

The running sum is never computed over a whole source. Keys are cut into ranges of
about equal size at their own quantiles, ranges are summed first, and only then are
documents summed within their range. Keys depend on the document id and the seed alone, so reruns
agree. Rows with a null source form a source; null and empty texts have size 0 and
are never taken. Repeated rows draw the same key and count separately.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from honeylake.llm.common import bind, cut, join_table, with_row_keys, words

SEED = 17
# Documents in one range of keys, on average.
RANGE_ROWS = 20_000
SHARE_OF_ALL = 1.5
MOST_PASSES = 2.0
# Shares of a source's keys between which its ranges are cut evenly. They lie closer towards
# the largest keys, which are spread out further and further.
LEVELS = [i / 32 for i in range(32)] + [1 - 0.5 ** i for i in range(6, 14)] + [1.0]
WEIGHT_CYCLE = (5.0, 2.0, 1.0)


def quality_weight(tokens: Column) -> Column:
    """Between 0.1 and 1, low for repetitive texts.

    The logarithm of the number of different words over that of all words: unlike their
    plain ratio, it hardly falls as an ordinary text gets longer.
    """
    return F.greatest(F.lit(0.1), F.log(F.size(F.array_distinct(tokens)) + 1) / F.log(
        F.greatest(F.size(tokens), F.lit(1)) + 1))


def source_targets(sizes: DataFrame, share: float = SHARE_OF_ALL,
                   most: float = MOST_PASSES) -> DataFrame:
    """Add ``target`` to (source, source_size, weight).

    The sources share ``share`` times all words by weight. No target exceeds
    ``most`` times its source; the excess goes to the others by weight. That
    leaves one level L with target = min(most * size, L * weight), found from
    running sums over the sources sorted by most * size / weight.
    """
    full = F.col("source_size") * most
    by_fill = Window.orderBy("fill", "source").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    return (sizes.withColumn("fill", full / F.col("weight"))
            .withColumn("level", (F.sum("source_size").over(everything) * share
                                  - F.coalesce(F.sum(full).over(by_fill), F.lit(0.0)))
                        / (F.sum("weight").over(everything)
                           - F.coalesce(F.sum("weight").over(by_fill), F.lit(0.0))))
            .withColumn("level", F.min(F.when(F.col("level") <= F.col("fill"),
                                              F.struct("fill", "source", "level"))).over(everything)["level"])
            .withColumn("target", F.least(full, F.coalesce(F.col("level") * F.col("weight"), full)))
            .drop("fill", "level"))


def cycled_weights(sizes: DataFrame) -> DataFrame:
    """Weigh the sources 5, 2, 1, 5, ... in the order of their names, null last."""
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sizes.withColumn("weight", F.element_at(
        F.array(*map(F.lit, WEIGHT_CYCLE)), turn % len(WEIGHT_CYCLE) + 1))


def _sized(docs: DataFrame, *more: str) -> DataFrame:
    """doc_id, source, size and exponential key of every document, and the columns ``more``."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(SEED), "doc_id"), 11) + 0.5) / 2.0 ** 53
    measured = bind(words(F.col("text")), lambda w: F.struct(
        F.size(w).cast("long").alias("size"), quality_weight(w).alias("weight")))
    return (docs.select("doc_id", "source", measured.alias("m"), *more)
            .select("doc_id", "source", "m.size", (-F.log(uniform) / F.col("m.weight")).alias("key"), *more))


def _in_ranges(sized: DataFrame) -> DataFrame:
    """Add ``range``: numbers that rise with the keys of a source, about ``RANGE_ROWS`` documents each."""
    cuts = cut(sized.groupBy("source").agg(
        F.greatest(F.lit(1), F.ceil(F.count("*") / RANGE_ROWS)).alias("ranges"),
        F.percentile_approx("key", LEVELS, 1 << 16).alias("cuts")))
    key, cuts_, levels = F.col("key"), F.col("cuts"), F.array(*map(F.lit, LEVELS))

    def share(at: Column) -> Column:
        low, high = F.get(cuts_, at), F.get(cuts_, at + 1)
        part = F.when(high > low, F.greatest(F.lit(0.0), F.least(F.lit(1.0), (key - low) / (high - low)))).otherwise(0.0)
        return F.least(F.get(levels, at + 1), F.get(levels, at) + part * (F.get(levels, at + 1) - F.get(levels, at)))

    last = len(LEVELS) - 2
    at = F.greatest(F.lit(0), F.least(F.lit(last), F.size(F.filter(cuts_, lambda c: c <= key)) - 1))
    return (join_table(sized, cuts, ["source"])
            .withColumn("range", F.least(F.floor(bind(at, share) * F.col("ranges")), F.col("ranges") - 1))
            .drop("cuts", "ranges"))


def mix_sources(sized: DataFrame, targets: DataFrame, *more: str) -> DataFrame:
    """Add source_size, target and ``taken`` (words, repeats counted) to sized documents.

    ``sized`` has doc_id, source, size and key and should be stored; ``targets``
    has source, source_size and target. The columns ``more`` stay and order equal keys.
    """
    rows = _in_ranges(sized)
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = join_table(rows.groupBy("source", "range").agg(F.sum("size").alias("words")), targets, ["source"])
    before = before.select("source", "range", "source_size", "target",
                           F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    within = (Window.partitionBy("source", "range").orderBy("key", "doc_id", "size", *more)
              .rowsBetween(Window.unboundedPreceding, -1))
    passes = F.floor(F.col("target") / F.greatest(F.col("source_size"), F.lit(1)))
    rest = F.round(F.col("target") - passes * F.col("source_size")).cast("long")
    reached = F.col("before") + F.coalesce(F.sum("size").over(within), F.lit(0))
    return (join_table(rows, before, ["source", "range"])
            .withColumn("taken", (passes * F.col("size") + F.greatest(
                F.lit(0), F.least(F.col("size"), rest - reached))).cast("long"))
            .select("doc_id", "source", "size", "source_size", "target", "taken", *more))


def sample_mixture(docs: DataFrame, *more: str) -> DataFrame:
    """How many words of each document the mix takes: see ``mix_sources``."""
    sized = cut(_sized(docs, *more))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    return mix_sources(sized, cut(source_targets(cycled_weights(sizes))), *more)


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it is taken, whole and with all its columns.

    The document at which a source meets its target is written or left out, whichever comes
    nearer to the target. Rows that share a doc_id, or have none, are each taken as often as the mix says.
    """
    rows = with_row_keys(docs)
    copies = F.floor(F.col("taken") / F.col("size") + 0.5).cast("int")
    amounts = sample_mixture(rows, "_row").where("taken > 0").select("_row", copies.alias("copies"))
    joined = rows.select("_row", F.struct(*docs.columns).alias("d")).join(amounts.where("copies > 0"), "_row")
    return joined.select("d", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("d.*")


def source_mixture(spark, tables: str) -> DataFrame:
    """Words that the mix takes of every document."""
    return sample_mixture(spark.read.parquet(f"{tables}/documents.parquet")).drop("source")
