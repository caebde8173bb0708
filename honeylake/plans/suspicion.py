"""Suspicion: spread from flagged addresses to others that request the same rare paths."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from honeylake.plans.curate import Deployment, deployment
from honeylake.session import shared_dir, stored

DAMPING, TOLERANCE = 0.85, 1e-10


def spread(flags: DataFrame, visits: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """Suspicion of every address: clientIP, suspicion.

    ``flags`` has clientIP and flag (0 or 1), ``visits`` the distinct pairs of clientIP and
    path. An address keeps (1 - damping) of its flag and takes the rest from its paths, where a
    path passes on the mean suspicion of its addresses and counts the less, the more it has.

    Addresses with the same flag and paths have the same suspicion and are computed as
    one. The equations are solved by Chebyshev's iteration: its error shrinks by more than half per
    step, where plain repetition would shrink it by the factor ``damping``, and unlike
    conjugate gradients it needs no totals over all addresses.
    """
    shared_dir(flags.sparkSession)
    # Paths and kinds of addresses get numbers, as every step of the iteration shuffles all their links.
    widths = (visits.groupBy("path").agg(F.count("*").alias("width")).where("width > 1")
              .withColumn("number", F.monotonically_increasing_id()).checkpoint())
    links = stored(visits.join(widths, "path").select("clientIP", F.col("number").alias("path"), "width"), "links")
    # Two sums over hashes tell sets of paths apart without collecting them.
    marks = [F.sum(F.xxhash64(F.lit(seed), "path").cast("decimal(38,0)")) for seed in (1, 2)]
    alike = (links.groupBy("clientIP").agg(F.struct(F.count("*"), *marks).alias("paths")).join(flags, "clientIP")
             .select("clientIP", "flag", F.sha2(F.to_json(F.struct("flag", "paths")), 256).alias("kind")).checkpoint())
    kinds = (alike.groupBy("kind").agg(F.first("flag").alias("flag"), F.count("*").alias("members"),
                                       F.min("clientIP").alias("clientIP"))
             .withColumn("number", F.monotonically_increasing_id()).checkpoint())
    alike = alike.join(kinds.select("kind", "number"), "kind").select("clientIP", F.col("number").alias("kind"))
    kinds = kinds.drop("kind").withColumnRenamed("number", "kind")
    shares = stored(kinds.join(links, "clientIP").select("kind", "path", "width"), "shares")
    weight = shares.groupBy("kind").agg(F.sum(1 / F.col("width")).alias("weight"))

    # The equations' eigenvalues lie between 1 - damping and 1.
    middle, half = 1 - damping / 2, damping / 2
    sigma = middle / half
    rate = sigma - math.sqrt(sigma * sigma - 1)
    steps, rho = math.ceil(math.log(tolerance) / math.log(rate)), 1 / sigma
    # value: suspicion so far; rest: what the equations still lack; step: the next change.
    state = kinds.join(weight, "kind").select("kind", "members", "weight", F.lit(0.0).alias("value"),
                                              ((1 - damping) * F.col("flag")).alias("rest"))
    state = state.withColumn("step", F.col("rest") / middle).checkpoint()
    for _ in range(steps):
        given = state.select("kind", (F.col("members") * F.col("step")).alias("given"))
        of_paths = shares.join(given, "kind").groupBy("path").agg(F.sum(F.col("given") / F.col("width")).alias("mean"))
        passed = shares.join(of_paths, "path").groupBy("kind").agg(F.sum(F.col("mean") / F.col("width")).alias("taken"))
        following = 1 / (2 * sigma - rho)
        rest = F.col("rest") - F.col("step") + damping * F.col("taken") / F.col("weight")
        state = (state.join(passed, "kind").select(
            "kind", "members", "weight", (F.col("value") + F.col("step")).alias("value"), rest.alias("rest"), "step")
            .withColumn("step", following * rho * F.col("step") + 2 * following / half * F.col("rest")).checkpoint())
        rho = following
    found = alike.join(state, "kind").select("clientIP", "value")
    value = F.coalesce("value", (1 - damping) * F.col("flag"))
    return flags.join(found, "clientIP", "left").select(
        "clientIP", F.greatest(F.lit(0.0), F.least(F.lit(1.0), value)).alias("suspicion"))


def suspicion_scores(spark: SparkSession, root: str | Deployment) -> DataFrame:
    """Every HTTP client with its threat score and its suspicion, to rank those that no feed lists."""
    d = deployment(spark, root)
    requests = d.http_kept()
    scores = requests.select("clientIP").distinct().join(d.http_scores, "clientIP").select("clientIP", "threat_score")
    scores = scores.checkpoint()
    visits = requests.where("clientRequestPath IS NOT NULL").select(
        "clientIP", F.col("clientRequestPath").alias("path")).distinct()
    flags = scores.select("clientIP", (F.col("threat_score") > 0).cast("int").alias("flag"))
    return scores.join(spread(flags, visits), "clientIP")
