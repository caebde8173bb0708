"""Client behaviour over time: distinct clients of any period, callers at fixed intervals, and
the networks that send most requests."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from honeylake.functions.ipaddr import address_bits
from honeylake.functions.timefmt import hour_start
from honeylake.operators.networks import network_text
from honeylake.plans.curate import Deployment, deployment
from honeylake.session import new_work_path

# A sketch of 2^14 registers has a standard error of 0.8%.
SKETCH_SIZE = 14
PERIODS = (1, 7, 30)
PAUSE_SECONDS, FEWEST_CALLS, REGULAR = 60, 10, 0.8
MIN_SHARE = 0.01


# -- distinct clients of any period ---------------------------------------------------------
def add_hourly_clients(requests: DataFrame, folder: str) -> None:
    """Add a sketch of the distinct clients of each site and hour to the stored summaries.

    An hour may be added to later: its sketches are united when read, and a
    client in several of them counts once.
    """
    (requests.where("datetime IS NOT NULL").groupBy("zone", hour_start(F.col("datetime")).alias("hour"))
     .agg(F.hll_sketch_agg("clientIP", F.lit(SKETCH_SIZE)).alias("clients"))
     .write.mode("append").parquet(folder))


def clients_between(spark: SparkSession, folder: str, start: datetime, end: datetime,
                    zones: list[str] | None = None) -> int:
    """Distinct clients from hour ``start`` up to hour ``end``, of some sites or of all."""
    hours = spark.read.parquet(folder).where((F.col("hour") >= start) & (F.col("hour") < end))
    if zones is not None:
        hours = hours.where(F.col("zone").isin(zones))
    return hours.agg(F.hll_sketch_estimate(F.hll_union_agg("clients")).alias("n")).first().n or 0


def rolling_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct clients per site and day over the last 1, 7 and 30 days, from the summaries alone.

    ``zone`` is NULL in the rows for all sites together.
    """
    stored = spark.read.parquet(folder).withColumn("day", F.to_date("hour"))
    sites = F.explode(F.array("zone", F.lit(None).cast("string"))).alias("zone")
    days = (stored.select(sites, "day", "clients").groupBy("zone", "day")
            .agg(F.hll_union_agg("clients").alias("clients")))
    later = F.posexplode(F.sequence("day", F.date_add("day", max(PERIODS) - 1))).alias("age", "day")
    within = [F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < n, F.col("clients")))).alias(f"clients_{n}d")
              for n in PERIODS]
    return (days.select("zone", "clients", later).groupBy("zone", "day")
            .agg(F.min("age").alias("newest"), *within).where("newest = 0").drop("newest"))


def rolling_unique_clients(spark: SparkSession, root: str | Deployment, folder: str | None = None) -> DataFrame:
    """Distinct clients per site over the last day, week and month."""
    folder = folder or new_work_path(spark, "hourly-clients")
    add_hourly_clients(deployment(spark, root).http_kept(), folder)
    return rolling_clients(spark, folder)


# -- callers at fixed intervals -------------------------------------------------------------
def call_intervals(requests: DataFrame, pause: int = PAUSE_SECONDS) -> DataFrame:
    """Clients with at least 10 calls: calls, interval_seconds, regularity, regular.

    Requests up to ``pause`` seconds apart are one call. The interval is the median time
    between starts of calls; regularity is the share of times within a tenth of it.
    """
    by_time = Window.partitionBy("clientIP").orderBy("datetime")
    second = F.col("datetime").cast("double")
    starts = (requests.where("datetime IS NOT NULL").select("clientIP", "datetime").distinct()
              .withColumn("before", F.lag("datetime").over(by_time))
              .where(F.col("before").isNull() | (second - F.col("before").cast("double") > pause)))
    gaps = starts.select("clientIP", (second - F.lag("datetime").over(by_time).cast("double")).alias("gap"))
    # Equal gaps are counted first: a regular caller has few different ones.
    counted = gaps.groupBy("clientIP", "gap").agg(F.count("*").alias("n"))
    of_client = Window.partitionBy("clientIP")
    up_to = F.sum(F.when(F.col("gap").isNotNull(), F.col("n")).otherwise(0)).over(of_client.orderBy("gap"))
    median = F.min(F.when(F.col("up_to") * 2 >= F.col("calls") - 1, F.col("gap"))).over(of_client)
    near = F.abs(F.col("gap") - F.col("median")) <= F.col("median") / 10
    return (counted.withColumns({"up_to": up_to, "calls": F.sum("n").over(of_client)})
            .where(F.col("calls") >= FEWEST_CALLS).withColumn("median", median)
            .groupBy("clientIP", "calls", F.col("median").alias("interval_seconds"))
            .agg((F.sum(F.when(near, F.col("n")).otherwise(0)) / (F.col("calls") - 1)).alias("regularity"))
            .withColumn("regular", F.col("regularity") >= REGULAR))


def regular_callers(spark: SparkSession, root: str | Deployment) -> DataFrame:
    """Clients by how strictly they keep an interval between calls, with their threat score."""
    d = deployment(spark, root)
    return call_intervals(d.http_kept()).join(d.http_scores.select("clientIP", "threat_score"), "clientIP")


# -- networks that send most requests -------------------------------------------------------
def heavy_networks_of(requests: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """The smallest networks that each send at least ``min_share`` of the requests by themselves.

    A network's own requests are those that no listed network inside it sends. Requests are
    first counted by address, then by network. At most 1 / min_share networks of a
    length can be large enough, so what remains is small whatever the traffic.
    """
    spark = requests.sparkSession
    known = (requests.groupBy("clientIP").agg(F.count("*").alias("n"))
             .select(address_bits(F.col("clientIP")).alias("bits"), "n").where("bits IS NOT NULL")
             .groupBy("bits").agg(F.sum("n").alias("n")).checkpoint())
    total = known.agg(F.sum("n")).first()[0] or 0
    length = F.explode(F.sequence(F.lit(0), F.length("bits"))).alias("length")
    large = (known.select("n", F.length("bits").alias("width"), "bits", length)
             .groupBy("width", F.expr("left(bits, length)").alias("prefix"))
             .agg(F.sum("n").alias("requests"), F.count("*").alias("addresses"))
             .where(F.col("requests") / F.lit(max(total, 1)) >= min_share)).collect()
    listed = []
    for net in sorted(large, key=lambda r: -len(r.prefix)):
        inside = [other for other in listed if other[0] == net.width and other[1].startswith(net.prefix)]
        own = net.requests - sum(other[2] for other in inside)
        if own >= 1 and own / total >= min_share:
            listed.append((net.width, net.prefix, own, net.requests, net.addresses))
    found = spark.createDataFrame(
        listed, "width int, prefix string, own_requests long, requests long, addresses long")
    return found.select(network_text(F.col("prefix"), F.col("width") - F.length("prefix")).alias("network"),
                        "own_requests", "requests", "addresses")


def heavy_networks(spark: SparkSession, root: str | Deployment, min_share: float = MIN_SHARE) -> DataFrame:
    """The networks that explain the traffic, down to single addresses."""
    return heavy_networks_of(deployment(spark, root).http_rows(payload=False), min_share)
