"""Bounded-memory approximate reports over the whole input (no sampling).

Distinct clients use HyperLogLog++ (``approx_count_distinct``) with a 1%
relative standard deviation; the most requested paths use Spark's
frequent-items sketch (``approx_top_k``), whose count error is bounded by a
small fraction of the number of rows. Both merge per-partition sketches, so
memory stays fixed whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from honeylake import schemas
from honeylake.plans.curate import deployment

DISTINCT_RSD = 0.01
TOP_K_TRACKED = 10000


def approx_unique_ips(rows: DataFrame, unit: str, alias: str,
                      rsd: float = DISTINCT_RSD) -> DataFrame:
    return (rows.where(F.col("datetime").isNotNull())
            .groupBy(F.date_trunc(unit, "datetime").alias(alias))
            .agg(F.approx_count_distinct("clientIP", rsd).cast("bigint").alias("unique_ips"))
            .orderBy(alias))


def approx_http_unique_ips_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct client addresses per UTC day of HTTP traffic."""
    return approx_unique_ips(deployment(spark, root).http_kept(), "day", "day")


def approx_waf_unique_ips_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct client addresses per UTC hour of firewall events."""
    return approx_unique_ips(deployment(spark, root).firewall_kept(), "hour", "hour")


def approx_top_values(rows: DataFrame, column: str, alias: str, k: int = 10,
                      tracked: int = TOP_K_TRACKED) -> DataFrame:
    """(alias, total) of the k most frequent values, from one sketch pass."""
    top = rows.agg(F.expr(f"approx_top_k(`{column}`, {int(k)}, {int(tracked)})").alias("top"))
    return (top.select(F.explode("top").alias("t"))
            .select(F.col("t.item").alias(alias), F.col("t.count").cast("bigint").alias("total"))
            .orderBy(F.desc("total"), F.asc(alias)))


def approx_top_paths(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Approximate k most requested HTTP paths, without the site root."""
    rows = deployment(spark, root).http_kept()
    rows = rows.where(F.col("clientRequestPath").isNotNull() & (F.col("clientRequestPath") != "/"))
    # Copies of a record meet by a 64-bit hash of its key, so its long texts are not shuffled.
    # The hash skips NULLs, hence the flags.
    key = F.xxhash64(*schemas.HTTP_KEY, *[F.isnull(c) for c in schemas.HTTP_KEY])
    rows = rows.select("clientRequestPath", key.alias("record")).distinct()
    return approx_top_values(rows, "clientRequestPath", "path", k)
