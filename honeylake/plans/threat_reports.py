"""Public threat-intelligence views, ten rows each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from honeylake.functions.timefmt import render
from honeylake.functions.useragent import UNKNOWN, ua_columns
from honeylake.operators.aggregates import incident_type, span_aggregates, span_columns
from honeylake.plans.curate import deployment

PUBLIC_ROWS = 10


def select_token(incidents: DataFrame, token: str | None) -> DataFrame:
    """Incidents of one honeytoken; by default the one with the most incidents.

    The default is found without collecting anything: the one-row winner is
    joined back (a single row is a proven broadcast bound). Ties go to the
    smallest token.
    """
    if token is not None:
        return incidents.where(F.col("token") == F.lit(token))
    winner = (incidents.groupBy("token").agg(F.count(F.lit(1)).alias("n"))
              .orderBy(F.desc("n"), F.asc("token")).limit(1)
              .select(F.col("token").alias("__token")))
    return (incidents.join(F.broadcast(winner), incidents["token"] == winner["__token"])
            .drop("__token"))


def incident_spans_by_token(incidents: DataFrame) -> DataFrame:
    """Per token: incident type and activity span (token not output)."""
    return (incidents.groupBy("token")
            .agg(incident_type(F.col("token_type")).alias("incident_type"),
                 *span_aggregates(F.col("timestamp")))
            .select("incident_type", *span_columns()))


def threat_incidents_summary(spark: SparkSession, root: str, k: int = PUBLIC_ROWS) -> DataFrame:
    """The k earliest honeytokens with incident type and activity span."""
    d = deployment(spark, root)
    spans = incident_spans_by_token(d.curated_incidents(threat=False, country=False))
    return spans.orderBy(F.asc_nulls_last("first_seen"), F.asc_nulls_last("incident_type"),
                         F.asc_nulls_last("last_seen"),
                         F.asc_nulls_last("active_duration")).limit(k)


def threat_incident_details(spark: SparkSession, root: str, token: str | None = None,
                            k: int = PUBLIC_ROWS) -> DataFrame:
    """Activity span per source address, country, city and network of one token."""
    d = deployment(spark, root)
    inc = select_token(d.curated_incidents(threat=False), token)
    cols = ["first_seen", "last_seen", "active_duration", "country", "city", "asn_name"]
    spans = (inc.groupBy("src_ip", "country", "city", "asn_name")
             .agg(*span_aggregates(F.col("timestamp")))
             .select(*span_columns(), "country", "city", "asn_name"))
    return spans.orderBy(*[F.asc_nulls_last(c) for c in cols]).limit(k)


def threat_consensus_indicators(spark: SparkSession, root: str,
                                k: int = PUBLIC_ROWS) -> DataFrame:
    """Flagged HTTP requests per score, feed combination and country.

    Requests are first reduced to counts per (address, country code), so the
    score and country joins see one row per pair instead of one per request.
    """
    d = deployment(spark, root)
    pairs = (d.http_rows(payload=False).groupBy("clientIP", "clientCountryName")
             .agg(F.count(F.lit(1)).alias("n")))
    flagged = d.with_scores(pairs).where(F.col("threat_score") > 0)
    named = d.with_country_names(flagged)
    groups = (named.groupBy("threat_score", "matched_feeds", F.col("country_name").alias("country"))
              .agg(F.sum("n").cast("bigint").alias("hits")))
    return (groups.orderBy(F.desc("threat_score"), F.desc("hits"), F.asc_nulls_last("matched_feeds"),
                           F.asc_nulls_last("country")).limit(k)
            .select("threat_score", "matched_feeds", "hits", "country"))


def threat_suspicious_requests(spark: SparkSession, root: str,
                               k: int = PUBLIC_ROWS) -> DataFrame:
    """The k highest-scoring flagged HTTP requests.

    All requests of an address have its score, so only the first k of each can be among them.
    They are picked before the scores are looked up.
    """
    d = deployment(spark, root)
    rows = d.with_country_names(d.http_rows(payload=False))
    if "threat_score" not in rows.columns:
        first = Window.partitionBy("clientIP").orderBy(*[F.asc_nulls_last(c) for c in [
            "datetime", "clientRequestPath", "clientRequestQuery", "country_name"]])
        rows = rows.withColumn("nth", F.row_number().over(first)).where(F.col("nth") <= k).drop("nth")
    rows = d.with_scores(rows).where(F.col("threat_score") > 0)
    out = rows.select(render(F.col("datetime")).alias("datetime"),
                      F.col("clientRequestPath").alias("path"),
                      F.col("clientRequestQuery").alias("query"),
                      "threat_score", "matched_feeds", F.col("country_name").alias("country"))
    return out.orderBy(F.desc("threat_score"),
                       *[F.asc_nulls_last(c) for c in
                         ["datetime", "path", "query", "matched_feeds", "country"]]).limit(k)


def threat_unknown_ua(spark: SparkSession, root: str, k: int = PUBLIC_ROWS) -> DataFrame:
    """HTTP requests whose agent has an unknown browser, OS or device label."""
    d = deployment(spark, root)
    rows = d.http_rows(payload=False)
    if "uaBrowser" not in rows.columns:
        rows = rows.withColumns(ua_columns(F.col("userAgent")))
    rows = rows.select(F.col("userAgent").alias("user_agent"), F.col("uaBrowser").alias("browser"),
                       F.col("uaOS").alias("operating_system"), F.col("uaDevice").alias("device_type"))
    b, o, v = (F.col("browser") == UNKNOWN, F.col("operating_system") == UNKNOWN,
               F.col("device_type") == UNKNOWN)
    rows = rows.where(b | o | v).withColumn(
        "unknown_fields", F.concat_ws(", ", F.when(b, F.lit("browser")), F.when(o, F.lit("os")),
                                      F.when(v, F.lit("device"))))
    cols = ["user_agent", "browser", "operating_system", "device_type", "unknown_fields"]
    return rows.orderBy(*[F.asc_nulls_last(c) for c in cols]).limit(k)
