"""Investigator views: attackers, incident spans, attack chains and
random-looking paths shared by several clients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from honeylake.functions.entropy import entropy_floor_length, entropy_of_texts
from honeylake.functions.masking import mask_address
from honeylake.functions.timefmt import render
from honeylake.operators.aggregates import span_aggregates, span_columns
from honeylake.operators.threat import with_threat
from honeylake.plans.curate import deployment
from honeylake.plans.threat_reports import (incident_spans_by_token,
                                            select_token)
from honeylake.sources.tables import LogTables

ROBOTS_PATH = "/robots.txt"
BAIT_PATH = "/.old/aws_creds.bak"
MIN_ENTROPY = 4.2
CHECK = "✓"   # check mark: the path was requested
CROSS = "✗"   # ballot x: it was not

ATTACKER_COLUMNS = ["attacker", "threat_score", "matched_feeds", "useragent", "country", "region",
                    "city", "asn_name", "network_type"]


def members_attackers(spark: SparkSession, root: str) -> DataFrame:
    """Latest incident of every attacking address, address masked to /16.

    The newest incident per address is chosen first, with a top-1 window
    that Spark limits on the map side, so a hot address is reduced before
    the shuffle; scores are then joined to one row per address. Score and
    labels are constant per address, so choosing before the join does not
    change which incident wins.
    """
    d = deployment(spark, root)
    inc = d.curated_incidents(threat=False)
    order = [F.desc_nulls_last("timestamp")] + [
        F.asc_nulls_last(c) for c in ATTACKER_COLUMNS if c not in
        ("attacker", "threat_score", "matched_feeds")]
    latest = (inc.withColumn("__rn", F.row_number().over(
        Window.partitionBy("src_ip").orderBy(*order))).where(F.col("__rn") == 1)
        .drop("threat_score", "matched_feeds"))
    scored = with_threat(latest, d.scores_of(latest, "src_ip"), "src_ip").withColumn(
        "attacker", mask_address(F.col("src_ip")))
    return scored.select(*ATTACKER_COLUMNS).orderBy(
        F.desc_nulls_last("threat_score"), *[F.asc_nulls_last(c) for c in ATTACKER_COLUMNS[1:]])


def members_incidents_summary(spark: SparkSession, root: str) -> DataFrame:
    """Every honeytoken's incident type and activity span, earliest first."""
    d = deployment(spark, root)
    spans = incident_spans_by_token(d.curated_incidents(threat=False, country=False))
    return spans.orderBy(F.asc_nulls_last("first_seen"), F.asc_nulls_last("incident_type"),
                         F.asc_nulls_last("last_seen"), F.asc_nulls_last("active_duration"))


def path_flags(http_rows: DataFrame, paths: dict[str, str]) -> DataFrame:
    """One row per address with a flag per named path it requested."""
    wanted = http_rows.where(F.col("clientRequestPath").isin(list(paths.values())))
    return wanted.groupBy("clientIP").agg(
        *[F.max(F.col("clientRequestPath") == p).alias(name) for name, p in paths.items()])


def attack_chains(incidents: DataFrame, http_kept: DataFrame, keys: list[str],
                  bait_path: str = BAIT_PATH) -> DataFrame:
    """Attack chain per ``keys`` group (masked attacker, optionally token).

    Requests are reduced to one flag row per address before the join, so an
    incident is never repeated once per request.
    """
    flags = path_flags(http_kept, {"robots": ROBOTS_PATH, "bait": bait_path})
    joined = (incidents.join(flags, incidents["src_ip"] == flags["clientIP"], "left")
              .withColumn("attacker", mask_address(F.col("src_ip"))))
    step = F.struct(F.col("timestamp").isNull().alias("k"), F.col("timestamp").alias("t"),
                    F.col("aws_events").alias("e"))
    grouped = joined.groupBy(*keys).agg(
        F.max("robots").alias("robots"), F.max("bait").alias("bait"),
        *span_aggregates(F.col("timestamp")),
        F.array_sort(F.collect_list(step)).alias("steps"))
    mark = lambda c: F.when(F.coalesce(F.col(c), F.lit(False)), F.lit(CHECK)).otherwise(F.lit(CROSS))
    return grouped.select(
        *keys, mark("robots").alias("via_robots_txt"), mark("bait").alias("via_direct_path"),
        *span_columns(), F.transform("steps", lambda s: s["e"]).alias("attack_sequence"))


def members_attack_chain(spark: SparkSession, root: str, token: str | None = None,
                         bait_path: str = BAIT_PATH) -> DataFrame:
    """Attack chain of one honeytoken (default: the most attacked) per masked attacker."""
    d = deployment(spark, root)
    inc = select_token(d.curated_incidents(threat=False, country=False), token)
    return attack_chains(inc, d.http_kept(), ["attacker"], bait_path).orderBy(
        F.asc_nulls_last("first_seen"), F.asc("attacker"))


def members_attack_chains(spark: SparkSession, root: str,
                          bait_path: str = BAIT_PATH) -> DataFrame:
    """Attack chain per honeytoken and masked attacker, for every token at once."""
    d = deployment(spark, root)
    inc = d.curated_incidents(threat=False, country=False)
    return attack_chains(inc, d.http_kept(), ["token", "attacker"], bait_path).orderBy(
        "token", F.asc_nulls_last("first_seen"), F.asc("attacker"))


def path_entropy_of(paths: DataFrame, column: str = "clientRequestPath") -> DataFrame:
    """(path, entropy_score) per distinct path longer than five characters."""
    distinct = (paths.where(F.length(column) > 5).select(F.col(column).alias("path")).distinct())
    return entropy_of_texts(distinct, "path")


def path_entropy(spark: SparkSession, root: str) -> DataFrame:
    """Entropy of every distinct HTTP path longer than five characters (all rows)."""
    return path_entropy_of(LogTables(spark, root).http)


def high_entropy_paths(kept_http: DataFrame, min_entropy: float = MIN_ENTROPY) -> DataFrame:
    """(clientRequestPath, entropy) of paths whose rounded entropy exceeds the bound.

    Entropy is computed once per distinct path, and only for paths long
    enough to reach the bound at all.
    """
    floor = entropy_floor_length(min_entropy)
    long_paths = kept_http.where((F.length("clientRequestPath") > 5)
                                 & (F.length("clientRequestPath") > F.lit(floor)))
    distinct = long_paths.select("clientRequestPath").distinct()
    scored = entropy_of_texts(distinct, "clientRequestPath", "__e")
    return (scored.select("clientRequestPath", F.round("__e", 3).alias("entropy"))
            .where(F.col("entropy") > F.lit(min_entropy)))


def members_high_entropy(spark: SparkSession, root: str,
                         min_entropy: float = MIN_ENTROPY) -> DataFrame:
    """Random-looking paths requested by more than one client.

    Every aggregate here is a set or an extreme, so repeated deliveries
    cannot change it and the rows are not de-duplicated first.
    """
    d = deployment(spark, root)
    kept = d.http_kept()
    paths = high_entropy_paths(kept, min_entropy)
    rows = kept.join(paths, "clientRequestPath")
    asn = F.col("clientASNDescription")
    g = rows.groupBy("clientRequestPath", "entropy").agg(
        F.countDistinct("clientIP").alias("unique_bot_count"),
        F.array_sort(F.collect_set("edgeResponseStatus")).alias("codes"),
        F.array_sort(F.collect_set(mask_address(F.col("clientIP")))).alias("attackers"),
        F.array_sort(F.collect_set(F.when(asn != "", asn))).alias("asn_names"),
        F.min("datetime").alias("__first"), F.max("datetime").alias("__last"))
    g = g.where(F.col("unique_bot_count") > 1)
    return g.select(
        F.col("clientRequestPath").alias("request_path"), "entropy", "unique_bot_count",
        F.when(F.size("codes") > 0,
               F.array_join(F.transform("codes", lambda c: c.cast("string")), ", "))
        .alias("response_codes"),
        "attackers",
        F.when(F.size("asn_names") > 0, F.col("asn_names")).alias("as_name"),
        render(F.col("__first")).alias("first_seen"), render(F.col("__last")).alias("last_seen"),
    ).orderBy(F.desc("unique_bot_count"), F.desc("entropy"), F.asc("request_path"))
