"""Investigation and operations views across the three logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from honeylake.functions.useragent import ua_columns
from honeylake.operators.dedup import distinct_records
from honeylake.operators.graph import connected_components
from honeylake.operators.threat import labels_of, match_cidr_feeds, match_ip_feeds, with_threat
from honeylake.plans.curate import deployment
from honeylake.plans.members import BAIT_PATH, MIN_ENTROPY, high_entropy_paths
from honeylake.plans.sql_common import EXCLUDED_CTE, ua_sql
from honeylake.schemas import ADDRESS_FEEDS, HTTP_KEY, SOURCE_LABELS
from honeylake.session import shared_dir
from honeylake.sources.tables import LogTables

TOR_COUNTRY_CODE = "T1"
BLOCK_ACTION = "block"
PRIOR_WINDOW_HOURS = 24


def classify_user_agents(spark: SparkSession, root: str) -> DataFrame:
    """Labels of every distinct user agent of the HTTP and firewall logs (NULL included)."""
    t = LogTables(spark, root)
    agents = (t.http.select("userAgent").unionByName(t.firewall.select("userAgent")).distinct())
    labels = ua_columns(F.col("userAgent"))
    return agents.select(F.col("userAgent").alias("user_agent"),
                         labels["uaBrowser"].alias("browser"), labels["uaOS"].alias("os"),
                         labels["uaDevice"].alias("device"))


def ip_feed_matches(spark: SparkSession, root: str) -> DataFrame:
    """(clientIP, feed) for observed addresses listed by an address feed."""
    d = deployment(spark, root)
    return match_ip_feeds(d.universe, d.t.feeds)


def cidr_feed_matches(spark: SparkSession, root: str) -> DataFrame:
    """(clientIP, network) for every observed address (no exclusion) in a listed network."""
    t = LogTables(spark, root)
    addrs = (t.firewall.select("clientIP").unionByName(t.http.select("clientIP"))
             .unionByName(t.incidents.select(F.col("src_ip").alias("clientIP")))
             .where(F.col("clientIP").isNotNull()).distinct())
    return match_cidr_feeds(addrs, t.feeds)


def ip_profile(spark: SparkSession, root: str) -> DataFrame:
    """One profile per observed address: activity in each log, span and score.

    The three logs are unioned and grouped once by address, instead of
    joining three per-log aggregates.
    """
    d = deployment(spark, root)
    none = F.lit(None).cast("string")
    h = d.http_rows(payload=False).select(
        "clientIP", F.col("datetime").alias("t"), F.lit(1).alias("h"), F.lit(0).alias("f"),
        F.lit(0).alias("i"), none.alias("token"))
    f = d.firewall_rows(payload=False).select(
        "clientIP", F.col("datetime").alias("t"), F.lit(0).alias("h"), F.lit(1).alias("f"),
        F.lit(0).alias("i"), none.alias("token"))
    incidents = d.incidents_kept()
    i = incidents.select(
        F.col("src_ip").alias("clientIP"), F.col("timestamp").alias("t"), F.lit(0).alias("h"),
        F.lit(0).alias("f"), F.lit(1).alias("i"), "token")
    activity = h.unionByName(f).unionByName(i).groupBy("clientIP").agg(
        F.sum("h").cast("bigint").alias("http_requests"),
        F.sum("f").cast("bigint").alias("firewall_events"),
        F.sum("i").cast("bigint").alias("incidents"),
        F.min("t").alias("first_seen"), F.max("t").alias("last_seen"))
    # Distinct tokens come from the incidents alone, so the distinct count
    # does not expand the much larger request rows.
    tokens = incidents.groupBy(F.col("src_ip").alias("clientIP")).agg(
        F.countDistinct("token").alias("tokens"))
    # Whoever was active is an observed address, so the logs need not be read again for these.
    shared_dir(spark)
    activity = activity.checkpoint()
    out = (activity.join(d.scores_of(activity, "clientIP"), "clientIP").join(tokens, "clientIP", "left")
           .withColumn("tokens", F.coalesce("tokens", F.lit(0))))
    return out.select("clientIP", "http_requests", "firewall_events", "incidents", "tokens",
                      "first_seen", "last_seen", "threat_score", "matched_feeds")


def zone_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Requests, clients, flagged and Tor requests, firewall events and blocks
    per site and UTC day.

    HTTP rows are reduced to one row per (site, day, address) before the
    score join, which also makes the distinct-client count a plain count.
    """
    d = deployment(spark, root)
    shared_dir(spark)
    h = d.http_rows(payload=False).where(F.col("datetime").isNotNull())
    per_ip = h.groupBy("zone", F.to_date("datetime").alias("day"), "clientIP").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("clientCountryName") == TOR_COUNTRY_CODE).alias("tor")).checkpoint()
    per_ip = with_threat(per_ip, d.scores_of(per_ip, "clientIP"), "clientIP")
    http_day = per_ip.groupBy("zone", "day").agg(
        F.sum("n").alias("requests"), F.count(F.lit(1)).alias("unique_ips"),
        F.sum(F.when(F.col("threat_score") > 0, F.col("n")).otherwise(F.lit(0))).alias(
            "flagged_requests"),
        F.sum("tor").alias("tor_requests"))
    fw = d.firewall_rows(payload=False).where(F.col("datetime").isNotNull())
    fw_day = fw.groupBy("zone", F.to_date("datetime").alias("day")).agg(
        F.count(F.lit(1)).alias("firewall_events"),
        F.count_if(F.col("action") == BLOCK_ACTION).alias("blocked"))
    out = http_day.join(fw_day, ["zone", "day"], "full")
    counts = ["requests", "unique_ips", "flagged_requests", "tor_requests", "firewall_events",
              "blocked"]
    return out.select("zone", "day", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                       for c in counts]).orderBy("zone", "day")


def tor_share_by_zone_hour(spark: SparkSession, root: str) -> DataFrame:
    """Per site and UTC hour: curated HTTP requests, those from Tor exits and
    their share, to spot Tor-driven bursts."""
    d = deployment(spark, root)
    rows = d.http_rows(payload=False).where(F.col("datetime").isNotNull())
    out = rows.groupBy("zone", F.date_trunc("hour", "datetime").alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("clientCountryName") == TOR_COUNTRY_CODE).alias("tor_requests"))
    return (out.withColumn("tor_share", F.col("tor_requests") / F.col("requests"))
            .orderBy("zone", "hour"))


def _per_label_rows(aggregated: DataFrame, fields: list[str]) -> DataFrame:
    """Turn one row of per-label aggregates ``<field>_<i>`` into one row per label."""
    rows = F.array(*[F.struct(F.lit(label).alias("feed"),
                              *[F.col(f"{f}_{i}").alias(f) for f in fields])
                     for i, label in enumerate(SOURCE_LABELS)])
    return aggregated.select(F.explode(rows).alias("r")).select("r.*")


def feed_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per threat source: matched addresses, addresses it alone flags, and
    their curated HTTP and firewall rows (always seven rows)."""
    d = deployment(spark, root)
    http_n = d.http_rows(payload=False).groupBy("clientIP").agg(F.count(F.lit(1)).alias("nh"))
    fw_n = d.firewall_rows(payload=False).groupBy("clientIP").agg(F.count(F.lit(1)).alias("nf"))
    flagged = (d.scores.where(F.col("threat_score") > 0)
               .withColumn("labels", labels_of(F.col("matched_feeds")))
               .join(http_n, "clientIP", "left").join(fw_n, "clientIP", "left"))
    aggs = []
    for i, label in enumerate(SOURCE_LABELS):
        has = F.array_contains("labels", label)
        aggs += [F.count_if(has).alias(f"matched_ips_{i}"),
                 F.count_if(has & (F.col("threat_score") == 1)).alias(f"only_source_ips_{i}"),
                 F.sum(F.when(has, F.coalesce("nh", F.lit(0))).otherwise(0)).alias(
                     f"http_requests_{i}"),
                 F.sum(F.when(has, F.coalesce("nf", F.lit(0))).otherwise(0)).alias(
                     f"firewall_events_{i}")]
    fields = ["matched_ips", "only_source_ips", "http_requests", "firewall_events"]
    out = _per_label_rows(flagged.agg(*aggs), fields)
    return out.select("feed", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                for c in fields])


def feed_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Addresses flagged by both sources of each of the 21 source pairs.

    Counted with one conditional count per pair in a single pass; no
    per-address pairs are generated.
    """
    d = deployment(spark, root)
    flagged = d.scores.where(F.col("threat_score") > 1).withColumn(
        "labels", labels_of(F.col("matched_feeds")))
    pairs = [(a, b) for i, a in enumerate(SOURCE_LABELS) for b in SOURCE_LABELS[i + 1:]]
    aggs = [F.count_if(F.array_contains("labels", a) & F.array_contains("labels", b)).alias(f"p{n}")
            for n, (a, b) in enumerate(pairs)]
    rows = F.array(*[F.struct(F.lit(a).alias("feed_a"), F.lit(b).alias("feed_b"),
                              F.coalesce(F.col(f"p{n}"), F.lit(0)).cast("bigint").alias("shared_ips"))
                     for n, (a, b) in enumerate(pairs)])
    return flagged.agg(*aggs).select(F.explode(rows).alias("r")).select("r.*")


def _paths_in_reach(requests: DataFrame, window: int, bait_path: str) -> DataFrame:
    """Changes in how many distinct paths an address requested during the last ``window``.

    A path counts from a request until ``window`` later; periods that touch are
    one. Requests of a path within one slot as long as the window always touch,
    so only the first and last of each slot are put in order.
    """
    slots = (requests.where(F.col("path").isNotNull())
             .groupBy("ip", "path", F.floor(F.col("at") / window).alias("slot"))
             .agg(F.min("at").alias("lo"), F.max("at").alias("hi")))
    order = Window.partitionBy("ip", "path").orderBy("slot")
    opens = F.coalesce(F.col("lo") > F.lag("hi").over(order) + window, F.lit(True))
    closes = F.coalesce(F.lead("lo").over(order) > F.col("hi") + window, F.lit(True))
    ends = slots.select("ip", "path", "lo", "hi", opens.alias("opens"), closes.alias("closes"))
    change = F.explode(F.array(
        F.struct(F.col("lo").alias("at"), F.col("opens").cast("long").alias("paths")),
        F.struct((F.col("hi") + window + 1).alias("at"), (-F.col("closes").cast("long")).alias("paths"))))
    bait = F.when(F.col("path") == bait_path, F.col("c.paths")).otherwise(F.lit(0))
    return ends.select("ip", "path", change.alias("c")).where("c.paths != 0").select(
        "ip", "c.at", F.lit(0).alias("requests"), "c.paths", bait.alias("bait"))


def incident_prior_requests(spark: SparkSession, root: str,
                            window_hours: int = PRIOR_WINDOW_HOURS,
                            bait_path: str = BAIT_PATH) -> DataFrame:
    """The source's curated HTTP requests during the window before each incident.

    Each request counts from its own time until the window's length later, so
    the requests before an incident are a running sum of such changes at the
    incident's time. The sum runs over the hours of an address and then within
    each hour: work grows with requests plus incidents, never their product.
    """
    if window_hours < 1:
        raise ValueError("window_hours must be at least 1")
    d = deployment(spark, root)
    window = window_hours * 3_600_000_000
    shared_dir(spark)
    # Incidents and the requests of their sources are stored, as several steps below need them.
    inc = (d.incidents_kept().select("timestamp", "src_ip", "token")
           .where(F.col("timestamp").isNotNull()).checkpoint())
    points = inc.select(F.col("src_ip").alias("ip"), F.unix_micros("timestamp").alias("at")).distinct()
    http = d.http_kept().where(F.col("datetime").isNotNull()).join(
        points.select("ip").distinct(), F.col("clientIP") == F.col("ip"), "left_semi")
    requests = (distinct_records(http, HTTP_KEY)
                .groupBy(F.col("clientIP").alias("ip"), F.col("clientRequestPath").alias("path"),
                         F.unix_micros("datetime").alias("at"))
                .agg(F.count(F.lit(1)).alias("n")).checkpoint())
    none = F.lit(0)
    changes = (requests.select("ip", "at", F.col("n").alias("requests"), none.alias("paths"), none.alias("bait"))
               .unionByName(requests.select("ip", (F.col("at") + window + 1).alias("at"),
                                            (-F.col("n")).alias("requests"), none.alias("paths"),
                                            none.alias("bait")))
               .unionByName(_paths_in_reach(requests, window, bait_path))
               .withColumn("asked", F.lit(False))
               .unionByName(points.select("ip", "at", none.alias("requests"), none.alias("paths"),
                                          none.alias("bait"), F.lit(True).alias("asked"))))
    counts = ["requests", "paths", "bait"]
    moments = (changes.groupBy("ip", F.floor(F.col("at") / 3_600_000_000).alias("hour"), "at")
               .agg(*[F.sum(c).alias(c) for c in counts], F.max("asked").alias("asked")))
    earlier = Window.partitionBy("ip").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = (moments.groupBy("ip", "hour").agg(*[F.sum(c).alias(c) for c in counts])
              .select("ip", "hour", *[F.coalesce(F.sum(c).over(earlier), none).alias(f"{c}_before")
                                      for c in counts]))
    within = Window.partitionBy("ip", "hour").orderBy("at")
    answers = (moments.select("ip", "hour", "at", "asked", *[F.sum(c).over(within).alias(c) for c in counts])
               .where("asked").join(before, ["ip", "hour"])
               .select("ip", "at", *[(F.col(c) + F.col(f"{c}_before")).alias(c) for c in counts]))
    return (inc.join(answers, (inc["src_ip"] == answers["ip"])
                     & (F.unix_micros(inc["timestamp"]) == answers["at"]))
            .select("timestamp", "src_ip", "token", F.col("requests").alias("prior_requests"),
                    F.col("paths").alias("prior_paths"), (F.col("bait") > 0).alias("saw_bait")))


def shared_path_clusters(spark: SparkSession, root: str,
                         min_entropy: float = MIN_ENTROPY) -> DataFrame:
    """Addresses linked (directly or through others) by requesting the same
    random-looking path shared by several clients; one row per address."""
    d = deployment(spark, root)
    kept = d.http_kept()
    paths = high_entropy_paths(kept, min_entropy).select("clientRequestPath")
    edges = (kept.join(paths, "clientRequestPath")
             .select(F.col("clientIP").alias("node"), F.col("clientRequestPath").alias("item"))
             .distinct())
    shared = (edges.groupBy("item").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
              .select("item"))
    edges = edges.join(shared, "item", "left_semi")
    labels = connected_components(edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    items = (edges.join(labels, "node").groupBy("component")
             .agg(F.countDistinct("item").alias("shared_paths")))
    return (labels.join(sizes, "component").join(items, "component")
            .select(F.col("node").alias("clientIP"), F.col("component").alias("cluster_id"),
                    "cluster_size", "shared_paths").orderBy("cluster_id", "clientIP"))


# -- reference SQL (DuckDB, tables as views) ------------------------------------------

_FEEDS_SQL = ", ".join(f"'{f}'" for f in ADDRESS_FEEDS)
_UA = ua_sql("user_agent")

INVESTIGATION_SQL = {
    "classify_user_agents": (
        "WITH a AS (SELECT userAgent AS user_agent FROM http_events UNION "
        "SELECT userAgent FROM fw_events) "
        f"SELECT user_agent, {_UA['uaBrowser']} AS browser, {_UA['uaOS']} AS os, "
        f"{_UA['uaDevice']} AS device FROM a"),
    "match_ip_feeds": (
        f"WITH {EXCLUDED_CTE}, u AS (SELECT DISTINCT ip FROM ("
        "SELECT clientIP AS ip FROM fw_events UNION ALL SELECT clientIP FROM http_events "
        "UNION ALL SELECT src_ip FROM incident_records) s WHERE ip IS NOT NULL "
        "AND ip NOT IN (SELECT ip FROM excluded)), "
        "f AS (SELECT DISTINCT feed, trim(entry, ' ') AS ip FROM feed_lines "
        f"WHERE feed IN ({_FEEDS_SQL}) AND NOT regexp_matches(trim(entry, ' '), '^\\s*$')) "
        "SELECT u.ip AS clientIP, f.feed FROM u JOIN f ON f.ip = u.ip"),
}
