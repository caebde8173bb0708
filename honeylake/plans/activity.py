"""Client behaviour over time and the accounting of delivered records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from honeylake import schemas
from honeylake.operators.exclusion import is_excluded
from honeylake.operators.incidents import flatten_incidents
from honeylake.operators.networks import smallest_networks
from honeylake.operators.threat import with_threat
from honeylake.plans.curate import deployment
from honeylake.plans.sql_common import EXCLUDED_CTE, FIREWALL_KEY_SQL, HTTP_KEY_SQL

SESSION_GAP_MINUTES = 30
PROBE_WINDOW_HOURS = 1
SPIKE_FACTOR = 3
HISTORY_DAYS = 7


def split_sessions(requests: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Sessions of (clientIP, datetime, zone, clientRequestPath) rows, split at longer pauses.

    Requests of an address within one slot as long as the gap always share a
    session. So only the first and last time of each slot are put in order,
    which keeps the ordered rows of a busy address few.
    """
    gap = gap_minutes * 60_000_000
    slots = (requests.withColumn("slot", F.floor(F.unix_micros("datetime") / gap))
             .groupBy("clientIP", "slot", "zone", "clientRequestPath")
             .agg(F.count(F.lit(1)).alias("n"), F.min("datetime").alias("first"),
                  F.max("datetime").alias("last")))
    times = slots.groupBy("clientIP", "slot").agg(F.min("first").alias("first"),
                                                  F.max("last").alias("last"))
    order = Window.partitionBy("clientIP").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order))
    starts = times.withColumn("start", F.when(F.coalesce(pause > gap, F.lit(True)), F.col("first")))
    starts = starts.select("clientIP", "slot", F.last("start", ignorenulls=True).over(order)
                           .alias("session_start"))
    return (slots.join(starts, ["clientIP", "slot"]).groupBy("clientIP", "session_start")
            .agg(F.max("last").alias("session_end"), F.sum("n").alias("requests"),
                 F.countDistinct("zone").alias("zones"),
                 F.countDistinct("clientRequestPath").alias("paths")))


def client_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Visits of every client address with length, breadth and threat score,
    to tell scans from browsing."""
    d = deployment(spark, root)
    requests = d.http_rows(payload=False).where(F.col("datetime").isNotNull())
    return with_threat(split_sessions(requests), d.http_scores, "clientIP").select(
        "clientIP", "session_start", "session_end", "requests", "zones", "paths", "threat_score")


def path_probe_sequences(spark: SparkSession, root: str,
                         window_hours: int = PROBE_WINDOW_HOURS) -> DataFrame:
    """The distinct paths that each attacker requested shortly before its first
    incident, in order; one row with step 0 if there were none.

    Repeated deliveries cannot change a path's first request, so the requests
    need no de-duplication.
    """
    d = deployment(spark, root)
    attackers = (d.incidents_kept().groupBy("src_ip").agg(F.min("timestamp").alias("first_incident"))
                 .where(F.col("first_incident").isNotNull()))
    before = F.col("first_incident") - F.expr(f"INTERVAL {int(window_hours)} HOURS")
    requests = d.t.http.where(F.col("clientRequestPath").isNotNull()).select(
        F.col("clientIP").alias("src_ip"), "datetime", F.col("clientRequestPath").alias("path"))
    probes = (requests.join(attackers, "src_ip")
              .where(F.col("datetime").between(before, F.col("first_incident")))
              .groupBy("src_ip", "path").agg(F.min("datetime").alias("requested_at")))
    order = Window.partitionBy("src_ip").orderBy("requested_at", "path")
    steps = probes.withColumn("step", F.row_number().over(order))
    return attackers.join(steps, "src_ip", "left").select(
        "src_ip", "first_incident", F.coalesce("step", F.lit(0)).alias("step"), "path", "requested_at")


def firewall_spikes(spark: SparkSession, root: str, factor: int = SPIKE_FACTOR) -> DataFrame:
    """Firewall events per site and hour next to the median of the same hour on
    the seven days before, marking bursts."""
    rows = deployment(spark, root).firewall_rows(payload=False).where(F.col("datetime").isNotNull())
    hours = (rows.groupBy("zone", F.date_trunc("hour", "datetime").alias("hour"))
             .agg(F.count(F.lit(1)).alias("events"))
             .withColumn("day", F.datediff("hour", F.lit("1970-01-01"))))
    week = (Window.partitionBy("zone", F.hour("hour")).orderBy("day")
            .rangeBetween(-HISTORY_DAYS, -1))
    # Hours without events are missing from the list and count as 0, the smallest value.
    past = F.sort_array(F.collect_list("events").over(week), asc=False)
    usual = F.coalesce(F.get(past, F.lit(HISTORY_DAYS // 2)), F.lit(0))
    complete = F.col("hour") >= (F.min("hour").over(Window.partitionBy("zone"))
                                 + F.expr(f"INTERVAL {HISTORY_DAYS} DAYS"))
    return hours.withColumn("usual", usual).select(
        "zone", "hour", "events", "usual",
        (complete & (F.col("events") > factor * F.greatest("usual", F.lit(1)))).alias("spike"))


def firewall_blocklist(spark: SparkSession, root: str) -> DataFrame:
    """All flagged addresses as the shortest exact list of networks, for an edge
    firewall whose lists hold few entries."""
    return smallest_networks(deployment(spark, root).scores.where(F.col("threat_score") > 0))


def _account(records: DataFrame, excluded: DataFrame, ip_col: str, log: str, zone: Column,
             day: Column, curated: Column) -> DataFrame:
    """Sums over rows that stand for ``n`` equal records, ``curated`` of which are kept."""
    marked = is_excluded(records, excluded, ip_col, "listed")
    no_address = F.col(ip_col).isNull()
    kept = ~no_address & ~F.col("listed")

    def total(condition: Column, value: Column) -> Column:
        return F.sum(F.when(condition, value).otherwise(F.lit(0))).cast("bigint")

    return (marked.groupBy(zone.alias("zone"), day.alias("day"))
            .agg(F.sum("n").cast("bigint").alias("delivered"), total(no_address, F.col("n")).alias("no_address"),
                 total(F.col("listed"), F.col("n")).alias("excluded"),
                 total(kept, F.col("n") - curated).alias("repeated"), total(kept, curated).alias("curated"))
            .select(F.lit(log).alias("log"), "*"))


def ingest_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Where every delivered record went, per log, site and day: curated, excluded,
    without address or dropped as a repeat."""
    d = deployment(spark, root)
    parts = []
    for log, table, key in (("http", d.t.http, schemas.HTTP_KEY),
                            ("firewall", d.t.firewall, schemas.FIREWALL_KEY)):
        copies = table.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
        parts.append(_account(copies, d.excluded, "clientIP", log, F.col("zone"),
                              F.to_date("datetime"), F.lit(1)))
    alerts = flatten_incidents(d.t.incidents).withColumn("n", F.lit(1))
    parts.append(_account(alerts, d.excluded, "src_ip", "incidents", F.lit(None).cast("string"),
                          F.to_date("timestamp"), F.lit(1)))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# -- reference SQL (DuckDB, tables as views) ------------------------------------------

def _account_sql(log: str, table: str, key: str) -> str:
    kept = "clientIP IS NOT NULL AND clientIP NOT IN (SELECT ip FROM excluded)"
    return (f"SELECT '{log}' AS log, zone, CAST(datetime AS DATE) AS day, count(*) AS delivered, "
            "count(*) FILTER (clientIP IS NULL) AS no_address, "
            "count(*) FILTER (clientIP IN (SELECT ip FROM excluded)) AS excluded, "
            f"count(*) FILTER ({kept}) - count(DISTINCT row({key})) FILTER ({kept}) AS repeated, "
            f"count(DISTINCT row({key})) FILTER ({kept}) AS curated FROM {table} GROUP BY ALL")


_INCIDENT_TIME = "try_strptime(time, '%Y-%m-%d %H:%M:%S (UTC)')"

ACTIVITY_SQL = {
    "path_probe_sequences": (
        f"WITH {EXCLUDED_CTE}, attackers AS (SELECT src_ip, min({_INCIDENT_TIME}) AS first_incident "
        "FROM incident_records WHERE src_ip NOT IN (SELECT ip FROM excluded) GROUP BY src_ip), "
        "probes AS (SELECT src_ip, clientRequestPath AS path, min(datetime) AS requested_at "
        "FROM attackers JOIN http_events ON clientIP = src_ip AND datetime BETWEEN "
        "first_incident - INTERVAL 1 HOUR AND first_incident "
        "WHERE clientRequestPath IS NOT NULL GROUP BY ALL) "
        "SELECT a.src_ip, first_incident, CASE WHEN path IS NULL THEN 0 ELSE row_number() OVER "
        "(PARTITION BY a.src_ip ORDER BY requested_at, path) END AS step, path, requested_at "
        "FROM attackers a LEFT JOIN probes p ON a.src_ip = p.src_ip WHERE first_incident IS NOT NULL"),
    "firewall_spikes": (
        f"WITH {EXCLUDED_CTE}, kept AS (SELECT DISTINCT {FIREWALL_KEY_SQL} FROM fw_events "
        "WHERE datetime IS NOT NULL AND clientIP NOT IN (SELECT ip FROM excluded)), "
        "hours AS (SELECT zone, date_trunc('hour', datetime) AS hour, count(*) AS events "
        "FROM kept GROUP BY ALL), "
        "levels AS (SELECT h.zone, h.hour, h.events, CAST(median(coalesce(p.events, 0)) AS BIGINT) "
        "AS usual FROM hours h CROSS JOIN range(1, 8) AS back(days) LEFT JOIN hours p "
        "ON p.zone = h.zone AND p.hour = h.hour - to_days(CAST(days AS INTEGER)) GROUP BY ALL) "
        "SELECT zone, hour, events, usual, events > 3 * greatest(usual, 1) AND "
        "hour >= min(hour) OVER (PARTITION BY zone) + INTERVAL 7 DAY AS spike FROM levels"),
    "ingest_reconciliation": (
        f"WITH {EXCLUDED_CTE} {_account_sql('http', 'http_events', HTTP_KEY_SQL)} UNION ALL "
        f"{_account_sql('firewall', 'fw_events', FIREWALL_KEY_SQL)} UNION ALL "
        f"SELECT 'incidents', NULL, CAST({_INCIDENT_TIME} AS DATE) AS day, count(*), "
        "count(*) FILTER (src_ip IS NULL), count(*) FILTER (src_ip IN (SELECT ip FROM excluded)), 0, "
        "count(*) FILTER (src_ip NOT IN (SELECT ip FROM excluded)) FROM incident_records GROUP BY day"),
}
