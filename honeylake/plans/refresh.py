"""Refresh: bring the published tables up to date with newly arrived records.

Only the new records are curated. Those that repeat a stored record are left out, which is
decided by reading the stored dates that they fall on. Addresses whose score has changed, as
after their first incident, are then looked up in the stored events, and only the dates that
hold some are written again. Other dates keep their files, and new records are
added to them as further parts. The result equals a full rebuild, as long as repeats arrive after
the record they repeat. A changed exclusion list or country table needs a rebuild.
"""

from __future__ import annotations

from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from honeylake import schemas
from honeylake.operators.threat import labels_of, threat_scores, with_threat
from honeylake.plans.curate import Deployment, finish_events, newest_first
from honeylake.plans.ingest import new_run_dir, new_run_id
from honeylake.plans.published import Published, on_dates, part_date, publish, write_events
from honeylake.session import shared_dir

KEYS = {"firewall": schemas.FIREWALL_KEY, "http": schemas.HTTP_KEY}
# A date in more parts than this is written again as one.
MOST_PARTS = 24


def stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_records(rows: DataFrame, events: DataFrame, key: list[str]) -> DataFrame:
    """The distinct records ``rows`` that are not among the stored ``events`` (NULLs equal).

    A record's time is part of its key, so only the stored dates of ``rows`` are read.
    The hash of the key comes first to let the join compare eight bytes instead of long texts.
    """
    dates = [r[0] for r in rows.select(F.to_date("datetime")).distinct().collect()]
    known = on_dates(events, dates).select(F.struct(*key).alias("known"), F.xxhash64(*key).alias("known_hash"))
    equal = [rows[c].eqNullSafe(known["known"][c]) for c in key]
    return rows.join(known, reduce(and_, equal, F.xxhash64(*[rows[c] for c in key]) == known["known_hash"]), "left_anti")


def refreshed_scores(d: Deployment, old: Published, run_dir: str) -> tuple[DataFrame, DataFrame]:
    """Scores of all addresses, old and new, and the old addresses whose score or labels changed."""
    shared_dir(d.spark)
    before = old.table("threat_scores")
    known = before.select("clientIP", F.array_contains(labels_of(F.col("matched_feeds")), schemas.FIRST_PARTY)
                          .alias("is_incident"))
    universe = known.unionByName(d.universe).groupBy("clientIP").agg(F.max("is_incident").alias("is_incident"))
    scores = stored(threat_scores(universe.checkpoint(), d.t.feeds), f"{run_dir}/threat_scores")
    before = before.select(F.col("clientIP").alias("ip"), F.struct("threat_score", "matched_feeds").alias("before"))
    now = F.struct("threat_score", "matched_feeds")
    changed = (scores.join(before, F.col("clientIP") == F.col("ip")).where(now != F.col("before"))
               .select("ip", (F.col("threat_score") != F.col("before.threat_score")).cast("long").alias("rescored")))
    return scores, stored(changed, f"{run_dir}/changed_scores")


def refresh_events(d: Deployment, old: Published, out_root: str, run_dir: str, log: str,
                   scores: DataFrame, changed: DataFrame) -> tuple[list[str], DataFrame]:
    """Add the new records of a log; returns its current parts and the changes by date."""
    columns = schemas.HTTP_COLUMNS if log == "http" else schemas.FIREWALL_COLUMNS
    events, parts = old.table(log), old.marks[log].parts
    arrived = stored(d.http_rows() if log == "http" else d.firewall_rows(), f"{run_dir}/arrived/{log}")
    fresh = stored(new_records(arrived, events, KEYS[log]), f"{run_dir}/new/{log}")
    touched = stored(events.join(changed, F.col("clientIP") == F.col("ip"))
                     .groupBy("event_date").agg(F.sum("rescored").alias("rescored")), f"{run_dir}/rescored/{log}")

    dates = [part_date(part) for part in parts]
    again: set[date | None] = {r.event_date for r in touched.select("event_date").collect()}
    again |= {day for day in dates if dates.count(day) > MOST_PARTS}
    rows = finish_events(d.enrich(fresh, scores=scores), columns)
    if again:
        held = with_threat(on_dates(events, again).drop("threat_score", "matched_feeds"), scores, "clientIP")
        rows = rows.unionByName(held)
    written = write_events(rows, out_root, log, run_dir.rsplit("/", 1)[-1])
    changes = (fresh.groupBy(F.to_date("datetime").alias("event_date")).agg(F.count("*").alias("inserted"))
               .unionByName(touched, allowMissingColumns=True))
    return [part for part in parts if part_date(part) not in again] + written, changes


def refresh(d: Deployment, out_root: str, run_id: str | None = None) -> DataFrame:
    """Publish the tables of ``out_root`` with the records of ``d`` added.

    ``d`` holds the logs and incidents that arrived since the last run, and the
    current feeds and lists. One row for each table and date that changed: ``inserted``
    records, and ``rescored`` ones that were there and now have another threat score.
    """
    spark, run_id = d.spark, run_id or new_run_id()
    old, run_dir = Published(spark, out_root), new_run_dir(out_root, run_id)
    scores, changed = refreshed_scores(d, old, run_dir)
    parts, changes = {}, []
    for log in KEYS:
        parts[log], found = refresh_events(d, old, out_root, run_dir, log, scores, changed)
        changes.append(found.withColumn("table_name", F.lit(log)))

    before, new = old.table("incidents"), stored(d.curated_incidents(scores), f"{run_dir}/new/incidents")
    held = with_threat(before.drop("threat_score", "matched_feeds"), scores, "src_ip").select(*before.columns)
    newest_first(held.unionByName(new)).write.parquet(f"{run_dir}/incidents")
    day = F.to_date("timestamp").alias("event_date")
    changes.append(new.select(day, F.lit(1).alias("inserted"), F.lit("incidents").alias("table_name")))
    changes.append(before.join(changed, F.col("src_ip") == F.col("ip"))
                   .select(day, "rescored", F.lit("incidents").alias("table_name")))

    total = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), changes)
    report = stored(
        total.groupBy("table_name", "event_date")
        .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("inserted", "rescored")])
        .where("inserted > 0 OR rescored > 0"), f"{run_dir}/changes")
    publish(spark, out_root, run_id, run_dir,
            {"threat_scores": f"{run_dir}/threat_scores", "incidents": f"{run_dir}/incidents"}, parts)
    return report
