"""Archive maintenance: backfill fresh firewall events and scrub excluded
addresses, as Spark jobs over the archive layout of ``sources.archive``.

Both jobs first stage what they will write in a run folder and only then
replace archive partitions from the staged copy. A rerun with the same run
folder resumes from the staged copy, so a stop between the two steps never
loses rows, and a finished run is recorded so it is not applied twice.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from honeylake import schemas
from honeylake.operators.exclusion import drop_excluded, excluded_addresses, is_excluded
from honeylake.plans.sql_common import EXCLUDED_CTE
from honeylake.sources import archive
from honeylake.sources.fs import job_done
from honeylake.sources.tables import LogTables
from honeylake.session import new_work_path

# Backfill defaults: the instant the backfill runs as of, the look-back and the per-zone,
# per-hour event cap of the fetch.
BACKFILL_NOW = datetime(2026, 11, 30, 12, 30, 0, tzinfo=timezone.utc)
BACKFILL_DAYS = 14
BACKFILL_CAP = 10000
# Spreads one (zone, hour) over this many sub-groups before the final cap,
# so a burst hour is ranked in several tasks; each keeps at most ``cap``.
CAP_SALTS = 16
FIREWALL_FILE = r"^firewall/(\d{4}-\d{2}-\d{2})/(\d{2})\.json$"


def backfill_window(now: datetime, days: int) -> tuple[datetime, datetime]:
    """[midnight UTC ``days`` days before now, start of now's hour)."""
    now = now.astimezone(timezone.utc)
    start = (now - timedelta(days=days)).replace(hour=0, minute=0, second=0, microsecond=0)
    end = now.replace(minute=0, second=0, microsecond=0)
    return start, end


def _ts(value: datetime):
    """A UTC instant as a timestamp literal."""
    return F.to_timestamp(F.lit(value.astimezone(timezone.utc).strftime("%Y-%m-%d %H:%M:%S")))


def prepare_backfill_events(fetched: DataFrame, zones: DataFrame, excluded: DataFrame,
                            now: datetime = BACKFILL_NOW, days: int = BACKFILL_DAYS,
                            cap: int | None = BACKFILL_CAP) -> DataFrame:
    """Fresh events for a backfill: complete hours of the window, the ``cap``
    newest per zone and hour (all for a ``cap`` of None), zone-tagged, then excluded addresses removed
    (events without an address stay)."""
    start, end = backfill_window(now, days)
    rows = fetched.where((F.col("datetime") >= _ts(start)) & (F.col("datetime") < _ts(end)))
    named = zones.select("zone_id", F.col("name").alias("zone"))
    rows = rows.join(named, "zone_id").withColumn("__slot", F.date_trunc("hour", "datetime"))
    order = [F.desc("datetime"), F.asc_nulls_last("rayName"), F.asc_nulls_last("clientIP")]
    capped = rows if cap is None else _newest(rows, order, cap)
    kept = drop_excluded(capped, excluded, "clientIP", keep_null=True)
    return kept.select("zone", *schemas.FETCHED_FIELDS,
                       F.date_format("__slot", "yyyy-MM-dd").alias("slot_date"),
                       F.date_format("__slot", "HH").alias("slot_hour"))


def _newest(rows: DataFrame, order: list[Column], cap: int) -> DataFrame:
    """The first ``cap`` rows of each zone and hour."""
    salted = rows.withColumn("__salt", F.pmod(F.xxhash64("rayName", "clientIP", "datetime"),
                                              F.lit(CAP_SALTS)))
    part = salted.withColumn("__r", F.row_number().over(
        Window.partitionBy("zone", "__slot", "__salt").orderBy(*order))).where(F.col("__r") <= cap)
    return part.withColumn("__r", F.row_number().over(
        Window.partitionBy("zone", "__slot").orderBy(*order))).where(F.col("__r") <= cap)


def with_archive_slot(archived: DataFrame) -> DataFrame:
    """slot_date and slot_hour from a firewall archive file name."""
    f = F.col("source_file")
    return archived.withColumns({
        "slot_date": F.when(f.rlike(FIREWALL_FILE), F.regexp_extract(f, FIREWALL_FILE, 1)),
        "slot_hour": F.when(f.rlike(FIREWALL_FILE), F.regexp_extract(f, FIREWALL_FILE, 2)),
    })


def fresh_as_archive(fresh: DataFrame, now: datetime) -> DataFrame:
    """Fresh rows with their archive file name and the backfill's receive time."""
    return fresh.withColumns({
        "source_file": F.concat(F.lit("firewall/"), "slot_date", F.lit("/"), "slot_hour",
                                F.lit(".json")),
        "received_at": _ts(now),
    })


def merge_backfill(archived: DataFrame, fresh: DataFrame, now: datetime) -> DataFrame:
    """Archive rows of slots without fresh events, plus every fresh event."""
    slotted = with_archive_slot(archived)
    slots = fresh.select("slot_date", "slot_hour", "zone").distinct()
    kept = slotted.join(slots, ["slot_date", "slot_hour", "zone"], "left_anti")
    cols = schemas.FIREWALL_COLUMNS + ["slot_date", "slot_hour"]
    return kept.select(*cols).unionByName(fresh_as_archive(fresh, now).select(*cols))


def _replace_files(spark: SparkSession, archive_root: str, run_dir: str, columns: list[str]) -> None:
    """Write the affected archive files of a run anew from its staged records."""
    staged, affected = (spark.read.parquet(f"{run_dir}/{name}") for name in ("staged", "affected"))
    emptied = affected.join(staged.select("source_file").distinct(), "source_file", "left_anti")
    archive.write_files(staged, emptied, archive_root, columns)


def apply_backfill_to_archive(spark: SparkSession, archive_root: str, fresh: DataFrame,
                              now: datetime, run_dir: str) -> None:
    """Rewrite the archive files of every slot that has fresh events.

    A rewritten file keeps its rows of other sites' slots unchanged and takes
    the fresh events of its own; files of other slots are not written.
    """
    if job_done(spark, f"{run_dir}/applied"):
        return
    staged = f"{run_dir}/staged"
    if not job_done(spark, staged):
        current = archive.read_archive(spark, archive_root, schemas.FIREWALL_SCHEMA)
        slotted = with_archive_slot(current)
        slots = fresh.select("slot_date", "slot_hour", "zone").distinct()
        incoming = fresh_as_archive(fresh, now)
        (slotted.join(slots, ["slot_date", "slot_hour", "zone"], "left_semi").select("source_file")
         .unionByName(incoming.select("source_file")).distinct().write.mode("overwrite").parquet(f"{run_dir}/affected"))
        touched = spark.read.parquet(f"{run_dir}/affected")
        keep = (slotted.join(touched, "source_file", "left_semi")
                .join(slots, ["slot_date", "slot_hour", "zone"], "left_anti"))
        rows = keep.select(*schemas.FIREWALL_COLUMNS).unionByName(
            incoming.select(*schemas.FIREWALL_COLUMNS))
        rows.write.mode("overwrite").parquet(staged, compression="zstd")
    _replace_files(spark, archive_root, run_dir, schemas.FIREWALL_COLUMNS)
    spark.createDataFrame([(run_dir,)], "run string").write.mode("overwrite").parquet(
        f"{run_dir}/applied")


def scrub_archive_files(spark: SparkSession, archive_root: str, schema, excluded: DataFrame,
                        run_dir: str) -> None:
    """Rewrite only the archive files that hold excluded addresses.

    Rows without an address stay; files left empty get the empty marker;
    files without excluded rows are not written.
    """
    if job_done(spark, f"{run_dir}/applied"):
        return
    staged = f"{run_dir}/staged"
    if not job_done(spark, staged):
        current = archive.read_archive(spark, archive_root, schema)
        marked = is_excluded(current, excluded, "clientIP", "__x")
        # Stored, so that its size is known: while it is small, records are not shuffled to be compared with it.
        marked.where("__x").select("source_file").distinct().write.mode("overwrite").parquet(f"{run_dir}/affected")
        affected = spark.read.parquet(f"{run_dir}/affected")
        kept = marked.where(~F.col("__x")).join(affected, "source_file", "left_semi")
        kept.select(*schema.fieldNames()).write.mode("overwrite").parquet(staged, compression="zstd")
    _replace_files(spark, archive_root, run_dir, schema.fieldNames())
    spark.createDataFrame([(run_dir,)], "run string").write.mode("overwrite").parquet(
        f"{run_dir}/applied")


def scrub_counts(events: DataFrame, excluded: DataFrame) -> DataFrame:
    """Per archive file: excluded rows, other rows and whether it would change."""
    marked = is_excluded(events, excluded, "clientIP", "__x")
    return (marked.groupBy("source_file")
            .agg(F.count_if("__x").alias("removed"), F.count_if(~F.col("__x")).alias("kept"))
            .withColumn("changed", F.col("removed") > 0))


# -- queries over one tables folder -------------------------------------------------

def prepare_backfill(spark: SparkSession, root: str, now: datetime = BACKFILL_NOW,
                     days: int = BACKFILL_DAYS, cap: int | None = BACKFILL_CAP) -> DataFrame:
    """Fetched firewall events selected for a backfill."""
    t = LogTables(spark, root)
    return prepare_backfill_events(t.fetched, t.zones, excluded_addresses(t.exclusions),
                                   now, days, cap)


def backfill_report(spark: SparkSession, root: str, now: datetime = BACKFILL_NOW,
                    days: int = BACKFILL_DAYS, cap: int | None = BACKFILL_CAP) -> DataFrame:
    """Dry run: fresh events per hour slot of the window and whether it would be written."""
    start, end = backfill_window(now, days)
    n_slots = int((end - start).total_seconds() // 3600)
    grid = spark.range(n_slots).select(
        (_ts(start) + F.make_dt_interval(hours=F.col("id").cast("int"))).alias("__slot"))
    grid = grid.select(F.date_format("__slot", "yyyy-MM-dd").alias("slot_date"),
                       F.date_format("__slot", "HH").alias("slot_hour"))
    counts = (prepare_backfill(spark, root, now, days, cap)
              .groupBy("slot_date", "slot_hour").agg(F.count(F.lit(1)).alias("events")))
    out = grid.join(counts, ["slot_date", "slot_hour"], "left")
    out = out.withColumn("events", F.coalesce("events", F.lit(0)).cast("bigint"))
    return out.withColumn("written", F.col("events") > 0).orderBy("slot_date", "slot_hour")


def apply_backfill(spark: SparkSession, root: str, now: datetime = BACKFILL_NOW,
                   days: int = BACKFILL_DAYS, cap: int | None = BACKFILL_CAP) -> DataFrame:
    """Import the firewall log into an archive, backfill it, and read it back.

    The archive and run folders are created under the session's shared
    folder; the result carries each row's slot date and hour.
    """
    t = LogTables(spark, root)
    archive_root = new_work_path(spark, "firewall-archive")
    archive.import_archive(t.firewall, archive_root, schemas.FIREWALL_COLUMNS)
    fresh = prepare_backfill(spark, root, now, days, cap)
    apply_backfill_to_archive(spark, archive_root, fresh, now, new_work_path(spark, "backfill-run"))
    stored = archive.read_archive(spark, archive_root, schemas.FIREWALL_SCHEMA)
    return with_archive_slot(stored)


def scrub_report(spark: SparkSession, root: str) -> DataFrame:
    """Dry run of a firewall scrub: excluded and kept rows per archive file."""
    t = LogTables(spark, root)
    return scrub_counts(t.firewall, excluded_addresses(t.exclusions)).orderBy("source_file")


def _scrub(spark: SparkSession, root: str, log: str) -> DataFrame:
    t = LogTables(spark, root)
    events, schema, columns = ((t.firewall, schemas.FIREWALL_SCHEMA, schemas.FIREWALL_COLUMNS)
                               if log == "firewall" else
                               (t.http, schemas.HTTP_SCHEMA, schemas.HTTP_COLUMNS))
    archive_root = new_work_path(spark, f"{log}-archive")
    archive.import_archive(events, archive_root, columns)
    scrub_archive_files(spark, archive_root, schema, excluded_addresses(t.exclusions),
                        new_work_path(spark, "scrub-run"))
    return archive.read_archive(spark, archive_root, schema)


def scrub_archive(spark: SparkSession, root: str) -> DataFrame:
    """Import the firewall log into an archive, scrub it, and read it back."""
    return _scrub(spark, root, "firewall")


def scrub_http_archive(spark: SparkSession, root: str) -> DataFrame:
    """Import the HTTP log into an archive, scrub it, and read it back."""
    return _scrub(spark, root, "http")


# -- reference SQL (DuckDB, tables as views) ------------------------------------------

_FETCHED_SQL = ", ".join(schemas.FETCHED_FIELDS)
_WINDOW_SQL = ("datetime >= TIMESTAMPTZ '2026-11-16 00:00:00+00' "
               "AND datetime < TIMESTAMPTZ '2026-11-30 12:00:00+00'")
PREPARE_BACKFILL_SQL = (
    f"WITH {EXCLUDED_CTE}, w AS (SELECT z.name AS zone, f.*, date_trunc('hour', f.datetime) AS slot, "
    "row_number() OVER (PARTITION BY z.name, date_trunc('hour', f.datetime) "
    "ORDER BY f.datetime DESC) AS rn FROM fetched_events f JOIN zones z ON z.zone_id = f.zone_id "
    f"WHERE {_WINDOW_SQL}) "
    f"SELECT zone, {_FETCHED_SQL}, strftime(slot, '%Y-%m-%d') AS slot_date, "
    f"strftime(slot, '%H') AS slot_hour FROM w WHERE rn <= {BACKFILL_CAP} "
    "AND (clientIP IS NULL OR clientIP NOT IN (SELECT ip FROM excluded))")

MAINTENANCE_SQL = {
    "prepare_backfill": PREPARE_BACKFILL_SQL,
    "backfill_report": (
        f"WITH p AS ({PREPARE_BACKFILL_SQL}), "
        "g AS (SELECT strftime(s, '%Y-%m-%d') AS slot_date, strftime(s, '%H') AS slot_hour "
        "FROM unnest(generate_series(TIMESTAMP '2026-11-16 00:00:00', "
        "TIMESTAMP '2026-11-30 11:00:00', INTERVAL 1 HOUR)) AS t(s)), "
        "c AS (SELECT slot_date, slot_hour, count(*) AS n FROM p GROUP BY 1, 2) "
        "SELECT g.slot_date, g.slot_hour, coalesce(c.n, 0) AS events, coalesce(c.n, 0) > 0 "
        "AS written FROM g LEFT JOIN c USING (slot_date, slot_hour) ORDER BY 1, 2"),
    "scrub_report": (
        f"WITH {EXCLUDED_CTE}, m AS (SELECT source_file, "
        "coalesce(clientIP IN (SELECT ip FROM excluded), false) AS x FROM fw_events) "
        "SELECT source_file, count(*) FILTER (WHERE x) AS removed, "
        "count(*) FILTER (WHERE NOT x) AS kept, count(*) FILTER (WHERE x) > 0 AS changed "
        "FROM m GROUP BY 1 ORDER BY 1"),
}
