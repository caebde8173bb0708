"""Backfill and scrub on the archive layout: results, reruns and emptied files."""

from pathlib import Path

from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from honeylake import schemas
from honeylake.operators.exclusion import excluded_addresses, exclusion_from_text
from honeylake.plans import maintenance as M
from honeylake.sources import archive
from honeylake.sources.tables import LogTables
from tests.compare import spark_rows


def test_scrub_keeps_null_addresses_and_is_idempotent(spark, sf0001, scratch):
    t = LogTables(spark, sf0001)
    root = f"{scratch}/archive"
    archive.import_archive(t.firewall, root, schemas.FIREWALL_COLUMNS)
    x = excluded_addresses(t.exclusions)
    M.scrub_archive_files(spark, root, schemas.FIREWALL_SCHEMA, x, f"{scratch}/run1")
    once = spark_rows(archive.read_archive(spark, root, schemas.FIREWALL_SCHEMA))
    want = t.firewall.join(x, t.firewall["clientIP"] == x["excluded_ip"], "left_anti")
    assert once == spark_rows(want)
    M.scrub_archive_files(spark, root, schemas.FIREWALL_SCHEMA, x, f"{scratch}/run2")
    assert spark_rows(archive.read_archive(spark, root, schemas.FIREWALL_SCHEMA)) == spark_rows(want)


def test_scrub_empties_a_file_without_old_rows(spark, scratch):
    # Made-up addresses for the test.
    rows = [("shop.example", "10.0.0.1", "firewall/2026-11-01/00.json"),
            ("shop.example", "10.0.0.1", "firewall/2026-11-01/00.json"),
            ("shop.example", "10.0.0.2", "firewall/2026-11-01/01.json"),
            ("shop.example", None, "firewall/2026-11-01/01.json")]
    df = spark.createDataFrame(rows, "zone string, clientIP string, source_file string")
    for c in schemas.FIREWALL_SCHEMA.fields:
        if c.name not in df.columns:
            df = df.withColumn(c.name, F.lit(None).cast(c.dataType))
    df = df.select(*schemas.FIREWALL_COLUMNS)
    root = f"{scratch}/archive"
    archive.import_archive(df, root, schemas.FIREWALL_COLUMNS)
    M.scrub_archive_files(spark, root, schemas.FIREWALL_SCHEMA,
                          exclusion_from_text(spark, " 10.0.0.1 , 10.0.0.2,,"), f"{scratch}/run")
    left = archive.read_archive(spark, root, schemas.FIREWALL_SCHEMA).collect()
    assert [(r.clientIP, r.source_file) for r in left] == [(None, "firewall/2026-11-01/01.json")]


def test_backfill_stored_equals_merge_and_reruns(spark, sf0001, scratch):
    t = LogTables(spark, sf0001)
    root = f"{scratch}/archive"
    archive.import_archive(t.firewall, root, schemas.FIREWALL_COLUMNS)
    fresh = M.prepare_backfill(spark, sf0001)
    want = M.merge_backfill(t.firewall, fresh, M.BACKFILL_NOW)
    M.apply_backfill_to_archive(spark, root, fresh, M.BACKFILL_NOW, f"{scratch}/run1")
    got = M.with_archive_slot(archive.read_archive(spark, root, schemas.FIREWALL_SCHEMA))
    got_rows = spark_rows(got)
    assert got_rows == spark_rows(want.select(*got.columns))
    M.apply_backfill_to_archive(spark, root, fresh, M.BACKFILL_NOW, f"{scratch}/run2")
    again = M.with_archive_slot(archive.read_archive(spark, root, schemas.FIREWALL_SCHEMA))
    assert spark_rows(again) == got_rows


def test_prepare_backfill_caps_newest_per_zone_hour(spark, sf0001):
    full = M.prepare_backfill(spark, sf0001, cap=10 ** 9)
    capped = M.prepare_backfill(spark, sf0001, cap=2)
    per_slot = capped.groupBy("zone", "slot_date", "slot_hour").count()
    assert per_slot.where("count > 2").count() == 0
    assert capped.where(F.col("datetime") < M._ts(M.backfill_window(M.BACKFILL_NOW, 14)[0])).count() == 0
    assert full.count() >= capped.count()


def test_backfill_report_has_every_slot(spark, sf0001):
    rows = M.backfill_report(spark, sf0001).collect()
    assert len(rows) == 348
    assert rows[0].slot_date == "2026-11-16" and rows[0].slot_hour == "00"
    assert rows[-1].slot_date == "2026-11-30" and rows[-1].slot_hour == "11"
    assert all(r.written == (r.events > 0) for r in rows)


def test_archive_takes_far_less_space_than_its_text(spark, scratch):
    # Made-up requests for the test.
    rows = spark.range(4000).selectExpr("'shop.example' AS zone", "concat('192.0.2.', id % 200) AS clientIP",
                                        "'firewall/2026-11-01/00.json' AS source_file")
    for c in schemas.FIREWALL_SCHEMA.fields:
        if c.name not in rows.columns:
            rows = rows.withColumn(c.name, F.lit("7").try_cast(c.dataType))
    rows = rows.select(*schemas.FIREWALL_COLUMNS)
    text = archive.archive_lines(rows, schemas.FIREWALL_COLUMNS).agg(F.sum(F.length("value"))).first()[0]
    archive.import_archive(rows, f"{scratch}/archive", schemas.FIREWALL_COLUMNS)
    M.scrub_archive_files(spark, f"{scratch}/archive", schemas.FIREWALL_SCHEMA,
                          exclusion_from_text(spark, "192.0.2.7"), f"{scratch}/run")
    for folder in ("archive", "run"):
        size = sum(f.stat().st_size for f in Path(scratch, folder).rglob("*") if f.is_file())
        assert size < text / 5
    assert archive.read_archive(spark, f"{scratch}/archive", schemas.FIREWALL_SCHEMA).count() == 3980


def test_records_replace_the_files_they_name_and_others_stay(spark, scratch):
    schema = StructType([StructField("clientIP", StringType()), StructField("source_file", StringType())])
    rows = spark.createDataFrame([(f"192.0.2.{i}", f"file{i % 3}") for i in range(9)], schema)
    archive.import_archive(rows, f"{scratch}/archive", schema.names)
    archive.write_files(spark.createDataFrame([("198.51.100.1", "file0")] * 2, schema),
                        spark.createDataFrame([("file1",)], "source_file string"), f"{scratch}/archive", schema.names)
    got = sorted(map(tuple, archive.read_archive(spark, f"{scratch}/archive", schema).collect()))
    assert got == [("192.0.2.2", "file2"), ("192.0.2.5", "file2"), ("192.0.2.8", "file2")] + [("198.51.100.1", "file0")] * 2
