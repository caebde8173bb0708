"""The compacted archive holds the same records in even files, and is read by period."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from honeylake.plans import compaction
from honeylake.sources.tables import LogTables
from tests.compare import spark_rows


def test_even_files_in_time_order(spark, sf0001, scratch):
    tables = LogTables(spark, sf0001)
    # Half of all records fall on one second.
    hot = tables.http.withColumn("datetime", F.lit("2026-11-20 10:00:00").cast("timestamp"))
    archive = {"http": tables.http.unionByName(hot), "firewall": tables.firewall}
    files = [r.asDict() for r in compaction.compact_archive(archive, scratch, 700).orderBy("log", "file_no").collect()]
    for log, rows in archive.items():
        assert spark_rows(compaction.read_compacted(spark, scratch, log)) == spark_rows(rows)
        times = sorted((r.datetime for r in rows.select("datetime").collect()), key=lambda t: (t is None, t or 0))
        wanted = []
        for i in range(0, len(times), 700):
            known = [t for t in times[i:i + 700] if t]
            wanted.append({"log": log, "file_no": i // 700 + 1, "records": len(times[i:i + 700]),
                           "first_event": known[0] if known else None, "last_event": known[-1] if known else None})
        assert [f for f in files if f["log"] == log] == wanted
    again = {log: compaction.read_compacted(spark, scratch, log) for log in archive}
    assert spark_rows(compaction.compact_archive(again, scratch, 700)) == \
        spark_rows(spark.createDataFrame(files, "log string, file_no long, records long, first_event timestamp, "
                                                "last_event timestamp"))

    day = [datetime(2026, 11, 12), datetime(2026, 11, 13)]
    part = compaction.read_compacted(spark, scratch, "firewall", *day)
    assert spark_rows(part) == spark_rows(tables.firewall.where(
        "datetime >= timestamp '2026-11-12' AND datetime < timestamp '2026-11-13'"))
    assert len(part.inputFiles()) >= 1 and "file_no" in part._jdf.queryExecution().executedPlan().toString()


def test_a_lost_record_stops_the_switch(spark, sf0001, scratch, monkeypatch):
    rows = LogTables(spark, sf0001).firewall
    compaction.compact_archive({"firewall": rows}, scratch, 500)
    numbered = compaction.number_in_order
    monkeypatch.setattr(compaction, "number_in_order", lambda *a: numbered(*a).where("position != 3"))
    with pytest.raises(RuntimeError, match="not published"):
        compaction.compact_archive({"firewall": rows}, scratch, 500)
    assert compaction.read_compacted(spark, scratch, "firewall").count() == rows.count()
