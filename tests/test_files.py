"""Raw JSON, CSV and text inputs give the same curated rows as the tables."""

import json
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from honeylake import schemas
from honeylake.operators.exclusion import drop_excluded, excluded_addresses
from honeylake.plans.curate import Deployment
from honeylake.sources.files import (RawInputs, read_countries, read_event_logs, read_feed_files,
                                     read_incidents)
from honeylake.sources.tables import LogTables
from tests.compare import spark_rows


def _iso(v):
    return None if v is None else v.strftime("%Y-%m-%dT%H:%M:%S.%fZ")


def _records(path):
    rows = pq.read_table(path).to_pylist()
    for r in rows:
        for k in ("datetime", "received_at"):
            if k in r:
                r[k] = _iso(r[k])
    return rows


def _write_logs(rows, root, framing, by_file=True):
    groups = {}
    for r in rows:
        groups.setdefault(r["source_file"] if by_file else "all.json", []).append(r)
    for name, recs in groups.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            if framing == "array":
                json.dump(recs, fh, indent=2, ensure_ascii=False)
            else:
                fh.write("\n".join(json.dumps(r, ensure_ascii=False) for r in recs))


def test_event_logs_round_trip_in_both_framings(spark, sf0001, scratch):
    rows = _records(f"{sf0001}/http_events.parquet")
    want = spark_rows(LogTables(spark, sf0001).http)
    for framing in ("array", "lines"):
        root = f"{scratch}/{framing}"
        _write_logs(rows, root, framing)
        assert spark_rows(read_event_logs(spark, root, "http", framing)) == want


def test_mistyped_value_becomes_null_not_a_lost_file(spark, scratch):
    # Made-up records for the test; the second has a status that is not a number.
    recs = [{"zone": "a.example", "clientIP": "10.0.0.1", "edgeResponseStatus": 200,
             "datetime": "2026-11-01T00:00:01Z", "source_file": "f.json"},
            {"zone": "a.example", "clientIP": "10.0.0.2", "edgeResponseStatus": "teapot",
             "datetime": "2026-11-01T00:00:02Z", "source_file": "f.json"}]
    _write_logs(recs, f"{scratch}/logs", "array")
    got = read_event_logs(spark, f"{scratch}/logs", "firewall").orderBy("clientIP").collect()
    assert [(r.clientIP, r.edgeResponseStatus) for r in got] == [("10.0.0.1", 200), ("10.0.0.2", None)]


def test_raw_inputs_curate_like_tables(spark, sf0001, scratch):
    t = LogTables(spark, sf0001)
    _write_logs(_records(f"{sf0001}/http_events.parquet"), f"{scratch}/http", "array")
    _write_logs(_records(f"{sf0001}/fw_events.parquet"), f"{scratch}/firewall", "array")
    incidents = pq.read_table(f"{sf0001}/incident_records.parquet").to_pylist()
    for r in incidents:
        r["additional_data"] = json.loads(r["additional_data"])
    _write_logs(incidents, f"{scratch}/incident", "lines", by_file=False)
    countries = pq.read_table(f"{sf0001}/country_names.parquet").to_pylist()
    with open(f"{scratch}/countries.csv", "w", encoding="utf-8") as fh:
        fh.write("Code,Name\n")
        fh.writelines(f'"{c["Code"]}","{c["Name"]}"\n' for c in countries)
    feeds = {}
    for r in pq.read_table(f"{sf0001}/feed_lines.parquet").to_pylist():
        feeds.setdefault(r["feed"], []).append(r["entry"])
    paths = {}
    for feed, entries in feeds.items():
        paths[feed] = f"{scratch}/{feed}.txt"
        with open(paths[feed], "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(entries) + "\n")
    excl = pq.read_table(f"{sf0001}/exclusion_lists.parquet").to_pylist()[0]["entries"]
    raw = RawInputs(spark, f"{scratch}/firewall", f"{scratch}/http", f"{scratch}/incident",
                    f"{scratch}/countries.csv", paths, excl, framing="array",
                    incident_framing="lines")
    assert spark_rows(read_countries(spark, f"{scratch}/countries.csv")) == spark_rows(t.countries)
    assert sorted(r.entry for r in read_feed_files(spark, paths).collect()) == \
        sorted(r.entry for r in t.feeds.collect())
    assert read_incidents(spark, f"{scratch}/incident", "lines").count() == t.incidents.count()
    from_files = Deployment(spark, sf0001, tables=raw)
    from_tables = Deployment(spark, sf0001)
    assert spark_rows(from_files.curated_http()) == spark_rows(from_tables.curated_http())
    assert spark_rows(from_files.scores) == spark_rows(from_tables.scores)


def test_inferred_read_keeps_unknown_fields(spark, scratch):
    # Made-up records for the test: the second file carries a field the first lacks.
    _write_logs([{"zone": "a.example", "clientIP": "10.0.0.1", "source_file": "a.json",
                  "datetime": "2026-11-01T00:00:01Z"}], f"{scratch}/logs", "array")
    _write_logs([{"zone": "a.example", "clientIP": "10.0.0.2", "source_file": "b.json",
                  "datetime": "2026-11-01T00:00:02Z", "newField": 7}], f"{scratch}/logs", "array")
    df = read_event_logs(spark, f"{scratch}/logs", "http", infer=True)
    assert df.columns == schemas.HTTP_COLUMNS + ["newField"]
    got = sorted((r.clientIP, r.newField) for r in df.collect())
    assert got == [("10.0.0.1", None), ("10.0.0.2", "7")]


def test_excluded_addresses_are_sent_to_the_log(spark, capsys):
    # Made-up addresses for the test.
    inputs = RawInputs(spark, "", "", "", "", {}, "192.0.2.1, 192.0.2.2")
    log = spark.range(5).select(F.concat(F.lit("192.0.2."), "id").alias("clientIP"))
    kept = drop_excluded(log, excluded_addresses(inputs.exclusions), "clientIP")
    kept.explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out
    assert {r.clientIP for r in kept.collect()} == {"192.0.2.0", "192.0.2.3", "192.0.2.4"}
