"""Operators on small made-up rows, including nulls and repeats."""

from pyspark.sql import functions as F

from honeylake.operators.countries import country_dim
from honeylake.operators.dedup import dedup_events, distinct_records
from honeylake.operators.exclusion import drop_excluded, exclusion_from_text
from honeylake.operators.threat import ip_universe, threat_scores


def test_exclusion_handles_null_addresses(spark):
    # Made-up addresses for the test.
    x = exclusion_from_text(spark, " 10.0.0.1 ,, 10.0.0.2")
    df = spark.createDataFrame([("10.0.0.1",), ("10.0.0.3",), (None,), ("",), (" 10.0.0.2",)],
                               "ip string")
    assert sorted(r.ip for r in drop_excluded(df, x, "ip").collect()) == [" 10.0.0.2", "10.0.0.3"]
    kept = sorted((r.ip for r in drop_excluded(df, x, "ip", keep_null=True).collect()),
                  key=lambda v: (v is None, v))
    assert kept == [" 10.0.0.2", "10.0.0.3", None]


def test_country_dim_trims_and_keeps_na(spark):
    # Made-up country names for the test.
    rows = [("NA", "Beta"), (" NA ", " Alpha"), ("NA", "Beta"), ("na", "Lower"), ("XY", None)]
    got = {r.country_code: r.country_name for r in
           country_dim(spark.createDataFrame(rows, "Code string, Name string")).collect()}
    assert got == {"NA": "Alpha", "na": "Lower", "XY": None}


def test_dedup_treats_nulls_as_equal_and_keeps_earliest_delivery(spark):
    rows = [("a", None, "f2", 2), ("a", None, "f1", 1), ("b", "x", "f3", 3)]
    df = spark.createDataFrame(rows, "k1 string, k2 string, source_file string, received_at int")
    got = sorted(tuple(r) for r in dedup_events(df, ["k1", "k2"], ["received_at", "source_file"])
                 .collect())
    assert got == [("a", None, 1, "f1"), ("b", "x", 3, "f3")]
    assert distinct_records(df, ["k1", "k2"]).count() == 2


def test_scores_count_each_source_once(spark):
    # Made-up addresses and feed lines for the test.
    logs = spark.createDataFrame([("10.0.0.1",), ("10.0.0.9",), ("10.5.0.1",), (None,)],
                                 "clientIP string")
    incidents = spark.createDataFrame([("192.0.2.7",), ("192.0.2.7",)], "src_ip string")
    feeds = spark.createDataFrame([
        (1, "AbuseIPDB", "10.0.0.1"), (2, "AbuseIPDB", " 10.0.0.1 "), (3, "Blocklist", "10.0.0.1\r"),
        (4, "SpamhausDROP", "10.0.0.0/16"), (5, "SpamhausDROP", "10.0.0.0/20"),
        (6, "SpamhausDROP", " "), (7, "BinaryDefense", "   "), (8, "SpamhausDROP", "10.300.0.0/16")],
        "line_id long, feed string, entry string")
    excluded = exclusion_from_text(spark, "")
    universe = ip_universe(logs, logs.limit(0), incidents, excluded)
    got = {r.clientIP: (r.threat_score, r.matched_feeds)
           for r in threat_scores(universe, feeds).collect()}
    assert got == {"10.0.0.1": (2, "AbuseIPDB | SpamhausDROP"),
                   "10.0.0.9": (1, "SpamhausDROP"),
                   "10.5.0.1": (0, None),
                   "192.0.2.7": (1, "FirstParty")}
    assert universe.where(F.col("clientIP").isNull()).count() == 0
