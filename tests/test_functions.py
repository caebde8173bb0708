"""Column functions on small rows built here, including odd ones."""

import ipaddress
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from honeylake.functions.entropy import shannon_entropy
from honeylake.functions.ipaddr import address_bits, network_struct
from honeylake.functions.masking import mask_address
from honeylake.functions.timefmt import activity_duration, parse_incident_time
from honeylake.functions.useragent import ua_columns

# Made-up user agents for the test, with their expected labels.
AGENTS = [
    (None, "Unknown", "Unknown", "Unknown"),
    ("  ", "Unknown", "Unknown", "Unknown"),
    ("", "Unknown", "Unknown", "Unknown"),
    ("Windows NT 10.0 Chrome/120 Safari/537", "Chrome", "Windows", "Desktop"),
    ("Windows NT 10.0 Chrome/120 Safari/537 Edg/120", "Edge", "Windows", "Desktop"),
    ("Macintosh Mac OS X Safari/605", "Safari", "macOS", "Desktop"),
    ("iPhone like Mac OS X CriOS/120 Mobile Safari/604", "Safari", "iOS", "Mobile"),
    ("iPad like Mac OS X Mobile Safari/604", "Safari", "iOS", "Tablet"),
    ("Linux Android 14 SamsungBrowser/23 Chrome/115", "Samsung Internet", "Android", "Mobile"),
    ("Linux Android Chrome/120 Mobile Googlebot/2.1", "Googlebot", "Android", "Bot"),
    ("facebookexternalhit/1.1", "FacebookBot", "Unknown", "Desktop"),
    ("Linux Android 10 CUBOT X30 Chrome/99 Mobile", "Other Bot", "Android", "Bot"),
    ("Microsoft Office/16.0", "Unknown", "ChromeOS", "Desktop"),
    ("X11 Linux Firefox/121", "Firefox", "Linux", "Desktop"),
    ("X11 FreeBSD Chrome/119 Vivaldi/6", "Vivaldi", "FreeBSD", "Desktop"),
    ("SMART-TV Linux Chrome/90 OPR/76", "Opera", "Linux", "Smart TV"),
    ("curl/8.4.0", "Unknown", "Unknown", "Desktop"),
    ("compatible bingbot/2.0", "Bingbot", "Unknown", "Bot"),
    ("Baiduspider/2.0", "Baiduspider", "Unknown", "Bot"),
    ("X11 CrOS Chrome/120 Brave/1", "Brave", "ChromeOS", "Desktop"),
    ("\t", "Unknown", "Unknown", "Desktop"),
    ("CLAUDEBOT/1.0", "ClaudeBot", "Unknown", "Bot"),
]


def test_user_agent_rules(spark):
    df = spark.createDataFrame([(a,) for a, *_ in AGENTS], "ua string")
    got = df.select("ua", *[c.alias(k) for k, c in ua_columns(F.col("ua")).items()]).collect()
    assert [(r.ua, r.uaBrowser, r.uaOS, r.uaDevice) for r in got] == AGENTS


DURATIONS = [
    ("2024-01-01 10:00:00", "2024-01-01 10:00:00", "0ms"),
    ("2024-01-01 10:00:30", "2024-01-01 10:01:29", "59s"),
    ("2024-01-01 10:59:50", "2024-01-01 11:01:05", "2m"),
    ("2024-01-01 10:00:59", "2024-01-01 11:00:00", "1h"),
    ("2024-01-01 10:59:00", "2024-01-02 10:00:00", "1d"),
    ("2024-01-01 23:00:00", "2024-01-03 01:00:00", "2d"),
    (None, None, None),
]


def test_activity_duration_counts_boundaries(spark):
    df = spark.createDataFrame(DURATIONS, "a string, b string, want string")
    got = df.select(activity_duration(F.to_timestamp("a"), F.to_timestamp("b")).alias("d"),
                    "want").collect()
    assert [r.d for r in got] == [r.want for r in got]


def test_incident_time_accepts_only_the_alert_form(spark):
    df = spark.createDataFrame([("2026-11-21 23:42:23 (UTC)",), ("2026-11-14T14:52:27Z",), ("",),
                                (None,), ("2026-11-21 23:42:23",)], "t string")
    got = [r.ts for r in df.select(parse_incident_time(F.col("t")).alias("ts")).collect()]
    assert str(got[0]) == "2026-11-21 23:42:23"
    assert got[1:] == [None, None, None, None]


# Made-up addresses for the test, valid and invalid.
ADDRESSES = ["10.2.64.0", "10.2.127.255", "999.1.1.1", "::ffff:10.50.156.122", "2001:db8:1::9",
             "::", "1::", "2001:DB8::1", "1:2:3:4:5:6:7:8", "1::2::3", ":1:2:3:4:5:6:7", "1.2.3",
             "::1.2.3.4", "::ffff:1.2.3.400", "10.1.1.1 ", "12345::1", "0.0.0.0",
             "1:2:3:4:5:6:1.2.3.4", "a::b:1.2.3.4", "", "1.2.3.4.5", "1:2:3:4:5:6:7:8::"]


def _python_bits(text):
    try:
        a = ipaddress.ip_address(text)
    except ValueError:
        return None
    return format(int(a), f"0{a.max_prefixlen}b")


def test_address_bits_agree_with_ipaddress(spark):
    df = spark.createDataFrame([(a,) for a in ADDRESSES], "ip string")
    for row in df.select("ip", address_bits(F.col("ip")).alias("b")).collect():
        assert row.b == _python_bits(row.ip), row.ip


# Made-up addresses and networks for the test.
CONTAINMENT = [
    ("10.2.64.0", "10.2.64.0/18", True),
    ("10.2.127.255", "10.2.64.0/18", True),
    ("10.2.128.0", "10.2.64.0/18", False),
    ("10.3.3.4", "10.3.3.4", True),
    ("192.0.2.1", "0.0.0.0/0", True),
    ("2001:db8:1::9", "2001:db8:1::/48", True),
    ("2001:db8:3::19", "2001:db8:1::/48", False),
    ("2001:db8:1::9", "0.0.0.0/0", False),
    ("999.1.1.1", "0.0.0.0/0", False),
    ("10.215.176.5", "10.215.176.0/20 ; SBL1", False),
    ("10.1.2.3", "10.300.0.0/16", False),
    ("::ffff:10.50.156.122", "::ffff:10.50.156.122", True),
    ("10.50.156.122", "::ffff:10.50.156.122", False),
    ("10.114.50.1", "10.114.61.225/20", True),
]


def test_network_containment(spark):
    df = spark.createDataFrame(CONTAINMENT, "ip string, net string, want boolean")
    n = network_struct(F.col("net"))
    rows = df.select("ip", "net", "want", address_bits(F.col("ip")).alias("bits"),
                     F.when(F.col("ip").contains(":"), 6).otherwise(4).alias("fam"),
                     n["family"].alias("nfam"), n["prefix_len"].alias("plen"),
                     n["prefix"].alias("prefix")).collect()
    for r in rows:
        got = (r.bits is not None and r.prefix is not None and r.fam == r.nfam
               and r.bits[:r.plen] == r.prefix)
        assert got == r.want, (r.ip, r.net)


@pytest.mark.parametrize("text", ["aaaaaa", "aabbcc", "/robots.txt", "/abcdefghijklmnopq",
                                  "/abcdefghijklmnopqr", "/Ünïcödé path\twith 😀😀", "AaAa"])
def test_entropy_matches_counter(spark, text):
    got = spark.createDataFrame([(text,)], "p string").select(
        shannon_entropy(F.col("p")).alias("e")).first().e
    counts = Counter(text)
    want = -sum(c / len(text) * math.log2(c / len(text)) for c in counts.values())
    assert got == pytest.approx(want, abs=1e-12)


def test_mask_address(spark):
    df = spark.createDataFrame([("10.1.2.3",), ("::ffff:10.1.2.3",), ("2001:db8::1",), (None,)],
                               "ip string")
    got = [r.m for r in df.select(mask_address(F.col("ip")).alias("m")).collect()]
    assert got == ["10.1.x.x", "::ffff:10.1.x.x", "2001:db8::1", None]


def test_conform_nulls_values_that_do_not_fit(spark):
    from honeylake.sources.tables import conform
    from pyspark.sql.types import IntegerType, StringType, StructField, StructType

    # A made-up status column stored as text, with one value that is not a number.
    df = spark.createDataFrame([("200", "x"), ("oops", "y")], "edgeResponseStatus string, extra string")
    schema = StructType([StructField("edgeResponseStatus", IntegerType()),
                         StructField("zone", StringType())])
    rows = conform(df, schema).collect()
    assert [tuple(r) for r in rows] == [(200, None), (None, None)]
