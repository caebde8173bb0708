"""Sessions, probe sequences, spikes, block lists and accounting."""

import ipaddress
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from honeylake.operators.networks import smallest_networks
from honeylake.plans import activity, curate
from tests.compare import duck, duck_rows, spark_rows


@pytest.mark.parametrize("name", sorted(activity.ACTIVITY_SQL))
def test_equals_reference_sql(spark, sf001, name):
    got = getattr(activity, name)(spark, sf001)
    assert spark_rows(got) == duck_rows(duck(sf001), activity.ACTIVITY_SQL[name])


def test_sessions_of_all_requests(spark, sf0001):
    seen = {}
    rows = curate.Deployment(spark, sf0001).http_rows(payload=False).where("datetime IS NOT NULL")
    for r in rows.orderBy("datetime").collect():
        visits = seen.setdefault(r.clientIP, [])
        if not visits or r.datetime - visits[-1][-1].datetime > timedelta(minutes=30):
            visits.append([])
        visits[-1].append(r)
    want = {(ip, v[0].datetime, v[-1].datetime, len(v), len({r.zone for r in v}),
             len({r.clientRequestPath for r in v} - {None})) for ip, visits in seen.items() for v in visits}
    got = activity.client_sessions(spark, sf0001).collect()
    assert {tuple(r)[:6] for r in got} == want and len(got) == len(want)
    scores = {r.clientIP: r.threat_score for r in curate.address_threat_scores(spark, sf0001).collect()}
    assert all(r.threat_score == scores[r.clientIP] for r in got)


def test_session_ends_only_after_the_gap(spark):
    start = datetime(2026, 1, 1, 10, 29, 59)
    times = [start, start + timedelta(minutes=30), start + timedelta(minutes=60, microseconds=1)]
    rows = spark.createDataFrame([("a", t, "z", None) for t in times],
                                 "clientIP string, datetime timestamp, zone string, clientRequestPath string")
    assert sorted(r.requests for r in activity.split_sessions(rows).collect()) == [1, 2]


def _collapsed(texts):
    valid = {4: set(), 6: set()}
    for text in texts:
        try:
            a = ipaddress.IPv6Address(text) if ":" in text else ipaddress.IPv4Address(text)
        except ValueError:
            continue
        valid[a.version].add(a)
    def first(n):
        text = n.network_address.packed.hex()
        return str(n.network_address) if n.version == 4 else ":".join(text[i:i + 4] for i in range(0, 32, 4))

    return {(f"{first(n)}/{n.prefixlen}", n.num_addresses)
            for found in valid.values() for n in ipaddress.collapse_addresses(found)}


def test_smallest_networks_of_small_sets(spark):
    texts = ([f"10.0.{i // 256}.{i % 256}" for i in range(250, 1030)]
             + [f"2001:db8::{i:x}" for i in range(3, 40)]
             + ["2001:DB8:0::3", "::ffff:10.0.1.1", "10.0.0.300", "10.0.0.01", "", "x", "255.255.255.255", "0.0.0.0"])
    rows = spark.createDataFrame([(t, i % 5) for i, t in enumerate(texts)] + [(None, 9)],
                                 "clientIP string, threat_score int")
    got = smallest_networks(rows).collect()
    assert {(r.network, r.addresses) for r in got} == _collapsed(texts) and len(got) == len(_collapsed(texts))
    assert smallest_networks(rows.limit(0)).count() == 0


def test_blocklist_covers_the_flagged_addresses(spark, sf0001):
    flagged = curate.address_threat_scores(spark, sf0001).where(F.col("threat_score") > 0).collect()
    got = activity.firewall_blocklist(spark, sf0001).collect()
    assert {(r.network, r.addresses) for r in got} == _collapsed([r.clientIP for r in flagged])
