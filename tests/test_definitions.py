"""Reports recomputed in plain Python from what they are defined to return."""

import math
import os
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from honeylake.functions.ipaddr import address_bits, network_struct
from honeylake.operators.graph import connected_components
from honeylake.plans import curate, maintenance, members, threat_reports
from honeylake.sources.tables import LogTables


def table(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


@pytest.fixture(scope="module")
def excluded(sf0001):
    return {e.strip(" ") for line in table(sf0001, "exclusion_lists").entries for e in line.split(",")}


def entropy(text):
    return -sum(n / len(text) * math.log2(n / len(text)) for n in Counter(text).values())


def test_path_entropy(spark, sf0001):
    want = {p: entropy(p) for p in table(sf0001, "http_events").clientRequestPath.dropna() if len(p) > 5}
    got = {r[0]: r[1] for r in members.path_entropy(spark, sf0001).collect()}
    assert got == pytest.approx(want)


def test_high_entropy_paths_and_their_clients(spark, sf0001, excluded):
    clients = defaultdict(set)
    for path, ip in table(sf0001, "http_events")[["clientRequestPath", "clientIP"]].itertuples(index=False):
        if path and ip and ip not in excluded and len(path) > 5 and round(entropy(path), 3) > 4.2:
            clients[path].add(ip)
    got = {r.request_path: r.unique_bot_count for r in members.members_high_entropy(spark, sf0001).collect()}
    assert got == {p: len(ips) for p, ips in clients.items() if len(ips) > 1}


def test_incident_summaries(spark, sf0001, excluded):
    rows = table(sf0001, "incident_records")
    rows = rows[rows.src_ip.notna() & ~rows.src_ip.isin(excluded)]
    want = []
    for _, own in rows.groupby("token"):
        times = [t[:19] for t in own.time.dropna() if t.endswith("(UTC)")]
        kinds = set(own.token_type)
        kind = ("Compromised Wireguard VPN Client Config" if "wireguard" in kinds
                else "Compromised AWS API Key" if "aws_keys" in kinds else "UC")
        want.append((kind, min(times, default=None), max(times, default=None)))
    got = [tuple(r)[:3] for r in members.members_incidents_summary(spark, sf0001).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    first = [tuple(r)[:3] for r in threat_reports.threat_incidents_summary(spark, sf0001).collect()]
    assert first == got[:10]


def test_line_ends_make_addresses_and_networks_invalid(spark):
    entries = [e + end for e in ("10.2.0.0/16", "10.2.3.4", "fd00::/8", "fd00::1") for end in ("", "\r", "\n")]
    rows = spark.createDataFrame([(e,) for e in entries], "e string").select(
        "e", network_struct(F.col("e"))["prefix"].isNotNull().alias("network"),
        address_bits(F.col("e")).isNotNull().alias("address")).collect()
    assert {r.e for r in rows if r.network} == {e for e in entries if e.strip() == e}
    assert {r.e for r in rows if r.address} == {"10.2.3.4", "fd00::1"}


def test_a_backfill_without_cap_keeps_every_event(spark, sf0001):
    capped = maintenance.prepare_backfill(spark, sf0001, cap=1)
    everything = maintenance.prepare_backfill(spark, sf0001, cap=None)
    assert capped.count() < everything.count() == maintenance.prepare_backfill(spark, sf0001).count()


def test_a_long_chain_is_one_component(spark):
    order = [f"{i * 7919 % 200:03d}" for i in range(200)]
    pairs = spark.createDataFrame([(order[i], i + k) for i in range(200) for k in (0, 1)], "node string, item long")
    assert {r.component for r in connected_components(pairs).collect()} == {"000"}


def test_incident_curation_reads_no_event_log(spark, sf0001, monkeypatch):
    for log in ("http", "firewall"):
        monkeypatch.setattr(LogTables, log, property(lambda self: pytest.fail("an event log was read")))
    assert curate.curate_incidents(spark, sf0001).count()
