"""Laws and brute-force checks of the queries on the sf0.01 tables."""

import ipaddress
from collections import defaultdict
from datetime import timedelta

import duckdb
import pytest
from pyspark.sql import functions as F

from honeylake import schemas
from honeylake.plans import approx, curate, investigation, members, traffic
from tests.compare import duck, rows_of


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def _excluded(con):
    return {e.strip(" ") for (s,) in con.execute("SELECT entries FROM exclusion_lists").fetchall()
            for e in s.split(",")}


def test_threat_scores_against_python(spark, sf001, con):
    ex = _excluded(con)
    incident = {}
    for table, col, inc in (("fw_events", "clientIP", False), ("http_events", "clientIP", False),
                            ("incident_records", "src_ip", True)):
        for (ip,) in con.execute(f"SELECT {col} FROM {table}").fetchall():
            if ip is not None and ip not in ex:
                incident[ip] = incident.get(ip, False) or inc
    feeds, nets = defaultdict(set), []
    for feed, entry in con.execute("SELECT feed, entry FROM feed_lines").fetchall():
        e = entry.strip(" ")
        if feed == schemas.NETWORK_FEED:
            try:
                nets.append(ipaddress.ip_network(e, strict=False))
            except ValueError:
                pass
        elif e.strip():
            feeds[feed].add(e)

    def parsed(ip):
        try:
            return ipaddress.IPv6Address(ip) if ":" in ip else ipaddress.IPv4Address(ip)
        except ValueError:
            return None

    want = {}
    for ip, inc in incident.items():
        labels = [f for f in schemas.ADDRESS_FEEDS if ip in feeds[f]]
        a = parsed(ip)
        if a is not None and any(a.version == n.version and a in n for n in nets):
            labels.append(schemas.NETWORK_FEED)
        if inc:
            labels.append(schemas.FIRST_PARTY)
        want[ip] = (len(labels), " | ".join(labels) or None)
    got = {r.clientIP: (r.threat_score, r.matched_feeds)
           for r in curate.address_threat_scores(spark, sf001).collect()}
    assert got == want


def test_curated_http_laws(spark, sf001):
    df = curate.curate_http(spark, sf001)
    assert df.columns == schemas.HTTP_COLUMNS + schemas.ENRICHED_COLUMNS
    assert df.count() == df.select(*schemas.HTTP_KEY).distinct().count()
    assert df.where(F.col("clientIP").isNull() | F.col("threat_score").isNull()).count() == 0
    bad = df.where(F.col("threat_score") != F.size(F.coalesce(
        F.split("matched_feeds", r" \| "), F.array().cast("array<string>"))))
    assert bad.count() == 0


def test_incidents_keep_repeats_and_score(spark, sf001, con):
    ex = _excluded(con)
    raw = [r for r in con.execute("SELECT src_ip FROM incident_records").fetchall()
           if r[0] is not None and r[0] not in ex]
    df = curate.curate_incidents(spark, sf001)
    assert df.count() == len(raw)
    assert df.where(F.col("threat_score") < 1).count() == 0


def test_incident_prior_requests_brute_force(spark, sf001, con):
    got = investigation.incident_prior_requests(spark, sf001).collect()
    ex = _excluded(con)
    rows = con.execute(f"SELECT DISTINCT {', '.join(schemas.HTTP_KEY)} FROM http_events").fetchall()
    by_ip = defaultdict(list)
    for r in rows:
        ip, t, path = r[4], r[9], r[7]
        if ip is not None and ip not in ex and t is not None:
            by_ip[ip].append((t.replace(tzinfo=None), path))
    for r in got:
        ts = r.timestamp
        hits = [(t, p) for t, p in by_ip.get(r.src_ip, []) if ts - timedelta(hours=24) <= t <= ts]
        assert r.prior_requests == len(hits)
        assert r.prior_paths == len({p for _, p in hits if p is not None})
        assert r.saw_bait == any(p == members.BAIT_PATH for _, p in hits)


def test_shared_path_clusters_union_find(spark, sf001):
    kept = curate.Deployment(spark, sf001).http_kept()
    paths = {r.request_path for r in members.members_high_entropy(spark, sf001).collect()}
    edges = {(r.clientIP, r.clientRequestPath) for r in
             kept.select("clientIP", "clientRequestPath").distinct().collect()
             if r.clientRequestPath in paths}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for ip, p in sorted(edges):
        find(ip)
        if p in first:
            a, b = find(ip), find(first[p])
            parent[max(a, b)] = min(a, b)
        else:
            first[p] = ip
    comp = defaultdict(set)
    for ip in parent:
        comp[find(ip)].add(ip)
    got = {r.clientIP: r for r in investigation.shared_path_clusters(spark, sf001).collect()}
    assert set(got) == set(parent)
    for root, ips in comp.items():
        n_paths = len({p for ip, p in edges if ip in ips})
        for ip in ips:
            assert got[ip].cluster_id == min(ips)
            assert got[ip].cluster_size == len(ips) >= 2
            assert got[ip].shared_paths == n_paths


def test_feed_overlap_and_coverage(spark, sf001):
    scores = curate.address_threat_scores(spark, sf001).collect()
    labels = {r.clientIP: (r.matched_feeds or "").split(" | ") for r in scores if r.threat_score}
    overlap = {(r.feed_a, r.feed_b): r.shared_ips
               for r in investigation.feed_overlap(spark, sf001).collect()}
    assert len(overlap) == 21
    for (a, b), n in overlap.items():
        assert n == sum(1 for ls in labels.values() if a in ls and b in ls)
    cov = {r.feed: r for r in investigation.feed_coverage(spark, sf001).collect()}
    assert list(cov) == schemas.SOURCE_LABELS or set(cov) == set(schemas.SOURCE_LABELS)
    for label, r in cov.items():
        assert r.matched_ips == sum(1 for ls in labels.values() if label in ls)
        assert r.only_source_ips == sum(1 for ls in labels.values() if ls == [label])


def test_approximate_counts_within_bounds(spark, sf001):
    exact = {r.day: r.unique_ips for r in traffic.http_unique_ips_per_day(spark, sf001).collect()}
    est = {r.day: r.unique_ips for r in approx.approx_http_unique_ips_per_day(spark, sf001).collect()}
    assert set(exact) == set(est)
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.05 * n
    d = curate.Deployment(spark, sf001)
    rows = d.http_rows(payload=False).where(
        F.col("clientRequestPath").isNotNull() & (F.col("clientRequestPath") != "/"))
    n_rows = rows.count()
    counts = {r.clientRequestPath: r["count"] for r in rows.groupBy("clientRequestPath").count().collect()}
    c10 = sorted(counts.values(), reverse=True)[9] if len(counts) >= 10 else 0
    top = {r.path: r.total for r in approx.approx_top_paths(spark, sf001).collect()}
    assert len(top) <= 10
    for p, total in top.items():
        assert abs(total - counts[p]) <= 0.001 * n_rows
        assert counts[p] >= c10 - 0.002 * n_rows
    for p, c in counts.items():
        if c > c10 + 0.002 * n_rows:
            assert p in top


def test_all_token_chains_contain_the_default_token_chain(spark, sf001):
    one = set(rows_of(tuple(r) for r in members.members_attack_chain(spark, sf001).collect()))
    all_rows = members.members_attack_chains(spark, sf001).collect()
    tokens = {r.token for r in all_rows}
    by_token = {}
    for r in all_rows:
        by_token.setdefault(r.token, set()).update(rows_of([tuple(r)[1:]]))
    assert any(rows == one for rows in by_token.values())
    assert len(tokens) == curate.curate_incidents(spark, sf001).select("token").distinct().count()


def test_match_cidr_feeds_against_python(spark, sf001, con):
    addrs = {ip for (ip,) in con.execute(
        "SELECT clientIP FROM fw_events UNION SELECT clientIP FROM http_events "
        "UNION SELECT src_ip FROM incident_records").fetchall() if ip is not None}
    nets = []
    for (entry,) in con.execute(
            f"SELECT DISTINCT trim(entry, ' ') FROM feed_lines WHERE feed = '{schemas.NETWORK_FEED}'"
    ).fetchall():
        if entry == "":
            continue
        try:
            nets.append((entry, ipaddress.ip_network(entry, strict=False)))
        except ValueError:
            pass
    want = set()
    for ip in addrs:
        try:
            a = ipaddress.IPv6Address(ip) if ":" in ip else ipaddress.IPv4Address(ip)
        except ValueError:
            continue
        want |= {(ip, text) for text, n in nets if a.version == n.version and a in n}
    got = {(r.clientIP, r.network) for r in investigation.cidr_feed_matches(spark, sf001).collect()}
    assert got == want
