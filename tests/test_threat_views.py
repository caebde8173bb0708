"""Threat and investigator views recomputed in plain Python from curated records."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from honeylake.plans import classifier, members, threat_reports
from honeylake.plans.curate import Deployment


def last(value):
    """Sorts None after everything else."""
    return value is None, value if value is not None else 0


def text(time):
    return time and time.strftime("%Y-%m-%d %H:%M:%S")


def duration(times):
    """Boundaries crossed between the first and the last time, in the largest unit that fits."""
    if not times:
        return None
    first, end = (int(t.timestamp()) for t in (min(times), max(times)))
    crossed = [end // unit - first // unit for unit in (1, 60, 3600, 86400)]
    return ("0ms" if crossed[0] < 1 else f"{crossed[0]}s" if crossed[0] < 60 else f"{crossed[1]}m" if crossed[1] < 60
            else f"{crossed[2]}h" if crossed[2] < 24 else f"{crossed[3]}d")


@pytest.fixture(scope="module")
def data(spark, sf001):
    d = Deployment(spark, sf001)
    return {"requests": d.http_rows(payload=False).collect(), "labels": d.curated_http().collect(),
            "incidents": d.curated_incidents(threat=False).collect(),
            "countries": {r.country_code: r.country_name for r in d.countries.collect()},
            "scores": {r.clientIP: (r.threat_score, r.matched_feeds) for r in d.scores.collect()}}


@pytest.fixture(scope="module")
def hot_token(data):
    counts = Counter(r.token for r in data["incidents"])
    return min(counts, key=lambda token: (-counts[token], token))


def test_consensus_indicators(spark, sf001, data):
    hits = Counter((*data["scores"][r.clientIP], data["countries"].get(r.clientCountryName)) for r in data["requests"])
    flagged = sorted(((score, feeds, n, country) for (score, feeds, country), n in hits.items() if score > 0),
                     key=lambda r: (-r[0], -r[2], last(r[1]), last(r[3])))
    assert [tuple(r) for r in threat_reports.threat_consensus_indicators(spark, sf001).collect()] == flagged[:10]


def test_suspicious_requests(spark, sf001, data):
    rows = [(text(r.datetime), r.clientRequestPath, r.clientRequestQuery, *data["scores"][r.clientIP],
             data["countries"].get(r.clientCountryName)) for r in data["requests"]]
    rows.sort(key=lambda r: (-r[3], *map(last, (*r[:3], *r[4:]))))
    assert [tuple(r) for r in threat_reports.threat_suspicious_requests(spark, sf001).collect()] == rows[:10]


def test_unknown_agents(spark, sf001, data):
    rows = []
    for r in data["labels"]:
        labels = {"browser": r.uaBrowser, "os": r.uaOS, "device": r.uaDevice}
        unknown = [name for name, label in labels.items() if label == "Unknown"]
        if unknown:
            rows.append((r.userAgent, *labels.values(), ", ".join(unknown)))
    rows.sort(key=lambda r: tuple(map(last, r)))
    assert [tuple(r) for r in threat_reports.threat_unknown_ua(spark, sf001).collect()] == rows[:10]


def test_incident_details(spark, sf001, data, hot_token):
    groups = defaultdict(list)
    for r in data["incidents"]:
        if r.token == hot_token:
            groups[r.src_ip, r.country, r.city, r.asn_name] += [r.timestamp] if r.timestamp else []
    rows = [(text(min(t, default=None)), text(max(t, default=None)), duration(t), *key[1:]) for key, t in groups.items()]
    rows.sort(key=lambda r: tuple(map(last, r)))
    assert [tuple(r) for r in threat_reports.threat_incident_details(spark, sf001).collect()] == rows[:10]


def test_attack_chain(spark, sf001, data, hot_token):
    bait = Counter(r.clientRequestPath for r in data["requests"] if r.clientRequestPath).most_common(1)[0][0]
    visited, groups = defaultdict(set), defaultdict(list)
    for r in data["requests"]:
        visited[r.clientIP].add(r.clientRequestPath)
    for r in data["incidents"]:
        if r.token == hot_token:
            octets = r.src_ip.split(".")
            groups[".".join([*octets[:2], "x", "x"]) if ":" not in r.src_ip else r.src_ip].append(r)
    found = {r.attacker: r for r in members.members_attack_chain(spark, sf001, bait_path=bait).collect()}
    assert {name for name in found if ":" not in name} == {name for name in groups if ":" not in name}
    for name, rows in groups.items():
        if ":" in name:
            continue
        paths = set().union(*(visited[r.src_ip] for r in rows))
        times, got = [r.timestamp for r in rows if r.timestamp], found[name]
        assert (got.via_robots_txt, got.via_direct_path) == tuple("✗✓"[p in paths] for p in ("/robots.txt", bait))
        assert (got.first_seen, got.last_seen, got.active_duration) == \
            (text(min(times, default=None)), text(max(times, default=None)), duration(times))
        assert sorted(map(str, got.attack_sequence)) == sorted(str(r.aws_events) for r in rows)
        if len(set(times)) == len(rows):
            assert got.attack_sequence == [r.aws_events for r in sorted(rows, key=lambda r: r.timestamp)]


def test_classifier_learns_how_flagged_addresses_behave(spark, sf001, data):
    # Made up for the test: most requests of flagged addresses are refused, and few others.
    flagged = [ip for ip, (score, _) in data["scores"].items() if score > 0]
    refused = F.when(F.rand(1) < F.when(F.col("clientIP").isin(flagged), 0.8).otherwise(0.1), 403).otherwise(200)
    d = Deployment(spark, sf001)
    changed = d.t.http.withColumn("edgeResponseStatus", refused.cast("int")).checkpoint()
    rows = classifier.flagged_ip_classifier(spark, Deployment(spark, sf001, d.t.replaced(http_events=changed))).collect()
    assert {r.clientIP: r.flagged for r in rows} == {ip: score > 0 for ip, (score, _) in data["scores"].items()}
    held = [r for r in rows if r.split == "holdout"]
    right = sum(r.flagged == r.predicted for r in held) / len(held)
    assert rows[0].holdout_accuracy == pytest.approx(right) and 0.1 < len(held) / len(rows) < 0.3
    pairs = [(a.probability, b.probability) for a in held if a.flagged for b in held if not b.flagged]
    assert sum(a > b for a, b in pairs) / len(pairs) > 0.8
    assert all(r.missed_by_feeds == (r.predicted and not r.flagged) for r in rows)
