"""Suspicion, distinct clients, regular callers and heavy networks, recomputed in Python."""

import ipaddress
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from pathlib import Path
from statistics import median_low

import numpy as np
import pytest

from honeylake.plans import clients, suspicion
from honeylake.plans.curate import Deployment
from honeylake.session import shared_dir


@pytest.fixture(scope="module")
def deployed(spark, sf0001):
    return Deployment(spark, sf0001)


@pytest.fixture(scope="module")
def requests(deployed):
    return deployed.http_rows(payload=False).collect()


def test_suspicion_equals_a_matrix_solution(spark, deployed, requests):
    rows = {r.clientIP: r for r in suspicion.suspicion_scores(spark, deployed).collect()}
    addresses, visited = sorted({r.clientIP for r in requests}), defaultdict(set)
    for r in requests:
        if r.clientRequestPath is not None:
            visited[r.clientRequestPath].add(r.clientIP)
    at, mean = {ip: i for i, ip in enumerate(addresses)}, np.zeros((len(addresses), len(addresses)))
    weights = np.zeros(len(addresses))
    for members in visited.values():
        if len(members) > 1:
            index = [at[ip] for ip in members]
            mean[np.ix_(index, index)] += 1 / len(members) ** 2
            weights[index] += 1 / len(members)
    mean[weights > 0] /= weights[weights > 0, None]
    flags = np.array([rows[ip].threat_score > 0 for ip in addresses], float)
    wanted = np.linalg.solve(np.eye(len(addresses)) - 0.85 * mean, 0.15 * flags)
    assert set(rows) == set(addresses) and flags.sum() > 0
    assert max(abs(rows[ip].suspicion - s) for ip, s in zip(addresses, wanted)) < 1e-8


def test_rolling_clients(spark, deployed, requests, scratch):
    rows = {(r.zone, r.day): (r.clients_1d, r.clients_7d, r.clients_30d)
            for r in clients.rolling_unique_clients(spark, deployed, scratch + "/hours").collect()}
    seen = defaultdict(set)
    for r in requests:
        if r.datetime:
            seen[r.zone, r.datetime.date()].add(r.clientIP)
            seen[None, r.datetime.date()].add(r.clientIP)
    assert set(rows) == set(seen)
    for (zone, day), counts in rows.items():
        for n, count in zip((1, 7, 30), counts):
            exact = len(set().union(*(seen.get((zone, day - timedelta(i)), set()) for i in range(n))))
            assert abs(count - exact) <= 0.05 * exact
    # The same hours again add no client.
    clients.add_hourly_clients(deployed.http_kept(), scratch + "/hours")
    start, zones = datetime(2026, 11, 5, 7), sorted({r.zone for r in requests})[:2]
    exact = len({r.clientIP for r in requests if r.datetime and start <= r.datetime < start + timedelta(days=3)
                 and r.zone in zones})
    found = clients.clients_between(spark, scratch + "/hours", start, start + timedelta(days=3), zones)
    assert exact and abs(found - exact) <= 0.05 * exact


def test_regular_callers(spark):
    rnd, start, times = random.Random(2), datetime(2026, 11, 1), {}
    for i in range(12):
        jitter = 3600 if i % 3 == 0 else 4 * i
        times[f"ip{i}"] = [start + timedelta(seconds=600 * j + rnd.randrange(jitter + 1)) for j in range(9 + i)]
    times["burst"] = [start + timedelta(seconds=900 * (j // 3) + 60 * (j % 3)) for j in range(60)]
    rows = [(ip, t) for ip, found in times.items() for t in found + found[:2]] + [("ip1", None)]
    result = {r.clientIP: r for r in clients.call_intervals(
        spark.createDataFrame(rows, "clientIP string, datetime timestamp")).collect()}
    wanted = {}
    for ip, found in times.items():
        calls, last = [], None
        for t in sorted(set(found)):
            if last is None or (t - last).total_seconds() > 60:
                calls.append(t)
            last = t
        gaps = [(b - a).total_seconds() for a, b in zip(calls, calls[1:])]
        if len(calls) >= 10:
            middle = median_low(gaps)
            wanted[ip] = (len(calls), middle, sum(abs(g - middle) <= middle / 10 for g in gaps) / len(gaps))
    assert {ip: (r.calls, r.interval_seconds, r.regularity) for ip, r in result.items()} == wanted
    assert result["burst"].regular and result["burst"].calls == 20 and not result["ip9"].regular


@pytest.mark.parametrize("min_share", [0.01, 0.2])
def test_heavy_networks(spark, deployed, requests, min_share):
    counts = Counter()
    for r in requests:
        try:
            counts[ipaddress.ip_address(r.clientIP)] += 1
        except ValueError:
            pass
    total, wanted = sum(counts.values()), {}
    for version, width in ((4, 32), (6, 128)):
        rest = {ip: n for ip, n in counts.items() if ip.version == version}
        for length in range(width, -1, -1):
            own = Counter()
            for ip, n in rest.items():
                own[int(ip) >> (width - length)] += n
            for prefix, n in own.items():
                if n / total >= min_share:
                    inside = [m for ip, m in counts.items() if ip.version == version
                              and int(ip) >> (width - length) == prefix]
                    wanted[version, prefix << (width - length), length] = (n, sum(inside), len(inside))
                    rest = {ip: m for ip, m in rest.items() if int(ip) >> (width - length) != prefix}
    found = {}
    for r in clients.heavy_networks(spark, deployed, min_share).collect():
        net = ipaddress.ip_network(r.network)
        found[net.version, int(net.network_address), net.prefixlen] = (r.own_requests, r.requests, r.addresses)
    assert found == wanted and wanted


def test_long_paths_are_stored_once_and_not_for_every_visitor(spark):
    def stored_bytes():
        root = Path(shared_dir(spark).removeprefix("file:"))
        return sum(f.stat().st_size for f in root.rglob("*") if f.is_file())

    # Made-up visits for the test: 4,000 to 20 paths of 5,000 characters.
    visits = spark.range(4000).selectExpr("concat('192.0.2.', id div 20) AS clientIP",
                                          "concat(id % 20, repeat('x', 5000)) AS path")
    flags = visits.selectExpr("clientIP", "cast(clientIP = '192.0.2.7' AS int) AS flag").distinct()
    before = stored_bytes()
    found = suspicion.spread(flags, visits)
    assert stored_bytes() - before < 4000 * 5000 / 4
    assert found.count() == 200
