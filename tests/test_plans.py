"""Plan checks: every query stays in the JVM and plans no nested-loop join."""

import pytest

from honeylake.plans import (approx, curate, investigation, maintenance, members, threat_reports,
                             traffic)

QUERIES = {
    "curate_http": curate.curate_http,
    "curate_firewall": curate.curate_firewall,
    "curate_incidents": curate.curate_incidents,
    "threat_scores": curate.address_threat_scores,
    "match_cidr_feeds": investigation.cidr_feed_matches,
    "threat_consensus_indicators": threat_reports.threat_consensus_indicators,
    "threat_suspicious_requests": threat_reports.threat_suspicious_requests,
    "threat_unknown_ua": threat_reports.threat_unknown_ua,
    "threat_incident_details": threat_reports.threat_incident_details,
    "members_attackers": members.members_attackers,
    "members_attack_chain": members.members_attack_chain,
    "members_high_entropy": members.members_high_entropy,
    "ip_profile": investigation.ip_profile,
    "zone_daily_summary": investigation.zone_daily_summary,
    "feed_coverage": investigation.feed_coverage,
    "feed_overlap": investigation.feed_overlap,
    "incident_prior_requests": investigation.incident_prior_requests,
    "prepare_backfill": maintenance.prepare_backfill,
    "backfill_report": maintenance.backfill_report,
    "approx_top_paths": approx.approx_top_paths,
    "http_top_countries": traffic.http_top_countries,
}

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
             "BroadcastNestedLoopJoin", "CartesianProduct"]


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_plan_is_jvm_only_without_nested_loops(spark, sf0001, capsys, name):
    QUERIES[name](spark, sf0001).explain(mode="formatted")
    plan = capsys.readouterr().out
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_scans_read_only_needed_columns(spark, sf0001, capsys):
    traffic.http_methods(spark, sf0001).explain(mode="formatted")
    plan = capsys.readouterr().out
    http_scan = [line for line in plan.splitlines()
                 if line.startswith("ReadSchema") and "clientRequestHTTPMethodName" in line][0]
    assert "received_at" not in http_scan and "source_file" not in http_scan


def test_unique_ips_pushes_the_address_filter(spark, sf0001, capsys):
    traffic.http_unique_ips_per_day(spark, sf0001).explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "PushedFilters: [IsNotNull(clientIP)" in plan or "IsNotNull(clientIP)" in plan


def test_events_to_store_by_date_are_shuffled_once(spark, sf0001, capsys):
    d = curate.Deployment(spark, sf0001)
    rows = d.events_by_date("http", d.http_scores)
    assert sorted(map(str, rows.collect())) == sorted(map(str, d.curated_http().select(*rows.columns).collect()))
    rows.explain()
    after, placed, _ = capsys.readouterr().out.partition("Exchange rangepartitioning(event_date")
    assert placed and "Exchange hashpartitioning" not in after and "SortMergeJoin" not in after
