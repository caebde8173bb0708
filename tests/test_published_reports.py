"""Reports give the same rows from a published run as from the raw tables."""

import pytest

from honeylake.plans import approx, ingest, investigation, members, threat_reports, traffic
from tests.compare import spark_rows

REPORTS = [
    traffic.http_top_countries, traffic.http_ua_browser, traffic.http_top_paths_tor, traffic.waf_ua_os,
    traffic.waf_bottom_countries, traffic.waf_actions, traffic.http_unique_ips_per_day,
    threat_reports.threat_incidents_summary, threat_reports.threat_incident_details,
    threat_reports.threat_consensus_indicators, threat_reports.threat_suspicious_requests,
    threat_reports.threat_unknown_ua, members.members_attackers, members.members_attack_chain,
    members.members_high_entropy, investigation.ip_profile, investigation.zone_daily_summary,
    approx.approx_top_paths,
]


@pytest.fixture(scope="module")
def published(spark, sf0001, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("published"))
    ingest.run_ingest(spark, sf0001, out)
    return ingest.CuratedRun(spark, out)


@pytest.mark.parametrize("report", REPORTS, ids=lambda r: r.__name__)
def test_same_rows_from_published_run(spark, sf0001, published, report):
    assert spark_rows(report(spark, published)) == spark_rows(report(spark, sf0001))


def test_published_reports_do_not_curate_again(spark, published):
    for report in (traffic.http_top_countries, threat_reports.threat_suspicious_requests,
                   threat_reports.threat_unknown_ua):
        plan = report(spark, published)._jdf.queryExecution().optimizedPlan().toString()
        assert "Join" not in plan and plan.count("Aggregate") <= 1, report.__name__


def test_reports_on_raw_deliveries_say_so(spark, published):
    with pytest.raises(ValueError, match="raw tables"):
        investigation.ip_feed_matches(spark, published)
