"""Each query with a reference SQL statement equals it on the sf0.01 tables."""

import pytest

from honeylake.plans import curate, investigation, maintenance, traffic
from tests.compare import duck, duck_rows, spark_rows

QUERIES = {
    "dedup_http_events": curate.dedup_http_events,
    "dedup_firewall_events": curate.dedup_firewall_events,
    "country_dim": curate.country_dimension,
    "ip_universe": curate.address_universe,
    "scrub_report": maintenance.scrub_report,
    "classify_user_agents": investigation.classify_user_agents,
    "match_ip_feeds": investigation.ip_feed_matches,
    "flatten_incidents": curate.flatten_incident_records,
    "prepare_backfill": maintenance.prepare_backfill,
    "backfill_report": maintenance.backfill_report,
    "tor_share_by_zone_hour": investigation.tor_share_by_zone_hour,
}
QUERIES.update({name: (lambda n: (lambda s, r: traffic.run_count_report(s, r, n)))(name)
                for name in traffic.COUNT_REPORTS})
QUERIES.update({
    "http_unique_ips_per_day": traffic.http_unique_ips_per_day,
    "http_unique_ips_per_hour": traffic.http_unique_ips_per_hour,
    "waf_unique_ips_per_day": traffic.waf_unique_ips_per_day,
    "waf_unique_ips_per_hour": traffic.waf_unique_ips_per_hour,
})

SQL = {}
for part in (curate.CURATION_SQL, traffic.TRAFFIC_REPORT_SQL, maintenance.MAINTENANCE_SQL,
             investigation.INVESTIGATION_SQL):
    SQL.update(part)


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, sf001, con, name):
    got = spark_rows(QUERIES[name](spark, sf001))
    want = duck_rows(con, SQL[name])
    assert len(got) == len(want)
    assert got == want
