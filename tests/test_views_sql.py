"""Score-dependent views restated in DuckDB SQL over the sf0.01 tables.

The score table itself is checked against a pure-Python computation in
test_laws; here it is handed to DuckDB as an input table.
"""

import pytest

from honeylake.plans import curate, investigation, members
from honeylake.plans.sql_common import (COUNTRY_CTE, EXCLUDED_CTE, HTTP_KEY_SQL)
from tests.compare import duck, duck_rows, spark_rows

BASE = (f"WITH {EXCLUDED_CTE}, {COUNTRY_CTE}, "
        f"h AS (SELECT DISTINCT {HTTP_KEY_SQL} FROM http_events WHERE clientIP IS NOT NULL "
        "AND clientIP NOT IN (SELECT ip FROM excluded)), "
        "hs AS (SELECT h.*, s.threat_score, s.matched_feeds, c.country_name FROM h "
        "LEFT JOIN scores s ON s.clientIP = h.clientIP "
        "LEFT JOIN countries c ON c.country_code = h.clientCountryName), "
        "inc AS (SELECT try_strptime(time, '%Y-%m-%d %H:%M:%S (UTC)') AS timestamp, i.*, "
        "json_extract_string(additional_data, '$.geo_info.city') AS city, "
        "json_extract_string(additional_data, '$.geo_info.region') AS region, "
        "json_extract_string(additional_data, '$.geo_info.asn.name') AS asn_name, "
        "json_extract_string(additional_data, '$.geo_info.asn.type') AS network_type, "
        "json_extract_string(additional_data, '$.useragent') AS useragent, "
        "json_extract_string(additional_data, '$.geo_info.country') AS cc "
        "FROM incident_records i WHERE src_ip IS NOT NULL "
        "AND src_ip NOT IN (SELECT ip FROM excluded)), "
        "incs AS (SELECT inc.*, c.country_name AS country, s.threat_score, s.matched_feeds "
        "FROM inc LEFT JOIN countries c ON c.country_code = inc.cc "
        "LEFT JOIN scores s ON s.clientIP = inc.src_ip) ")

MASK = "regexp_replace({c}, '(\\d+)\\.(\\d+)\\.\\d+\\.\\d+', '\\1.\\2.x.x', 'g')"

SQL = {
    "zone_daily_summary": BASE + (
        ", f AS (SELECT DISTINCT zone, clientIP, datetime, action, rayName, clientAsn, "
        "clientASNDescription, clientCountryName, clientRequestHTTPMethodName, "
        "clientRequestHTTPProtocol, clientRequestPath, clientRequestQuery, edgeResponseStatus, "
        "userAgent, verifiedBotCategory, clientIPClass, clientRefererHost, source FROM fw_events "
        "WHERE clientIP IS NOT NULL AND clientIP NOT IN (SELECT ip FROM excluded)), "
        "hd AS (SELECT zone, CAST(datetime AS DATE) AS day, count(*) AS requests, "
        "count(DISTINCT clientIP) AS unique_ips, count(*) FILTER (WHERE threat_score > 0) AS fl, "
        "count(*) FILTER (WHERE clientCountryName = 'T1') AS tor FROM hs "
        "WHERE datetime IS NOT NULL GROUP BY 1, 2), "
        "fd AS (SELECT zone, CAST(datetime AS DATE) AS day, count(*) AS fe, "
        "count(*) FILTER (WHERE action = 'block') AS bl FROM f WHERE datetime IS NOT NULL "
        "GROUP BY 1, 2) "
        "SELECT coalesce(hd.zone, fd.zone), coalesce(hd.day, fd.day), coalesce(requests, 0), "
        "coalesce(unique_ips, 0), coalesce(fl, 0), coalesce(tor, 0), coalesce(fe, 0), "
        "coalesce(bl, 0) FROM hd FULL JOIN fd ON hd.zone = fd.zone AND hd.day = fd.day"),
    "members_attackers": BASE + (
        ", ranked AS (SELECT *, " + MASK.format(c="src_ip") + " AS attacker, row_number() OVER ("
        "PARTITION BY src_ip ORDER BY timestamp DESC NULLS LAST, useragent NULLS LAST, "
        "country NULLS LAST, region NULLS LAST, city NULLS LAST, asn_name NULLS LAST, "
        "network_type NULLS LAST) AS rn FROM incs) "
        "SELECT attacker, threat_score, matched_feeds, useragent, country, region, city, "
        "asn_name, network_type FROM ranked WHERE rn = 1"),
    "ip_profile": BASE + (
        ", f AS (SELECT DISTINCT zone, clientIP, datetime, action, rayName, clientAsn, "
        "clientASNDescription, clientCountryName, clientRequestHTTPMethodName, "
        "clientRequestHTTPProtocol, clientRequestPath, clientRequestQuery, edgeResponseStatus, "
        "userAgent, verifiedBotCategory, clientIPClass, clientRefererHost, source FROM fw_events "
        "WHERE clientIP IS NOT NULL AND clientIP NOT IN (SELECT ip FROM excluded)), "
        "a AS (SELECT clientIP AS ip, datetime AS t, 1 AS h, 0 AS f, 0 AS i, NULL AS token FROM h "
        "UNION ALL SELECT clientIP, datetime, 0, 1, 0, NULL FROM f "
        "UNION ALL SELECT src_ip, timestamp, 0, 0, 1, token FROM inc), "
        "g AS (SELECT ip, sum(h) AS hr, sum(f) AS fe, sum(i) AS ic, count(DISTINCT token) AS tk, "
        "min(t) AS fs, max(t) AS ls FROM a GROUP BY ip) "
        "SELECT s.clientIP, coalesce(hr, 0), coalesce(fe, 0), coalesce(ic, 0), coalesce(tk, 0), "
        "fs, ls, s.threat_score, s.matched_feeds FROM scores s LEFT JOIN g ON g.ip = s.clientIP"),
}

QUERIES = {
    "zone_daily_summary": investigation.zone_daily_summary,
    "members_attackers": members.members_attackers,
    "ip_profile": investigation.ip_profile,
}


@pytest.fixture(scope="module")
def con(spark, sf001):
    c = duck(sf001)
    scores = curate.address_threat_scores(spark, sf001).toPandas()
    c.register("scores", scores)
    return c


@pytest.mark.parametrize("name", sorted(SQL))
def test_view_matches_sql(spark, sf001, con, name):
    got = spark_rows(QUERIES[name](spark, sf001))
    want = duck_rows(con, SQL[name])
    assert len(got) == len(want)
    assert got == want
