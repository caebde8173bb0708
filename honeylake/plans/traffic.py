"""HTTP and firewall traffic reports: counts per dimension, top and bottom
ten, and distinct clients per UTC day or hour, all over curated rows.

Counting reports read curated rows without their payload (one per distinct
record key), so the de-duplication is a pure hash aggregate; only reports on
country or user-agent labels join or compute those columns. Distinct-client
reports skip de-duplication entirely, since repeats cannot change them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from honeylake.functions.useragent import browser, device, operating_system
from honeylake.operators.aggregates import bottom_k, by_total, count_by, top_k, unique_ips
from honeylake.plans.curate import Deployment, deployment
from honeylake.plans.sql_common import (COUNTRY_CTE, EXCLUDED_CTE, FIREWALL_KEY_SQL, HTTP_KEY_SQL,
                                        curated_cte, ua_sql)


@dataclass(frozen=True)
class CountReport:
    """How one count report reads the curated rows."""

    log: str                 # 'http' or 'firewall'
    column: str              # curated column counted
    alias: str               # output name of the value
    rank: str                # 'top', 'bottom' or 'all'
    drop_empty: bool = False
    exclude: tuple = ()
    tor_only: bool = False


def _reports() -> dict[str, CountReport]:
    table = {}
    for prefix, log in (("http", "http"), ("waf", "firewall")):
        table.update({
            f"{prefix}_top_countries": CountReport(log, "country_name", "country", "top"),
            f"{prefix}_bottom_countries": CountReport(log, "country_name", "country", "bottom"),
            f"{prefix}_top_asn": CountReport(log, "clientASNDescription", "asn", "top"),
            f"{prefix}_bottom_asn": CountReport(log, "clientASNDescription", "asn", "bottom"),
            f"{prefix}_ua_os": CountReport(log, "uaOS", "os", "all"),
            f"{prefix}_ua_device": CountReport(log, "uaDevice", "device", "all"),
            f"{prefix}_ua_browser": CountReport(log, "uaBrowser", "browser", "all"),
            f"{prefix}_top_paths": CountReport(log, "clientRequestPath", "path", "top",
                                               exclude=("/",)),
            f"{prefix}_bottom_paths": CountReport(log, "clientRequestPath", "path", "bottom"),
            f"{prefix}_top_paths_tor": CountReport(log, "clientRequestPath", "path", "top",
                                                   tor_only=True),
            f"{prefix}_methods": CountReport(log, "clientRequestHTTPMethodName",
                                             "http_method_name", "all", drop_empty=True),
            f"{prefix}_protocol_versions": CountReport(log, "clientRequestHTTPProtocol",
                                                       "http_protocol_version", "all",
                                                       drop_empty=True),
        })
    table["waf_actions"] = CountReport("firewall", "action", "fw_action", "all", drop_empty=True)
    table["waf_ip_class"] = CountReport("firewall", "clientIPClass", "ip_class", "all",
                                        drop_empty=True)
    return table


COUNT_REPORTS = _reports()

# Tor exit traffic carries this country code.
TOR_COUNTRY_CODE = "T1"

_AGENT_LABELS = {"uaOS": operating_system, "uaDevice": device, "uaBrowser": browser}


def curated_rows_for(d: Deployment, log: str, column: str) -> DataFrame:
    """Curated rows (one per record key) with only the derived column needed."""
    rows = d.http_rows(payload=False) if log == "http" else d.firewall_rows(payload=False)
    if column == "country_name":
        rows = d.with_country_names(rows)
    elif column not in rows.columns and column in _AGENT_LABELS:
        rows = rows.withColumn(column, _AGENT_LABELS[column](F.col("userAgent")))
    return rows


def count_report(d: Deployment, spec: CountReport, k: int = 10) -> DataFrame:
    rows = curated_rows_for(d, spec.log, spec.column)
    if spec.tor_only:
        rows = rows.where(F.col("clientCountryName") == TOR_COUNTRY_CODE)
    counts = count_by(rows, spec.column, spec.alias, spec.drop_empty, spec.exclude)
    if spec.rank == "top":
        return top_k(counts, spec.alias, k)
    if spec.rank == "bottom":
        return bottom_k(counts, spec.alias, k)
    return by_total(counts, spec.alias)


def run_count_report(spark: SparkSession, root: str, name: str, k: int = 10) -> DataFrame:
    return count_report(deployment(spark, root), COUNT_REPORTS[name], k)


def unique_ips_report(spark: SparkSession, root: str, log: str, unit: str) -> DataFrame:
    d = deployment(spark, root)
    kept = d.http_kept() if log == "http" else d.firewall_kept()
    return unique_ips(kept, unit, unit)


# -- HTTP -------------------------------------------------------------------------

def http_top_countries(spark, root):
    """Ten countries (by name) sending the most HTTP requests."""
    return run_count_report(spark, root, "http_top_countries")


def http_bottom_countries(spark, root):
    """Ten countries (by name) sending the fewest HTTP requests."""
    return run_count_report(spark, root, "http_bottom_countries")


def http_top_asn(spark, root):
    """Ten AS names sending the most HTTP requests (empty names count)."""
    return run_count_report(spark, root, "http_top_asn")


def http_bottom_asn(spark, root):
    """Ten AS names sending the fewest HTTP requests."""
    return run_count_report(spark, root, "http_bottom_asn")


def http_ua_os(spark, root):
    """HTTP requests per operating-system label."""
    return run_count_report(spark, root, "http_ua_os")


def http_ua_device(spark, root):
    """HTTP requests per device label."""
    return run_count_report(spark, root, "http_ua_device")


def http_ua_browser(spark, root):
    """HTTP requests per browser or bot label."""
    return run_count_report(spark, root, "http_ua_browser")


def http_top_paths(spark, root):
    """Ten most requested HTTP paths, without the site root."""
    return run_count_report(spark, root, "http_top_paths")


def http_bottom_paths(spark, root):
    """Ten least requested HTTP paths."""
    return run_count_report(spark, root, "http_bottom_paths")


def http_top_paths_tor(spark, root):
    """Ten HTTP paths most requested through Tor exits."""
    return run_count_report(spark, root, "http_top_paths_tor")


def http_methods(spark, root):
    """HTTP requests per method."""
    return run_count_report(spark, root, "http_methods")


def http_protocol_versions(spark, root):
    """HTTP requests per protocol version."""
    return run_count_report(spark, root, "http_protocol_versions")


def http_unique_ips_per_day(spark, root):
    """Distinct client addresses per UTC day of HTTP traffic."""
    return unique_ips_report(spark, root, "http", "day")


def http_unique_ips_per_hour(spark, root):
    """Distinct client addresses per UTC hour of HTTP traffic."""
    return unique_ips_report(spark, root, "http", "hour")


# -- firewall ---------------------------------------------------------------------

def waf_actions(spark, root):
    """Firewall events per action."""
    return run_count_report(spark, root, "waf_actions")


def waf_top_countries(spark, root):
    """Ten countries (by name) with the most firewall events."""
    return run_count_report(spark, root, "waf_top_countries")


def waf_bottom_countries(spark, root):
    """Ten countries (by name) with the fewest firewall events."""
    return run_count_report(spark, root, "waf_bottom_countries")


def waf_top_asn(spark, root):
    """Ten AS names with the most firewall events."""
    return run_count_report(spark, root, "waf_top_asn")


def waf_bottom_asn(spark, root):
    """Ten AS names with the fewest firewall events."""
    return run_count_report(spark, root, "waf_bottom_asn")


def waf_ua_os(spark, root):
    """Firewall events per operating-system label."""
    return run_count_report(spark, root, "waf_ua_os")


def waf_ua_device(spark, root):
    """Firewall events per device label."""
    return run_count_report(spark, root, "waf_ua_device")


def waf_ua_browser(spark, root):
    """Firewall events per browser or bot label."""
    return run_count_report(spark, root, "waf_ua_browser")


def waf_top_paths(spark, root):
    """Ten most requested paths in firewall events, without the site root."""
    return run_count_report(spark, root, "waf_top_paths")


def waf_bottom_paths(spark, root):
    """Ten least requested paths in firewall events."""
    return run_count_report(spark, root, "waf_bottom_paths")


def waf_top_paths_tor(spark, root):
    """Ten paths most requested through Tor exits in firewall events."""
    return run_count_report(spark, root, "waf_top_paths_tor")


def waf_ip_class(spark, root):
    """Firewall events per client address class."""
    return run_count_report(spark, root, "waf_ip_class")


def waf_methods(spark, root):
    """Firewall events per HTTP method."""
    return run_count_report(spark, root, "waf_methods")


def waf_protocol_versions(spark, root):
    """Firewall events per HTTP protocol version."""
    return run_count_report(spark, root, "waf_protocol_versions")


def waf_unique_ips_per_day(spark, root):
    """Distinct client addresses per UTC day of firewall events."""
    return unique_ips_report(spark, root, "firewall", "day")


def waf_unique_ips_per_hour(spark, root):
    """Distinct client addresses per UTC hour of firewall events."""
    return unique_ips_report(spark, root, "firewall", "hour")


# -- reference SQL (DuckDB, tables as views) ------------------------------------------

def _count_report_sql(spec: CountReport, k: int = 10) -> str:
    table, key = (("http_events", HTTP_KEY_SQL) if spec.log == "http"
                  else ("fw_events", FIREWALL_KEY_SQL))
    value = spec.column
    ctes = [EXCLUDED_CTE, COUNTRY_CTE, curated_cte("rows0", table, key)]
    if spec.column == "country_name":
        ctes.append("rows1 AS (SELECT r.*, c.country_name FROM rows0 r LEFT JOIN countries c "
                    "ON c.country_code = r.clientCountryName)")
    elif spec.column in ("uaOS", "uaDevice", "uaBrowser"):
        ctes.append(f"rows1 AS (SELECT *, {ua_sql()[spec.column]} AS {spec.column} FROM rows0)")
    else:
        ctes.append("rows1 AS (SELECT * FROM rows0)")
    where = [f"{value} IS NOT NULL"]
    if spec.drop_empty:
        where.append(f"{value} <> ''")
    for v in spec.exclude:
        where.append(f"{value} <> '{v}'")
    if spec.tor_only:
        where.append(f"clientCountryName = '{TOR_COUNTRY_CODE}'")
    body = (f"SELECT {value} AS {spec.alias}, count(*) AS total FROM rows1 "
            f"WHERE {' AND '.join(where)} GROUP BY 1")
    order = {"top": f"ORDER BY total DESC, {spec.alias} LIMIT {k}",
             "bottom": f"ORDER BY total ASC, {spec.alias} LIMIT {k}",
             "all": f"ORDER BY total DESC, {spec.alias}"}[spec.rank]
    return f"WITH {', '.join(ctes)} {body} {order}"


def _unique_ips_sql(table: str, unit: str) -> str:
    return (f"WITH {EXCLUDED_CTE} SELECT date_trunc('{unit}', datetime) AS {unit}, "
            f"count(DISTINCT clientIP) AS unique_ips FROM {table} WHERE clientIP IS NOT NULL "
            f"AND clientIP NOT IN (SELECT ip FROM excluded) AND datetime IS NOT NULL "
            f"GROUP BY 1 ORDER BY 1")


TRAFFIC_REPORT_SQL = {name: _count_report_sql(spec) for name, spec in COUNT_REPORTS.items()}
TOR_SHARE_SQL = (
    f"WITH {EXCLUDED_CTE}, {curated_cte('h', 'http_events', HTTP_KEY_SQL)} "
    "SELECT zone, date_trunc('hour', datetime) AS hour, count(*) AS requests, "
    f"count(*) FILTER (WHERE clientCountryName = '{TOR_COUNTRY_CODE}') AS tor_requests, "
    f"count(*) FILTER (WHERE clientCountryName = '{TOR_COUNTRY_CODE}') / count(*) AS tor_share "
    "FROM h WHERE datetime IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2")

TRAFFIC_REPORT_SQL.update({
    "tor_share_by_zone_hour": TOR_SHARE_SQL,
    "http_unique_ips_per_day": _unique_ips_sql("http_events", "day"),
    "http_unique_ips_per_hour": _unique_ips_sql("http_events", "hour"),
    "waf_unique_ips_per_day": _unique_ips_sql("fw_events", "day"),
    "waf_unique_ips_per_hour": _unique_ips_sql("fw_events", "hour"),
})
