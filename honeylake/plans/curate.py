"""Curation of the three logs: exclusion, de-duplication and enrichment.

A ``Deployment`` holds the lazily loaded tables of one folder and the shared
derived tables (exclusion list, country dimension, address universe, threat
scores). Reports take the curated rows they need from it, so a report that
only counts rows never joins countries or scores.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from honeylake import schemas
from honeylake.functions.useragent import with_agent_labels
from honeylake.operators.countries import country_dim, with_country
from honeylake.operators.dedup import dedup_events, distinct_records
from honeylake.operators.exclusion import drop_excluded, excluded_addresses
from honeylake.operators.incidents import flatten_incidents
from honeylake.operators.threat import incident_flags, ip_universe, threat_scores, with_known_threat, with_threat
from honeylake.plans.sql_common import (COUNTRY_CTE, EXCLUDED_CTE, FIREWALL_KEY_SQL,
                                        HTTP_KEY_SQL)
from honeylake.session import shared_dir
from honeylake.sources.tables import LogTables

HTTP_PAYLOAD = ["received_at", "source_file", "clientSSLProtocol"]
FIREWALL_PAYLOAD = ["received_at", "source_file"]


class Deployment:
    """Input tables of one folder plus the derived tables every job shares."""

    def __init__(self, spark: SparkSession, root: str, tables: LogTables | None = None):
        self.spark = spark
        self.root = root
        self.t = tables or LogTables(spark, root)

    # -- shared dimensions -------------------------------------------------
    @cached_property
    def excluded(self) -> DataFrame:
        return excluded_addresses(self.t.exclusions)

    @cached_property
    def countries(self) -> DataFrame:
        return country_dim(self.t.countries)

    @cached_property
    def universe(self) -> DataFrame:
        """Observed addresses, checkpointed to the shared folder.

        The score plan uses the universe three times with different pushed
        filters, so Spark could not share one computation; the checkpoint
        scans the logs once and cuts the lineage (it survives executor loss).
        """
        shared_dir(self.spark)
        return ip_universe(self.t.firewall, self.t.http, self.t.incidents,
                           self.excluded).checkpoint()

    @cached_property
    def scores(self) -> DataFrame:
        return threat_scores(self.universe, self.t.feeds)

    def scores_of(self, rows: DataFrame, ip_col: str) -> DataFrame:
        """Scores of the addresses in ``rows`` alone; reads no other event log."""
        shared_dir(self.spark)
        ips = rows.select(F.col(ip_col).alias("clientIP")).where("clientIP IS NOT NULL").distinct()
        return threat_scores(incident_flags(ips, self.incidents_kept().select("src_ip")).checkpoint(),
                             self.t.feeds)

    @cached_property
    def http_scores(self) -> DataFrame:
        return self.scores_of(self.http_kept(), "clientIP")

    # -- curated rows --------------------------------------------------------
    def http_kept(self) -> DataFrame:
        """HTTP rows with an address that is not excluded (duplicates remain)."""
        return drop_excluded(self.t.http, self.excluded, "clientIP")

    def firewall_kept(self) -> DataFrame:
        return drop_excluded(self.t.firewall, self.excluded, "clientIP")

    def http_rows(self, payload: bool = True) -> DataFrame:
        """Curated HTTP rows before enrichment: one per distinct 13-field key."""
        kept = self.http_kept()
        if payload:
            return dedup_events(kept, schemas.HTTP_KEY, HTTP_PAYLOAD).select(*schemas.HTTP_COLUMNS)
        return distinct_records(kept, schemas.HTTP_KEY)

    def firewall_rows(self, payload: bool = True) -> DataFrame:
        """Curated firewall rows before enrichment: one per distinct 18-field key."""
        kept = self.firewall_kept()
        if payload:
            return (dedup_events(kept, schemas.FIREWALL_KEY, FIREWALL_PAYLOAD)
                    .select(*schemas.FIREWALL_COLUMNS))
        return distinct_records(kept, schemas.FIREWALL_KEY)

    def enrich(self, rows: DataFrame, country: bool = True, threat: bool = True,
               agent: bool = True, scores: DataFrame | None = None) -> DataFrame:
        out = rows
        if country:
            out = with_country(out, self.countries, "clientCountryName")
        if threat:
            out = with_threat(out, scores if scores is not None else self.scores, "clientIP")
        if agent:
            out = with_agent_labels(out)
        return out

    def with_country_names(self, rows: DataFrame) -> DataFrame:
        """Add ``country_name`` unless the rows carry it already."""
        return rows if "country_name" in rows.columns else with_country(
            rows, self.countries, "clientCountryName")

    def with_scores(self, rows: DataFrame) -> DataFrame:
        """Add score and labels of the clients in ``rows``, unless the rows carry them already.

        The rows are stored first, so that what they were made from is read once; reduce them before.
        """
        if "threat_score" in rows.columns:
            return rows
        shared_dir(self.spark)
        rows = rows.checkpoint()
        return with_threat(rows, self.scores_of(rows, "clientIP"), "clientIP")

    def curated_http(self, scores: DataFrame | None = None, by_date: bool = False) -> DataFrame:
        """``by_date`` places the rows for a table stored by date."""
        if by_date:
            return self.events_by_date("http", scores if scores is not None else self.http_scores)
        return finish_events(self.enrich(self.http_rows(), scores=scores if scores is not None else self.http_scores), schemas.HTTP_COLUMNS)

    def curated_firewall(self, scores: DataFrame | None = None, by_date: bool = False) -> DataFrame:
        if scores is None:
            scores = self.scores_of(self.firewall_kept(), "clientIP")
        if by_date:
            return self.events_by_date("firewall", scores)
        return finish_events(self.enrich(self.firewall_rows(), scores=scores),
                             schemas.FIREWALL_COLUMNS)

    def events_by_date(self, log: str, scores: DataFrame) -> DataFrame:
        """The rows of ``curated_http`` or ``curated_firewall``, placed by date, ready to be stored.

        ``scores`` must hold every address of the log. They are added first, as one shuffle
        then both removes repeats and places the rows.
        """
        http = log == "http"
        kept, key, payload, columns = (
            (self.http_kept(), schemas.HTTP_KEY, HTTP_PAYLOAD, schemas.HTTP_COLUMNS) if http else
            (self.firewall_kept(), schemas.FIREWALL_KEY, FIREWALL_PAYLOAD, schemas.FIREWALL_COLUMNS))
        scored = with_known_threat(kept, scores, "clientIP").withColumn("event_date", F.to_date("datetime"))
        rows = dedup_events(scored, key, [*payload, "threat_score", "matched_feeds"], placed_by="event_date")
        return self.enrich(rows, threat=False).select(*columns, *schemas.ENRICHED_COLUMNS)

    def incidents_kept(self) -> DataFrame:
        return drop_excluded(flatten_incidents(self.t.incidents), self.excluded, "src_ip")

    def curated_incidents(self, scores: DataFrame | None = None, threat: bool = True,
                          country: bool = True) -> DataFrame:
        out = self.incidents_kept()
        if country:
            out = with_country(out, self.countries, "country_code", out_col="country")
        else:
            out = out.withColumn("country", F.lit(None).cast("string"))
        if threat:
            if scores is None:
                scores = self.scores_of(self.incidents_kept(), "src_ip")
            out = with_threat(out, scores, "src_ip")
        else:
            out = out.withColumns({"threat_score": F.lit(None).cast("int"),
                                   "matched_feeds": F.lit(None).cast("string")})
        return out.select(*schemas.CURATED_INCIDENT_COLUMNS)


def deployment(spark: SparkSession, source: str | Deployment) -> Deployment:
    """The deployment a report reads: a folder of raw tables, or one that is open already."""
    return source if isinstance(source, Deployment) else Deployment(spark, source)


def finish_events(enriched: DataFrame, raw_columns: list[str]) -> DataFrame:
    """Curated column order: raw columns, then the appended ones."""
    return enriched.withColumn("event_date", F.to_date("datetime")).select(
        *raw_columns, *schemas.ENRICHED_COLUMNS)


def newest_first(incidents: DataFrame) -> DataFrame:
    return incidents.orderBy(F.desc_nulls_last("timestamp"))


# -- queries over one tables folder --------------------------------------------

def curate_http(spark: SparkSession, root: str) -> DataFrame:
    """Curated HTTP log: excluded addresses and repeated deliveries removed,
    country, threat score and user-agent labels appended."""
    return Deployment(spark, root).curated_http()


def curate_firewall(spark: SparkSession, root: str) -> DataFrame:
    """Curated firewall log, as ``curate_http`` with the 18-field key."""
    return Deployment(spark, root).curated_firewall()


def curate_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Curated honeytoken incidents, newest first; repeated alerts stay."""
    return newest_first(Deployment(spark, root).curated_incidents())


def dedup_http_events(spark: SparkSession, root: str) -> DataFrame:
    """Distinct 13-field HTTP records, no exclusion."""
    return distinct_records(LogTables(spark, root).http, schemas.HTTP_KEY)


def dedup_firewall_events(spark: SparkSession, root: str) -> DataFrame:
    """Distinct 18-field firewall records, no exclusion."""
    return distinct_records(LogTables(spark, root).firewall, schemas.FIREWALL_KEY)


def flatten_incident_records(spark: SparkSession, root: str) -> DataFrame:
    """Every incident row with typed time and lifted details, no exclusion."""
    return flatten_incidents(LogTables(spark, root).incidents)


def country_dimension(spark: SparkSession, root: str) -> DataFrame:
    return Deployment(spark, root).countries


def address_universe(spark: SparkSession, root: str) -> DataFrame:
    return Deployment(spark, root).universe


def address_threat_scores(spark: SparkSession, root: str) -> DataFrame:
    return Deployment(spark, root).scores


# -- reference SQL (DuckDB, tables as views) ------------------------------------------

CURATION_SQL = {
    "dedup_http_events": f"SELECT DISTINCT {HTTP_KEY_SQL} FROM http_events",
    "dedup_firewall_events": f"SELECT DISTINCT {FIREWALL_KEY_SQL} FROM fw_events",
    "country_dim": f"WITH {COUNTRY_CTE} SELECT * FROM countries",
    "ip_universe": (
        f"WITH {EXCLUDED_CTE}, seen AS ("
        "SELECT clientIP AS ip, false AS inc FROM fw_events UNION ALL "
        "SELECT clientIP, false FROM http_events UNION ALL "
        "SELECT src_ip, true FROM incident_records) "
        "SELECT ip AS clientIP, bool_or(inc) AS is_incident FROM seen WHERE ip IS NOT NULL "
        "AND ip NOT IN (SELECT ip FROM excluded) GROUP BY ip"),
    "flatten_incidents": (
        "SELECT try_strptime(time, '%Y-%m-%d %H:%M:%S (UTC)') AS timestamp, src_ip, token, "
        "token_type, channel, memo, is_tor_relay, alert_status, "
        "json_extract_string(additional_data, '$.geo_info.country') AS country_code, "
        "json_extract_string(additional_data, '$.geo_info.city') AS city, "
        "json_extract_string(additional_data, '$.geo_info.region') AS region, "
        "json_extract_string(additional_data, '$.geo_info.timezone') AS timezone, "
        "json_extract_string(additional_data, '$.geo_info.hostname') AS hostname, "
        "json_extract_string(additional_data, '$.geo_info.asn.asn') AS asn, "
        "json_extract_string(additional_data, '$.geo_info.asn.name') AS asn_name, "
        "json_extract_string(additional_data, '$.geo_info.asn.type') AS network_type, "
        "json_extract_string(additional_data, '$.geo_info.asn.domain') AS domain, "
        "json_extract_string(additional_data, '$.useragent') AS useragent, "
        "json_extract_string(additional_data, '$.request_headers.Referer') AS referer, "
        "CAST(json_extract(additional_data, '$.additional_info.aws_key_log_data.eventName') "
        "AS VARCHAR[]) AS aws_events FROM incident_records"),
}
