"""Flattening of honeytoken alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from honeylake.functions.timefmt import parse_incident_time
from honeylake.schemas import INCIDENT_DETAILS_SCHEMA

FLAT_COLUMNS = [
    "timestamp", "src_ip", "token", "token_type", "channel", "memo", "is_tor_relay",
    "alert_status", "country_code", "city", "region", "timezone", "hostname", "asn",
    "asn_name", "network_type", "domain", "useragent", "referer", "aws_events",
]


def flatten_incidents(raw: DataFrame) -> DataFrame:
    """Typed columns with the nested details lifted; one row per input row.

    The JSON details are parsed once per row against an explicit schema
    (keys matched exactly, escapes decoded, a missing key or JSON null gives
    NULL); a time not in 'yyyy-MM-dd HH:mm:ss (UTC)' form gives NULL.
    """
    parsed = raw.select(
        parse_incident_time(F.col("time")).alias("timestamp"),
        "src_ip", "token", "token_type", "channel", "memo", "is_tor_relay", "alert_status",
        F.from_json("additional_data", INCIDENT_DETAILS_SCHEMA).alias("d"))
    geo = F.col("d.geo_info")
    asn = geo["asn"]
    return parsed.select(
        "timestamp", "src_ip", "token", "token_type", "channel", "memo", "is_tor_relay",
        "alert_status",
        geo["country"].alias("country_code"),
        geo["city"].alias("city"),
        geo["region"].alias("region"),
        geo["timezone"].alias("timezone"),
        geo["hostname"].alias("hostname"),
        asn["asn"].alias("asn"),
        asn["name"].alias("asn_name"),
        asn["type"].alias("network_type"),
        asn["domain"].alias("domain"),
        F.col("d.useragent").alias("useragent"),
        F.col("d.request_headers.Referer").alias("referer"),
        F.col("d.additional_info.aws_key_log_data.eventName").alias("aws_events"),
    )
