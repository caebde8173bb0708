"""Column lists, de-duplication keys, feed labels and explicit schemas."""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BooleanType, DateType, IntegerType, StringType,
                               StructField, StructType, TimestampType)

# The 13 fields shared by HTTP and firewall records; they are the HTTP
# de-duplication key.
HTTP_KEY = [
    "zone", "clientAsn", "clientASNDescription", "clientCountryName", "clientIP",
    "clientRequestHTTPMethodName", "clientRequestHTTPProtocol", "clientRequestPath",
    "clientRequestQuery", "datetime", "edgeResponseStatus", "userAgent",
    "verifiedBotCategory",
]

# The firewall de-duplication key: the 13 shared fields plus five more.
FIREWALL_KEY = HTTP_KEY + ["clientIPClass", "clientRefererHost", "action", "source", "rayName"]

# Fields a freshly fetched firewall event carries (no zone, file or receive time).
FETCHED_FIELDS = FIREWALL_KEY[1:]

HTTP_COLUMNS = HTTP_KEY + ["clientSSLProtocol", "source_file", "received_at"]
FIREWALL_COLUMNS = FIREWALL_KEY + ["source_file", "received_at"]

# Columns appended by enrichment, in output order.
ENRICHED_COLUMNS = ["country_name", "threat_score", "matched_feeds", "uaBrowser", "uaOS",
                    "uaDevice", "event_date"]

# Threat sources in label order. The first five list single addresses, the
# sixth lists networks, the last stands for the site's own honeytoken alerts.
ADDRESS_FEEDS = ["AbuseIPDB", "BinaryDefense", "Blocklist", "CINSArmyList", "EmergingThreats"]
NETWORK_FEED = "SpamhausDROP"
FIRST_PARTY = "FirstParty"
SOURCE_LABELS = ADDRESS_FEEDS + [NETWORK_FEED, FIRST_PARTY]
LABEL_SEPARATOR = " | "

INCIDENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss '(UTC)'"
REPORT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

CURATED_INCIDENT_COLUMNS = [
    "timestamp", "src_ip", "token", "token_type", "channel", "memo", "is_tor_relay",
    "alert_status", "country", "city", "region", "timezone", "hostname", "asn", "asn_name",
    "network_type", "domain", "useragent", "referer", "aws_events", "threat_score",
    "matched_feeds",
]


def _strings(names):
    return [StructField(n, StringType()) for n in names]


def _event_fields(names):
    fields = []
    for n in names:
        if n in ("datetime", "received_at"):
            fields.append(StructField(n, TimestampType()))
        elif n == "edgeResponseStatus":
            fields.append(StructField(n, IntegerType()))
        else:
            fields.append(StructField(n, StringType()))
    return fields


HTTP_SCHEMA = StructType(_event_fields(HTTP_COLUMNS))
FIREWALL_SCHEMA = StructType(_event_fields(FIREWALL_COLUMNS))
_ENRICHED_FIELDS = [StructField(n, {"threat_score": IntegerType(), "event_date": DateType()}.get(n, StringType()))
                    for n in ENRICHED_COLUMNS]
CURATED_HTTP_SCHEMA = StructType(HTTP_SCHEMA.fields + _ENRICHED_FIELDS)
CURATED_FIREWALL_SCHEMA = StructType(FIREWALL_SCHEMA.fields + _ENRICHED_FIELDS)
FETCHED_SCHEMA = StructType([StructField("zone_id", StringType())] + _event_fields(FETCHED_FIELDS))

INCIDENT_SCHEMA = StructType(
    _strings(["time", "src_ip", "token", "token_type", "channel", "memo"])
    + [StructField("is_tor_relay", BooleanType()), StructField("alert_status", StringType()),
       StructField("additional_data", StringType())]
)

# Shape of the nested details of an incident; keys are matched exactly.
INCIDENT_DETAILS_SCHEMA = StructType([
    StructField("geo_info", StructType(
        _strings(["country", "city", "region", "timezone", "hostname"])
        + [StructField("asn", StructType(_strings(["asn", "name", "type", "domain"])))]
    )),
    StructField("useragent", StringType()),
    StructField("request_headers", StructType(_strings(["Referer"]))),
    StructField("additional_info", StructType([
        StructField("aws_key_log_data", StructType([
            StructField("eventName", ArrayType(StringType())),
        ])),
    ])),
])
