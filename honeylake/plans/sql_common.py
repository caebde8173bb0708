"""Shared pieces of the DuckDB reference SQL used to test the queries.

The tables are registered as views under their own names. These statements
restate what each query returns in plain SQL, independent of the Spark plans.
"""

from __future__ import annotations

from honeylake.functions.useragent import BROWSER_RULES, DEVICE_RULES, OS_RULES

HTTP_KEY_SQL = ("zone, clientAsn, clientASNDescription, clientCountryName, clientIP, "
                "clientRequestHTTPMethodName, clientRequestHTTPProtocol, clientRequestPath, "
                "clientRequestQuery, datetime, edgeResponseStatus, userAgent, verifiedBotCategory")
FIREWALL_KEY_SQL = HTTP_KEY_SQL + ", clientIPClass, clientRefererHost, action, source, rayName"

EXCLUDED_CTE = ("excluded AS (SELECT DISTINCT trim(e, ' ') AS ip FROM exclusion_lists, "
                "unnest(string_split(entries, ',')) AS t(e))")
COUNTRY_CTE = ("countries AS (SELECT trim(Code, ' ') AS country_code, "
               "min(trim(Name, ' ')) AS country_name FROM country_names GROUP BY 1)")


def curated_cte(name: str, table: str, key_sql: str) -> str:
    """Distinct record keys of non-excluded rows with an address."""
    return (f"{name} AS (SELECT DISTINCT {key_sql} FROM {table} WHERE clientIP IS NOT NULL "
            f"AND clientIP NOT IN (SELECT ip FROM excluded))")


def _case(rules, default: str, agent: str) -> str:
    parts = [f"CASE WHEN {agent} IS NULL OR trim({agent}, ' ') = '' THEN 'Unknown'"]
    for needles, label in rules:
        cond = " OR ".join(f"contains(lower({agent}), '{n}')" for n in needles)
        parts.append(f"WHEN {cond} THEN '{label}'")
    parts.append(f"ELSE '{default}' END")
    return " ".join(parts)


def ua_sql(agent: str = "userAgent") -> dict[str, str]:
    return {"uaBrowser": _case(BROWSER_RULES, "Unknown", agent),
            "uaOS": _case(OS_RULES, "Unknown", agent),
            "uaDevice": _case(DEVICE_RULES, "Desktop", agent)}
