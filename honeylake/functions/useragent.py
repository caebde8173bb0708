"""User-agent labels by ordered, case-insensitive substring rules.

Each label column takes the first rule whose needle occurs in the agent; a
NULL, empty or space-only agent is 'Unknown' in all three columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Browser rules, bots first, then browsers from specific to generic:
# (needles, label). Default 'Unknown'.
BROWSER_RULES = [
    (["claudebot", "claude-searchbot"], "ClaudeBot"),
    (["googlebot"], "Googlebot"),
    (["bingbot"], "Bingbot"),
    (["ahrefsbot"], "AhrefsBot"),
    (["semrushbot"], "SemrushBot"),
    (["dotbot"], "DotBot"),
    (["mj12bot"], "MJ12Bot"),
    (["yandexbot"], "YandexBot"),
    (["baiduspider"], "Baiduspider"),
    (["facebookexternalhit"], "FacebookBot"),
    (["twitterbot"], "TwitterBot"),
    (["bot", "crawler", "spider"], "Other Bot"),
    (["vivaldi"], "Vivaldi"),
    (["ucbrowser"], "UC Browser"),
    (["samsungbrowser"], "Samsung Internet"),
    (["brave"], "Brave"),
    (["yabrowser"], "Yandex"),
    (["opr/", "opera"], "Opera"),
    (["edg/", "edge/"], "Edge"),
    (["firefox"], "Firefox"),
    (["chrome"], "Chrome"),
    (["safari"], "Safari"),
]
BROWSER_DEFAULT = "Unknown"

# Operating-system rules: (needles, label). Default 'Unknown'.
OS_RULES = [
    (["android"], "Android"),
    (["iphone", "ipad"], "iOS"),
    (["mac os x", "macintosh"], "macOS"),
    (["windows"], "Windows"),
    (["cros"], "ChromeOS"),
    (["linux"], "Linux"),
    (["freebsd"], "FreeBSD"),
]
OS_DEFAULT = "Unknown"

# Device rules: (needles, label). Default 'Desktop'.
DEVICE_RULES = [
    (["bot", "crawler", "spider"], "Bot"),
    (["smart-tv", "smarttv", "hbbtv", "roku", "apple tv", "netcast"], "Smart TV"),
    (["ipad"], "Tablet"),
    (["mobile", "iphone", "android"], "Mobile"),
]
DEVICE_DEFAULT = "Desktop"

UNKNOWN = "Unknown"


def _label(lowered: Column, rules, default: str) -> Column:
    blank = lowered.isNull() | (F.trim(lowered) == "")
    expr = F.when(blank, F.lit(UNKNOWN))
    for needles, label in rules:
        cond = None
        for needle in needles:
            hit = lowered.contains(needle)
            cond = hit if cond is None else (cond | hit)
        expr = expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def browser(agent: Column) -> Column:
    return _label(F.lower(agent), BROWSER_RULES, BROWSER_DEFAULT)


def operating_system(agent: Column) -> Column:
    return _label(F.lower(agent), OS_RULES, OS_DEFAULT)


def device(agent: Column) -> Column:
    return _label(F.lower(agent), DEVICE_RULES, DEVICE_DEFAULT)


def ua_columns(agent: Column) -> dict[str, Column]:
    """The three label columns as they are appended to curated events."""
    return {"uaBrowser": browser(agent), "uaOS": operating_system(agent),
            "uaDevice": device(agent)}


def with_agent_labels(events: DataFrame) -> DataFrame:
    """Append the three label columns; each agent is lowered once, in a column of its own."""
    lowered = F.col("__agent")
    return (events.withColumn("__agent", F.lower("userAgent"))
            .withColumns({"uaBrowser": _label(lowered, BROWSER_RULES, BROWSER_DEFAULT),
                          "uaOS": _label(lowered, OS_RULES, OS_DEFAULT),
                          "uaDevice": _label(lowered, DEVICE_RULES, DEVICE_DEFAULT)}).drop("__agent"))
