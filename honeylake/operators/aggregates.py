"""Counting, ranking, bucketing and span building blocks of the reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from honeylake.functions.timefmt import activity_duration, render

WIREGUARD_INCIDENT = "Compromised Wireguard VPN Client Config"
AWS_KEY_INCIDENT = "Compromised AWS API Key"
UNCLASSIFIED_INCIDENT = "UC"


def count_by(df: DataFrame, column: str, alias: str, drop_empty: bool = False,
             exclude: tuple[str, ...] = ()) -> DataFrame:
    """(alias, total): rows per non-NULL value, optionally without '' or listed values."""
    c = F.col(column)
    cond = c.isNotNull()
    if drop_empty:
        cond = cond & (c != "")
    if exclude:
        cond = cond & ~c.isin(list(exclude))
    return df.where(cond).groupBy(c.alias(alias)).agg(F.count(F.lit(1)).alias("total"))


def top_k(counts: DataFrame, key: str, k: int = 10) -> DataFrame:
    """The k largest totals; ties at the cut go to the smaller value."""
    return counts.orderBy(F.desc("total"), F.asc(key)).limit(k)


def bottom_k(counts: DataFrame, key: str, k: int = 10) -> DataFrame:
    """The k smallest totals; ties at the cut go to the smaller value."""
    return counts.orderBy(F.asc("total"), F.asc(key)).limit(k)


def by_total(counts: DataFrame, key: str) -> DataFrame:
    """Every value, largest total first."""
    return counts.orderBy(F.desc("total"), F.asc(key))


def unique_ips(df: DataFrame, unit: str, alias: str, ts: str = "datetime",
               ip: str = "clientIP") -> DataFrame:
    """Exact distinct addresses per UTC day or hour, oldest first.

    Distinct counting does not need duplicate deliveries removed first, so
    callers may pass excluded-but-not-deduplicated rows.
    """
    return (df.where(F.col(ts).isNotNull())
            .groupBy(F.date_trunc(unit, F.col(ts)).alias(alias))
            .agg(F.countDistinct(ip).alias("unique_ips"))
            .orderBy(alias))


def incident_type(token_type: Column) -> Column:
    """Aggregate: the greatest label that a token's rows map to, else 'UC'."""
    labels = F.when(token_type == "aws_keys", AWS_KEY_INCIDENT).when(token_type == "wireguard", WIREGUARD_INCIDENT)
    return F.coalesce(F.max(labels), F.lit(UNCLASSIFIED_INCIDENT))


def span_aggregates(ts: Column) -> list[Column]:
    """Aggregates for the earliest and latest time of a group."""
    return [F.min(ts).alias("__first"), F.max(ts).alias("__last")]


def span_columns() -> list[Column]:
    """first_seen, last_seen and active_duration from ``span_aggregates``."""
    return [render(F.col("__first")).alias("first_seen"),
            render(F.col("__last")).alias("last_seen"),
            activity_duration(F.col("__first"), F.col("__last")).alias("active_duration")]
