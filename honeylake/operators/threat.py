"""Observed addresses, feed matching and the consensus threat score.

Sources, in label order: five address feeds (exact text after trimming
spaces), one network feed (containment) and the site's own honeytoken
incidents. The score is the number of sources naming the address.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from honeylake.functions.ipaddr import address_bits, family, network_struct
from honeylake.operators.exclusion import drop_excluded
from honeylake.schemas import (ADDRESS_FEEDS, FIRST_PARTY, LABEL_SEPARATOR, NETWORK_FEED,
                               SOURCE_LABELS)


# A table of more scored addresses than this is joined by shuffling.
BROADCAST_ADDRESSES = 2_000_000


def ip_universe(firewall: DataFrame, http: DataFrame, incidents: DataFrame,
                excluded: DataFrame) -> DataFrame:
    """Every non-excluded address seen in any log, flagged if it raised an incident.

    One union and one grouping by address; partial aggregation collapses a
    hot address to one row per input partition before the shuffle.
    """
    seen = (firewall.select(F.col("clientIP").alias("ip"), F.lit(False).alias("inc"))
            .unionByName(http.select(F.col("clientIP").alias("ip"), F.lit(False).alias("inc")))
            .unionByName(incidents.select(F.col("src_ip").alias("ip"), F.lit(True).alias("inc"))))
    seen = drop_excluded(seen, excluded, "ip")
    return seen.groupBy(F.col("ip").alias("clientIP")).agg(F.max("inc").alias("is_incident"))


def address_feed_entries(feed_lines: DataFrame, feeds: list[str] | None = None) -> DataFrame:
    """Distinct (feed, ip) entries of the address feeds; blank lines dropped.

    Only spaces are trimmed: tabs, carriage returns and case stay part of the
    entry, so such entries match no address.
    """
    feeds = feeds or ADDRESS_FEEDS
    return (feed_lines.where(F.col("feed").isin(feeds))
            .select("feed", F.trim("entry").alias("ip"))
            .where(~F.col("ip").rlike(r"^\s*$"))
            .distinct())


def network_entries(feed_lines: DataFrame, feed: str = NETWORK_FEED) -> DataFrame:
    """Valid networks of the network feed: (network, family, prefix_len, prefix)."""
    nets = (feed_lines.where(F.col("feed") == feed)
            .select(F.trim("entry").alias("network"))
            .where(F.col("network") != "")
            .distinct())
    parts = nets.select("network", network_struct(F.col("network")).alias("p"))
    return (parts.select("network", "p.family", "p.prefix_len", "p.prefix")
            .where(F.col("prefix").isNotNull()))


def match_ip_feeds(addresses: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """(clientIP, feed) for every address listed by an address feed."""
    entries = address_feed_entries(feed_lines)
    addr = addresses.select("clientIP").distinct()
    return addr.join(entries, addr["clientIP"] == entries["ip"]).select("clientIP", "feed")


def match_cidr_feeds(addresses: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """(clientIP, network) for every network of the network feed containing the address.

    Containment becomes an equi-join: each address is expanded once per
    distinct prefix length present in the feed (at most 33 IPv4 and 129
    IPv6 lengths, so that table is broadcast) and its leading bits are
    joined to the network prefixes. No nested-loop range join is planned.
    """
    nets = network_entries(feed_lines)
    lengths = nets.select("family", "prefix_len").distinct()
    ip = F.col("clientIP")
    addr = (addresses.select("clientIP").distinct()
            .select("clientIP", family(ip).alias("family"), address_bits(ip).alias("bits"))
            .where(F.col("bits").isNotNull()))
    candidates = (addr.join(F.broadcast(lengths), "family")
                  .select("clientIP", "family", "prefix_len",
                          F.substring("bits", F.lit(1), F.col("prefix_len")).alias("prefix")))
    return candidates.join(nets, ["family", "prefix_len", "prefix"]).select("clientIP", "network")


def _score_columns(flags: dict[str, Column]) -> dict[str, Column]:
    score = None
    for flag in flags.values():
        term = flag.cast("int")
        score = term if score is None else score + term
    labels = F.concat_ws(LABEL_SEPARATOR, *[F.when(flag, F.lit(label))
                                            for label, flag in flags.items()])
    return {"threat_score": score.cast("int"),
            "matched_feeds": F.when(score > 0, labels)}


def threat_scores(universe: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """Score and labels per address of ``universe`` (clientIP, is_incident).

    Feed hits are reduced to one row of flags per address and left-joined
    back, so addresses on no feed score 0 with NULL labels and every
    incident address scores at least 1. Both hit branches carry the whole
    universe (address and incident flag), so the three uses of it plan the
    same subtree and Spark computes its shuffle once and reuses it.
    """
    entries = address_feed_entries(feed_lines)
    exact = (universe.join(entries, universe["clientIP"] == entries["ip"])
             .select("clientIP", "feed", "is_incident"))
    nets = network_entries(feed_lines)
    lengths = nets.select("family", "prefix_len").distinct()
    ip = F.col("clientIP")
    addr = (universe.select("clientIP", "is_incident", family(ip).alias("family"),
                            address_bits(ip).alias("bits"))
            .where(F.col("bits").isNotNull()))
    cidr = (addr.join(F.broadcast(lengths), "family")
            .select("clientIP", "is_incident", "family", "prefix_len",
                    F.substring("bits", F.lit(1), F.col("prefix_len")).alias("prefix"))
            .join(nets, ["family", "prefix_len", "prefix"])
            .select("clientIP", F.lit(NETWORK_FEED).alias("feed"), "is_incident"))
    hits = exact.unionByName(cidr)
    per_ip = hits.groupBy("clientIP").agg(
        *[F.max(F.col("feed") == label).alias(f"hit_{i}")
          for i, label in enumerate(ADDRESS_FEEDS + [NETWORK_FEED])])
    joined = universe.join(per_ip, "clientIP", "left")
    flags = {label: F.coalesce(F.col(f"hit_{i}"), F.lit(False))
             for i, label in enumerate(ADDRESS_FEEDS + [NETWORK_FEED])}
    flags[FIRST_PARTY] = F.coalesce(F.col("is_incident"), F.lit(False))
    cols = _score_columns(flags)
    return joined.select("clientIP", cols["threat_score"].alias("threat_score"),
                         cols["matched_feeds"].alias("matched_feeds"))


def incident_flags(addresses: DataFrame, incident_ips: DataFrame) -> DataFrame:
    """(clientIP, is_incident) for any address set, given the incident addresses."""
    inc = incident_ips.select(F.col("src_ip").alias("__inc")).distinct()
    addr = addresses.select("clientIP").distinct()
    return (addr.join(inc, addr["clientIP"] == inc["__inc"], "left")
            .select("clientIP", F.col("__inc").isNotNull().alias("is_incident")))


def with_threat(df: DataFrame, scores: DataFrame, ip_col: str) -> DataFrame:
    """Left join score and labels by exact address text.

    ``scores`` has one row per address, so rows never multiply. Without a
    hint Catalyst broadcasts the score table while it is small and otherwise
    plans a sort-merge join, whose hot-address partitions AQE splits.
    """
    s = scores.select(F.col("clientIP").alias("__sip"), "threat_score", "matched_feeds")
    return df.join(s, df[ip_col] == s["__sip"], "left").drop("__sip")


def with_known_threat(df: DataFrame, scores: DataFrame, ip_col: str) -> DataFrame:
    """``with_threat`` for rows whose addresses are all in ``scores``.

    Only addresses with a positive score are looked up. Up to ``BROADCAST_ADDRESSES`` of
    them are sent to every task, so that the rows stay where they are.
    """
    flagged = scores.where("threat_score > 0")
    if flagged.limit(BROADCAST_ADDRESSES + 1).count() <= BROADCAST_ADDRESSES:
        flagged = F.broadcast(flagged)
    return with_threat(df, flagged, ip_col).withColumn("threat_score", F.coalesce("threat_score", F.lit(0)))


def labels_of(matched_feeds: Column) -> Column:
    """The label list of a matched_feeds value (empty when NULL)."""
    return F.coalesce(F.split(matched_feeds, r" \| "), F.array().cast("array<string>"))


__all__ = ["ip_universe", "address_feed_entries", "network_entries", "match_ip_feeds",
           "match_cidr_feeds", "threat_scores", "incident_flags", "with_threat", "with_known_threat",
           "labels_of", "SOURCE_LABELS"]
